"""Near-duplicate documents by an exact Jaccard join on word 5-grams.

The order of all n-grams, rarest first, is cut into fragments by hash. Each fragment is counted
on its own and tells every document which of its n-grams others share. Two documents can only
be alike if they share an n-gram among each one's rarest quarter; most documents have none
there and drop out. For the rest, overlaps are counted fragment by fragment and summed per pair.

Documents with equal n-gram sets form one class and are compared once. Groups of near copies
give links to one member of each group, never all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import gram_hashes, materialise, word_hashes
from storelens.llm.graphs import components

N = 5
PERCENT = 75
#: N-grams per fragment, so that one fragment fits a task however large the corpus is.
FRAGMENT = 2_000_000
#: N-grams found in at least this share of documents are ordered last and are not counted again.
FREQUENT = 0.002
#: Classes compared with each other in one step, and n-grams counted at a time.
BLOCK, COLUMNS = 1024, 4096


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, sorted distinct hashes of its 5-grams; of fewer words, the one of all of them."""
    for at in range(0, len(texts), 500):  # a few texts at a time, to save memory
        words, start = word_hashes(texts[at : at + 500])
        grams = gram_hashes(words, N)
        for a, b in zip(start[:-1].tolist(), start[1:].tolist()):
            yield _distinct(grams[a : b - N + 1]) if b - a >= N else gram_hashes(words[a:b], b - a) if b > a else words[:0]


def class_of(grams: np.ndarray) -> int:
    """A signed 64-bit id of an n-gram set."""
    return int.from_bytes(xxhash.xxh3_64_digest(grams.tobytes()), "big", signed=True)


def codes(grams: np.ndarray) -> np.ndarray:
    """32-bit codes of n-grams, by which frequent ones are told from rare ones."""
    return _distinct(grams.astype(np.uint32))


def places(grams: np.ndarray, fragments: int) -> np.ndarray:
    """Sorted distinct numbers of n-grams: the fragment, then the 32-bit code.

    Two n-grams with one number can only add candidates, not lose any. As fragments hold a bounded
    number of n-grams, a larger corpus does not make that more frequent.
    """
    fragment = (grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
    return _distinct(fragment << np.uint64(32) | grams & np.uint64(0xFFFFFFFF))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's class and set size, then the codes found often among the batch's classes."""
    for batch in batches:
        classes, sizes, found = [], [], {}
        for grams in ngram_sets(batch["text"]):
            classes.append(class_of(grams))
            sizes.append(len(grams))
            if classes[-1] not in found:
                found[classes[-1]] = codes(grams)
        names = ["doc_id", "text_hash", "class", "n", "code", "count"]
        empty = pa.nulls(len(classes), pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["text_hash"], pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()), empty, empty], names=names)
        code, count = np.unique(np.concatenate(list(found.values()) or [np.zeros(0, np.uint32)]), return_counts=True)
        often = count >= max(4, FREQUENT / 2 * len(found))
        none = pa.nulls(int(often.sum()), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(code[often].astype(np.int64)), pa.array(count[often].astype(np.int64))], names=names)


def _pack(rows: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["part"], pa.int32())] + [pa.array([x.tobytes() for x in rows[k]], pa.binary()) for k in ("class", "code", "number")],
        names=["part", "class", "code", "number"],
    )


_PACKED = "part int, class binary, code binary, number binary"


def _arrays(table: pa.Table, *kinds: tuple[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds]


def _candidates(docs: DataFrame, frequent: np.ndarray, fragments: int) -> DataFrame:
    """(code, class) for the shared n-grams among each class's rarest quarter.

    ``frequent`` holds the codes ordered last. The number that travels with each posting is how
    many n-grams of the quarter the class did not post, less those it posted beyond it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def ordered_last(place: np.ndarray) -> np.ndarray:
        """Whether the n-grams with these numbers are frequent."""
        code, often = place.astype(np.uint32), shared.value
        return often[np.minimum(np.searchsorted(often, code), len(often) - 1)] == code if len(often) else np.zeros(len(code), bool)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Classes are numbered with 16 bits within each piece of a batch.
        for batch in (whole.slice(at, 50_000) for whole in batches for at in range(0, whole.num_rows, 50_000)):
            seen, owners, posted, spare = set(), [], [], []
            for grams in ngram_sets(batch["text"]):
                if not len(grams) or (name := class_of(grams)) in seen:
                    continue
                seen.add(name)
                quarter = len(grams) - -(-PERCENT * len(grams) // 100) + 1
                code = places(grams, fragments)
                last = ordered_last(code)
                code = np.concatenate([code[~last], code[last][: max(0, quarter - int((~last).sum()))]])
                owners.append(name)
                posted.append(code)
                spare.append(quarter - len(code))
            if not owners:
                continue
            code = np.concatenate(posted)
            owner = np.repeat(np.arange(len(owners), dtype=np.uint16), [len(x) for x in posted])
            part = code >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(fragments + 1))
            table = np.array([owners, spare], np.int64)
            for f in np.flatnonzero(np.diff(cuts)):
                chosen = order[cuts[f] : cuts[f + 1]]
                here, number = np.unique(owner[chosen], return_inverse=True)
                yield _pack({"part": [f], "class": [table[:, here]], "code": [code[chosen].astype(np.uint32)], "number": [number.astype(np.uint16)]})

    def share(table: pa.Table) -> pa.Table:
        """Postings of codes that several classes have, with the number of those classes."""
        # Most codes are posted once. They go first, before anything else is held beside the codes.
        every = np.sort(np.concatenate([np.frombuffer(codes.as_buffer(), np.uint32) for codes in table["code"]]))
        twice = _distinct(every[1:][every[1:] == every[:-1]])
        del every
        code, name, spare = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for owners, its_codes, owner in zip(*(table[k] for k in ("class", "code", "number")) if len(twice) else ()):
            its_codes = np.frombuffer(its_codes.as_buffer(), np.uint32)
            kept = twice[np.minimum(np.searchsorted(twice, its_codes), len(twice) - 1)] == its_codes
            owners, owner = np.frombuffer(owners.as_buffer(), np.int64).reshape(2, -1), np.frombuffer(owner.as_buffer(), np.uint16)[kept]
            code.append(its_codes[kept])
            name.append(owners[0][owner])
            spare.append(owners[1][owner].astype(np.int32))
        code, name, spare = np.concatenate(code), np.concatenate(name), np.concatenate(spare)
        fragment = np.uint64(table["part"][0].as_py()) << np.uint64(32)
        # Copies of a class count once, and what only copies share is not shared.
        order = np.lexsort((name, code))
        code, name, spare = code[order], name[order], spare[order]
        first = np.r_[True, (code[1:] != code[:-1]) | (name[1:] != name[:-1])][: len(code)]
        code, name, spare = code[first], name[first], spare[first]
        _, where, count = np.unique(code, return_inverse=True, return_counts=True)
        count = count[where]
        code, name, spare, count = code[count > 1], name[count > 1], spare[count > 1], count[count > 1]
        count = np.where(ordered_last(code), np.int64(1) << 30, count)
        code = fragment | code
        part = name % fragments
        rows: dict[str, list] = {"part": [], "class": [], "code": [], "number": []}
        for p in np.unique(part):
            chosen = part == p
            rows["part"].append(p)
            rows["class"].append(name[chosen])
            rows["code"].append(code[chosen])
            rows["number"].append(np.stack([count[chosen], spare[chosen]], axis=1).astype(np.int32))
        return pa.Table.from_batches([_pack(rows)])

    def rarest(table: pa.Table) -> pa.Table:
        """Of each class's shared codes, those that lie in its rarest quarter."""
        name, code, number = _arrays(table, ("class", np.int64), ("code", np.uint64), ("number", np.int32))
        count, spare = number.reshape(-1, 2).T
        order = np.lexsort((code, count, name))
        name, code, spare = name[order], code[order], spare[order]
        _, start, size = np.unique(name, return_index=True, return_counts=True)
        rank = np.arange(len(name)) - np.repeat(start, size)
        chosen = rank < spare + np.repeat(size, size)
        return pa.table({"code": pa.array(code[chosen].astype(np.int64)), "class": pa.array(name[chosen])})

    posted = docs.select("text").mapInArrow(post, _PACKED)
    return posted.groupBy("part").applyInArrow(share, _PACKED).groupBy("part").applyInArrow(rarest, "code bigint, class bigint")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, summed over fragments of the n-gram order."""
    grams, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.cumsum(count > 1) - 1
    keep = count[where] > 1
    owner, column = owner[keep], column[where[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        fragment = np.zeros((len(sets), COLUMNS), np.float32)
        fragment[owner[a:b], column[a:b] - start] = 1
        total += fragment @ fragment.T
    return total


def linked(table: pa.Table) -> pa.Table:
    """Links that join what is alike within each cluster: every class to one it can reach."""
    names, once = np.unique(table["class"].to_numpy(), return_index=True)  # copies without an id may come several times
    clusters = table["cluster"].to_numpy()[once]
    sets = [np.frombuffer(table["grams"][i].as_buffer(), np.uint64) for i in once.tolist()]
    a, b = [], []
    for rows in np.split(np.argsort(clusters, kind="stable"), np.cumsum(np.unique(clusters, return_counts=True)[1])[:-1]):
        size = np.array([len(sets[i]) for i in rows])
        both = overlaps([sets[i] for i in rows]).astype(np.int64)
        alike = 100 * both >= PERCENT * (size[:, None] + size[None, :] - both)
        left = np.ones(len(rows), bool)
        while left.any():
            root = int(left.argmax())
            reached = np.zeros(len(rows), bool)
            front = reached.copy()
            front[root] = True
            while front.any():
                reached |= front
                front = alike[front].any(axis=0) & ~reached
            left &= ~reached
            reached[root] = False
            a += names[rows[reached]].tolist()
            b += [names[rows[root]]] * int(reached.sum())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when the Jaccard similarity of their sets of distinct word 5-grams
    is at least 0.75; ``component_id`` is the smallest ``doc_id`` reachable by links. Words lie
    between ASCII white space, A-Z lower-cased; a text of fewer than five words is one n-gram.
    Null and wordless texts have no n-grams and stay alone. Rows that repeat a ``doc_id`` are
    compared one by one. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    read = materialise(docs.mapInArrow(_read, "doc_id bigint, text_hash bigint, class bigint, n bigint, code bigint, count bigint"), "ngram-sets")
    members = read.where("n is not null").select("doc_id", "text_hash", "class", "n")
    rows, total = members.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most (n-grams per document / FREQUENT) codes reach this share.
    often = read.where("code is not null").groupBy("code").agg(F.sum("count").alias("count")).where(F.col("count") >= FREQUENT * rows)
    frequent = np.sort(np.array([row["code"] for row in often.select("code").toLocalIterator()], np.uint32))
    fragments = max(4, -(-total // FRAGMENT))

    found = materialise(_candidates(docs, frequent, fragments), "candidates")
    stars = found.join(found.groupBy("code").agg(F.min("class").alias("b")), "code").select(F.col("class").alias("a"), "b").where("a <> b")
    clusters = components(stars).select(F.col("node").alias("class"), F.col("label").alias("cluster"))
    # A class's text is that of one of its rows, if possible of one with an id.
    row = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("class") / BLOCK).cast("int").alias("blocks"))
    wanted = clusters.join(sizes, "cluster").join(members.groupBy("class").agg(F.min(row).alias("row")), "class")

    def regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(ngram_sets(batch["text"]))
            same = [class_of(s) == name for s, name in zip(sets, batch["class"].to_pylist())]
            out = pa.RecordBatch.from_arrays(
                [batch["class"], batch["cluster"], batch["blocks"], pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["class", "cluster", "blocks", "grams"],
            )
            yield out.filter(pa.array(same, pa.bool_()))

    found_again = docs["doc_id"].eqNullSafe(wanted["row.doc_id"]) & (docs["text_hash"] == wanted["row.text_hash"])
    sets = docs.join(wanted, found_again).select("text", "class", "cluster", "blocks").mapInArrow(
        regrouped, "class bigint, cluster bigint, blocks int, grams binary"
    )
    # A large cluster is compared block by block: each class meets every other block once.
    own = F.pmod(F.xxhash64("class"), "blocks").cast("int")
    sets = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sets = sets.withColumns({
        "task": F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(16 * fragments))).otherwise(F.col("cluster")),
        "low": F.least("own", "other"), "high": F.greatest("own", "other"),
    })
    links = sets.groupBy("task", "blocks", "low", "high").applyInArrow(linked, "a bigint, b bigint")
    labels = components(links).withColumnRenamed("node", "class")

    grouped = members.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class"))
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "label").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )
