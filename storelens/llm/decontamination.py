"""Finding benchmark passages in training documents by winnowing.

Of every ``WINDOW - GRAM + 1`` consecutive word 5-grams, the one with the smallest hash is kept
as a fingerprint. Two texts that share ten consecutive words therefore always share a
fingerprint inside them. Documents' and benchmark items' fingerprints are joined, and each hit
is extended word by word to see how far the texts really agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from storelens.llm.common import gram_hashes, materialise, word_hashes

WINDOW = 10
GRAM = 5
#: Words before a gram that are kept with it, and all words kept with it.
BEFORE, CONTEXT = WINDOW - GRAM, 2 * WINDOW - GRAM
#: Cells of the filter that documents' fingerprints must pass before they are shuffled.
CELLS = 1 << 24
#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
FOUND = "struct<n_words:bigint,grams:array<struct<gram:bigint,kind:int,at:bigint,words:binary>>>"
_GRAMS = pa.list_(pa.struct([("gram", pa.int64()), ("kind", pa.int32()), ("at", pa.int64()), ("words", pa.binary())]))


def hashed_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, one 64-bit hash per word."""
    for at in range(0, len(texts), 500):  # a few texts at a time, to save memory
        some = texts[at : at + 500].cast(pa.binary()).to_pylist()
        words, start = word_hashes(pa.array([(text or b"").translate(_WORD_BYTES) for text in some], pa.binary()))
        yield from np.split(words, start[1:-1])


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash (the last of equal ones) of every ``width`` neighbours."""
    if len(grams) < width:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)[:, ::-1]
    return np.unique(np.arange(len(windows)) + width - 1 - windows.argmin(axis=1))


def fingerprints(words: np.ndarray, kind: int, none: int, passes: np.ndarray | None = None) -> list[dict]:
    """Fingerprints of a text, each with the words around it; ``none`` marks missing words.

    Kind 0 winnows 5-grams, for windows of ten words. Kind m > 0 keeps every m-gram, for items
    of only m words, too short for winnowing to guarantee a hit.
    """
    grams = gram_hashes(words, kind or GRAM) + np.uint64(kind)
    wanted = np.ones(len(grams), bool)
    if passes is not None:
        cell = grams & np.uint64(CELLS - 1)
        wanted = (passes[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
    if not wanted.any():  # as in most texts
        return []
    at = np.arange(len(grams)) if kind else winnow(grams, WINDOW - GRAM + 1)
    at = at[wanted[at]]
    if not len(at):
        return []
    padded = np.concatenate([np.full(BEFORE, none, np.uint64), words, np.full(CONTEXT, none, np.uint64)])
    return [
        {"gram": int(grams[p].astype(np.int64)), "kind": kind, "at": int(p), "words": padded[p : p + CONTEXT].tobytes()}
        for p in at
    ]


def _fingerprints_of(texts: pa.Array, kinds: list[int] | None, none: int, passes: np.ndarray | None) -> pa.Array:
    """Word counts and fingerprints; without ``kinds`` each text's kind follows from its length."""
    counts, found = [], []
    for words in hashed_texts(texts):
        counts.append(len(words))
        own = [0 if len(words) >= WINDOW else len(words)] if kinds is None else kinds
        found.append([f for kind in own if len(words) for f in fingerprints(words, kind, none, passes)])
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, _GRAMS)], ["n_words", "grams"])


def extend(kinds: pa.Array, at: pa.Array, ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """The words [start, stop) around a hit that agree in both texts, null if too few do."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(-1, CONTEXT) for x in (ours, theirs))
    kind, position, same = kinds.to_numpy(zero_copy_only=False), at.to_numpy(zero_copy_only=False), a == b
    before = np.cumprod(same[:, BEFORE - 1 :: -1], axis=1).sum(axis=1)
    after = np.cumprod(same[:, BEFORE:], axis=1).sum(axis=1)
    start = np.where(kind > 0, position, position - before)
    stop = np.where(kind > 0, position + np.minimum(after, kind), position + after)
    short = stop - start < np.where(kind > 0, kind, WINDOW)
    return pa.StructArray.from_arrays([pa.array(start), pa.array(stop)], ["start", "stop"], mask=pa.array(short))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words that lie in any ten consecutive words of a benchmark item, or in
    the whole of an item of fewer words. ``items`` are the sorted ids (as text) of the items
    found. Words are runs of ASCII letters, digits and any non-ASCII characters, A-Z lower-cased.

    Null and wordless texts have no hits; benchmark rows without id or words are ignored, and
    repeated ones count once. Rows that repeat a ``doc_id`` are judged one by one. Columns other
    than ``doc_id``, ``text``, ``item_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession

    @arrow_udf(FOUND)
    def item_grams(texts: pa.Array) -> pa.Array:
        return _fingerprints_of(texts, None, 1, None)

    items = materialise(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), F.explode(item_grams("text")["grams"]).alias("g"))
        .select("item_id", "g.gram", "g.kind", F.col("g.words").alias("item_words")),
        "benchmark-grams",
    )
    # The filter has a fixed size; a fuller one only lets more fingerprints through to the join.
    cell = F.col("gram").bitwiseAND(F.lit(CELLS - 1))
    bits = items.groupBy(F.shiftright(cell, 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(gram & 31 as int))")).alias("bits"))
    passes = np.zeros(CELLS // 32, np.uint32)
    for row in bits.toLocalIterator():
        passes[row["word"]] = row["bits"]
    kinds = sorted(row["kind"] for row in items.select("kind").distinct().collect())
    shared = spark.sparkContext.broadcast(passes.view(np.uint8))

    @arrow_udf(FOUND)
    def doc_grams(texts: pa.Array) -> pa.Array:
        return _fingerprints_of(texts, kinds, 0, shared.value)

    read = docs.select(F.col("doc_id"), doc_grams("text").alias("found")).select("doc_id", "found.*")
    read = materialise(read.withColumn("row", F.monotonically_increasing_id()), "document-grams")
    extended = arrow_udf(extend, "struct<start:bigint,stop:bigint>")
    hits = (
        read.select("row", F.explode("grams").alias("g")).select("row", "g.*").join(items, ["gram", "kind"])
        .select("row", "item_id", extended("kind", "at", "words", "item_words").alias("span"))
        .where("span is not null")
    )
    per_row = hits.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span["stop"] - F.greatest(seen["upto"], span["start"]))).alias("n"),
            F.greatest(seen["upto"], span["stop"]).alias("upto"),
        ),
        lambda seen: seen["n"],
    )
    found = read.select("row", "doc_id", "n_words").join(per_row.select("row", covered.alias("n_hit"), "items"), "row", "left")
    return found.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
