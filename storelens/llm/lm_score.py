"""Scoring texts with a language model that mixes bit predictions logistically.

A text is predicted bit by bit, from its first word to its end. Each predictor looks up how often
a bit was 1 after its own hashed context: the word so far, whose counts are the corpus's word counts
spread over the words' bits; the last bytes of the word, which spell new words; and the word so far
together with the word before it, or with the last short word, which tells languages and subjects
apart. Weights chosen by what the predictors know combine the votes, and a final table corrects the
combined probability by what came true when it was given before. Words in another order therefore
get another score.

Tasks learn from every training text in turn: they predict, adapt the weights and the table, and
count every bit. A word that recurs after the same words is worked out once per run of texts. Counts
are summed over tasks and weights averaged. All this has a fixed size, so every task can hold the
model.

Word frequencies give a second, simpler score. The words are counted in tasks by word. Documents
send their rarer words to the tasks that hold them and get partial sums back; frequent words, of
which there can only be a bounded number, are looked up on the spot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import materialise

#: Cells per predictor. The four bits of half a byte lie close together.
CELLS = 1 << 23
PREDICTORS = 4
#: Bytes of a word that the second predictor looks back.
RECENT = 3
#: Letters of a short word. Such words tell languages and subjects apart.
SHORT = 3
PRIOR = 0.3
#: How fast the mixing weights follow the text.
RATE = 0.03
#: Weights are chosen by what the predictors know, see ``_gate``.
GATES = 6
STEPS = 24
#: Votes are kept as whole numbers of this fraction.
VOTE = 1 / 16
#: Words taken up together, and how many bytes are predicted in one step.
PIECE, BATCH = 1 << 18, 1 << 13
_LINE = pa.struct([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_bytes", pa.int64()),
    ("base", pa.float64()), ("score", pa.float64()), ("known", pa.float64()),
])
#: The end of a text, counted as a word; no real word contains a line end.
END = b"\n"
#: Words that make up at least this share of the corpus are known to every task.
FREQUENT = 1 / 50_000
#: Rarer words per task.
WORDS_PER_PART = 500_000
#: Words that one task learns from in a large corpus, and tables of counts added up at once.
WORDS_PER_TASK, TOGETHER = 200_000_000, 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words' bytes, each word closed by a space; where each word starts and its length; per
    byte the hashes of the word so far and of its last bytes; and per word that of the whole."""
    text = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    start = np.cumsum(length) - length
    place = np.arange(len(text)) - np.repeat(start, length)
    wide = text.astype(np.uint64) + np.uint64(1)
    recent = np.zeros(len(text), np.uint64)
    for back in range(1, RECENT + 1):
        recent[back:] += np.where(place[back:] >= back, wide[:-back] << np.uint64(9 * back), np.uint64(0))
    # Differences of these sums are hashes of any stretch, wherever it stands.
    power = np.cumprod(np.r_[np.uint64(1), np.full(len(text) - 1, _STEP)])
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(text) - 1, _BACK)])
    sums = np.r_[np.uint64(0), np.cumsum(wide * power)[:-1]]
    sofar = (sums - np.repeat(sums[start], length)) * np.repeat(back[start], length)
    last = start + length - 1
    return text, start, length, np.stack([sofar, recent]), sofar[last]


def _runs(texts: list[list[bytes]]) -> Iterator[slice]:
    """Runs of whole texts with about ``PIECE`` words each."""
    first = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= PIECE or i == len(texts):
            yield slice(first, i)
            first, size = i, 0


def _steps(texts: list[list[bytes]]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
    """What there is to predict in ``texts``: each word once per word before it and last short
    word before it. Returns every word's case, and runs of cases as (cases, how often each
    occurs, where each starts, contexts per predictor and byte, bytes)."""
    index = {END: 0}
    row = np.fromiter((index.setdefault(word, len(index)) for text in texts for word in text), np.int64)
    text, start, length, inside, whole = _spelling(list(index))
    # The end of a text is a short word itself, so no context reaches into the text before.
    before = np.r_[0, row[:-1]]
    short = before[np.maximum.accumulate(np.where(length[before] <= SHORT + 1, np.arange(len(row)), 0))]
    cases, case_of, times = np.unique((before * len(index) + short) * len(index) + row, return_inverse=True, return_counts=True)

    def runs() -> Iterator[tuple[np.ndarray, ...]]:
        earlier, word = np.divmod(cases, len(index))
        earlier = np.stack(np.divmod(earlier, len(index)))
        ends = np.cumsum(length[word])
        first = 0
        while first < len(cases):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + BATCH, "right")))
            own = slice(first, last)
            size = length[word[own]]
            starts = np.cumsum(size) - size
            at = np.repeat(start[word[own]] - starts, size) + np.arange(size.sum())
            known = np.repeat(whole[earlier[:, own]] * _STEP + np.uint64(1), size, axis=1)
            spelled = inside[:, at]
            context = np.concatenate([spelled, spelled[0] + known])
            context = (context + np.arange(1, PREDICTORS + 1, dtype=np.uint64)[:, None]) * _STEP
            context ^= context >> np.uint64(32)
            yield own, times[own], starts, context, text[at].astype(np.int64)
            first = last

    return case_of, runs()


def _bits(context: np.ndarray, byte: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per bit of the bytes: (its number, each predictor's cells, the bit, the byte so far)."""
    first = (np.arange(len(context)) * CELLS)[:, None]
    sofar = np.ones(len(byte), np.int64)
    for k in range(8):
        if k % 4 == 0:
            slot = (context + sofar.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
            slot = (slot >> np.uint64(65 - CELLS.bit_length())).astype(np.int64) + first
            node = np.ones(len(byte), np.int64)
        bit = byte >> (7 - k) & 1
        yield k, slot ^ node, bit, sofar
        node, sofar = node << 1 | bit, sofar << 1 | bit


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def _step(x: np.ndarray, sofar: np.ndarray) -> np.ndarray:
    """The correcting table's entry for log odds ``x``."""
    return sofar * STEPS + np.clip(x * 1.5 + STEPS / 2, 0, STEPS - 1).astype(np.int64)


def _gate(votes: np.ndarray) -> np.ndarray:
    """Which weights apply: by whether the word so far was seen, and whether it was after this
    word or one with this ending."""
    return (votes[0] != 0) * np.int64(3) + (votes[-2] != 0) + (votes[-1] != 0)


def _mix(weights: np.ndarray, gate: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """The combined log odds: the votes weighted as their gate says."""
    return (weights @ votes.astype(np.float32)).ravel().take(gate * len(gate) + np.arange(len(gate)))


def votes_of(counts: np.ndarray) -> np.ndarray:
    """Log odds of a 1, in steps of ``VOTE``, from counts of zeros and ones."""
    votes = np.empty(len(counts), np.int8)
    for at in range(0, len(counts), 1 << 18):  # a little at a time, to save memory
        part = counts[at : at + (1 << 18)].astype(np.float32) + np.float32(PRIOR)
        votes[at : at + len(part)] = np.clip(np.rint(np.log(part[:, 1] / part[:, 0]) / np.float32(VOTE)), -127, 127)
    return votes


class Learner:
    """One task's counts of zeros and ones per cell, mixing weights and correcting table."""

    def __init__(self) -> None:
        self.counts = np.zeros((PREDICTORS * CELLS, 2), np.uint32)
        self.votes = np.zeros(PREDICTORS * CELLS, np.int8)
        self.weights = np.full((8, GATES, PREDICTORS), 0.3 * VOTE, np.float32)
        self.curvature = np.full((8, GATES, PREDICTORS), 1e4)
        self.came_true = np.zeros((2, 256 * STEPS))
        self.pieces = self.n_words = 0

    def learn(self, texts: list[list[bytes]]) -> None:
        """Predict bits from what was counted before, adapt to the outcome, and count all bits."""
        flat = self.counts.ravel()
        for run in _runs(texts):
            for _, times, starts, context, byte in _steps(texts[run])[1]:
                often = np.repeat(times, np.diff(np.r_[starts, len(byte)])).astype(np.float32)
                added = np.tile(often, PREDICTORS).astype(np.uint32)
                for k, cells, bit, sofar in _bits(context, byte):
                    self._adapt(k, self.votes.take(cells), often, bit, sofar)
                    np.add.at(flat, (cells << 1 | bit).ravel(), added)
            self.n_words += sum(map(len, texts[run]))
            self.pieces += 1
            if self.pieces & (self.pieces - 1) == 0:  # as often as the text doubles
                self.votes = votes_of(self.counts)

    def _adapt(self, k: int, votes: np.ndarray, often: np.ndarray, bit: np.ndarray, sofar: np.ndarray) -> None:
        """Predict bit ``k``; note in the correcting table what came true, and take one gradient
        step for the weights, scaled by how curved the cost was lately."""
        gate = _gate(votes)
        x = _mix(self.weights[k], gate, votes)
        p, entry = _squash(x), _step(x, sofar)
        self.came_true += [np.bincount(entry, often, 256 * STEPS), np.bincount(entry, often * bit, 256 * STEPS)]
        here = (gate == np.arange(GATES)[:, None]) * often
        votes = votes.astype(np.float32).T
        self.curvature[k] += RATE * ((here * (p * (1 - p))) @ (votes * votes) - self.curvature[k])
        self.weights[k] += RATE * ((here * (bit - p)) @ votes) / (self.curvature[k] + 100)


@dataclass
class MixingModel:
    """Votes per cell, mixing weights per bit and gate, and the correcting table."""

    votes: np.ndarray
    weights: np.ndarray
    correction: np.ndarray

    @classmethod
    def build(cls, votes: np.ndarray, weights: np.ndarray, came_true: np.ndarray) -> MixingModel:
        centres = np.tile(_squash((np.arange(STEPS) - STEPS / 2 + 0.5) / 1.5), 256)
        correction = (came_true[1] + 200 * centres) / (came_true[0] + 200)
        return cls(votes, weights.astype(np.float32), correction.astype(np.float32))

    def log10(self, texts: list[list[bytes]]) -> np.ndarray:
        """log10 of each text's probability."""
        total = np.zeros(len(texts))
        for run in _runs(texts):
            case_of, steps = _steps(texts[run])
            cost = np.zeros(case_of.max() + 1)
            for own, _, starts, context, byte in steps:
                product = np.ones(len(byte))
                for k, cells, bit, sofar in _bits(context, byte):
                    votes = self.votes.take(cells)
                    x = _mix(self.weights[k], _gate(votes), votes)
                    p = np.clip((_squash(x) + self.correction[_step(x, sofar)]) / 2, 1e-5, 1 - 1e-5)
                    product *= np.abs(1 - bit - p)
                cost[own] = np.add.reduceat(np.log10(product), starts)
            lengths = np.array([len(text) for text in texts[run]])
            total[run] = np.add.reduceat(cost[case_of], np.cumsum(lengths) - lengths)
        return total


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end of the text."""
    return [*(text or "").encode().lower().split(), END]


def word_hash(word: bytes) -> int:
    """What decides which task holds a word."""
    return xxhash.xxh3_64_intdigest(word) >> 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts words, the ends of texts included."""

    def drain(seen: Counter[bytes]) -> pa.RecordBatch:
        columns = [pa.array(list(seen), pa.binary()), pa.array([word_hash(w) for w in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "hash", "count"])

    seen: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            seen.update(tokens(text.as_py()))
            if len(seen) > 1_000_000:
                yield drain(seen)
                seen = Counter()
    yield drain(seen)


def _packed(counts: np.ndarray) -> bytes:
    """Counts in few bytes: most are small, so their higher bytes lie together and are zero."""
    planes = np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _train(texts: DataFrame, n_words: int) -> MixingModel:
    """Learn from every text of ``texts``, which have ``n_words`` words together.

    There are as many tasks as run at once, or more in a large corpus, so that a lost one repeats
    little. Each sends one table of counts, in blocks. Tables are added up in rounds of at most
    ``TOGETHER``, so no task receives more of them however many there are.
    """
    blocks = 64
    schema = "block int, task int, numbers binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                own = own or Learner()
                own.learn([tokens(text.as_py()) for text in batch["text"][start : start + 1000]])
        if own:
            task = TaskContext.get().partitionId()
            learned = np.r_[own.n_words, own.n_words * own.weights.ravel(), own.came_true.ravel()]
            yield sent(-1, task, learned.tobytes())
            for block, part in enumerate(own.counts.reshape(blocks, -1)):
                yield sent(block, task, _packed(part))

    def sent(block: int, task: int, numbers: bytes) -> pa.RecordBatch:
        columns = [pa.array([block], pa.int32()), pa.array([task], pa.int32()), pa.array([numbers], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["block", "task", "numbers"])

    def total(table: pa.Table) -> tuple[int, int, np.ndarray]:
        block, task = table["block"][0].as_py(), table["task"][0].as_py()
        read = _unpacked if block >= 0 else np.frombuffer
        return block, task // TOGETHER, sum(read(numbers.as_py()) for numbers in table["numbers"])

    def added(table: pa.Table) -> pa.Table:
        block, task, numbers = total(table)
        return pa.Table.from_batches([sent(block, task, _packed(numbers) if block >= 0 else numbers.tobytes())])

    def voted(table: pa.Table) -> pa.Table:
        block, task, numbers = total(table)
        return pa.Table.from_batches([sent(block, task, (votes_of(numbers.reshape(-1, 2)) if block >= 0 else numbers).tobytes())])

    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, n_words // WORDS_PER_TASK)
    tables = texts.coalesce(tasks).mapInArrow(learn, schema)
    while tasks > TOGETHER:
        tables = tables.groupBy("block", F.floor(F.col("task") / TOGETHER).alias("round")).applyInArrow(added, schema)
        tasks = -(-tasks // TOGETHER)
    rows = tables.groupBy("block").applyInArrow(voted, schema).collect()
    if not rows:
        blank = Learner()
        return MixingModel.build(votes_of(blank.counts), blank.weights, blank.came_true)
    found = {row["block"]: row["numbers"] for row in rows}
    learned = np.frombuffer(found[-1], np.float64)
    seen, weights, came_true = np.split(learned, [1, 1 + GATES * 8 * PREDICTORS])
    votes = np.frombuffer(b"".join(found[block] for block in range(blocks)), np.int8)
    return MixingModel.build(votes, weights.reshape(8, GATES, PREDICTORS) / seen, came_true.reshape(2, -1))


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``training``, token counts and log10 probabilities.

    The model learns from the rows where ``training`` is true and scores all rows. Columns:
    ``n_tokens`` (words and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (by word frequency with 0.1 added to every count), ``score`` (by the mixing
    model) and ``bits_per_byte`` (of the words, each with the space after it).

    A null text is an empty one: just its end. Rows that repeat a ``doc_id`` are scored one by
    one. Without training rows nothing is known and every bit is a coin toss.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.where("training").select("text")
    counted = learned.mapInArrow(_count, "word binary, hash bigint, count bigint")
    words = materialise(counted.groupBy("word", "hash").agg(F.sum("count").alias("count")), "words")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
    mixing = docs.sparkSession.sparkContext.broadcast(_train(learned, total))
    parts = max(4, -(-distinct // WORDS_PER_PART))

    def known(counts: np.ndarray) -> np.ndarray:
        """Per word, from its count: base score, and whether training has it."""
        return np.column_stack([np.log10((counts + 0.1) / (total + 0.1 * (distinct + 1))), counts > 0])

    common = words.where(F.col("count") >= max(1, FREQUENT * total)).select("word", "count").toArrow()
    names = {word: i for i, word in enumerate(common["word"].to_pylist())}
    frequent = docs.sparkSession.sparkContext.broadcast((names, known(common["count"].to_numpy())))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per part: rarer words, who has them how often, and the sums of frequent words."""
        (table, values), number = frequent.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                piece = batch.slice(start, 5000)
                index: dict[bytes, int] = {}
                word, owner, times, docs_here = [], [], [], []
                found_in = [tokens(text.as_py()) for text in piece["text"]]
                scores = mixing.value.log10(found_in).tolist()
                for i, (doc_id, found, training_row) in enumerate(zip(piece["doc_id"], found_in, piece["training"])):
                    here, often_here = [], []
                    for w, n in Counter(found).items():
                        if (row := table.get(w)) is not None:
                            here.append(row)
                            often_here.append(n)
                        else:
                            word.append(index.setdefault(w, len(index)))
                            owner.append(i)
                            times.append(n)
                    sums = np.array(often_here, np.float64) @ values[np.array(here, np.int64)]
                    docs_here.append((number + i, doc_id.as_py(), training_row.as_py(), len(found), sum(map(len, found)) + len(found) - 2, sums[0], scores[i], sums[1]))
                names = list(index)
                part_of = np.array([word_hash(w) % parts for w in names], np.int64)
                word, owner, times = np.array(word, np.int64), np.array(owner, np.uint16), np.array(times, np.uint32)
                place = part_of[word] if len(word) else word
                for p in range(parts):
                    own = np.flatnonzero(part_of == p)
                    chosen = place == p
                    lines = [d for d in docs_here if d[0] % parts == p]
                    if not len(own) and not lines:
                        continue
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([p], pa.int32()), pa.array([number], pa.int64()), pa.array([[names[i] for i in own]], pa.list_(pa.binary())),
                            pa.array([np.searchsorted(own, word[chosen]).astype(np.uint32).tobytes()], pa.binary()),
                            pa.array([owner[chosen].tobytes()], pa.binary()), pa.array([times[chosen].tobytes()], pa.binary()),
                            pa.array([[dict(zip(_LINE.names, line)) for line in lines]], pa.list_(_LINE)),
                        ],
                        names=["part", "first", "words", "word", "owner", "times", "lines"],
                    )
                number += piece.num_rows

    def answer(sent: pa.Table, held: pa.Table) -> pa.Table:
        """Partial sums per document for the words of one part."""
        place = {w: i for i, w in enumerate({w for found in sent["words"].to_pylist() for w in found})}
        counts = np.zeros(len(place))
        row = np.array([place.get(word, -1) for word in held["word"].to_pylist()], np.int64)
        counts[row[row >= 0]] = held["count"].to_numpy()[row >= 0]
        values = known(counts)
        lines = [line for found in sent["lines"].to_pylist() for line in found]
        numbers = [np.array([line["row"] for line in lines], np.int64)]
        sums = [np.array([[line["base"], line["score"], line["known"]] for line in lines], np.float64).reshape(-1, 3)]
        for first, found, word, owner, times in zip(*(sent[c].to_pylist() for c in ("first", "words", "word", "owner", "times"))):
            if word:
                word = np.array([place[w] for w in found])[np.frombuffer(word, np.uint32)]
                owner, times = np.frombuffer(owner, np.uint16), np.frombuffer(times, np.uint32)
                having = np.unique(owner)
                numbers.append(first + having.astype(np.int64))
                own = (values[word, 0], np.zeros(len(word)), values[word, 1])
                sums.append(np.stack([np.bincount(owner, x * times)[having] for x in own], axis=1))
        number, total_sums = np.concatenate(numbers), np.concatenate(sums)
        rest = [None] * (len(number) - len(lines))
        columns = {name: pa.array([line[name] for line in lines] + rest, _LINE.field(name).type) for name in ("doc_id", "training", "n_tokens", "n_bytes")}
        return pa.table({"row": number, **columns, "base": total_sums[:, 0], "score": total_sums[:, 1], "known": total_sums[:, 2]})

    sent = rows.mapInArrow(
        send,
        "part int, first bigint, words array<binary>, word binary, owner binary, times binary, lines array<struct<"
        "row:bigint,doc_id:bigint,training:boolean,n_tokens:bigint,n_bytes:bigint,base:double,score:double,known:double>>",
    )
    held = words.select("word", "count", F.pmod("hash", F.lit(parts)).cast("int").alias("part"))
    answers = sent.groupBy("part").cogroup(held.groupBy("part")).applyInArrow(
        answer, "row bigint, doc_id bigint, training boolean, n_tokens bigint, n_bytes bigint, base double, score double, known double"
    )
    per_row = answers.groupBy("row").agg(
        *[F.max(c).alias(c) for c in ("doc_id", "training", "n_tokens", "n_bytes")],
        F.sum("known").cast("bigint").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score"),
    )
    return per_row.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
