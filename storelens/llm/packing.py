"""Packing tokenized documents into training sequences of a fixed length.

Each task keeps a fixed number of open sequences. A document's whole sequences go out at once;
its remainder goes into the open sequence it fits best. When none has room, the fullest is
topped up with the remainder's beginning and emitted. What is still open when a task ends is
merged with the leftovers of other tasks, in rounds of ever fewer tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import materialise

END_ID = 1
CACHED_CHUNKS = 400_000
#: Texts whose new words are looked up together.
TOGETHER = 200
#: Marks that may follow a word.
MARKS = ".,;:!?|%&*$#"
#: Leftovers of so many tasks are merged by one task of the next round.
MERGED_TASKS = 64
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("open", pa.bool_()), ("part", pa.int32()), ("ids", pa.list_(pa.int32())),
])
_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, open boolean, part int, ids array<int>"
)


class Encoder:
    """Token ids of texts, remembering each chunk between spaces.

    With a vocabulary that never joins text across a space or line end, a text's ids are its
    chunks' ids in a row. Texts are tokenized whole if the vocabulary has other rules.
    """

    def __init__(self, path: str) -> None:
        # Spark runs a task per core already; the library's own threads would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        probe = "Alpha, beta gamma!"
        self.learn(set(probe.split(" ")))
        in_chunks = b"".join([self.known[chunk] for chunk in probe.split(" ")])
        #: Whether chunks can be tokenized apart, without their marks and ASCII case.
        self.by_chunk = in_chunks == np.array(self._ids([probe])[0], "<u4").tobytes()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of ``chunks``, tokenizing only what is really new.

        A word and the marks after it are always separate tokens, and ASCII case is ignored, so
        ``Word,`` has the ids of ``word`` and of ``,``.
        """
        parts = {}
        for chunk in chunks:
            word = chunk.rstrip(MARKS)
            if word.isalpha():
                parts[chunk] = (word.lower() if word.isascii() else word, chunk[len(word) :])
            else:
                parts[chunk] = (chunk, "")
        new = {part for pair in parts.values() for part in pair}.difference(self.known)
        # A word of ASCII letters is one piece already, so only the vocabulary's merges are left to do.
        plain = {part for part in new if part.isascii() and part.isalpha() and part.islower()}
        merge = self.tokenizer.model.tokenize
        for part in plain:
            self.known[part] = b"".join([token.id.to_bytes(4, "little") for token in merge(part)])
        rest = list(new - plain)
        for part, ids in zip(rest, self._ids(rest)):
            self.known[part] = np.array(ids, "<u4").tobytes()
        for chunk, (word, marks) in parts.items():
            self.known[chunk] = self.known[word] + self.known[marks]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Each text's ids and the end id, as unsigned 32-bit numbers.

        New chunks of ``TOGETHER`` texts are tokenized in one call.
        """
        end = END_ID.to_bytes(4, "little")
        for at in range(0, len(texts), TOGETHER):
            if not self.by_chunk:
                yield from (np.array([*ids, END_ID], "<u4") for ids in self._ids(texts[at : at + TOGETHER]))
                continue
            split = [text.replace("\n", " ").split(" ") for text in texts[at : at + TOGETHER]]
            new = set().union(*split).difference(self.known)
            if len(self.known) + len(new) > CACHED_CHUNKS:
                self.known.clear()
                new = set().union(*split)
            self.learn(new)
            known = self.known
            for chunks in split:
                yield np.frombuffer(b"".join([known[chunk] for chunk in chunks]) + end, "<u4")


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process, so later tasks know the words of earlier ones."""
    return Encoder(path)


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into sequences and writes them as rows."""

    def __init__(self, size: int, windows: int, least_cut: int, level: int, part: int, keep_ids: bool) -> None:
        self.size, self.windows, self.least_cut, self.keep_ids = size, windows, least_cut, keep_ids
        self.part, self.next_id = part, (level << 54) + (part << 30)
        self.open: list[tuple[int, list[tuple]]] = []
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple], still_open: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            kept = ids.astype(np.int32) if self.keep_ids or still_open else None
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, self.next_id, offset, still_open, self.part, kept))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.size:
            self.emit([(doc_id, start, ids[: self.size], doc_tokens)])
            start, ids = start + self.size, ids[self.size :]
        while len(ids):
            room = [(self.size - used, i) for i, (used, _) in enumerate(self.open) if self.size - used >= len(ids)]
            if room:
                i = min(room)[1]
            elif len(self.open) < self.windows:
                self.open.append((0, []))
                i = len(self.open) - 1
            else:
                used, pieces = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
                gap = self.size - used
                if gap >= self.least_cut:
                    pieces.append((doc_id, start, ids[:gap], doc_tokens))
                    start, ids = start + gap, ids[gap:]
                self.emit(pieces)
                continue
            used, pieces = self.open[i]
            pieces.append((doc_id, start, ids, doc_tokens))
            if used + len(ids) == self.size:
                self.emit(self.open.pop(i)[1])
            else:
                self.open[i] = (used + len(ids), pieces)
            return

    def finish(self, last: bool) -> None:
        """Hand over the open sequences, or end them: filled up from one another, the final
        remainder cut into lengths that are powers of two."""
        if not last:
            for _, pieces in self.open:
                self.emit(pieces, still_open=True)
            return
        pieces = [piece for _, found in sorted(self.open, key=lambda w: -w[0]) for piece in found]
        left = sum(len(ids) for _, _, ids, _ in pieces)
        while left:
            room = min(self.size, 1 << (left.bit_length() - 1))
            left -= room
            chosen = []
            while room:
                doc_id, start, ids, doc_tokens = pieces.pop(0)
                chosen.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
                room -= len(chosen[-1][2])
            self.emit(chosen)

    def drain(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in PIECES]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def pack(
    docs: DataFrame, tokenizer: str | None = None, size: int = 2048, windows: int = 64, least_cut: int = 8, keep_ids: bool = True
) -> DataFrame:
    """One row per piece of a document's token ids, with its place in a sequence.

    Columns: ``doc_id``, ``start`` and ``length`` in the document's ids, ``ids_crc32`` (of the
    piece as little-endian 32-bit ids), ``doc_tokens`` (with the end id), ``sequence_id``,
    ``offset`` there, and ``ids`` if ``keep_ids``. Sequences hold at most ``size`` (a power of
    two) ids. Gaps under ``least_cut`` are left as padding instead of cutting a document there;
    only emitted sequences have them, and the final ones have power-of-two lengths.

    ``tokenizer`` is a tokenizer file that every executor can read; by default the word-level
    BPE file in the folder that TOKENIZER_DIR names. A null text is an empty document with just
    the end id. Rows that repeat a ``doc_id`` are packed one by one. Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(path).encode, Packer(size, windows, least_cut, 0, TaskContext.get().partitionId(), keep_ids)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(texts)):
                packer.add(doc_id, 0, ids, len(ids))
                if len(packer.rows) >= 1000:
                    yield packer.drain()
        packer.finish(False)
        yield packer.drain()

    def merge(level: int, last: bool):
        def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer = Packer(size, windows, least_cut, level, TaskContext.get().partitionId(), keep_ids)
            for batch in batches:
                for row in batch.to_pylist():
                    packer.add(row["doc_id"], row["start"], np.array(row["ids"], "<u4"), row["doc_tokens"])
                yield packer.drain()
            packer.finish(last)
            yield packer.drain()

        return merged

    rows = materialise(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(first, _SCHEMA), "packed")
    done, level = rows.where("not open"), 1
    tasks = (rows.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        tasks = -(-tasks // MERGED_TASKS)
        left = rows.where("open").select("doc_id", "start", "doc_tokens", "ids").repartition(tasks)
        rows = materialise(left.mapInArrow(merge(level, tasks == 1), _SCHEMA), "packed")
        done = done.unionByName(rows.where("not open"))
        if tasks == 1:
            return done.drop("open", "part") if keep_ids else done.drop("open", "part", "ids")
        level += 1
