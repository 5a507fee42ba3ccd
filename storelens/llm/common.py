"""Helpers shared by the text operators."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans.workspace import fresh_dir

#: The ASCII white space that separates words and surrounds lines: ``[\x20\x09-\x0D]``.
SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text whose words are hashed in one step.
PIECE = 1 << 18
#: A random number per byte, the same for A-Z and a-z, and which bytes are white space.
_BYTE = np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_GAP = np.isin(np.arange(256), list(SPACE))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def short_batches(spark: SparkSession) -> None:
    """Let Arrow batches hold at most 1000 rows: whole texts are large rows, and a worker holds a
    batch several times. A limit that the session was given itself is kept."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, "1000")


def materialise(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Later steps then reread files instead of repeating the work, whichever executors remain.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every k consecutive words."""
    n = len(words) - k + 1
    found = np.full(max(n, 0), k, np.uint64)
    for i in range(k if n > 0 else 0):
        found = (found ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the step between bytes and of its inverse."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, x)]) for x in (_STEP, _BACK))


def _pieces(texts: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Each text's number and bytes; long texts come in pieces cut at white space."""
    for number, text in enumerate(texts):
        start = 0
        while len(text) - start > PIECE and (cut := re.compile(rb"[\x20\x09-\x0D]").search(text, start + PIECE)):
            yield number, text[start : cut.start()]
            start = cut.end()
        yield number, text[start:]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash, never 0 or 1, of every word of all texts in turn, and where each text's words start.

    Words lie between ASCII white space, A-Z counting as a-z; a null text has none. The second
    array has one entry more than there are texts.
    """
    counts = np.zeros(len(texts) + 1, np.int64)
    hashes = [np.zeros(0, np.uint64)]

    def add(numbers: list[int], pieces: list[bytes]) -> None:
        raw = np.frombuffer(b" ".join(pieces) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(_GAP[raw], prepend=True))
        first, last = edges[::2], edges[1::2]
        # Differences of these sums are hashes of any stretch, wherever it stands.
        power, back = _powers(max(len(raw), 2 * PIECE).bit_length())
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[raw] * power[: len(raw)], out=sums[1:])
        found = (sums[last] - sums[first]) * back[first]
        found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        hashes.append(found ^ found >> np.uint64(32) | np.uint64(2))
        ends = np.cumsum([len(piece) + 1 for piece in pieces])
        np.add.at(counts, np.array(numbers) + 1, np.diff(np.searchsorted(first, ends), prepend=0))

    numbers, pieces, size = [], [], 0
    for number, piece in _pieces(text or b"" for text in texts.cast(pa.binary()).to_pylist()):
        numbers.append(number)
        pieces.append(piece)
        size += len(piece)
        if size >= PIECE:
            add(numbers, pieces)
            numbers, pieces, size = [], [], 0
    if pieces:
        add(numbers, pieces)
    return np.concatenate(hashes), np.cumsum(counts)
