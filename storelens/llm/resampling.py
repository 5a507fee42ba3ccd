"""Importance resampling: drawing documents that look like a target collection.

Every run of one or two words is a feature, hashed into a fixed number of buckets. A bucket that
is more frequent in the target than in the documents has a positive gain. A document's weight is
its features' mean gain; Gumbel noise on top of it turns the highest scores into a random draw
without replacement that favours documents like the target.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from storelens.llm.common import materialise
from storelens.llm.ordering import numbered

BUCKETS = 10_000
#: Lower-cases A-Z and turns everything but letters, digits and non-ASCII bytes into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Features of more bytes are too rare to fill a matrix; they are hashed one by one.
LONGEST = 200


def _crc_table() -> np.ndarray:
    """What one byte does to a CRC-32 (reversed polynomial EDB88320)."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> np.uint32(1)) ^ np.uint32(0xEDB88320), crc >> np.uint32(1))
    return crc


_CRC = _crc_table()


def crc32_all(items: list[bytes]) -> np.ndarray:
    """The unsigned CRC-32 of every item.

    Items of equal length form the rows of a byte matrix. Each of its columns updates the CRCs of
    all its rows at once; then they go back to their items' places.
    """
    sizes = np.fromiter(map(len, items), np.int64, len(items))
    order = np.argsort(sizes, kind="stable")
    found = np.empty(len(items), np.uint32)
    starts = np.flatnonzero(np.diff(sizes[order], prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(items)]):
        places, size = order[start:end], int(sizes[order[start]])
        if size > LONGEST:
            found[places] = [zlib.crc32(items[i]) for i in places]
            continue
        matrix = np.frombuffer(b"".join([items[i] for i in places]), np.uint8).reshape(len(places), size)
        crc = np.full(len(places), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> np.uint32(8))
        found[places] = ~crc
    return found


def words_of(text: str | None) -> list[bytes]:
    """The text's words: runs of ASCII letters and digits, A-Z lower-cased, and other characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def features(texts: list[str | None], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it belongs to, and the number of words of each text.

    Each distinct word and pair of words is hashed once, however often it occurs.
    """
    index: dict[bytes, int] = {}
    parts, n_words = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = words_of(text)
        n_words[i] = len(words)
        parts.append(np.fromiter((index.setdefault(word, len(index)) for word in words), np.int64, len(words)))
    codes = np.concatenate([np.empty(0, np.int64), *parts])
    owners = np.repeat(np.arange(len(texts)), n_words)
    together = owners[1:] == owners[:-1]
    pairs, which = np.unique(codes[:-1][together] * len(index) + codes[1:][together], return_inverse=True)
    words = list(index)
    joined = [words[a] + b" " + words[b] for a, b in zip((pairs // max(len(index), 1)).tolist(), (pairs % max(len(index), 1)).tolist())]
    hashed = (crc32_all(words + joined) % buckets).astype(np.int64)
    return np.concatenate([hashed[codes], hashed[len(words) + which]]), np.concatenate([owners, owners[1:][together]]), n_words


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket: a table of fixed size.

    Tasks add up what they read, so at most ``buckets`` rows leave each of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(features(batch["text"].to_pylist(), buckets)[0], minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], names=["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target and in the documents,
    rounded down; every bucket counts as seen once more than it was."""
    n = len(documents)
    all_documents, all_target = float(documents.sum() + n), float(target.sum() + n)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target))) for s, t in zip(documents.tolist(), target.tolist())], np.int64
    )


def _weights(gain: np.ndarray) -> Column:
    @arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        found, owners, n_words = features(texts.to_pylist(), len(gain))
        n = np.bincount(owners, minlength=len(n_words))
        total = np.zeros(len(n_words), np.int64)
        np.add.at(total, owners, gain[found])
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))], ["n_words", "n_features", "weight"])

    return weigh("text")


def noise(doc_id: Column, seed: int) -> Column:
    """1000 times Gumbel noise drawn from the document's id, rounded down. A null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform))).cast("bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, the given percentage (rounded down) with
    the highest scores is drawn: ``rank`` is 1, 2, 3... in that order, ties going to the smaller
    ``doc_id``, and null for all others. Both tables need ``text``; other columns don't matter.

    A text without words, or null, has weight 0 and is never drawn when ``min_words`` is over 0. Rows
    without an id are ranked after others of the same score. Rows that repeat an id are documents
    of their own. Without a target text all weights follow the documents' own frequencies.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", _weights(gain).alias("found")).select("doc_id", "found.*")
    scored = materialise(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scores")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    ranks = numbered(scored, "place", (~able).cast("int"), F.desc("score"), F.asc_nulls_last("doc_id"))
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ranks.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
