"""Removing lines that many documents share.

The lines already claimed by a document are kept as levelled sorted runs of line hashes, like
a log-structured merge tree. Documents arrive in batches, newest ids first. Each batch's lines
are merged against the runs: a line found there belongs to a newer document and is dropped, a
line not found is claimed by the batch's newest holder and goes into a new run. Full levels
are compacted into one larger run.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from storelens.llm.common import SPACE, materialise
from storelens.plans.workspace import fresh_dir

HASHES = "array<struct<hi:bigint,lo:bigint>>"


def line_hash(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """128-bit hash of a line's key as two signed longs, or None for a key under ``min_chars``.

    The key is the line without surrounding ASCII white space, A-Z lower-cased.
    """
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    digest = xxhash.xxh3_128_digest(key)
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


def _hashes_of(min_chars: int):
    @arrow_udf(HASHES)
    def hashes(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            lines = (text.as_py() or "").encode().split(b"\n")
            found = {line_hash(line, min_chars) for line in lines} - {None}
            rows.append([{"hi": hi, "lo": lo} for hi, lo in found])
        return pa.array(rows, pa.list_(pa.struct([("hi", pa.int64()), ("lo", pa.int64())])))

    return hashes


def _without(min_chars: int):
    @arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def without(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept_texts, n_lines, n_dropped = [], [], []
        for text, drop in zip(texts, drops):
            lines = (text.as_py() or "").encode().split(b"\n")
            n_lines.append(len(lines))
            if drop.is_valid:
                gone = {(d["hi"], d["lo"]) for d in drop.as_py()}
                lines = [line for line in lines if line_hash(line, min_chars) not in gone]
            n_dropped.append(n_lines[-1] - len(lines))
            kept_texts.append(b"\n".join(lines).decode())
        return pa.StructArray.from_arrays(
            [pa.array(kept_texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"],
        )

    return without


class LineRuns:
    """Claimed lines as sorted runs of (hi, lo, doc_id), ``fanout`` runs to a level.

    Runs are immutable Parquet folders, each split and sorted by hash. When a level is full its
    runs are merged into one run of the next level, so n batches leave about
    ``fanout * log(n)`` runs to search.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3) -> None:
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]

    def read(self) -> DataFrame | None:
        """All claimed lines, or None before the first run."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.parquet(*paths) if paths else None

    def _write(self, lines: DataFrame) -> str:
        path = fresh_dir(self.spark, "line-run")
        lines.repartition("hi", "lo").sortWithinPartitions("hi", "lo").write.parquet(path)
        return path

    def claim(self, batch: DataFrame) -> None:
        """Add the lines of ``batch`` that no earlier batch holds, each for its largest doc_id."""
        lines = batch.groupBy("hi", "lo").agg(F.max("doc_id").alias("doc_id"))
        claimed = self.read()
        if claimed is not None:
            lines = lines.join(claimed.select("hi", "lo").hint("merge"), ["hi", "lo"], "left_anti")
        self.levels[0].append(self._write(lines))
        for depth, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._write(self.spark.read.parquet(*level)))
            level.clear()


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line whose key has at least ``min_chars`` code points and lies in at least ``min_docs``
    documents stays only in the one with the largest ``doc_id``, in every place it has there.
    Input columns named like an added one are replaced; all others pass through.

    A null text counts as one empty line and comes back as an empty text. Rows that repeat a
    ``doc_id`` are one document here: a line is counted once for them and each row keeps or
    loses it alike. Rows without a ``doc_id`` lose nothing and are not counted.
    """
    lines = materialise(
        docs.where("doc_id is not null")
        .select("doc_id", F.explode(_hashes_of(min_chars)("text")).alias("line"))
        .select("doc_id", "line.hi", "line.lo"),
        "lines",
    )
    shared = (
        lines.groupBy("hi", "lo").agg(F.count_distinct("doc_id").alias("n")).where(F.col("n") >= min_docs)
    ).select("hi", "lo")
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum((F.when(F.col("doc_id") <= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    held = materialise(lines.join(shared, ["hi", "lo"]).withColumn("batch", batch), "shared-lines", "batch")

    runs = LineRuns(docs.sparkSession, fanout)
    for number in range(batches):
        runs.claim(held.where(F.col("batch") == number))
    drops = (
        held.join(runs.read().hint("merge"), ["hi", "lo", "doc_id"], "left_anti")
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.collect_set(F.struct("hi", "lo")).alias("__drops"))
    )
    result = docs.join(drops, F.col("doc_id") == F.col("__id"), "left")
    result = result.withColumn("__kept", _without(min_chars)("text", "__drops"))
    return result.withColumns(
        {name: F.col(f"__kept.{name}") for name in ("text", "n_lines", "n_dropped")}
    ).drop("__id", "__drops", "__kept")
