"""From raw documents to packed training sequences.

Documents in no known language go first, then lines that many documents share, near copies,
and documents holding benchmark passages; the rest is packed. Every stage gets what its
predecessor kept and is written before the next one starts.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import materialise, short_batches, table
from storelens.llm.decontamination import find_contamination
from storelens.llm.language_id import identify, train
from storelens.llm.line_dedup import drop_shared_lines
from storelens.llm.ngram_join import group_near_duplicates
from storelens.llm.packing import pack

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _stage(function: Stage) -> Stage:
    """A stage whose tasks hold few texts at a time."""

    @functools.wraps(function)
    def stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        short_batches(spark)
        return function(spark, docs, folder)

    return stage


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, as ids may be missing or repeated."""
    return materialise(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed")


@_stage
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are far from every language the documents are labelled with."""
    rest = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("doc")
    found = identify(docs.select(rest, "text"), train(docs))
    return found.where("not rejected").select("doc.*", "text").select(docs.columns)


@_stage
def unshared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that at least three documents hold from all but the newest of them."""
    row = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("doc")
    kept = drop_shared_lines(docs.select("doc_id", "text", row)).select("doc.*", "text")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


@_stage
def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: of those with the smallest id, the first."""
    keyed = _keyed(docs)
    groups = group_near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    rank = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__row")
    first = keyed.select("doc_id", "__row").join(groups, "__row").groupBy("component_id").agg(F.min(rank)["__row"].alias("__row"))
    return keyed.join(first.select("__row"), "__row", "left_semi").select(docs.columns)


@_stage
def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = _keyed(docs)
    found = find_contamination(keyed.select(F.col("__row").alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    hit = found.where("contaminated").select(F.col("doc_id").alias("__row"))
    return keyed.join(hit, "__row", "left_anti").select(docs.columns)


@_stage
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into pieces that fill training sequences."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("line_dedup", unshared_lines),
    ("near_duplicates", one_of_near_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
