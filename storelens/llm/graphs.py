"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import materialise


def components(links: DataFrame) -> DataFrame:
    """Per ``node`` of the links (``a``, ``b``), the smallest node it can reach, as ``label``.

    Every round takes the smallest label among a node's neighbours and then its label's label,
    until none changes, so long chains shrink by half or more each time. Labels only fall.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialise(both.distinct(), "links")
    labels = materialise(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = materialise(
            lower.join(further, "label").select("node", F.least("label", "further").alias("label"), "old"), "labels"
        )
        if labels.where("label <> old").isEmpty():
            return labels.drop("old")
        labels = labels.drop("old")
