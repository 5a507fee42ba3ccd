"""Neighbours in a global order, without sorting all rows in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import materialise

LOWEST = -(1 << 63)


def with_next(docs: DataFrame, columns: list[str], slots: int) -> DataFrame:
    """``docs`` with ``next_<column>`` of the following row by ``doc_id`` (after the last: the first).

    Rows are split into about ``slots`` ranges of ids of like size. The first row of each range
    also visits the range before it, so every row finds its successor within its own range.
    Rows without an id come first; rows that share one follow each other by the first column.
    """
    key = F.coalesce("doc_id", F.lit(LOWEST).cast("bigint"))
    rows = docs.withColumn("__key", key)
    cuts = rows.agg(F.percentile_approx("__key", [i / slots for i in range(1, slots)] or [0.5])).first()[0] or []
    slot = F.size(F.filter(F.lit(sorted(set(cuts))), lambda cut: cut < F.col("__key"))) if cuts else F.lit(0)
    rows = rows.withColumn("__slot", slot)
    firsts = sorted((r[0], r[1]) for r in rows.groupBy("__slot").agg(F.min("__key")).collect())
    if not firsts:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    visits = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    guests = rows.where(F.col("__key").isin(list(before))).withColumn("__slot", visits[F.col("__key")])
    rows = rows.withColumn("__guest", F.lit(False)).unionByName(guests.withColumn("__guest", F.lit(True)))
    order = Window.partitionBy("__slot").orderBy("__guest", "__key", *columns)
    found = rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return found.where(~F.col("__guest")).drop("__key", "__slot", "__guest")


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2... in the global ``order``; ties in any order.

    Rows are split into ranges, numbered within each, and shifted by the sizes of the ranges
    before it. Ties spread over ranges too, so no task gets more than its share.
    """
    ranged = rows.withColumn("__tie", F.monotonically_increasing_id())
    ranged = materialise(ranged.repartitionByRange(*order, "__tie").withColumn("__range", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    shifts = sizes.select("__range", (F.sum("__size").over(Window.orderBy("__range")) - F.col("__size")).alias("__shift"))
    within = F.row_number().over(Window.partitionBy("__range").orderBy(*order, "__tie")) - 1
    return (
        ranged.withColumn("__within", within).join(F.broadcast(shifts), "__range")
        .withColumn(name, (F.col("__shift") + F.col("__within")).cast("bigint"))
        .drop("__range", "__tie", "__within", "__shift", "__size")
    )
