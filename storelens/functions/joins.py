"""Join helpers: SQL's ``NOT IN`` null rules, and broadcasting behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` for which ``left_key NOT IN (SELECT right_key FROM right)`` is true.

    SQL's three-valued logic gives: every row when ``right`` is empty; no row when ``right``
    holds a null key; otherwise the rows whose key is non-null and absent from ``right``.

    Spark would plan ``NOT IN`` as a null-aware anti join that broadcasts the whole subquery,
    which does not scale when ``right`` is a fact table. Here the right keys are reduced to
    their distinct values (partially aggregated before the shuffle) and met with an ordinary
    ``left_anti`` join whose strategy AQE picks from measured sizes. The two facts the null
    rules need, whether ``right`` is empty and whether it holds a null, come from one global
    aggregate (a single pass over the key column, combined per task before its one-row
    shuffle) evaluated once as a scalar subquery.
    """
    key = F.col(right_key)
    state = right.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit("empty"))
        .when(F.count_if(key.isNull()) > 0, F.lit("null"))
        .otherwise(F.lit("keys"))
        .alias("state")
    ).scalar()
    keys = right.select(key.alias("__key")).where(F.col("__key").isNotNull()).distinct()
    unmatched = left.join(keys, left[left_key] == keys["__key"], "left_anti")
    return unmatched.where((state == "empty") | ((state == "keys") & F.col(left_key).isNotNull()))


def bounded(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it is small.

    A side that fails the check is returned unhinted, so the planner and AQE fall back to a
    shuffle join (and split skewed partitions) instead of shipping a large table everywhere.
    """
    return F.broadcast(df) if bounded(df, max_rows) else df
