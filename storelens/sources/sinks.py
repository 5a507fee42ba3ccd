"""Writing results: snapshot replacement, the quality log, keyed appends, month folders.

The store's tables are Parquet folders. A snapshot is replaced whole; the quality log and
the invoice lines only grow. Appends that hand out new keys assume one writer at a time per
table, as an auto-increment counter would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.plans.workspace import cut_lineage, delete_made, fresh_dir
from storelens.sources import schemas


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (drop, then create as select)."""
    df.write.mode("overwrite").parquet(path)


def replace_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace the table at ``path`` with ``df``, which may read that very table.

    ``df`` is first written to a folder of its own and deleted from there once the table is
    complete; should the run end in between, the new rows are still there. With partition columns,
    only the partitions that ``df`` has rows for are replaced.
    """
    spark, copy = df.sparkSession, fresh_dir(df.sparkSession, "replacement")
    df.write.parquet(copy)
    rows = spark.read.schema(df.schema).parquet(copy)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("overwrite").partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic" if partition_by else "static").parquet(path)
    delete_made(spark, copy)


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def number_rows(df: DataFrame, start: F.Column | int, key: str) -> DataFrame:
    """``df`` with ``key`` set to ``start + 1 .. start + n``, each value exactly once.

    Rows are numbered inside each input partition, and each partition is offset by the row
    counts of the partitions before it; the offsets come from a table with one row per
    partition. No step gathers the rows themselves in one place, so any batch size works.
    The rows are written to the shared checkpoint folder together with their partition id,
    so the numbering and the counts agree on it however the batch was computed.
    """
    base = cut_lineage(df.withColumn("__part", F.spark_partition_id()))
    within = Window.partitionBy("__part").orderBy(*[F.col(c).asc_nulls_first() for c in df.columns])
    numbered = base.withColumn("__row", F.row_number().over(within))
    sizes = base.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part")) - F.col("__size")).alias("__offset"),
    )
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), "__part")
        .withColumn(key, (start_col + F.col("__offset") + F.col("__row")).cast("bigint"))
        .drop("__part", "__row", "__offset")
    )


def append_with_new_keys(batch: DataFrame, path: str, key: str, schema: StructType, existing: DataFrame | None = None) -> DataFrame:
    """Append ``batch`` to the table at ``path``, giving each row a new ``key`` after the
    largest one in the table (and in ``existing``, rows the table continues); returns the
    appended rows. Inserts of customers, tracks or invoice lines all work this way, like an
    auto-increment column; one writer at a time per table.
    """
    spark = batch.sparkSession
    keys = [df.select(key) for df in (read_if_exists(spark, path, schema), existing) if df is not None]
    last = 0
    if keys:
        union = keys[0]
        for more in keys[1:]:
            union = union.unionByName(more)
        last = union.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    keyed = number_rows(batch, int(last), key).select(*schema.fieldNames())
    keyed.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).where(F.col(key) > last)


def append_quality_log(report: DataFrame, path: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append check results to the audit log at ``path`` and return the rows appended.

    The log is created on first use. Each row gets the next id after the largest logged so
    far, in the report's order, and the run's timestamp, fixed once for the whole batch.
    """
    spark = report.sparkSession
    existing = read_if_exists(spark, path, schemas.LOGS)
    last = 0
    if existing is not None:
        last = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    stamp = run_ts or dt.datetime.now().replace(microsecond=0)
    ordered = report.withColumn("__pos", F.monotonically_increasing_id())
    rows = ordered.select(
        (F.lit(last) + F.row_number().over(Window.orderBy("__pos"))).cast("bigint").alias("id"),
        F.col("Checktype").cast("string"),
        F.col("result").cast("bigint"),
        F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"),
    )
    rows.write.mode("append").parquet(path)
    return spark.read.schema(schemas.LOGS).parquet(path).where(F.col("id") > last)


def latest_log_rows(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest log rows, newest first."""
    return log.orderBy(F.desc_nulls_last("created_at"), F.desc("id")).limit(n)


def write_month_partitions(df: DataFrame, path: str, ts_column: str = "InvoiceDate") -> None:
    """Write ``df`` as one folder per Year and Month of ``ts_column``, replacing all months.

    Rows are rebalanced by month first: small months share a task and a busy one is split, so
    the number of files follows the data, not the number of tasks.
    """
    (
        df.withColumn("Year", F.year(ts_column))
        .withColumn("Month", F.month(ts_column))
        .hint("rebalance", "Year", "Month")
        .write.mode("overwrite")
        .partitionBy("Year", "Month")
        .parquet(path)
    )
