"""Load-time validation of the source tables.

Each table is read with its declared schema (a file whose columns or types drifted fails the
load), then profiled: rows, rows with a null key, repeated rows and rows whose non-null
references name no row of the target table. Rows with a null key or a dangling reference are
set aside with their reasons in a quarantine folder per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources import schemas
from storelens.sources.tables import read_table


def _reference_flags(table: str, df: DataFrame, frames: dict[str, DataFrame]) -> tuple[DataFrame, list]:
    """``df`` with one boolean column per reference, true when a set reference dangles."""
    reasons = []
    for (source, column), (target, target_key) in schemas.REFERENCES.items():
        if source != table:
            continue
        marker = f"__has_{column}"
        keys = (
            frames[target].select(F.col(target_key).alias(f"__key_{column}"))
            .where(F.col(f"__key_{column}").isNotNull())
            .distinct()
            .withColumn(marker, F.lit(True))
        )
        df = df.join(keys, df[column] == keys[f"__key_{column}"], "left").drop(f"__key_{column}")
        dangling = F.col(column).isNotNull() & F.col(marker).isNull()
        reasons.append(F.when(dangling, F.lit(f"dangling {column}")))
    return df, reasons


def validate_sources(
    spark: SparkSession, location: str, quarantine: str, tables: list[str] | None = None
) -> DataFrame:
    """Profile every source table and quarantine its bad rows; return one row per table.

    Per table: one pass writes the quarantined rows, one aggregate counts rows, null keys
    and dangling references, and one distinct count gives the repeated rows. The report is
    one row per table, built from those counts.
    """
    names = tables or list(schemas.SOURCES)
    frames = {name: read_table(spark, location, name) for name in schemas.SOURCES}
    report = []
    for name in names:
        df = frames[name]
        columns = df.columns
        key = schemas.KEYS[name]
        null_key = F.lit(False)
        if key:
            for column in key:
                null_key = null_key | F.col(column).isNull()
        flagged, dangling = _reference_flags(name, df, frames)
        reasons = [F.when(null_key, F.lit("null key")), *dangling]
        flagged = flagged.withColumn("reason", F.concat_ws("; ", *reasons))
        bad = F.col("reason") != ""
        flagged.where(bad).select(*columns, "reason").write.mode("overwrite").parquet(
            f"{quarantine.rstrip('/')}/{name}"
        )
        profile = flagged.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(null_key).alias("null_keys"),
            F.count_if(F.col("reason").rlike("dangling")).alias("dangling_refs"),
        ).first()
        distinct_rows = df.distinct().count()
        report.append(
            (name, profile["rows"], profile["null_keys"], profile["rows"] - distinct_rows, profile["dangling_refs"])
        )
    return spark.createDataFrame(
        report,
        "table_name string, rows bigint, null_keys bigint, repeated_rows bigint, dangling_refs bigint",
    )
