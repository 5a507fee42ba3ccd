"""Quality checks kept current while their input tables arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import line_amount
from storelens.operators import quality
from storelens.sources.sinks import read_if_exists
from storelens.streaming.sources import run_until_caught_up, stream_table


def stream_invoice_total_check(
    spark: SparkSession, location: str, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Invoices whose Total disagrees with their lines, while invoices and lines both stream
    in, in any order and with repeated copies.

    Both streams become one stream of events keyed by InvoiceId; copies are dropped by
    streaming de-duplication, and a streaming aggregate keeps per invoice its line sum, line
    count and Total. In update mode each micro-batch emits the current figures of the
    invoices it touched; they are written per batch id, and the result takes each invoice's
    latest figures, so an invoice balanced by later lines drops out of the result.
    """
    lines = stream_table(spark, location, "invoiceline", max_files_per_trigger).select(
        F.lit("line").alias("kind"), "InvoiceId", "InvoiceLineId",
        line_amount().alias("amount"), F.lit(None).cast("decimal(10,2)").alias("Total"),
    )
    invoices = stream_table(spark, location, "invoice", max_files_per_trigger).select(
        F.lit("invoice").alias("kind"), "InvoiceId", F.lit(None).cast("bigint").alias("InvoiceLineId"),
        F.lit(None).cast("decimal(21,2)").alias("amount"), "Total",
    )
    per_invoice = (
        lines.unionByName(invoices)
        .dropDuplicates(["kind", "InvoiceId", "InvoiceLineId"])
        .groupBy("InvoiceId")
        .agg(
            F.sum("amount").alias("LineTotal"),
            F.count("InvoiceLineId").alias("lines"),
            F.max("Total").alias("Total"),
            F.count_if(F.col("kind") == "invoice").alias("invoice_rows"),
        )
    )
    state = f"{target}/invoice_totals"

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")

    run_until_caught_up(
        per_invoice.writeStream.outputMode("update").foreachBatch(save),
        f"{target}/_checkpoints/invoice_totals",
    )
    saved = read_if_exists(spark, state)
    if saved is None:
        return quality.invoice_total_discrepancies_from(
            spark.createDataFrame([], "InvoiceId bigint, Total decimal(10,2), LineTotal decimal(31,2)")
        )
    newest = Window.partitionBy("InvoiceId").orderBy(F.desc("batch"))
    latest = saved.withColumn("pick", F.row_number().over(newest)).where(
        (F.col("pick") == 1) & (F.col("invoice_rows") > 0) & (F.col("lines") > 0)
    )
    return quality.invoice_total_discrepancies_from(
        latest.select("InvoiceId", "Total", F.col("LineTotal").cast("decimal(31,2)").alias("LineTotal"))
    )


def stream_quality_counts(
    spark: SparkSession, location: str, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The missing-album, missing-media-type and missing-genre counts over all track rows
    received so far, as three (Checktype, result) rows.

    A global streaming aggregate keeps the three sums as its only state; each micro-batch
    replaces the stored counts. Before any row arrives the results are null, as the checks
    give on an empty table.
    """
    tracks = stream_table(spark, location, "track", max_files_per_trigger)
    counts = tracks.agg(
        F.sum(F.when(F.col("AlbumId").isNull(), 1).otherwise(0)).cast("bigint").alias(quality.ALBUM_MISSING),
        F.sum(F.when(F.col("MediaTypeId").isNull(), 1).otherwise(0)).cast("bigint").alias(quality.MEDIA_TYPE_MISSING),
        F.sum(F.when(F.col("GenreId").isNull(), 1).otherwise(0)).cast("bigint").alias(quality.GENRE_MISSING),
    )
    sink = f"{target}/track_quality_counts"

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    run_until_caught_up(
        counts.writeStream.outputMode("complete").foreachBatch(save),
        f"{target}/_checkpoints/track_quality_counts",
    )
    labels = [quality.ALBUM_MISSING, quality.MEDIA_TYPE_MISSING, quality.GENRE_MISSING]
    stored = read_if_exists(spark, sink)
    if stored is None:
        stored = spark.createDataFrame([(None, None, None)], ", ".join(f"{c} bigint" for c in labels))
    return stored.unpivot([], labels, "Checktype", "result")
