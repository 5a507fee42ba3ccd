"""Loading with declared schemas, and key numbering for appends."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.operators.sales import sales_lines
from storelens.sources import schemas, tables
from storelens.sources.sinks import number_rows
from storelens.sources.tables import SchemaMismatch, Tables, read_table


def test_drifted_file_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    # Made-up rows whose Total was written as text instead of a decimal.
    spark.createDataFrame([(1, 2, "3.50")], "InvoiceId bigint, CustomerId bigint, Total string").write.parquet(
        f"{folder}/invoice"
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "invoice")
    with pytest.raises(SchemaMismatch):
        Tables.at(spark, folder).invoice


def test_tables_are_found_as_file_or_folder(spark):
    folder = tempfile.mkdtemp(prefix="layout-")
    spark.createDataFrame([(1, "Rock")], schemas.GENRE).write.parquet(f"{folder}/genre")
    assert read_table(spark, folder, "genre").collect()[0].Name == "Rock"
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder, "artist")


def test_numbering_is_gapless_over_many_partitions(spark):
    # Made-up batch with repeated rows spread over many partitions.
    rows = [(i % 7, i % 3) for i in range(1000)]
    batch = spark.createDataFrame(rows, "a long, b long").repartition(13)
    got = number_rows(batch, 500, "key").collect()
    assert sorted(r.key for r in got) == list(range(501, 1501))
    assert Counter((r.a, r.b) for r in got) == Counter(rows)


@pytest.mark.parametrize("shape", ["aggregated", "joined"])
def test_numbering_keeps_every_row_of_a_shuffled_batch(spark, shape):
    rows = spark.range(300_000).withColumn("value", F.col("id") % 97)
    if shape == "aggregated":
        batch = rows.groupBy("id").agg(F.max("value").alias("value"))
    else:
        batch = rows.join(spark.range(300_000).withColumn("other", F.col("id") * 2), "id")
    found = number_rows(batch, 10, "key").agg(F.count("key"), F.count_distinct("key"), F.min("key"), F.max("key")).first()
    assert tuple(found) == (300_000, 300_000, 11, 300_010)


def test_distinct_lines_are_shared_out_by_invoice(spark, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 3)
    rows = [(1, 10, 7), (1, 10, 7), (2, 10, 8), (3, 11, 7), (4, 12, 9), (4, 12, 9)]
    lines = tables.distinct_lines(spark.createDataFrame(rows, "InvoiceLineId bigint, InvoiceId bigint, TrackId bigint"))
    assert sorted(map(tuple, lines.collect())) == sorted(set(rows))
    assert lines.rdd.getNumPartitions() == 3
    plan = lines.groupBy("InvoiceId").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_sales_lines_stream_past_customers_and_tracks(spark):
    empty = {name: spark.createDataFrame([], schemas.SOURCES[name]) for name in ("invoiceline", "invoice", "patron", "track")}
    plan = sales_lines(Tables(empty))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin [CustomerId") == 1 and plan.count("ShuffledHashJoin [TrackId") == 1
