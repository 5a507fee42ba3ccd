"""Streams processed in several runs and micro-batches end where the batch jobs are."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import TABLES, assert_same_rows, data_dir
from storelens.plans import jobs
from storelens.sources.tables import read_table

def _write(df, path, parts):
    df.repartition(parts).write.mode("append").parquet(path)


def stage(spark, streamed):
    """A table folder where the ``streamed`` tables arrive in two waves (the second also
    repeats some lines of the first, as late copies); the other tables are there in full."""
    source = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="stream-input-")
    frames = {name: read_table(spark, source, name) for name in TABLES}
    for name, df in frames.items():
        if name not in streamed:
            df.write.parquet(f"{folder}/{name}")
    halves = {}
    for name in streamed:
        df = frames[name].withColumn("__h", F.xxhash64(*frames[name].columns) % 2 == 0)
        halves[name] = (df.where("__h").drop("__h"), df.where("not __h").drop("__h"))
        _write(halves[name][0], f"{folder}/{name}", 3)

    def second_wave():
        for name in streamed:
            _write(halves[name][1], f"{folder}/{name}", 3)
        if "invoiceline" in streamed:
            late_copies = halves["invoiceline"][0].where(F.col("InvoiceLineId") % 7 == 0)
            _write(late_copies, f"{folder}/invoiceline", 1)

    return folder, second_wave


@pytest.fixture()
def staged(spark):
    """Invoice lines and new lines stream in; invoices, customers and tracks are tables."""
    return stage(spark, ("invoiceline", "new_invoiceline"))


@pytest.fixture()
def both_streams(spark):
    """Invoices, invoice lines and tracks all stream in, in two waves."""
    return stage(spark, ("invoiceline", "invoice", "track"))


def test_sales_detail_stream(spark, staged):
    folder, second_wave = staged
    out = tempfile.mkdtemp(prefix="stream-out-")
    jobs.streaming_sales_detail(spark, folder, target=out, max_files_per_trigger=1).count()
    second_wave()
    result = jobs.streaming_sales_detail(spark, folder, target=out, max_files_per_trigger=1)
    expected = jobs.sales_detail_refresh(spark, folder, target=tempfile.mkdtemp())
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.collect())


def test_monthly_sales_stream(spark, staged):
    folder, second_wave = staged
    out = tempfile.mkdtemp(prefix="stream-out-")
    jobs.streaming_monthly_sales(spark, folder, target=out, max_files_per_trigger=2).count()
    second_wave()
    result = jobs.streaming_monthly_sales(spark, folder, target=out, max_files_per_trigger=2)
    expected = jobs.monthly_sales(spark, folder)
    assert result.schema == expected.schema
    assert_same_rows(result.collect(), expected.collect())
    emitted = spark.read.parquet(f"{out}/monthly_sales")
    versions = emitted.groupBy("Year", "Month").agg(F.count_distinct("version").alias("versions"), F.max("version").alias("last"))
    assert versions.agg(F.max("versions")).first()[0] > 2  # months are updated while lines arrive
    # A stop before the last figures were written, then an earlier date in mid-month.
    last = emitted.agg(F.max("version")).first()[0]
    os.rename(f"{out}/monthly_sales/version={last}", f"{out}/_lost_version")
    result = jobs.streaming_monthly_sales(spark, folder, target=out)
    assert_same_rows(result.collect(), expected.collect())
    early = jobs.streaming_monthly_sales(spark, folder, as_of="2022-03-10", target=out)
    assert_same_rows(early.collect(), jobs.monthly_sales(spark, folder, "2022-03-10").collect())


def test_only_lines_that_still_wait_are_offered_again(spark, staged):
    folder, _ = staged
    out = tempfile.mkdtemp(prefix="stream-out-")
    jobs.streaming_sales_detail(spark, folder, as_of="2021-06-30", target=out)
    waiting = spark.read.parquet(f"{out}/waiting_lines")
    at_first = waiting.where("run = 1").count()
    jobs.streaming_sales_detail(spark, folder, target=out)
    waiting = spark.read.parquet(f"{out}/waiting_lines")
    assert 0 < waiting.where("run = 2").count() < at_first


def test_sales_detail_stream_follows_a_later_date_and_a_late_invoice(spark, staged):
    folder, second_wave = staged
    out = tempfile.mkdtemp(prefix="stream-out-")
    invoices = read_table(spark, folder, "invoice")
    late = F.col("InvoiceId") % 5 == 0
    (kept, held) = (invoices.where(~late).collect(), invoices.where(late).collect())
    os.rename(f"{folder}/invoice", f"{folder}/all_invoices")
    spark.createDataFrame(kept, invoices.schema).write.parquet(f"{folder}/invoice")
    early = jobs.streaming_sales_detail(spark, folder, as_of="2021-06-30", target=out)
    assert_same_rows(early.collect(), jobs.sales_detail_refresh(spark, folder, "2021-06-30", target=tempfile.mkdtemp()).collect())
    spark.createDataFrame(held, invoices.schema).write.mode("append").parquet(f"{folder}/invoice")
    second_wave()
    result = jobs.streaming_sales_detail(spark, folder, target=out).collect()
    assert_same_rows(result, jobs.sales_detail_refresh(spark, folder, target=tempfile.mkdtemp()).collect())
    # Without its progress the stream offers every line again; none may be doubled.
    os.rename(f"{out}/_checkpoints", f"{out}/_lost")
    assert_same_rows(jobs.streaming_sales_detail(spark, folder, target=out).collect(), result)


def test_new_lines_append_to_the_table_itself(spark, staged):
    folder, _ = staged
    table = f"{folder}/invoiceline"
    before = read_table(spark, folder, "invoiceline").count()
    added = jobs.streaming_new_line_append(spark, folder, target=table, max_files_per_trigger=1).count()
    assert added > 0
    assert read_table(spark, folder, "invoiceline").count() == before + added
    # A replay of everything staged, as after a stop in mid-batch, adds nothing.
    os.rename(f"{table}.progress/checkpoint", f"{table}.progress/lost")
    jobs.streaming_new_line_append(spark, folder, target=table, max_files_per_trigger=1)
    assert read_table(spark, folder, "invoiceline").count() == before + added


def test_invoice_total_stream(spark, both_streams):
    folder, second_wave = both_streams
    out = tempfile.mkdtemp(prefix="stream-out-")
    early = {r.InvoiceId for r in jobs.streaming_invoice_total_check(spark, folder, target=out).collect()}
    second_wave()
    result = jobs.streaming_invoice_total_check(spark, folder, target=out, max_files_per_trigger=1)
    expected = jobs.invoice_total_discrepancies(spark, folder)
    assert_same_rows(result.collect(), expected.collect())
    # Invoices flagged on partial lines were cleared once the rest arrived.
    assert early - {r.InvoiceId for r in expected.collect()}


def test_new_line_append_stream(spark, staged):
    folder, second_wave = staged
    out = tempfile.mkdtemp(prefix="stream-out-") + "/invoiceline"
    jobs.streaming_new_line_append(spark, folder, target=out, max_files_per_trigger=1).count()
    second_wave()
    result = jobs.streaming_new_line_append(spark, folder, target=out, max_files_per_trigger=1).collect()
    batch = read_table(spark, folder, "new_invoiceline").collect()
    start = read_table(spark, folder, "invoiceline").agg(F.max("InvoiceLineId")).first()[0]
    assert sorted(r.InvoiceLineId for r in result) == list(range(start + 1, start + len(batch) + 1))
    assert Counter(tuple(r)[1:] for r in result) == Counter(tuple(r) for r in batch)


def test_quality_counts_stream(spark, both_streams):
    folder, second_wave = both_streams
    out = tempfile.mkdtemp(prefix="stream-out-")
    jobs.streaming_quality_counts(spark, folder, target=out).count()
    second_wave()
    result = jobs.streaming_quality_counts(spark, folder, target=out, max_files_per_trigger=1)
    track = read_table(spark, folder, "track")
    expected = [
        ("Album_missing", track.where("AlbumId is null").count()),
        ("MediaType_missing", track.where("MediaTypeId is null").count()),
        ("Genre_missing", track.where("GenreId is null").count()),
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)
