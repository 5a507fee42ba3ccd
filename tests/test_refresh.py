"""The daily refresh, the quality log and keyed appends, run twice over the same inputs."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from conftest import data_dir
from storelens.plans import jobs
from storelens.sources.tables import read_table


def test_appended_lines_continue_the_keys(spark):
    folder = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="lines-") + "/invoiceline"
    batch = read_table(spark, folder, "new_invoiceline").collect()
    top = read_table(spark, folder, "invoiceline").agg(F.max("InvoiceLineId")).first()[0]
    first = jobs.append_keyed_rows(spark, folder, target).collect()
    assert sorted(r.InvoiceLineId for r in first) == list(range(top + 1, top + len(batch) + 1))
    assert Counter(tuple(r)[1:] for r in first) == Counter(map(tuple, batch))
    second = jobs.append_keyed_rows(spark, folder, target).collect()
    assert sorted(r.InvoiceLineId for r in second) == list(range(top + len(batch) + 1, top + 2 * len(batch) + 1))


def test_month_partitions_hold_their_months(spark):
    folder = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="months-")
    report = {(r.Year, r.Month): r.rows for r in jobs.sales_detail_month_partitions(spark, folder, target=target).collect()}
    written = spark.read.parquet(f"{target}/sales_detail_by_month")
    mismatched = written.where((F.year("InvoiceDate") != F.col("Year")) | (F.month("InvoiceDate") != F.col("Month"))).count()
    assert mismatched == 0
    assert sum(report.values()) == jobs.sales_detail_refresh(spark, folder, target=target).count()
    assert min(report.values()) > 0
    again = {(r.Year, r.Month): r.rows for r in jobs.sales_detail_month_partitions(spark, folder, target=target).collect()}
    assert again == report


def test_validation_profiles_and_quarantines(spark):
    folder = data_dir("sf0.01")
    quarantine = tempfile.mkdtemp(prefix="quarantine-")
    report = {r.table_name: r for r in jobs.source_load_validation(spark, folder, quarantine).collect()}
    assert len(report) == 12
    lines = read_table(spark, folder, "invoiceline")
    assert report["invoiceline"].rows == lines.count()
    assert report["invoiceline"].repeated_rows == lines.count() - lines.distinct().count()
    assert report["new_invoiceline"].null_keys == 0
    held = spark.read.parquet(f"{quarantine}/invoiceline")
    assert held.count() == report["invoiceline"].dangling_refs + report["invoiceline"].null_keys
    assert held.where(F.col("reason") == "").count() == 0
