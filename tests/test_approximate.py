"""Sketch and sample results hold their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import normalized

from storelens.plans import jobs
from storelens.operators import sales
from storelens.sources.tables import Tables


def _exact_sales(spark, folder):
    return sales.sales_lines(Tables.at(spark, folder))


def test_track_buyers_within_bounds(spark, sf001):
    estimate = {r.TrackId: r.buyers_estimate for r in jobs.approx_track_buyers(spark, sf001).collect()}
    exact = {
        r.TrackId: r.n
        for r in _exact_sales(spark, sf001).groupBy("TrackId").agg(F.count_distinct("CustomerId").alias("n")).collect()
    }
    assert set(estimate) == set(exact)
    errors = [abs(estimate[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert max(errors) <= 0.15
    assert min(estimate.values()) >= 1


def test_monthly_customers_within_bounds(spark, sf001):
    estimate = {(r.Year, r.Month): r.customers_estimate for r in jobs.approx_monthly_customers(spark, sf001).collect()}
    exact = {(r.Year, r.Month): r.TotalCustomers for r in jobs.monthly_sales(spark, sf001).collect()}
    assert set(estimate) == set(exact)
    errors = [abs(estimate[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.05


def test_invoice_quantiles_rank_error(spark, sf001):
    invoice = Tables.at(spark, sf001).invoice
    totals = {}
    for r in invoice.where(F.col("Total").isNotNull()).select(F.year("InvoiceDate").alias("y"), "Total").collect():
        totals.setdefault(r.y, []).append(r.Total)
    result = jobs.invoice_total_quantiles(spark, sf001).collect()
    assert {r.Year for r in result} == set(totals)
    for r in result:
        values = sorted(totals[r.Year])
        n = len(values)
        assert r.invoices == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf001):
    lines = Tables.at(spark, sf001).invoiceline.dropDuplicates()
    total = lines.count()
    counts = {r.TrackId: r["count"] for r in lines.groupBy("TrackId").count().collect()}
    phi = 0.01
    result = {r.TrackId: r.lines_estimate for r in jobs.heavy_hitter_tracks(spark, sf001, phi).collect()}
    for track, c in counts.items():
        if c > phi * total:
            assert track in result
        if c < (phi - 0.001) * total:
            assert track not in result
    for track, est in result.items():
        assert abs(est - counts[track]) <= 0.001 * total


def test_sample_is_repeatable_and_near_fraction(spark, sf001):
    first = jobs.sampled_revenue_by_genre(spark, sf001, fraction=0.2, seed=7).collect()
    again = jobs.sampled_revenue_by_genre(spark, sf001, fraction=0.2, seed=7).collect()
    assert normalized(first) == normalized(again)
    kept = sum(r.sampled_lines for r in first)
    total = _exact_sales(spark, sf001).count()
    assert abs(kept / total - 0.2) < 0.01
    other = jobs.sampled_revenue_by_genre(spark, sf001, fraction=0.2, seed=8).collect()
    assert normalized(first) != normalized(other)


def test_sample_estimates_large_groups(spark, sf001):
    exact = {
        r.GenreId: float(r.s)
        for r in _exact_sales(spark, sf001).groupBy("GenreId").agg(F.sum("TotalSales").alias("s")).collect()
        if r.s is not None
    }
    estimate = {r.GenreId: r.revenue_estimate for r in jobs.sampled_revenue_by_genre(spark, sf001, fraction=0.5).collect()}
    biggest = max(exact, key=exact.get)
    assert abs(estimate[biggest] - exact[biggest]) / exact[biggest] < 0.1
