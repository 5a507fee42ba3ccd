"""Sketches and samples: distinct counts, quantiles, heavy hitters and sampled revenue.

These trade a bounded error for a bounded amount of state per group: HLL sketches for
distinct counts and Greenwald-Khanna summaries for quantiles, both merged across executors
like any partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import month_start
from storelens.sources.tables import distinct_lines


def approx_distinct(column: str, lg_k: int) -> F.Column:
    """An HLL sketch estimate of the distinct values of ``column`` with 2**lg_k registers.

    The sketch (Apache DataSketches HLL) keeps a short list of hashes while a group is small
    and switches to registers only when it grows, so the many small groups cost little memory
    and small counts are near exact; sketches merge across executors like partial sums. The
    relative standard error is about 1.04 / sqrt(2**lg_k).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_track_buyers(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per track; with 2**14 registers the standard error is 0.8%,
    so an estimate off by 5% is a six-sigma event."""
    return sales.groupBy("TrackId").agg(
        F.greatest(approx_distinct("CustomerId", lg_k), F.lit(1)).cast("bigint").alias("buyers_estimate")
    )


def approx_monthly_customers(sales: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct customers per calendar month (standard error 0.4% at 2**16 registers)."""
    return sales.groupBy(
        F.year("InvoiceDate").alias("Year"), F.month("InvoiceDate").alias("Month")
    ).agg(approx_distinct("CustomerId", lg_k).cast("bigint").alias("customers_estimate"))


def invoice_total_quantiles(invoice: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals per calendar year.

    ``accuracy`` bounds the rank error at N / accuracy per year; null totals are ignored and
    future-dated invoices count.
    """
    per_year = (
        invoice.where(F.col("Total").isNotNull())
        .groupBy(F.year("InvoiceDate").alias("Year"))
        .agg(
            F.count("Total").alias("invoices"),
            F.percentile_approx("Total", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return per_year.select(
        "Year",
        "invoices",
        F.col("q")[0].alias("q50"),
        F.col("q")[1].alias("q90"),
        F.col("q")[2].alias("q99"),
    )


def heavy_hitter_tracks(invoiceline: DataFrame, phi: float = 0.01) -> DataFrame:
    """Tracks on more than ``phi`` of all distinct invoice lines, with their line counts.

    The counts are exact: a per-track count is partially aggregated on every executor, so
    the shuffle carries at most one row per track per map task and the hot track costs no
    more than any other. Exact counts satisfy any error bound a sketch would promise.
    """
    per_track = distinct_lines(invoiceline).groupBy("TrackId").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = per_track.agg(F.sum("lines_estimate")).scalar()
    return per_track.where(F.col("lines_estimate") > total * F.lit(phi))


def keep_sample(key: str, fraction: float, seed: int) -> F.Column:
    """A Bernoulli draw per row decided by hashing ``key`` with ``seed``.

    The draw depends on the row's key only, not on partitioning or row order, so the same
    seed and input always give the same sample, and the filter can run before any join.
    """
    unit = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return unit < F.lit(fraction)


def sampled_revenue_by_genre(sales: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Revenue per genre id estimated from sampled sales rows (sum of kept amounts / fraction).

    ``sales`` must already be the sample; see :func:`keep_sample`.
    """
    return sales.groupBy("GenreId").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.sum("TotalSales").cast("double") / fraction).alias("revenue_estimate"),
    )


def monthly_buyers(sales: DataFrame, lg_k: int = 14) -> DataFrame:
    """One summary of the buyers of each month: a Theta sketch of at most 2**lg_k hashes.

    Unlike HLL sketches these can be intersected. The error of what two months share is relative
    to the buyers of both together, at most 0.5 / sqrt(2**lg_k) as a standard error: 0.4%.
    """
    return sales.groupBy(month_start("InvoiceDate").alias("month")).agg(F.theta_sketch_agg("CustomerId", lg_k).alias("buyers"))


def approx_period_retention(summaries: DataFrame) -> DataFrame:
    """Estimated customers who bought in both of any two months, from the months' summaries.

    Months are numbered, and each lists the numbers before its own; the join on these has as many
    rows as there are pairs of calendar months.
    """
    months = summaries.withColumn("n", F.row_number().over(Window.orderBy("month")))
    later = months.where("n > 1").select(
        F.col("month").alias("LaterMonth"), F.col("buyers").alias("later_buyers"), F.explode(F.sequence(F.lit(1), F.col("n") - 1)).alias("n")
    )
    shared = F.theta_sketch_estimate(F.theta_intersection("buyers", "later_buyers"))
    return later.join(months, "n").select(
        F.col("month").alias("BaseMonth"), "LaterMonth", shared.cast("bigint").alias("customers_estimate")
    )
