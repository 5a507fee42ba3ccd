"""Line-level sales detail and the trend and cohort reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens import DEFAULT_AS_OF
from storelens.functions.expressions import (
    DateLike,
    cohort_label,
    full_name,
    line_amount,
    midnight,
    month_start,
    month_start_text,
    whole_months,
)
from storelens.sources.tables import Tables

#: Columns of the sales detail snapshot, in order.
SALES_DETAIL_COLUMNS = [
    "InvoiceLineId", "InvoiceId", "CustomerId", "CustomerName", "InvoiceDate",
    "TrackId", "TrackName", "UnitPrice", "Quantity", "TotalSales",
]


def sales_lines(t: Tables, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """The sales detail rows, with the customer's and the track's other attributes beside them.

    One row per distinct invoice line whose invoice, customer and track exist and whose
    invoice is dated at or before midnight of ``as_of``. Besides the snapshot's columns it
    carries Country and SupportRepId of the customer and AlbumId, MediaTypeId and GenreId of
    the track, so reports group by them without joining those tables again; column pruning
    drops whatever a report does not use.

    Plan: invoices are filtered by date in the scan and joined to their customers first (the
    smaller side, and the one where the busiest account's skew is cheapest to split); the
    de-duplicated lines then meet them on InvoiceId and the track attributes come last.
    Customers and tracks are hashed, so invoices and lines stream past them without being
    sorted: a task's memory follows its customers or tracks, not the sales. AQE splits skewed
    partitions (the hot track's, or the busiest account's) across several tasks.
    """
    return enrich_lines(t, t.lines(), as_of)


def enrich_lines(t: Tables, lines: DataFrame, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Invoice lines joined to their invoice (dated up to ``as_of``), customer and track.

    ``lines`` may be a stream: the invoice, customer and track tables are then joined to each
    micro-batch.
    """
    invoices = (
        t.invoice.where(F.col("InvoiceDate") <= midnight(as_of))
        .select("InvoiceId", "CustomerId", "InvoiceDate")
    )
    customers = t.patron.select(
        "CustomerId",
        full_name("FirstName", "LastName").alias("CustomerName"),
        "Country",
        "SupportRepId",
    ).hint("shuffle_hash")
    tracks = t.track.select(
        "TrackId", F.col("Name").alias("TrackName"), "AlbumId", "MediaTypeId", "GenreId"
    ).hint("shuffle_hash")
    return (
        lines.join(invoices.join(customers, "CustomerId"), "InvoiceId")
        .join(tracks, "TrackId")
        .withColumn("TotalSales", line_amount())
    )


def sales_detail(t: Tables, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """The sales detail snapshot: one row per invoice line dated up to ``as_of``.

    Lines whose invoice, customer or track is missing are left out; a line delivered more
    than once appears once. CustomerName is first and last name joined by a space, null when
    either is null; TotalSales is UnitPrice times Quantity.
    """
    return sales_lines(t, as_of).select(*SALES_DETAIL_COLUMNS)


def _year_month(sales: DataFrame) -> list:
    return [F.year("InvoiceDate").alias("Year"), F.month("InvoiceDate").alias("Month")]


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Revenue, distinct tracks and distinct customers per calendar month of the sales detail.

    The output has one row per month with sales, a size fixed by the calendar, so the final
    sort is cheap.
    """
    return (
        sales.groupBy(*_year_month(sales))
        .agg(
            F.sum("TotalSales").alias("TotalSales"),
            F.count_distinct("TrackId").alias("TotalTracks"),
            F.count_distinct("CustomerId").alias("TotalCustomers"),
        )
        .orderBy("Year", "Month")
    )


def month_over_month(sales: DataFrame) -> DataFrame:
    """Each monthly measure beside its value in the previous month that had sales.

    Months without sales are skipped, not filled, so "previous" is the preceding row. The
    window has no partition, which is safe because its input is one row per month.
    """
    months = monthly_sales(sales)
    order = Window.orderBy("Year", "Month")
    return months.select(
        "Year",
        "Month",
        F.col("TotalSales").alias("CurrentMonthSales"),
        F.lag("TotalSales").over(order).alias("PreviousMonthSales"),
        F.col("TotalTracks").alias("CurrentMonthTracks"),
        F.lag("TotalTracks").over(order).alias("PreviousMonthTrack"),
        F.col("TotalCustomers").alias("CurrentMonthCustomers"),
        F.lag("TotalCustomers").over(order).alias("PreviousMonthCustomers"),
    ).orderBy("Year", "Month")


def _with_first_purchase(sales: DataFrame) -> DataFrame:
    """Sales rows with the buyer's earliest InvoiceDate and the whole months since then.

    The earliest date comes from a grouped aggregate joined back on CustomerId rather than a
    window over each customer's rows, so the busiest account is aggregated partially on
    every executor and its rows are never sorted in one task; AQE splits that key's join
    partition instead.
    """
    first = sales.groupBy("CustomerId").agg(F.min("InvoiceDate").alias("FirstPurchase"))
    return sales.join(first, "CustomerId").withColumn(
        "Duration", whole_months("FirstPurchase", "InvoiceDate")
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Per sales line: the buyer's first-purchase month as ``yyyy-MM-01`` and the whole months
    elapsed from that exact first purchase to the line's invoice."""
    return _with_first_purchase(sales).select(
        "InvoiceLineId",
        "CustomerId",
        month_start_text("FirstPurchase").alias("FirstPurchaseDate"),
        "Duration",
    )


def _cohort_cells(sales: DataFrame, *measures) -> DataFrame:
    rows = _with_first_purchase(sales)
    return (
        rows.groupBy(month_start("FirstPurchase").alias("CohortMonth"), "Duration")
        .agg(*measures)
        .orderBy("CohortMonth", "Duration")
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Distinct customers per first-purchase month (labelled ``2021-Jan``) and Duration.

    Cells without customers are absent; rows come in cohort-month order, not label order.
    """
    cells = _cohort_cells(sales, F.count_distinct("CustomerId").alias("Total"))
    return cells.select(cohort_label("CohortMonth").alias("Cohort"), "Duration", "Total")


def cohort_revenue_retention(sales: DataFrame) -> DataFrame:
    """The cohort cells with their distinct customers and the revenue of their lines."""
    cells = _cohort_cells(
        sales,
        F.count_distinct("CustomerId").alias("customers"),
        F.sum("TotalSales").alias("Revenue"),
    )
    return cells.select(cohort_label("CohortMonth").alias("Cohort"), "Duration", "customers", "Revenue")


def period_retention(
    sales: DataFrame,
    base: tuple[DateLike, DateLike] = ("2021-01-01", "2021-01-31"),
    later: tuple[DateLike, DateLike] = ("2021-04-01", "2021-04-30"),
) -> DataFrame:
    """Distinct customers with a purchase in both date ranges, as one row ``Total``.

    A range runs from midnight of its first day to midnight of its last day, both included.
    One pass groups the rows of either range by customer, instead of two scans and a join.
    """

    def within(bounds: tuple[DateLike, DateLike]):
        return F.col("InvoiceDate").between(midnight(bounds[0]), midnight(bounds[1]))

    per_customer = (
        sales.where(within(base) | within(later))
        .groupBy("CustomerId")
        .agg(F.bool_or(within(base)).alias("in_base"), F.bool_or(within(later)).alias("in_later"))
    )
    return per_customer.agg(F.count_if(F.col("in_base") & F.col("in_later")).alias("Total"))


def preview(snapshot: DataFrame, order_by: str = "InvoiceLineId", n: int = 10) -> DataFrame:
    """The first ``n`` rows of a snapshot in a stated order (a per-partition top-n, then a merge)."""
    return snapshot.orderBy(order_by).limit(n)
