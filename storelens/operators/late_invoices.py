"""Invoices that arrive after their month was reported, and what they do to its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens import DEFAULT_AS_OF
from storelens.functions.expressions import DateLike, month_start
from storelens.operators.sales import sales_lines
from storelens.sources.tables import Tables


def _report_times(invoice: DataFrame, invoice_load: DataFrame) -> DataFrame:
    """Per month with invoices (``month``, its first day), the load that reported it.

    That is the first load at or after the start of the next month. Instead of comparing months
    with loads, the first load of each calendar month is kept and months without one look ahead:
    an ordered pass over one row per month.
    """
    loaded = F.col("LoadedAt")
    first_loads = (
        invoice_load.where(loaded.isNotNull())
        .groupBy(month_start("LoadedAt").alias("next_month"))
        .agg(F.min(loaded).alias("first_load"))
    )
    months = invoice.select(F.add_months(month_start("InvoiceDate"), 1).alias("next_month")).distinct()
    onwards = Window.orderBy("next_month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return months.join(first_loads, "next_month", "full").select(
        F.add_months("next_month", -1).alias("month"),
        F.first("first_load", ignorenulls=True).over(onwards).alias("ReportedAt"),
    )


def backdated_invoices(t: Tables) -> DataFrame:
    """Invoices loaded after the load that reported the month they are dated in.

    Invoices without a known load time are left out. The table of months has one row per
    calendar month, so it is broadcast.
    """
    loads = t.invoice_load.where(F.col("LoadedAt").isNotNull()).select("InvoiceId", "LoadedAt")
    return (
        t.invoice.select("InvoiceId", "CustomerId", "InvoiceDate", "Total", month_start("InvoiceDate").alias("month"))
        .join(loads, "InvoiceId")
        .join(F.broadcast(_report_times(t.invoice, t.invoice_load)), "month")
        .where(F.col("LoadedAt") > F.col("ReportedAt"))
        .select(
            "InvoiceId", "CustomerId", "InvoiceDate", "Total", "LoadedAt", "ReportedAt",
            F.datediff(F.col("LoadedAt").cast("date"), F.col("InvoiceDate").cast("date")).alias("days_late"),
        )
    )


def monthly_sales_restatement(t: Tables, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Per month of the sales detail: revenue known when it was reported, revenue that
    back-dated invoices added since, both together, and how many invoices were late."""
    late = backdated_invoices(t).select("InvoiceId", F.lit(True).alias("late"))
    sales = sales_lines(t, as_of).join(late, "InvoiceId", "left").withColumn("late", F.coalesce("late", F.lit(False)))
    revenue = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("TotalSales"))), F.lit(0)).cast("decimal(31,2)")
    return (
        sales.groupBy(F.year("InvoiceDate").alias("Year"), F.month("InvoiceDate").alias("Month"))
        .agg(
            revenue(~F.col("late")).alias("ReportedSales"),
            revenue(F.col("late")).alias("LateSales"),
            revenue(F.lit(True)).alias("CurrentSales"),
            F.count_distinct(F.when(F.col("late"), F.col("InvoiceId"))).alias("late_invoices"),
        )
        .orderBy("Year", "Month")
    )
