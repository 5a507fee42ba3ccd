"""How customers come, stay and go: status periods, survival, and what moves monthly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens import DEFAULT_AS_OF
from storelens.functions.expressions import DateLike, month_start, months_before, whole_months
from storelens.operators.customers import summarized_customers
from storelens.sources.tables import Tables


def _last_active_day(day: F.Column, churn_months: int) -> F.Column:
    """The last date on which a purchase made on ``day`` keeps its buyer active.

    Going back ``churn_months`` from a date clamps its day to the month's end, so the last day of
    a month is reached from every later day of the target month as well.
    """
    later = F.add_months(day, churn_months)
    return F.when(day == F.last_day(day), F.last_day(later)).otherwise(later)


def customer_status_history(
    t: Tables, from_date: DateLike = "2018-01-01", as_of: DateLike = DEFAULT_AS_OF, churn_months: int = 6
) -> DataFrame:
    """The periods in which each customer was active or churned, from ``from_date`` to ``as_of``.

    Only customers with a known support agent have a status. One who never bought is ``churn``
    all the time; a buyer has no status before the first purchase. A purchase counts from its
    own date if made at midnight, otherwise from the next one.

    Each purchase keeps its buyer active for a stretch of days. Purchases are first reduced to one
    a customer and day, so that even the busiest account sorts no more rows than the calendar
    has days; overlapping stretches are then merged, and the gaps between them are ``churn``.
    """
    first, last = F.lit(str(from_date)).cast("date"), F.lit(str(as_of)).cast("date")
    kept = t.patron.join(t.employee.select(F.col("EmployeeId").alias("SupportRepId")).distinct(), "SupportRepId", "left_semi").select("CustomerId")
    day = F.col("InvoiceDate").cast("date")
    days = (
        t.invoice.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId", day.alias("day"))
        .agg(F.min(F.when(F.col("InvoiceDate") == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))).alias("start"))
        .join(kept, "CustomerId", "left_semi")
    )
    by_day = Window.partitionBy("CustomerId").orderBy("start", "end")
    stretches = (
        days.where(F.col("start") <= last)
        .select("CustomerId", "start", _last_active_day(F.col("day"), churn_months).alias("end"))
        .withColumn("before", F.lag("end").over(by_day))
        .withColumn("fresh", (F.col("before").isNull() | (F.col("start") > F.date_add("before", 1))).cast("int"))
        .withColumn("number", F.sum("fresh").over(by_day))
        .groupBy("CustomerId", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("next", F.lead("start").over(Window.partitionBy("CustomerId").orderBy("number")))
    )
    period = lambda status, start, end: F.struct(F.lit(status).alias("status"), start.alias("valid_from"), end.alias("valid_to"))
    bought = stretches.select("CustomerId", F.explode(F.array(
        period("active", F.col("start"), F.col("end")),
        period("churn", F.date_add("end", 1), F.coalesce(F.date_sub("next", 1), last)),
    )).alias("p")).select("CustomerId", "p.*")
    never = kept.join(t.invoice.select("CustomerId"), "CustomerId", "left_anti").select(
        "CustomerId", F.lit("churn").alias("status"), first.alias("valid_from"), last.alias("valid_to")
    )
    return bought.unionByName(never).select(
        "CustomerId", "status", F.greatest("valid_from", first).alias("valid_from"), F.least("valid_to", last).alias("valid_to")
    ).where(F.col("valid_from") <= F.col("valid_to"))


def customer_survival(t: Tables, as_of: DateLike = DEFAULT_AS_OF, churn_months: int = 6) -> DataFrame:
    """The share of buyers still buying so many whole months after their first purchase.

    A Kaplan-Meier estimate: customers still active at ``as_of`` have not finished, so they count as
    at risk up to what is known of them and then leave without counting as lost. Everything
    after the first aggregate has one row per number of months.
    """
    limit = months_before(as_of, churn_months)
    lost = F.col("LastPurchaseDate") < limit
    until = F.when(lost, F.col("LastPurchaseDate")).otherwise(F.greatest(limit, F.col("FirstPurchaseDate")))
    tenures = (
        summarized_customers(t, as_of).where(F.col("FirstPurchaseDate").isNotNull())
        .groupBy(whole_months(F.col("FirstPurchaseDate"), until).alias("months"))
        .agg(F.count_if(lost).alias("churned"), F.count_if(~lost).alias("censored"))
    )
    onwards = Window.orderBy("months").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        tenures.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(onwards))
        .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far))
        .select("months", "at_risk", "churned", "censored", "survival")
        .orderBy("months")
    )


def sales_change_drivers(sales: DataFrame) -> DataFrame:
    """Each month's revenue, explained from the previous month with sales by customers who are
    new, came back, spent more, spent less or stayed away.

    The rows are reduced to one a customer and month at once. Each of these knows the customer's
    neighbouring months, and so what it adds to its own month and what it takes from the next.
    """
    months = sales.select(month_start("InvoiceDate").alias("month")).distinct()
    numbered = months.withColumn("n", F.row_number().over(Window.orderBy("month")))
    spent = (
        sales.groupBy("CustomerId", month_start("InvoiceDate").alias("month"))
        .agg(F.coalesce(F.sum("TotalSales"), F.lit(0)).alias("amount"))
        .join(F.broadcast(numbered), "month")
    )
    own = Window.partitionBy("CustomerId").orderBy("n")
    steps = spent.select(
        "n", "amount", F.lag("n").over(own).alias("n_before"), F.lag("amount").over(own).alias("before"), F.lead("n").over(own).alias("n_after")
    )
    change = F.col("amount") - F.col("before")
    stayed = F.col("n_before") == F.col("n") - 1
    part = lambda n, name, amount: F.struct(n.alias("n"), F.lit(name).alias("part"), amount.cast("decimal(31,2)").alias("amount"))
    kind = (
        F.when(F.col("n_before").isNull(), part(F.col("n"), "NewSales", F.col("amount")))
        .when(~stayed, part(F.col("n"), "ReturnedSales", F.col("amount")))
        .when(change > 0, part(F.col("n"), "IncreasedSales", change))
        .otherwise(part(F.col("n"), "DecreasedSales", change))
    )
    after = F.col("n") + 1
    left = F.coalesce(F.col("n_after") > after, F.lit(True))
    parts = steps.select(F.explode(F.array(
        kind,
        part(F.col("n"), "CurrentSales", F.col("amount")),
        part(after, "PreviousSales", F.col("amount")),
        part(after, "LostSales", F.when(left, -F.col("amount"))),
    )).alias("p")).select("p.*")
    names = ["PreviousSales", "NewSales", "ReturnedSales", "IncreasedSales", "DecreasedSales", "LostSales", "CurrentSales"]
    total = lambda name: F.coalesce(F.sum(F.when(F.col("part") == name, F.col("amount"))), F.lit(0)).cast("decimal(31,2)").alias(name)
    return (
        parts.groupBy("n").agg(*map(total, names)).join(F.broadcast(numbered), "n")
        .select(F.year("month").alias("Year"), F.month("month").alias("Month"), *names)
        .orderBy("Year", "Month")
    )
