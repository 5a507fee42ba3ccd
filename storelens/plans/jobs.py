"""Runnable jobs: each reads the source tables under a folder, runs one operator and returns
its result as a DataFrame (jobs that write also write, then return what they wrote).

Every job has the signature ``job(spark, location, **parameters)``; ``location`` is the
folder holding one Parquet table per source table. Jobs that write take a ``target``
folder; without one they write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import DEFAULT_AS_OF
from storelens.functions.expressions import DateLike
from storelens.operators import (
    approximate, audits, baskets, customers, late_invoices, lifecycle, models, products, quality, sales,
)
from storelens.plans import incremental, refresh
from storelens.plans.workspace import fresh_dir
from storelens.sources import schemas, sinks, validation
from storelens.sources.tables import Tables, read_table
from storelens.streaming import appends as stream_appends
from storelens.streaming import checks as stream_checks
from storelens.streaming import sales as stream_sales


def _tables(spark: SparkSession, location: str) -> Tables:
    return Tables.at(spark, location)


def _sales(spark: SparkSession, location: str, as_of: DateLike) -> DataFrame:
    return sales.sales_lines(_tables(spark, location), as_of)


def _snapshot(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    folder = target or fresh_dir(spark, "warehouse")
    path = f"{folder.rstrip('/')}/{name}"
    sinks.write_snapshot(df, path)
    return spark.read.parquet(path)


# Snapshots ---------------------------------------------------------------------------------


def sales_detail_refresh(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Rebuild the ``sales_detail`` snapshot under ``target`` and return it."""
    return _snapshot(spark, sales.sales_detail(_tables(spark, location), as_of), "sales_detail", target)


def customer_summary_refresh(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Rebuild the ``customers_summary`` snapshot under ``target`` and return it."""
    summary = customers.customer_summary(_tables(spark, location), as_of)
    return _snapshot(spark, summary, "customers_summary", target)


def product_summary_refresh(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ``products_summary`` snapshot under ``target`` and return it."""
    summary = products.product_summary(_tables(spark, location))
    return _snapshot(spark, summary, "products_summary", target)


def customer_summary_corrected(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """The customer summary with the support agent's own name in EmployeeName."""
    return customers.customer_summary(_tables(spark, location), as_of, corrected=True)


def product_summary_corrected(spark: SparkSession, location: str) -> DataFrame:
    """The product summary with TotalInvoices counting distinct invoices, not lines."""
    return products.product_summary(_tables(spark, location), corrected=True)


def customer_status(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, churn_months: int = 6
) -> DataFrame:
    """Active-or-churn status and last purchase of each summarized customer."""
    return customers.customer_status(_tables(spark, location), as_of, churn_months)


def track_playlists(spark: SparkSession, location: str) -> DataFrame:
    """Per track, the distinct names of its playlists as one comma-separated text."""
    return products.track_playlists(_tables(spark, location))


def preview_table(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, n: int = 10
) -> DataFrame:
    """The first ``n`` rows of the sales detail by InvoiceLineId."""
    return sales.preview(sales.sales_detail(_tables(spark, location), as_of), "InvoiceLineId", n)


def sales_detail_month_partitions(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Write the sales detail as one folder per year and month; report the rows in each."""
    path = f"{(target or fresh_dir(spark, 'warehouse')).rstrip('/')}/sales_detail_by_month"
    sinks.write_month_partitions(sales.sales_detail(_tables(spark, location), as_of), path)
    written = spark.read.parquet(path)
    return written.groupBy(F.col("Year").cast("int").alias("Year"), F.col("Month").cast("int").alias("Month")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# Sales reports -----------------------------------------------------------------------------


def monthly_sales(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, distinct tracks and distinct customers per month of the sales detail."""
    return sales.monthly_sales(_sales(spark, location, as_of))


def month_over_month_report(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Each monthly measure beside its value for the previous month with sales."""
    return sales.month_over_month(_sales(spark, location, as_of))


def customer_cohorts(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Per sales line, the buyer's first-purchase month and whole months since then."""
    return sales.customer_cohorts(_sales(spark, location, as_of))


def cohort_retention_report(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Distinct customers per first-purchase month and months since the first purchase."""
    return sales.cohort_retention(_sales(spark, location, as_of))


def cohort_revenue_retention(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Customers and revenue per first-purchase month and months since the first purchase."""
    return sales.cohort_revenue_retention(_sales(spark, location, as_of))


def period_retention(
    spark: SparkSession,
    location: str,
    as_of: DateLike = DEFAULT_AS_OF,
    base: tuple[DateLike, DateLike] = ("2021-01-01", "2021-01-31"),
    later: tuple[DateLike, DateLike] = ("2021-04-01", "2021-04-30"),
) -> DataFrame:
    """Customers who bought in both of two date ranges."""
    return sales.period_retention(_sales(spark, location, as_of), base, later)


def revenue_by_genre_month(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Lines, quantity and revenue per month and genre."""
    t = _tables(spark, location)
    return products.revenue_by_genre_month(t, sales.sales_lines(t, as_of))


def top_artists_by_revenue(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """The k artists with the highest credited revenue."""
    t = _tables(spark, location)
    return products.top_artists_by_revenue(t, sales.sales_lines(t, as_of), k)


def top_tracks_per_month(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """The k best-selling tracks by revenue in each month."""
    return products.top_tracks_per_month(_sales(spark, location, as_of), k)


def customer_rfm_values(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Recency, frequency and monetary value of each buying customer."""
    return customers.customer_rfm_values(_sales(spark, location, as_of), as_of)


def playlist_summary(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Per playlist, its existing tracks and the revenue of their sales lines."""
    t = _tables(spark, location)
    return products.playlist_summary(t, sales.sales_lines(t, as_of))


def revenue_rollup_country_genre(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Revenue by country and genre with country subtotals and a grand total."""
    return products.revenue_rollup_country_genre(_sales(spark, location, as_of))


def purchase_intervals(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Per repeat customer, the mean and longest gap in days between purchases."""
    return customers.purchase_intervals(_sales(spark, location, as_of))


def media_type_sales_share(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Revenue per media type and its share of all revenue."""
    t = _tables(spark, location)
    return products.media_type_sales_share(t, sales.sales_lines(t, as_of))


def first_purchase_tracks(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Per track, the customers whose first purchase included it."""
    return products.first_purchase_tracks(_sales(spark, location, as_of))


def support_rep_performance(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Customers, buyers, invoices and revenue per support agent."""
    t = _tables(spark, location)
    return customers.support_rep_performance(t, sales.sales_lines(t, as_of))


def revenue_by_country(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Buyers, invoices and revenue per customer country."""
    return customers.revenue_by_country(_sales(spark, location, as_of))


def duplicate_customer_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Customers sharing a trimmed, case-folded e-mail address with another id."""
    return customers.duplicate_customer_candidates(_tables(spark, location).patron)


# Quality checks ----------------------------------------------------------------------------


def check_album_artists(spark: SparkSession, location: str) -> DataFrame:
    """Quality check: album ids credited to more than one artist."""
    return quality.check_album_artists(_tables(spark, location).album)


def check_missing_album(spark: SparkSession, location: str) -> DataFrame:
    """Quality check: tracks without an album id."""
    return quality.check_missing_album(_tables(spark, location).track)


def check_missing_media_type(spark: SparkSession, location: str) -> DataFrame:
    """Quality check: tracks without a media type id."""
    return quality.check_missing_media_type(_tables(spark, location).track)


def check_missing_genre(spark: SparkSession, location: str) -> DataFrame:
    """Quality check: tracks without a genre id."""
    return quality.check_missing_genre(_tables(spark, location).track)


def check_missing_artist(spark: SparkSession, location: str) -> DataFrame:
    """Quality check: distinct album rows without an artist id."""
    return quality.check_missing_artist(_tables(spark, location).album)


def check_invoice_totals(spark: SparkSession, location: str) -> DataFrame:
    """Quality check: invoices whose Total differs from the sum of their lines."""
    return quality.check_invoice_totals(_tables(spark, location))


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """The six quality check results as one six-row table."""
    return quality.quality_report(_tables(spark, location))


def invoice_total_discrepancies(spark: SparkSession, location: str) -> DataFrame:
    """Each invoice whose Total differs from its lines, with both amounts."""
    return quality.invoice_total_discrepancies(_tables(spark, location))


def dropped_rows_report(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Source rows each snapshot leaves out, by the first reason that applies."""
    return quality.dropped_rows_report(_tables(spark, location), as_of)


def dangling_track_references(spark: SparkSession, location: str) -> DataFrame:
    """Tracks whose set album, media type or genre id names no row."""
    return quality.dangling_track_references(_tables(spark, location))


def duplicate_line_rows(spark: SparkSession, location: str) -> DataFrame:
    """Invoice line rows delivered more than once, with their copy counts."""
    return quality.duplicate_line_rows(_tables(spark, location).invoiceline)


def orphan_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    """Distinct invoice lines whose invoice does not exist."""
    return quality.orphan_invoice_lines(_tables(spark, location))


# Audits ------------------------------------------------------------------------------------


def customers_with_unknown_rep(spark: SparkSession, location: str) -> DataFrame:
    """Customers whose support agent id is NOT IN the employee ids."""
    return audits.customers_with_unknown_rep(_tables(spark, location))


def customers_without_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Customers whose id is NOT IN the invoices' customer ids."""
    return audits.customers_without_invoices(_tables(spark, location))


def customers_never_invoiced(spark: SparkSession, location: str) -> DataFrame:
    """Customers with no invoice, ignoring invoices without a customer."""
    return audits.customers_never_invoiced(_tables(spark, location))


def distinct_quantities(spark: SparkSession, location: str) -> DataFrame:
    """The distinct quantities on invoice lines."""
    return audits.distinct_quantities(_tables(spark, location).invoiceline)


def unsold_tracks(spark: SparkSession, location: str) -> DataFrame:
    """Tracks whose id is NOT IN the invoice lines' track ids."""
    return audits.unsold_tracks(_tables(spark, location))


def tracks_with_multiple_prices(spark: SparkSession, location: str) -> DataFrame:
    """Tracks sold at more than one unit price, with the number of prices."""
    return audits.tracks_with_multiple_prices(_tables(spark, location).invoiceline)


def track_price_list(spark: SparkSession, location: str) -> DataFrame:
    """Per sold track, its distinct prices in ascending order as text."""
    return audits.track_price_list(_tables(spark, location).invoiceline)


def tracks_in_multiple_playlists(spark: SparkSession, location: str) -> DataFrame:
    """Tracks on more than one playlist, with the number of playlists."""
    return audits.tracks_in_multiple_playlists(_tables(spark, location).playlisttrack)


def tracks_without_playlist(spark: SparkSession, location: str) -> DataFrame:
    """Tracks with no playlist entry."""
    return audits.tracks_without_playlist(_tables(spark, location))


def tracks_without_playlist_null_aware(spark: SparkSession, location: str) -> DataFrame:
    """Tracks whose id is NOT IN the playlist entries' track ids."""
    return audits.tracks_without_playlist_null_aware(_tables(spark, location))


def orphan_playlist_entries(spark: SparkSession, location: str) -> DataFrame:
    """The playlist id of each playlist entry whose playlist does not exist."""
    return audits.orphan_playlist_entries(_tables(spark, location))


def reconcile_customer_summary(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Customers whose summary row matches a recomputation from the sources."""
    t = _tables(spark, location)
    return audits.reconcile_customer_summary(t, customers.customer_summary(t, as_of), as_of)


def customer_total_sales(spark: SparkSession, location: str, customer_id: int = 4) -> DataFrame:
    """One customer's revenue over all invoices at any date."""
    return audits.customer_total_sales(_tables(spark, location), customer_id)


def reconcile_product_count(spark: SparkSession, location: str) -> DataFrame:
    """Track rows beside product summary rows."""
    t = _tables(spark, location)
    return audits.reconcile_product_count(t.track, products.product_summary(t))


# Customers over time, late invoices and alerts ---------------------------------------------


def customer_status_history(
    spark: SparkSession, location: str, from_date: DateLike = "2018-01-01", as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """The periods in which each customer was active or churned."""
    return lifecycle.customer_status_history(_tables(spark, location), from_date, as_of)


def customer_survival(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """The share of buyers still buying so many months after their first purchase."""
    return lifecycle.customer_survival(_tables(spark, location), as_of)


def sales_change_drivers(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Each month's change in revenue by new, returned, growing, shrinking and lost customers."""
    return lifecycle.sales_change_drivers(_sales(spark, location, as_of))


def backdated_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Invoices loaded after the month they are dated in was reported."""
    return late_invoices.backdated_invoices(_tables(spark, location))


def monthly_sales_restatement(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue as reported, what late invoices added since, and the revenue now."""
    return late_invoices.monthly_sales_restatement(_tables(spark, location), as_of)


def quality_alerts(spark: SparkSession, location: str, w: int = 30, z: float = 3.0) -> DataFrame:
    """Logged check results that jumped above the ``w`` results before them."""
    return quality.quality_alerts(read_table(spark, location, "logs", schemas.LOGS), w, z)


def merge_duplicate_customers(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write patron and invoice with each person as one customer; returns who was merged."""
    return incremental.merge_duplicate_customers(_tables(spark, location), target or fresh_dir(spark, "warehouse"))


def sales_report_pack(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Store the sales detail and three reports made from the stored copy; returns the number of
    rows and a control total per table."""
    return refresh.sales_report_pack(_tables(spark, location), target or fresh_dir(spark, "warehouse"), as_of)


# Sketches and samples ----------------------------------------------------------------------


def approx_track_buyers(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct buyers per track (HLL sketch)."""
    return approximate.approx_track_buyers(_sales(spark, location, as_of))


def approx_monthly_customers(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Estimated distinct customers per month (HLL sketch)."""
    return approximate.approx_monthly_customers(_sales(spark, location, as_of))


def approx_period_retention(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Estimated customers who bought in both of any two months, from stored monthly summaries."""
    summaries = approximate.monthly_buyers(_sales(spark, location, as_of))
    return approximate.approx_period_retention(_snapshot(spark, summaries, "monthly_buyers", target))


def invoice_total_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals per year."""
    return approximate.invoice_total_quantiles(_tables(spark, location).invoice)


def heavy_hitter_tracks(spark: SparkSession, location: str, phi: float = 0.01) -> DataFrame:
    """Tracks on more than a share ``phi`` of all invoice lines, with line counts."""
    return approximate.heavy_hitter_tracks(_tables(spark, location).invoiceline, phi)


def sampled_revenue_by_genre(
    spark: SparkSession,
    location: str,
    as_of: DateLike = DEFAULT_AS_OF,
    fraction: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Revenue per genre estimated from a seeded Bernoulli sample of the sales lines.

    The draw depends on InvoiceLineId only, so it is applied to the invoice lines before the
    joins: the sales detail is then built for the sample alone.
    """
    t = _tables(spark, location)
    sampled = t.replace(invoiceline=t.invoiceline.where(approximate.keep_sample("InvoiceLineId", fraction, seed)))
    return approximate.sampled_revenue_by_genre(sales.sales_lines(sampled, as_of), fraction)


# Loading and appending ---------------------------------------------------------------------


def source_load_validation(spark: SparkSession, location: str, quarantine: str | None = None) -> DataFrame:
    """Validate every source table; bad rows go to ``quarantine`` (one folder per table)."""
    folder = quarantine or fresh_dir(spark, "quarantine")
    return validation.validate_sources(spark, location, folder)


def append_keyed_rows(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append the ``new_invoiceline`` batch to the invoice lines with fresh InvoiceLineIds.

    The new ids run from one after the largest id in ``invoiceline`` (and in ``target``, when
    it already holds rows) upward, one per batch row. Pass the invoice line table's own
    folder as ``target`` to append in place; by default the keyed rows go to a new folder.
    Returns the rows appended. One writer at a time per target.
    """
    t = _tables(spark, location)
    folder = target or f"{fresh_dir(spark, 'warehouse')}/invoiceline"
    return sinks.append_with_new_keys(
        t.new_invoiceline, folder, "InvoiceLineId", schemas.INVOICELINE, existing=t.invoiceline
    )


# Baskets and graphs ------------------------------------------------------------------------


def basket_track_pairs(spark: SparkSession, location: str, min_support: int = 20) -> DataFrame:
    """Track pairs bought together on at least ``min_support`` invoices."""
    return baskets.basket_track_pairs(_tables(spark, location).invoiceline, min_support)


def frequent_track_sets(spark: SparkSession, location: str, min_share: float = 0.001) -> DataFrame:
    """Track sets contained in at least a share ``min_share`` of all baskets."""
    return baskets.frequent_track_sets(_tables(spark, location).invoiceline, min_share)


def track_copurchase_components(spark: SparkSession, location: str, min_support: int = 5) -> DataFrame:
    """Connected components of the co-purchase graph."""
    return baskets.track_copurchase_components(_tables(spark, location).invoiceline, min_support)


def track_copurchase_rank(spark: SparkSession, location: str, min_support: int = 5) -> DataFrame:
    """PageRank of each track in the weighted co-purchase graph."""
    return baskets.track_copurchase_rank(_tables(spark, location).invoiceline, min_support)


# Models ------------------------------------------------------------------------------------


def churn_prediction(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's probability of buying nothing in the six months after the cutoff."""
    return models.churn_prediction(_tables(spark, location), as_of)


def customer_segments(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """Buying customers grouped by recency, frequency and spend."""
    return models.customer_segments(_sales(spark, location, as_of), as_of, k)


def track_recommendations(spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Up to k tracks per customer that the customer has not bought."""
    return models.track_recommendations(_sales(spark, location, as_of), k)


def monthly_revenue_forecast(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, horizon: int = 6
) -> DataFrame:
    """Monthly revenue with fitted values and a forecast of the next months."""
    return models.monthly_revenue_forecast(_sales(spark, location, as_of), horizon, as_of)


def invoice_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Per invoice, how unusual its amount, line mix and timing are, with an alert flag."""
    return models.invoice_anomaly_scores(_tables(spark, location))


def genre_prediction(spark: SparkSession, location: str) -> DataFrame:
    """A suggested genre for each track without one."""
    return models.genre_prediction(_tables(spark, location))


# Streams -----------------------------------------------------------------------------------


def streaming_sales_detail(
    spark: SparkSession,
    location: str,
    as_of: DateLike = DEFAULT_AS_OF,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the sales detail from a stream of invoice line files; returns the sink."""
    folder = target or fresh_dir(spark, "stream")
    return stream_sales.stream_sales_detail(spark, location, folder, as_of, max_files_per_trigger)


def streaming_monthly_sales(
    spark: SparkSession,
    location: str,
    as_of: DateLike = DEFAULT_AS_OF,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain monthly sales from a stream of invoice line files; returns current figures."""
    folder = target or fresh_dir(spark, "stream")
    return stream_sales.stream_monthly_sales(spark, location, folder, as_of, max_files_per_trigger)


def streaming_invoice_total_check(
    spark: SparkSession, location: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flag invoices whose Total disagrees with their lines as both arrive as streams."""
    folder = target or fresh_dir(spark, "stream")
    return stream_checks.stream_invoice_total_check(spark, location, folder, max_files_per_trigger)


def streaming_new_line_append(
    spark: SparkSession, location: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append arriving new invoice lines with fresh InvoiceLineIds; returns the rows appended."""
    folder = target or f"{fresh_dir(spark, 'stream')}/invoiceline"
    return stream_appends.stream_new_line_append(spark, location, folder, max_files_per_trigger)


def streaming_quality_counts(
    spark: SparkSession, location: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the three missing-id track checks current as track rows stream in."""
    folder = target or fresh_dir(spark, "stream")
    return stream_checks.stream_quality_counts(spark, location, folder, max_files_per_trigger)


# The daily batch ---------------------------------------------------------------------------


def latest_quality_log(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    """The ``n`` newest rows of the quality log, newest first."""
    return sinks.latest_log_rows(read_table(spark, location, "logs", check=False), n)


def daily_refresh(
    spark: SparkSession, location: str, as_of: DateLike = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Log the six checks and rebuild the three snapshots; returns rows per table written."""
    return refresh.daily_refresh(spark, location, target or fresh_dir(spark, "warehouse"), as_of)


def quality_log_append(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append the six check results to the quality log; returns the rows appended."""
    return refresh.log_quality_checks(spark, location, target or fresh_dir(spark, "warehouse"))
