"""Audits and reconciliations: checks of the inputs' assumptions and of the snapshots.

Several audits follow SQL's ``NOT IN`` rules on purpose (an empty subquery keeps every row,
a null in it keeps none); :func:`storelens.functions.joins.not_in` implements them without
broadcasting a fact table's keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens import DEFAULT_AS_OF
from storelens.functions.expressions import DateLike, line_amount, midnight
from storelens.functions.joins import not_in
from storelens.sources.tables import Tables

PATRON_COLUMNS = [
    "CustomerId", "FirstName", "LastName", "Company", "Address", "City", "State", "Country",
    "PostalCode", "Phone", "Fax", "Email", "SupportRepId",
]


def customers_with_unknown_rep(t: Tables) -> DataFrame:
    """Customer rows whose SupportRepId is NOT IN the employee ids."""
    return not_in(t.patron, "SupportRepId", t.employee, "EmployeeId").select(*PATRON_COLUMNS)


def customers_without_invoices(t: Tables) -> DataFrame:
    """Customer rows whose CustomerId is NOT IN the invoices' customer ids (so a single invoice
    without a customer empties the result, as the source check did)."""
    return not_in(t.patron, "CustomerId", t.invoice, "CustomerId").select(*PATRON_COLUMNS)


def customers_never_invoiced(t: Tables) -> DataFrame:
    """Customer rows with no invoice at any date; invoices without a customer are ignored."""
    buyers = t.invoice.select("CustomerId").where(F.col("CustomerId").isNotNull()).distinct()
    return t.patron.join(buyers, "CustomerId", "left_anti").select(*PATRON_COLUMNS)


def distinct_quantities(invoiceline: DataFrame) -> DataFrame:
    """The distinct quantities on invoice lines, null included when it occurs."""
    return invoiceline.select("Quantity").distinct()


def unsold_tracks(t: Tables) -> DataFrame:
    """Track ids NOT IN the invoice lines' track ids (lines count at any date)."""
    return not_in(t.track.select("TrackId"), "TrackId", t.invoiceline, "TrackId")


def tracks_with_multiple_prices(invoiceline: DataFrame) -> DataFrame:
    """Track ids sold at more than one distinct non-null unit price, with that number."""
    return (
        invoiceline.groupBy("TrackId")
        .agg(F.count_distinct("UnitPrice").alias("up_count"))
        .where(F.col("up_count") > 1)
        .select(F.col("TrackId").alias("trackId"), "up_count")
    )


def track_price_list(invoiceline: DataFrame) -> DataFrame:
    """Per sold track id: its distinct non-null prices, ascending, as text like '0.99, 1.29'.

    Prices are de-duplicated per (track, price) before grouping, then sorted as decimals and
    only then written as text with their two decimals.
    """
    prices = invoiceline.select("TrackId", "UnitPrice").distinct()
    listed = prices.groupBy("TrackId").agg(F.array_sort(F.collect_list("UnitPrice")).alias("prices"))
    text = F.array_join(F.transform("prices", lambda p: p.cast("string")), ", ")
    return listed.select(
        F.col("TrackId").alias("trackId"),
        F.when(F.size("prices") > 0, text).alias("changed_UnitPrice"),
    )


def tracks_in_multiple_playlists(playlisttrack: DataFrame) -> DataFrame:
    """Track ids placed on more than one distinct playlist id, with that number."""
    return (
        playlisttrack.groupBy("TrackId")
        .agg(F.count_distinct("PlaylistId").alias("pcount"))
        .where(F.col("pcount") > 1)
        .select(F.col("TrackId").alias("trackId"), "pcount")
    )


def tracks_without_playlist(t: Tables) -> DataFrame:
    """Tracks with no playlist entry of equal TrackId (a plain anti join)."""
    entries = t.playlisttrack.select("TrackId").where(F.col("TrackId").isNotNull()).distinct()
    return t.track.select("TrackId").join(entries, "TrackId", "left_anti")


def tracks_without_playlist_null_aware(t: Tables) -> DataFrame:
    """Track ids NOT IN the playlist entries' track ids."""
    return not_in(t.track.select("TrackId"), "TrackId", t.playlisttrack, "TrackId")


def orphan_playlist_entries(t: Tables) -> DataFrame:
    """The PlaylistId of each distinct playlist entry whose id is NOT IN the playlist ids."""
    entries = t.playlisttrack.select("PlaylistId", "TrackId").distinct()
    return not_in(entries, "PlaylistId", t.playlist, "PlaylistId").select("PlaylistId")


def reconcile_customer_summary(
    t: Tables, summary: DataFrame, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    """Customers whose summary row matches revenue, invoices and tracks recomputed from the
    sources over invoices dated strictly before midnight of ``as_of`` that have lines."""
    invoices = t.invoice.where(F.col("InvoiceDate") < midnight(as_of)).select("InvoiceId", "CustomerId")
    recomputed = (
        t.lines()
        .join(invoices, "InvoiceId")
        .groupBy("CustomerId")
        .agg(
            F.sum(line_amount()).alias("iTotal"),
            F.count_distinct("InvoiceId").alias("invoices"),
            F.count_distinct("TrackId").alias("tracks"),
        )
    )
    return (
        recomputed.join(summary, "CustomerId")
        .where(
            (F.col("iTotal") == F.col("TotalSales"))
            & (F.col("invoices") == F.col("TotalInvoices"))
            & (F.col("tracks") == F.col("TotalTracks"))
        )
        .select(
            "iTotal",
            F.col("TotalSales").alias("csTotal"),
            "TotalTracks",
            "TotalInvoices",
            "CustomerId",
        )
    )


def customer_total_sales(t: Tables, customer_id: int = 4) -> DataFrame:
    """One customer's revenue over all their invoices at any date, as one row (null if none)."""
    invoices = t.invoice.where(F.col("CustomerId") == customer_id).select("InvoiceId")
    return (
        t.lines()
        .join(invoices, "InvoiceId", "left_semi")
        .agg(F.sum(line_amount()).alias("TotalSales"))
    )


def reconcile_product_count(track: DataFrame, summary: DataFrame) -> DataFrame:
    """The number of catalog track rows beside the number of product summary rows."""
    return summary.agg(F.count(F.lit(1)).alias("SummaryRows")).select(
        track.agg(F.count(F.lit(1))).scalar().alias("TrackRows"), "SummaryRows"
    )
