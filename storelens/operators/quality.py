"""Data-quality checks: the six logged checks and the reports that explain their findings.

Every check returns exactly one ``(Checktype, result)`` row, even when the result is 0 or
the table is empty, so a run always logs all six. The labels are the audit log's keys and
must not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens import DEFAULT_AS_OF
from storelens.functions.expressions import DateLike, is_missing, line_amount, midnight
from storelens.sources.sinks import number_rows
from storelens.sources.tables import Tables

# The labels the checks log under, in the order a run logs them.
ALBUM_ARTISTS = "artist count"
ALBUM_MISSING = "Album_missing"
MEDIA_TYPE_MISSING = "MediaType_missing"
GENRE_MISSING = "Genre_missing"
ARTIST_MISSING = "artist_missing"
INVOICE_TOTALS = "discrepancies checks for sales between invoice line and invoice"
CHECK_ORDER = [ALBUM_ARTISTS, ALBUM_MISSING, MEDIA_TYPE_MISSING, GENRE_MISSING, ARTIST_MISSING, INVOICE_TOTALS]


def _one_row(label: str, result: F.Column, frame: DataFrame) -> DataFrame:
    return frame.agg(result.cast("bigint").alias("result")).select(
        F.lit(label).alias("Checktype"), "result"
    )


def _missing_count(column: str) -> F.Column:
    """Rows whose id is missing; a sum, so it is null on an empty table."""
    return F.sum(F.when(is_missing(column), 1).otherwise(0))


def check_album_artists(album: DataFrame) -> DataFrame:
    """Album ids whose rows name more than one distinct (non-null) artist id."""
    multi = (
        album.where(F.col("ArtistId").isNotNull())
        .groupBy("AlbumId")
        .agg(F.count_distinct("ArtistId").alias("artists"))
        .where(F.col("artists") > 1)
    )
    return _one_row(ALBUM_ARTISTS, F.count(F.lit(1)), multi)


def check_missing_album(track: DataFrame) -> DataFrame:
    return _one_row(ALBUM_MISSING, _missing_count("AlbumId"), track)


def check_missing_media_type(track: DataFrame) -> DataFrame:
    return _one_row(MEDIA_TYPE_MISSING, _missing_count("MediaTypeId"), track)


def check_missing_genre(track: DataFrame) -> DataFrame:
    return _one_row(GENRE_MISSING, _missing_count("GenreId"), track)


def check_missing_artist(album: DataFrame) -> DataFrame:
    """Distinct album rows without an artist id."""
    return _one_row(ARTIST_MISSING, _missing_count("ArtistId"), album.distinct())


def _line_totals(t: Tables) -> DataFrame:
    """Per invoice with lines: the exact sum of price times quantity over its distinct lines."""
    return t.lines().groupBy("InvoiceId").agg(
        F.sum(line_amount()).alias("LineTotal")
    )


def invoice_total_discrepancies(t: Tables) -> DataFrame:
    """Invoices whose recorded Total differs from the sum of their lines.

    Invoices without lines, with a null Total or with only null line amounts are skipped;
    lines without an invoice are ignored. The line sums are aggregated before the join, so
    the invoice table meets one row per invoice.
    """
    invoices = t.invoice.select("InvoiceId", "Total")
    return invoice_total_discrepancies_from(invoices.join(_line_totals(t), "InvoiceId"))


def invoice_total_discrepancies_from(totals: DataFrame) -> DataFrame:
    """From (InvoiceId, Total, LineTotal) per invoice with lines, those that disagree."""
    return totals.where(
        F.col("Total").isNotNull() & F.col("LineTotal").isNotNull() & (F.col("Total") != F.col("LineTotal"))
    ).select("InvoiceId", "Total", "LineTotal", (F.col("Total") - F.col("LineTotal")).alias("Difference"))


def check_invoice_totals(t: Tables) -> DataFrame:
    return _one_row(INVOICE_TOTALS, F.count(F.lit(1)), invoice_total_discrepancies(t))


def quality_report(t: Tables) -> DataFrame:
    """The six check results as one six-row table, in logging order.

    The three track checks share one scan and one aggregate, unpivoted into three rows.
    """
    track_checks = t.track.agg(
        _missing_count("AlbumId").cast("bigint").alias(ALBUM_MISSING),
        _missing_count("MediaTypeId").cast("bigint").alias(MEDIA_TYPE_MISSING),
        _missing_count("GenreId").cast("bigint").alias(GENRE_MISSING),
    ).unpivot([], [ALBUM_MISSING, MEDIA_TYPE_MISSING, GENRE_MISSING], "Checktype", "result")
    parts = [
        check_album_artists(t.album),
        track_checks,
        check_missing_artist(t.album),
        check_invoice_totals(t),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def dangling_track_references(t: Tables) -> DataFrame:
    """Tracks whose album, media type or genre id is set but names no existing row."""

    def known(table: DataFrame, key: str, flag: str) -> DataFrame:
        return table.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))

    flagged = (
        t.track.select("TrackId", "AlbumId", "MediaTypeId", "GenreId")
        .join(known(t.album, "AlbumId", "has_album"), "AlbumId", "left")
        .join(known(t.mediatype, "MediaTypeId", "has_media"), "MediaTypeId", "left")
        .join(known(t.genre, "GenreId", "has_genre"), "GenreId", "left")
        .select(
            "TrackId",
            (F.col("AlbumId").isNotNull() & F.col("has_album").isNull()).alias("bad_album"),
            (F.col("MediaTypeId").isNotNull() & F.col("has_media").isNull()).alias("bad_media_type"),
            (F.col("GenreId").isNotNull() & F.col("has_genre").isNull()).alias("bad_genre"),
        )
    )
    return flagged.where(F.col("bad_album") | F.col("bad_media_type") | F.col("bad_genre"))


def duplicate_line_rows(invoiceline: DataFrame) -> DataFrame:
    """Invoice line rows delivered more than once, with their number of copies.

    Rows are copies only when equal in every column; grouping treats nulls as equal.
    """
    columns = ["InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity"]
    return (
        invoiceline.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def orphan_invoice_lines(t: Tables) -> DataFrame:
    """Distinct invoice lines whose invoice does not exist."""
    return t.lines().join(
        t.invoice.select("InvoiceId"), "InvoiceId", "left_anti"
    ).select("InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity")


# (snapshot, reason) pairs in the order the reasons are tested.
DROP_REASONS = [
    ("customers_summary", "agent missing"),
    ("customers_summary", "only future invoices"),
    ("products_summary", "album missing"),
    ("products_summary", "media type missing"),
    ("products_summary", "genre missing"),
    ("products_summary", "artist missing"),
    ("sales_detail", "invoice missing"),
    ("sales_detail", "customer missing"),
    ("sales_detail", "track missing"),
    ("sales_detail", "after as_of"),
]


def _present(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _first_reason(*checks: tuple[F.Column, str]) -> F.Column:
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def dropped_rows_report(t: Tables, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Source rows each snapshot leaves out, counted by the first reason that applies.

    Every (snapshot, reason) pair is listed, zero included, so a loss that disappears is as
    visible as one that appears.
    """
    cut = midnight(as_of)

    agents = _present(t.employee, "EmployeeId", "agent")
    invoice_stats = (
        t.invoice.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(F.count_if(F.col("InvoiceDate") <= cut).alias("kept"))
    )
    customers = (
        t.patron.select("CustomerId", "SupportRepId")
        .join(agents, F.col("SupportRepId") == F.col("EmployeeId"), "left")
        .join(invoice_stats, "CustomerId", "left")
        .select(
            F.lit("customers_summary").alias("snapshot"),
            _first_reason(
                (F.col("agent").isNull(), "agent missing"),
                (F.col("kept") == 0, "only future invoices"),
            ).alias("reason"),
        )
    )

    artist_albums = (
        t.album.select("AlbumId", "ArtistId")
        .join(_present(t.artist, "ArtistId", "artist"), "ArtistId")
        .select("AlbumId")
        .distinct()
        .withColumn("credited", F.lit(True))
    )
    tracks = (
        t.track.select("TrackId", "AlbumId", "MediaTypeId", "GenreId")
        .join(_present(t.album, "AlbumId", "album"), "AlbumId", "left")
        .join(_present(t.mediatype, "MediaTypeId", "media"), "MediaTypeId", "left")
        .join(_present(t.genre, "GenreId", "genre"), "GenreId", "left")
        .join(artist_albums, "AlbumId", "left")
        .select(
            F.lit("products_summary").alias("snapshot"),
            _first_reason(
                (F.col("album").isNull(), "album missing"),
                (F.col("media").isNull(), "media type missing"),
                (F.col("genre").isNull(), "genre missing"),
                (F.col("credited").isNull(), "artist missing"),
            ).alias("reason"),
        )
    )

    invoices = (
        t.invoice.select("InvoiceId", "CustomerId", "InvoiceDate")
        .join(_present(t.patron, "CustomerId", "customer"), "CustomerId", "left")
        .withColumn("invoice", F.lit(True))
    )
    lines = (
        t.lines()
        .select("InvoiceId", "TrackId")
        .join(invoices, "InvoiceId", "left")
        .join(_present(t.track, "TrackId", "track"), "TrackId", "left")
        .select(
            F.lit("sales_detail").alias("snapshot"),
            _first_reason(
                (F.col("invoice").isNull(), "invoice missing"),
                (F.col("customer").isNull(), "customer missing"),
                (F.col("track").isNull(), "track missing"),
                (F.col("InvoiceDate") > cut, "after as_of"),
            ).alias("reason"),
        )
    )

    counted = (
        customers.unionByName(tracks)
        .unionByName(lines)
        .where(F.col("reason").isNotNull())
        .groupBy("snapshot", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    spark = t.patron.sparkSession
    pairs = spark.createDataFrame(DROP_REASONS, "snapshot string, reason string")
    return pairs.join(F.broadcast(counted), ["snapshot", "reason"], "left").select(
        "snapshot", "reason", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
    )


def quality_alerts(log: DataFrame, w: int = 30, z: float = 3.0) -> DataFrame:
    """Logged results above the mean of the ``w`` results before them by more than ``z`` deviations.

    Results of one check are compared in the order of their times, then ids; rows without a result
    or a time take no part, and a check's first ``w`` results are not judged. Rows are numbered in
    that order over all checks and cut into stretches of equal size, each with the ``w`` rows before
    it, so a check with a very long history is still shared among tasks.
    """
    order = ["Checktype", "created_at", "id"]
    known = log.where(F.col("result").isNotNull() & F.col("created_at").isNotNull()).select(*order, "result")
    size = max(100_000, w)
    rows = number_rows(known.repartitionByRange(*order), 0, "n").withColumn("stretch", F.floor(F.col("n") / size))
    earlier = rows.where(F.pmod("n", F.lit(size)) >= size - w).withColumn("stretch", F.col("stretch") + 1)
    rows = rows.withColumn("own", F.lit(True)).unionByName(earlier.withColumn("own", F.lit(False)))
    before = Window.partitionBy("Checktype", "stretch").orderBy("n").rowsBetween(-w, -1)
    judged = rows.select(
        "*", F.count("result").over(before).alias("seen"),
        F.avg("result").over(before).alias("expected"), F.stddev_pop("result").over(before).alias("deviation"),
    )
    high = F.col("result") > F.col("expected") + z * F.col("deviation")
    return judged.where(F.col("own") & (F.col("seen") == w) & high).select("id", "Checktype", "result", "created_at", "expected", "deviation")
