"""A hand-built store whose every answer is worked out by hand.

All names, dates and amounts below are made up for the test. Columns a row does not list
are null. The snapshot date is 2021-08-31, so the churn cutoff is 2021-02-28.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from storelens.operators import audits, quality, sales
from storelens.sources import schemas
from storelens.sources.tables import Tables

AS_OF = "2021-08-31"


def frame(spark, schema, rows):
    """A DataFrame of ``schema`` from partial rows given as dicts."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def d(text):
    return Decimal(text)


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def base(spark):
    return {
        "employee": [dict(EmployeeId=1, FirstName="Eve", LastName="Rep")],
        "patron": [
            dict(CustomerId=1, FirstName="Ann", LastName="A", SupportRepId=1),
            dict(CustomerId=2, FirstName="Bo", LastName=None, SupportRepId=1),
            dict(CustomerId=3, FirstName="Cy", LastName="C", SupportRepId=1),
            dict(CustomerId=4, FirstName="Di", LastName="D", SupportRepId=1),
            dict(CustomerId=5, FirstName="Ed", LastName="E", SupportRepId=None),
            dict(CustomerId=6, FirstName="Flo", LastName="F", SupportRepId=99),
        ],
        "invoice": [
            dict(InvoiceId=10, CustomerId=1, InvoiceDate=ts("2021-01-31"), Total=d("3.97")),
            dict(InvoiceId=11, CustomerId=1, InvoiceDate=ts("2021-02-28"), Total=d("1.99")),
            dict(InvoiceId=12, CustomerId=2, InvoiceDate=ts("2021-01-20"), Total=d("9.99")),
            dict(InvoiceId=13, CustomerId=4, InvoiceDate=ts("2021-09-01"), Total=d("0.99")),
            dict(InvoiceId=14, CustomerId=5, InvoiceDate=ts("2021-01-20"), Total=None),
            dict(InvoiceId=15, CustomerId=5, InvoiceDate=ts("2021-04-10"), Total=d("1.29")),
            dict(InvoiceId=16, CustomerId=2, InvoiceDate=ts("2021-02-27"), Total=d("5.00")),
        ],
        "invoiceline": [
            dict(InvoiceLineId=100, InvoiceId=10, TrackId=1, UnitPrice=d("0.99"), Quantity=1),
            dict(InvoiceLineId=101, InvoiceId=10, TrackId=1, UnitPrice=d("0.99"), Quantity=1),
            dict(InvoiceLineId=102, InvoiceId=10, TrackId=2, UnitPrice=d("1.99"), Quantity=1),
            dict(InvoiceLineId=103, InvoiceId=11, TrackId=2, UnitPrice=d("1.99"), Quantity=1),
            dict(InvoiceLineId=104, InvoiceId=12, TrackId=1, UnitPrice=d("0.99"), Quantity=2),
            dict(InvoiceLineId=105, InvoiceId=13, TrackId=1, UnitPrice=d("0.99"), Quantity=1),
            dict(InvoiceLineId=106, InvoiceId=14, TrackId=4, UnitPrice=d("0.99"), Quantity=1),
            dict(InvoiceLineId=107, InvoiceId=15, TrackId=1, UnitPrice=d("1.29"), Quantity=1),
        ],
        "track": [
            dict(TrackId=1, Name="T1", AlbumId=1, MediaTypeId=1, GenreId=1, Milliseconds=2500, UnitPrice=d("0.99")),
            dict(TrackId=2, Name="T2", AlbumId=1, MediaTypeId=1, GenreId=1, Milliseconds=187250, UnitPrice=d("1.99")),
            dict(TrackId=3, Name="T3", AlbumId=1, MediaTypeId=1, GenreId=1, Milliseconds=1499, UnitPrice=d("0.99")),
            dict(TrackId=4, Name="T4", Milliseconds=1000, UnitPrice=d("0.99")),
            dict(TrackId=5, Name="T5", AlbumId=2, MediaTypeId=1, GenreId=1, Milliseconds=1000, UnitPrice=d("0.99")),
        ],
        "album": [
            dict(AlbumId=1, Title="One", ArtistId=1),
            dict(AlbumId=2, Title="Two", ArtistId=None),
            dict(AlbumId=3, Title="Three", ArtistId=1),
            dict(AlbumId=3, Title="Three", ArtistId=2),
        ],
        "artist": [dict(ArtistId=1, Name="X"), dict(ArtistId=2, Name="Y")],
        "mediatype": [dict(MediaTypeId=1, Name="MP3")],
        "genre": [dict(GenreId=1, Name="Rock")],
        "playlist": [dict(PlaylistId=1, Name="Music"), dict(PlaylistId=2, Name="Music"), dict(PlaylistId=3, Name="Gym")],
        "playlisttrack": [
            dict(PlaylistId=1, TrackId=1), dict(PlaylistId=2, TrackId=1),
            dict(PlaylistId=3, TrackId=1), dict(PlaylistId=9, TrackId=2),
        ],
    }


def tables(spark, rows, **changes):
    merged = {**rows, **changes}
    return Tables({name: frame(spark, schemas.SOURCES[name], r) for name, r in merged.items()})


@pytest.fixture(scope="module")
def t(spark, base):
    return tables(spark, base)


def test_sales_detail_and_months(t):
    detail = sales.sales_detail(t, AS_OF)
    rows = detail.collect()
    assert sorted(r.InvoiceLineId for r in rows) == [100, 101, 102, 103, 104, 106, 107]
    assert sum(r.TotalSales for r in rows) == d("10.22")
    months = [(r.Month, r.TotalSales, r.TotalTracks, r.TotalCustomers) for r in sales.monthly_sales(detail).collect()]
    assert months == [(1, d("6.94"), 3, 3), (2, d("1.99"), 1, 1), (4, d("1.29"), 1, 1)]
    mom = sales.month_over_month(detail).collect()
    assert mom[0].PreviousMonthSales is None
    assert (mom[2].PreviousMonthSales, mom[2].PreviousMonthTrack, mom[2].PreviousMonthCustomers) == (d("1.99"), 1, 1)


def test_cohorts(t):
    detail = sales.sales_detail(t, AS_OF)
    assert [tuple(r) for r in sales.cohort_retention(detail).collect()] == [("2021-Jan", 0, 3), ("2021-Jan", 2, 1)]
    assert sales.period_retention(detail, ("2021-01-01", "2021-01-31"), ("2021-04-01", "2021-04-30")).first().Total == 1


def test_quality_checks(t):
    report = {r.Checktype: r.result for r in quality.quality_report(t).collect()}
    assert report == {label: 1 for label in quality.CHECK_ORDER}
    assert [r.InvoiceId for r in quality.invoice_total_discrepancies(t).collect()] == [12]


def test_not_in_null_rules(spark, base):
    orphan_invoice = dict(InvoiceId=17, CustomerId=None, InvoiceDate=ts("2021-03-01"), Total=d("1.00"))
    with_null = tables(spark, base, invoice=base["invoice"] + [orphan_invoice])
    assert audits.customers_without_invoices(with_null).count() == 0
    assert audits.customers_never_invoiced(with_null).count() == 2
    no_staff = tables(spark, base, employee=[])
    assert audits.customers_with_unknown_rep(no_staff).count() == 6


def test_cutoff_is_midnight(spark, base):
    def moved(when):
        invoices = [dict(r, InvoiceDate=ts(when)) if r["InvoiceId"] == 13 else r for r in base["invoice"]]
        lines = sales.sales_detail(tables(spark, base, invoice=invoices), AS_OF).collect()
        return 105 in {r.InvoiceLineId for r in lines}

    assert moved("2021-08-31 00:00:00")
    assert not moved("2021-08-31 10:00:00")


def test_empty_track_table_gives_null_checks(spark, base):
    empty = tables(spark, base, track=[])
    got = {r.Checktype: r.result for r in quality.quality_report(empty).collect()}
    assert got["Album_missing"] is None and got["MediaType_missing"] is None and got["Genre_missing"] is None


def test_whole_months(spark):
    from storelens.functions.expressions import whole_months

    cases = [
        ("2021-01-15 00:00:00", "2021-02-15 00:00:00", 1),
        ("2021-01-31 00:00:00", "2021-02-28 00:00:00", 0),
        ("2021-01-20 00:00:00", "2021-04-10 00:00:00", 2),
        ("2021-01-15 12:00:00", "2021-02-15 06:00:00", 0),
        ("2021-01-31 12:00:00", "2021-03-01 06:00:00", 1),
    ]
    df = spark.createDataFrame([Row(a=ts(a), b=ts(b)) for a, b, _ in cases], "a timestamp_ntz, b timestamp_ntz")
    got = [r.m for r in df.select(whole_months("a", "b").alias("m")).collect()]
    assert got == [m for _, _, m in cases]


def _append(spark, base_rows, name, new_rows, key):
    """Write a table, append ``new_rows`` (without keys) with fresh keys, read it back."""
    import tempfile

    from storelens.sources.sinks import append_with_new_keys

    path = tempfile.mkdtemp(prefix=f"{name}-") + f"/{name}"
    schema = schemas.SOURCES[name]
    frame(spark, schema, base_rows).write.parquet(path)
    added = append_with_new_keys(frame(spark, schema, new_rows), path, key, schema)
    return spark.read.parquet(path), added.collect()


def test_inserted_line_unbalances_its_invoice(spark, base):
    line = dict(InvoiceId=10, TrackId=2, UnitPrice=d("0.99"), Quantity=1)
    lines, added = _append(spark, base["invoiceline"], "invoiceline", [line], "InvoiceLineId")
    assert [r.InvoiceLineId for r in added] == [108]
    t = tables(spark, base).replace(invoiceline=lines)
    assert sales.sales_detail(t, AS_OF).count() == 8
    assert quality.check_invoice_totals(t).first().result == 2


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_lost_and_repeated_lines(spark, base):
    orphan = dict(InvoiceLineId=108, InvoiceId=99, TrackId=1, UnitPrice=None, Quantity=1)
    unknown_track = dict(InvoiceLineId=109, InvoiceId=10, TrackId=66, UnitPrice=d("0.99"), Quantity=1)
    t = tables(spark, base, invoiceline=[*base["invoiceline"], orphan, orphan, orphan, unknown_track])
    assert rows_of(quality.orphan_invoice_lines(t).select("InvoiceLineId", "InvoiceId", "TrackId", "UnitPrice", "Quantity")) == [(108, 99, 1, None, 1)]
    assert rows_of(quality.duplicate_line_rows(t.invoiceline)) == [(108, 99, 1, None, 1, 3)]
    lost = {(r.snapshot, r.reason): r.rows for r in quality.dropped_rows_report(t, AS_OF).collect()}
    assert len(lost) == 10 and {k: n for k, n in lost.items() if n} == {
        ("customers_summary", "agent missing"): 2, ("customers_summary", "only future invoices"): 1,
        ("products_summary", "album missing"): 1, ("products_summary", "artist missing"): 1,
        ("sales_detail", "invoice missing"): 1, ("sales_detail", "track missing"): 1, ("sales_detail", "after as_of"): 1}


def test_dangling_references_are_set_but_unknown(spark, base):
    ids = [(1, 9, 1, 1), (2, None, None, None), (3, 1, 8, 7), (4, 1, 1, 1)]
    tracks = [dict(TrackId=i, AlbumId=a, MediaTypeId=m, GenreId=g) for i, a, m, g in ids]
    assert rows_of(quality.dangling_track_references(tables(spark, base, track=tracks))) == [(1, True, False, False), (3, False, True, True)]
