"""Status periods, late invoices, alerts and stored reports on small rows and against each other."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storelens.operators import approximate, late_invoices, lifecycle, quality, sales
from storelens.plans import jobs
from storelens.sources import schemas
from storelens.sources.tables import Tables

at, day = dt.datetime.fromisoformat, dt.date.fromisoformat


def table(spark, schema, *rows):
    """Made-up rows; columns that a row does not name are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def invoices(spark, *rows):
    return table(spark, schemas.INVOICE, *[dict(InvoiceId=i, CustomerId=c, InvoiceDate=at(d), Total=Decimal(1)) for i, c, d in rows])


@pytest.fixture(scope="module")
def store(spark):
    return Tables({
        "employee": table(spark, schemas.EMPLOYEE, dict(EmployeeId=1)),
        "patron": table(spark, schemas.PATRON, *[dict(CustomerId=i, FirstName="A", SupportRepId=1) for i in (1, 2, 3, 4)], dict(CustomerId=5, SupportRepId=9)),
        # 1: renews in time, lapses, comes back after midnight; 2: from a month's end; 3: only later; 4: never.
        "invoice": invoices(
            spark, (1, 1, "2020-01-10"), (2, 1, "2020-07-10"), (3, 1, "2021-03-01 09:00:00"), (4, 2, "2020-02-29"), (5, 3, "2022-01-01"), (6, 5, "2020-01-01"), (7, 1, "2020-01-10 12:00:00"),
        ),
    })


def test_status_periods(store):
    got = lifecycle.customer_status_history(store, "2020-01-01", "2021-06-30").collect()
    assert sorted(map(tuple, got)) == [
        (1, "active", day("2020-01-10"), day("2021-01-10")), (1, "active", day("2021-03-02"), day("2021-06-30")), (1, "churn", day("2021-01-11"), day("2021-03-01")),
        (2, "active", day("2020-02-29"), day("2020-08-31")), (2, "churn", day("2020-09-01"), day("2021-06-30")), (4, "churn", day("2020-01-01"), day("2021-06-30")),
    ]


def test_survival(store):
    got = [tuple(r) for r in lifecycle.customer_survival(store, "2021-06-30").collect()]
    # Customer 2 never came back; customer 1, still active, is known of until the end of 2020.
    assert got == [(0, 2, 1, 0, 0.5), (11, 1, 0, 1, 0.5)]


def test_backdated_invoices(spark):
    t = Tables({
        "invoice": invoices(spark, (1, 1, "2020-01-31 23:00:00"), (2, None, "2020-01-05"), (3, 1, "2020-01-05"), (4, 1, "2020-01-05"), (5, 1, "2020-04-01"), (6, 1, "2020-02-10")),
        "invoice_load": table(spark, schemas.INVOICE_LOAD, *[
            dict(InvoiceId=i, LoadedAt=d and at(d)) for i, d in [(1, "2020-02-01"), (2, "2020-02-01 00:00:01"), (3, None), (5, "2020-02-03"), (6, "2020-05-01"), (99, "2020-04-02")]
        ]),
    })
    got = {r.InvoiceId: (r.CustomerId, r.ReportedAt, r.days_late) for r in late_invoices.backdated_invoices(t).collect()}
    assert got == {2: (None, at("2020-02-01"), 27), 6: (1, at("2020-04-02"), 81)}


def test_alerts_do_not_depend_on_later_rows(spark):
    results = [5, 5, 5, 6, 5, 5, 5, 5, 50, 5, None, 7]
    log = table(spark, schemas.LOGS, *[dict(id=i, Checktype=kind, result=r, created_at=at("2020-01-01") + dt.timedelta(i)) for kind in ("a", "A") for i, r in enumerate(results)])
    alerts = lambda rows: sorted((r.Checktype, r.id, r.expected) for r in quality.quality_alerts(rows, w=3).collect())
    found = alerts(log)
    assert [x[:2] for x in found] == [("A", 3), ("A", 8), ("a", 3), ("a", 8)] and found[0][2] == 5
    assert alerts(log.where("id < 9")) == found
    assert alerts(log.where("id < 0")) == []


def test_shared_customers_of_two_months(spark, sf001):
    detail = sales.sales_detail(Tables.at(spark, sf001)).selectExpr("CustomerId", "trunc(InvoiceDate, 'month') m").distinct().collect()
    buyers = {}
    for row in detail:
        buyers.setdefault(row.m, set()).add(row.CustomerId)
    got = {(r.BaseMonth, r.LaterMonth): r.customers_estimate for r in jobs.approx_period_retention(spark, sf001).collect()}
    assert set(got) == {(a, b) for a in buyers for b in buyers if a < b}
    assert all(abs(n - len(buyers[a] & buyers[b])) <= 0.02 * len(buyers[a] | buyers[b]) + 1 for (a, b), n in got.items())


def test_sketches_of_many_customers_stay_small_and_close(spark):
    rows = spark.range(300_000).selectExpr("id CustomerId", "timestamp_ntz'2020-01-05' InvoiceDate").union(
        spark.range(200_000, 500_000).selectExpr("id", "timestamp_ntz'2020-03-31 10:00:00'")
    )
    months = approximate.monthly_buyers(rows)
    assert months.selectExpr("max(length(buyers))").first()[0] < 300_000
    assert abs(approximate.approx_period_retention(months).first().customers_estimate - 100_000) < 0.02 * 500_000
