"""Date and text expressions the reports rely on."""

from __future__ import annotations

import datetime as dt

from storelens.functions.expressions import (
    cohort_label,
    epoch_seconds,
    full_name,
    midnight,
    month_start_text,
    months_before,
)


def test_date_expressions(spark):
    row = spark.range(1).select(
        months_before("2021-08-31", 6).alias("cut"),
        midnight("2021-08-31").alias("mid"),
        month_start_text(midnight("2021-08-31")).alias("start"),
        cohort_label(midnight("2021-01-15")).alias("label"),
        epoch_seconds(midnight("1970-01-02")).alias("secs"),
    ).first()
    assert row.cut == dt.datetime(2021, 2, 28)
    assert row.mid == dt.datetime(2021, 8, 31)
    assert row.start == "2021-08-01"
    assert row.label == "2021-Jan"
    assert row.secs == 86400.0


def test_full_name_is_null_when_a_part_is(spark):
    # Made-up names.
    df = spark.createDataFrame([("Ann", "Lee"), ("Bo", None), (None, "Cy")], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == ["Ann Lee", None, None]
