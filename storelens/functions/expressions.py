"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside whole-stage code
generation and fold to constants where their inputs are literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date


def _iso(day: DateLike) -> str:
    return day.isoformat() if isinstance(day, dt.date) else str(day)


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last``, null when either part is null. Text is kept as stored."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def line_amount(price: str = "UnitPrice", quantity: str = "Quantity") -> Column:
    """Price times quantity as an exact decimal, null when either is null."""
    return F.col(price) * F.col(quantity)


def midnight(day: DateLike) -> Column:
    """Midnight at the start of ``day`` as a zoneless timestamp literal.

    Cutoffs compare the stored timestamp with this value, so a time later on that day falls
    after it, and the comparison on the bare column can be pushed into the Parquet scan.
    """
    return F.lit(_iso(day)).cast("date").cast("timestamp_ntz")


def months_before(day: DateLike, months: int) -> Column:
    """Midnight of ``day`` minus whole calendar months, the day clamped to the month's end."""
    return F.add_months(F.lit(_iso(day)).cast("date"), -months).cast("timestamp_ntz")


def _offset_in_month(ts: Column) -> Column:
    """How far a time lies into its month, in seconds: day of month, then time of day."""
    return (
        F.dayofmonth(ts).cast("decimal(20,6)") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.extract(F.lit("SECOND"), ts)
    )


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from ``start`` to ``end``.

    Month difference by calendar, minus one when ``end`` lies less far into its month than
    ``start`` (day of month first, then time of day): Jan 31 to Feb 28 is 0, Jan 15 to
    Feb 15 is 1 and Jan 31 12:00 to Mar 1 06:00 is 1.
    """
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    months = (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    return (months - F.when(_offset_in_month(b) < _offset_in_month(a), 1).otherwise(0)).cast("int")


def month_start(ts: str | Column) -> Column:
    """The first day of the timestamp's month, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def month_start_text(ts: str | Column) -> Column:
    """The first day of the timestamp's month as text ``yyyy-MM-01``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.date_format(c, "yyyy-MM"), F.lit("-01"))


def cohort_label(day: str | Column) -> Column:
    """A month as ``yyyy-Mon`` with the English three-letter month, e.g. ``2021-Jan``."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(c, "yyyy-MMM")


def is_missing(column: str) -> Column:
    """The quality checks' test for a missing id: null, or empty when read as text."""
    c = F.col(column)
    return c.isNull() | (F.length(c.cast("string")) == 0)


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zoneless timestamp, with fractions, as a double.

    Computed without any time zone, so differences never gain or lose a daylight-saving hour.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c).cast("double") / 1_000_000
