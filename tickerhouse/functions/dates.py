"""Calendar expressions: weekdays, the business-day cutoff and quarter numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    """Accept a date, a datetime or an ISO string and return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def timestamp_literal(value) -> Column:
    """A literal without a zone. ``F.lit`` of a datetime would be an instant and shift with the session's zone."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def previous_weekday(as_of) -> dt.date:
    """The last Monday-to-Friday day strictly before ``as_of``; holidays are not known.

    Monday steps back three days, Sunday two, every other day one.
    """
    day = as_date(as_of)
    back = {0: 3, 6: 2}.get(day.weekday(), 1)
    return day - dt.timedelta(days=back)


def is_weekday(date: Column) -> Column:
    """True for Monday to Friday (Spark's ``weekday`` counts Monday as 0)."""
    return F.weekday(date) < 5


def weekdays_between(start: Column, end: Column) -> Column:
    """Monday-to-Friday days in the half-open range (start, end].

    Counts whole weeks, then the remainder of days after ``start`` by their
    weekday, so the result is a closed formula with no exploded calendar.
    Returns 0 when ``end`` is not after ``start``.
    """
    days = F.datediff(end, start)
    weeks = F.floor(days / 7)
    rest = days - weeks * 7
    # Weekday of start: 0 = Monday .. 6 = Sunday. The remaining days are
    # start+1 .. start+rest; count those that are not Saturday or Sunday.
    w = F.weekday(start)
    extra = F.lit(0)
    for i in range(1, 7):
        day_of_week = (w + i) % 7
        extra = extra + F.when((rest >= i) & (day_of_week < 5), 1).otherwise(0)
    return F.when(days <= 0, F.lit(0)).otherwise((weeks * 5 + extra).cast("int"))


def quarter_number(year: Column, quarter: Column) -> Column:
    """Quarters counted as ``4 * year + quarter - 1`` so that they compare as one number."""
    return year * 4 + quarter - 1
