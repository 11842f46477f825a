"""Date encodings for activity lists and month arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp as stored (``timestamp_ntz``: no zone shift)."""
    return F.to_date(ts)


def midnight(day: dt.date | str) -> Column:
    """Start of ``day`` without a zone, so the session's time zone does not move it."""
    return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")


def day_bounds(first: dt.date | str, last: dt.date | str) -> tuple[Column, Column]:
    """Half-open timestamp bounds ``[first 00:00, last + 1 day 00:00)``.

    Filtering the raw timestamp with these literals, rather than the date derived from
    it, lets the predicate reach the Parquet scan as a pushed filter.
    """
    first = dt.date.fromisoformat(str(first))
    last = dt.date.fromisoformat(str(last)) + dt.timedelta(days=1)
    return midnight(first), midnight(last)


def in_days(ts: Column, first: dt.date | str, last: dt.date | str) -> Column:
    """``ts`` falls on a calendar date from ``first`` to ``last``, both inclusive."""
    lo, hi = day_bounds(first, last)
    return (ts >= lo) & (ts < hi)


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def days_in_month(month: Column) -> Column:
    """Number of days (28 to 31) of the month containing ``month``."""
    return F.dayofmonth(F.last_day(month))


def date_int(d: Column) -> Column:
    """A date as the integer year*10000 + month*100 + day (2023-01-05 -> 20230105)."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def datelist_int(dates: Column) -> Column:
    """Ascending distinct dates of an array, each as its YYYYMMDD integer."""
    return F.transform(F.array_sort(F.array_distinct(dates)), date_int)


def datelist_bitmask(dates: Column, anchor: dt.date | str, days: int = 32) -> Column:
    """One bigint with bit k set when the list holds the date k days before ``anchor``.

    Only dates from ``anchor - (days - 1)`` to ``anchor`` are encoded; ``days`` is at most
    63 so the value stays a non-negative bigint.
    """
    if not 1 <= days <= 63:
        raise ValueError("days must be between 1 and 63")
    a = F.lit(dt.date.fromisoformat(str(anchor)))
    offsets = F.transform(dates, lambda d: F.datediff(a, d))
    kept = F.filter(offsets, lambda k: (k >= 0) & (k < days))
    # 2^k is exact in a double for k < 63, so the cast to bigint is lossless.
    def bit(k):
        return F.pow(F.lit(2), k).cast("bigint")
    return F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, k: acc.bitwiseOR(bit(k)))
