"""Calendar keys taken from a wall-clock timestamp.

All are built-in Spark expressions, so they run in generated code and can be
used as grouping keys directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year(ts: Column | str) -> Column:
    return F.year(_col(ts))


def month(ts: Column | str) -> Column:
    return F.month(_col(ts))


def quarter(ts: Column | str) -> Column:
    return F.quarter(_col(ts))


def month_name(ts: Column | str) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(_col(ts), "MMMM")


def day(ts: Column | str) -> Column:
    """Calendar date of the timestamp."""
    return F.to_date(_col(ts))


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the calendar date of the timestamp."""
    return F.date_trunc("week", _col(ts)).cast("date")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of the timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_index(ts: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    return F.year(_col(ts)) * 12 + F.month(_col(ts)) - 1


def hour_index(ts: Column | str) -> Column:
    """Wall-clock hours since the start of 1970."""
    return F.unix_date(F.to_date(_col(ts))) * 24 + F.hour(_col(ts))


def wall_micros(ts: Column | str) -> Column:
    """Wall-clock microseconds since the start of 1970, whatever the session time zone."""
    seconds = hour_index(ts).cast("bigint") * 3600 + F.minute(_col(ts)) * 60
    return (seconds * 1_000_000
            + (F.date_part(F.lit("SECONDS"), _col(ts)) * 1_000_000).cast("bigint"))
