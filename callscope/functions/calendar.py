"""Calendar keys derived from zone-less timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def call_date(ts: Column | str) -> Column:
    """Calendar date of a ``timestamp_ntz``; independent of the session zone."""
    return _col(ts).cast("date")


def month_start(d: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(d), "month")


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date (ISO weeks start on Monday)."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))
