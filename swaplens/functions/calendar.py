"""Calendar expressions over zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(ts: Column | str) -> Column:
    """Calendar day of a zone-less timestamp."""
    return F.to_date(ts)


def weekday_name(day: Column | str) -> Column:
    """English three-letter name of a ``day_of_week`` number: Sun, Mon, ..., Sat."""
    names = F.array(*map(F.lit, ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]))
    return F.get(names, F.col(day) if isinstance(day, str) else day)


def day_of_week(ts: Column | str) -> Column:
    """Day number with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, microseconds kept."""
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6
