"""Growth and ratio expressions that never fail a job on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100``; null when either is null or
    ``previous`` is 0."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, prev) * 100.0


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; null when ``den`` is null or 0."""
    return F.try_divide(_col(num), _col(den))


def stability(mean: Column | str, median: Column | str) -> Column:
    """``1 - (mean - median) / mean`` rounded half away from zero to 2 places;
    null when the mean is null or 0.  It exceeds 1 when the median is above the
    mean."""
    m, med = _col(mean), _col(median)
    return F.round(F.lit(1.0) - F.try_divide(m - med, m), 2)
