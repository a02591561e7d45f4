"""Lasting shifts in daily turnover, told from ordinary ups and downs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import with_tickers


def change_point(x: np.ndarray) -> tuple[int, float]:
    """Length of the first part at the likeliest shift of level in ``x``, and its p-value.

    This is Pettitt's rank test: each day before the shift is compared with each day after it,
    so single extreme days weigh no more than any other. Values that differ by rounding are equal.
    """
    n = len(x)
    apart = x[None, :] - x[:, None]
    equal = np.abs(apart) <= 1e-9 * np.maximum(np.abs(x)[None, :], np.abs(x)[:, None])
    balance = np.abs(np.cumsum(np.where(equal, 0, np.sign(apart)).sum(axis=1))[:-1])
    at = int(np.argmax(balance))
    return at + 1, min(1.0, 2 * float(np.exp(-6 * balance[at] ** 2 / (n ** 3 + n ** 2))))


def steady_periods(x: np.ndarray, alpha: float) -> list[tuple[int, int, float | None]]:
    """Split ``x`` at each shift with a p-value below ``alpha``: start, end and p-value of the parts."""
    done, open_parts = [], [(0, len(x))]
    while open_parts:
        start, end = open_parts.pop()
        at, p = change_point(x[start:end]) if end - start > 1 else (0, None)
        if p is not None and p < alpha:
            open_parts += [(start, start + at), (start + at, end)]
        else:
            done.append((start, end, p))
    return sorted(done)


def turnover_breaks(facts: DataFrame, tickers: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Per partner and network, the periods between lasting shifts of daily turnover.

    Returns ``dimension``, ``key_id``, ``first_day``, ``last_day``, ``median_volume`` and
    ``p_value``, the chance of as large a shift inside the period (null for a single day). A day
    without turnover counts as 0. Swaps without a known network only count for their partner.

    Sums per key and day are formed first, so a task holds one key's days, never its swaps.
    """
    def sums(rows: DataFrame, dimension: str, key: str) -> DataFrame:
        return rows.groupBy(F.lit(dimension).alias("dimension"), F.col(key).alias("key_id"), "date1").agg(
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("volume"))

    first, last = facts.agg(F.min("date1"), F.max("date1")).first()
    calendar = pd.Index(pd.date_range(first, last).date if first else [])

    def periods(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        x = days.set_index("date1")["volume"].reindex(calendar, fill_value=0.0).to_numpy()
        rows = [(*key, calendar[a], calendar[b - 1], float(np.median(x[a:b])), p) for a, b, p in steady_periods(x, alpha)]
        return pd.DataFrame(rows, columns=["dimension", "key_id", "first_day", "last_day", "median_volume", "p_value"])

    networks = with_tickers(facts, tickers).where("network_id is not null")
    daily = sums(facts, "partner", "partner_id").union(sums(networks, "network", "network_id"))
    return daily.groupBy("dimension", "key_id").applyInPandas(
        periods, "dimension string, key_id long, first_day date, last_day date, median_volume double, p_value double")
