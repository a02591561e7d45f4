"""Shifts in daily turnover, against sums written out and planted shifts."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from swaplens import jobs
from swaplens.plans.breaks import change_point, steady_periods, turnover_breaks

DAY = dt.date(2023, 5, 1)


def test_change_point_matches_written_out_sums():
    for seed in range(30):
        x = np.random.default_rng(seed).integers(0, 6, size=2 + seed) * 0.1
        n = len(x)
        u = [abs(sum(np.sign(round(x[j] - x[i], 9)) for i in range(t) for j in range(t, n))) for t in range(1, n)]
        at, p = change_point(x)
        assert at == 1 + u.index(max(u))
        assert p == pytest.approx(min(1, 2 * math.exp(-6 * max(u) ** 2 / (n ** 3 + n ** 2))))


def test_planted_shifts_are_found_and_steady_series_stay_whole():
    noise = np.random.default_rng(1).normal(0, 1, 90)
    assert [p[:2] for p in steady_periods(100 + noise, 0.01)] == [(0, 90)]
    assert [p[:2] for p in steady_periods(np.r_[100 + noise[:40], 50 + noise[40:]], 0.01)] == [(0, 40), (40, 90)]


def test_breaks_per_partner_and_network(spark):
    """Partner 1 leaves after day 20; partner 2 has one swap; a null and an unknown ticker have no network."""
    rows = [(DAY + dt.timedelta(i), 1, 10, 5.0 + i % 2) for i in range(20)] + [(DAY + dt.timedelta(39), 2, None, 1.0), (DAY, 2, 99, None)]
    facts = spark.createDataFrame(rows, "date1 date, partner_id long, ticker_id long, amount double")
    tickers = spark.createDataFrame([(10, 7, 1)], "ticker_id long, network_id long, currency_id long")
    got = sorted((r.dimension, r.key_id, r.first_day, r.last_day, r.median_volume) for r in turnover_breaks(facts, tickers).collect())
    middle, end = DAY + dt.timedelta(19), DAY + dt.timedelta(39)
    after = middle + dt.timedelta(1)
    assert got == [("network", 7, DAY, middle, 5.5), ("network", 7, after, end, 0.0),
                   ("partner", 1, DAY, middle, 5.5), ("partner", 1, after, end, 0.0), ("partner", 2, DAY, end, 0.0)]
    assert turnover_breaks(facts.limit(0), tickers).count() == 0


def test_periods_cover_all_days(spark, data_root):
    rows = jobs.turnover_breaks(spark, os.path.join(data_root, "odd")).collect()
    first, last = min(r.first_day for r in rows), max(r.last_day for r in rows)
    days = {}
    for r in rows:
        days[r.dimension, r.key_id] = days.get((r.dimension, r.key_id), 0) + (r.last_day - r.first_day).days + 1
    assert set(days.values()) == {(last - first).days + 1}
