"""Sketch-based medians against brute force: each answer must be a value whose
rank lies within 1% (at least one rank) of the middle."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from swaplens import jobs

from .oracle import duck_rows
from swaplens.plans.reports_sql import FACTS_CTE


def _facts(tables_dir):
    cols, rows = duck_rows(tables_dir, FACTS_CTE + " SELECT * FROM facts")
    return pd.DataFrame(rows, columns=cols)


def _allowed(values):
    vals = np.sort(np.asarray([v for v in values if v is not None and not pd.isna(v)], float))
    m = len(vals)
    if m == 0:
        return None
    mid, tol = (m - 1) / 2, max(1.0, 0.01 * m)
    lo, hi = math.ceil(mid - tol), math.floor(mid + tol)
    return vals[max(lo, 0)], vals[min(hi, m - 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_partner_daily_medians(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    facts = _facts(tables_dir)
    got = jobs.approx_partner_daily_medians(spark, tables_dir).toPandas()
    assert len(got) == len(facts.groupby(["date1", "partner_id"]))
    groups = dict(tuple(facts.groupby(["date1", "partner_id"])))
    for r in got.itertuples():
        g = groups[(r.date1, r.partner_id)]
        for col, src in (("median_duration_seconds", "duration_seconds"), ("median_volume", "amount")):
            bounds, value = _allowed(g[src]), getattr(r, col)
            if bounds is None:
                assert pd.isna(value)
            else:
                assert bounds[0] <= value <= bounds[1]
                assert value in set(g[src].dropna())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_stability_index(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    facts = _facts(tables_dir)
    got = {r.date1: r.stability_index for r in jobs.approx_stability_index(spark, tables_dir).collect()}
    for day, g in facts.groupby("date1"):
        d = g["duration_seconds"].dropna()
        if d.empty or d.mean() == 0:
            assert got[day] is None
            continue
        mean = d.mean()
        lo, hi = _allowed(d)
        lo_idx, hi_idx = round(1 - (mean - lo) / mean, 2), round(1 - (mean - hi) / mean, 2)
        assert lo_idx - 0.01 <= got[day] <= hi_idx + 0.01


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_skew_threshold(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    facts = _facts(tables_dir)
    small, large = [], []
    for _, g in facts.groupby("ticker_id", dropna=False):
        amounts = g["amount"].dropna()
        if amounts.empty:
            continue
        mean = amounts.sum() / len(g)
        lo, hi = _allowed(amounts)
        small.append(mean - hi)
        large.append(mean - lo)
    low = float(np.quantile(small, 0.94))
    high = float(np.quantile(large, 0.96))
    got = jobs.approx_skew_threshold(spark, tables_dir).collect()[0].diff_threshold
    assert low - 1e-9 <= got <= high + 1e-9
