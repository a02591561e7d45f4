"""Swap reports on a small hand-made table with hand-computed answers.

The rows are made up for the test: a Sunday, a median row, an outlier, a
null amount and duration, a duration over 24 hours, an absent day, zero
volume, growth from zero, an unknown ticker and a repeated delivery.
"""

from __future__ import annotations

import datetime as dt

import pytest

from swaplens.operators.dedup import swap_facts
from swaplens.plans import kpis, quality, rankings
from swaplens.sources.tables import MARKET_VOLUMES_SCHEMA, SWAPS_SCHEMA, TICKERS_SCHEMA

T = dt.datetime
D = dt.date

SWAPS = [
    (1, T(2021, 12, 19, 10), 1, 10, 1.0, "00:01:00"),
    (2, T(2021, 12, 19, 11), 1, 10, 2.0, "00:02:00"),
    (3, T(2021, 12, 19, 12), 1, 20, 9.0, "00:09:00"),
    (4, T(2021, 12, 19, 23, 59, 59), 1, 20, None, None),
    (5, T(2021, 12, 20, 0), 1, 10, 18.0, "27:00:00"),
    (6, T(2021, 12, 22, 9), 1, 10, 9.0, "00:00:00"),
    (7, T(2021, 12, 19, 9), 2, 30, 0.0, "00:04:00"),
    (8, T(2021, 12, 20, 9), 2, 30, 5.0, "01:00:00"),
    (9, T(2021, 12, 20, 10), 3, 99, None, "02:00:00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(*r, r[1] + dt.timedelta(minutes=5)) for r in SWAPS]
    rows.append(rows[1])  # the same swap delivered twice
    swaps = spark.createDataFrame(rows, SWAPS_SCHEMA)
    tickers = spark.createDataFrame([(10, 100, 7), (20, 100, 8), (30, 200, 7)], TICKERS_SCHEMA)
    mv = spark.createDataFrame([(D(2021, 12, 19), 7, 300.0), (D(2021, 12, 19), 8, 0.0),
                                (D(2021, 12, 20), 7, 460.0)], MARKET_VOLUMES_SCHEMA)
    return swap_facts(swaps), swaps, tickers, mv


def _by(rows, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


def test_partner_daily_metrics(tables):
    facts = tables[0]
    got = _by(kpis.partner_daily_metrics(facts).collect(), "date1", "partner_id")
    want = {
        (D(2021, 12, 19), 1): (240, 120, 4, 12, 2, 3, None, None),
        (D(2021, 12, 19), 2): (240, 240, 1, 0, 0, 0, None, None),
        (D(2021, 12, 20), 1): (97200, 97200, 1, 18, 18, 18, 12, 50),
        (D(2021, 12, 20), 2): (3600, 3600, 1, 5, 5, 5, 0, None),
        (D(2021, 12, 20), 3): (7200, 7200, 1, None, None, None, None, None),
        (D(2021, 12, 22), 1): (0, 0, 1, 9, 9, 9, 18, -50),
    }
    assert set(got) == set(want)
    for key, values in want.items():
        assert tuple(got[key])[2:] == values


def test_network_metrics_and_growth(tables):
    facts, _, tickers, _ = tables
    rows = kpis.network_daily_metrics(facts, tickers).collect()
    series = {}
    for r in sorted(rows, key=lambda r: r.date1):
        series.setdefault(r.network_id, []).append((r.our_volume_sum, r.volume_growth_pct))
    assert series == {100: [(12, None), (18, 50), (9, -50)], 200: [(0, None), (5, None)]}


def test_weekday_profile(tables):
    facts, _, tickers, _ = tables
    got = sorted(tuple(r) for r in kpis.weekday_profile(facts, tickers).collect())
    assert got == sorted([("Sun", 0, 12.0, 3.0, 5), ("Mon", 1, 23.0, 11.5, 2),
                          ("Wed", 3, 9.0, 9.0, 1)])


def test_rankings(tables):
    facts = tables[0]
    assert [tuple(r) for r in rankings.top_tickers(facts).collect()] == [(99, None)]
    assert [tuple(r) for r in rankings.top_tickers(facts, 2).collect()] == [(99, None), (10, 30.0)]
    assert [tuple(r) for r in rankings.top_partners(facts).collect()] == [(1, 6, 39.0), (2, 2, 5.0)]
    growth = rankings.ticker_daily_growth(facts, [10]).orderBy("date1").collect()
    assert [(r.our_volume_sum, r.volume_growth_pct) for r in growth] == [
        (3.0, None), (18.0, 500.0), (9.0, -50.0)]


def test_outlier_screens(tables):
    facts = tables[0]
    assert rankings.skew_threshold(facts).collect()[0].diff_threshold == pytest.approx(1.8)
    got = [tuple(r) for r in rankings.stable_top_tickers(facts).collect()]
    assert got == [(10, 30.0, 2.0), (20, 9.0, -4.5), (30, 5.0, 0.0)]
    auto = [tuple(r) for r in rankings.stable_top_tickers_auto(facts).collect()]
    assert auto == [(20, 9.0, -4.5), (30, 5.0, 0.0)]


def test_lagging_networks(tables):
    facts, _, tickers, _ = tables
    assert [tuple(r) for r in rankings.lagging_networks(facts, tickers).collect()] == [(100, 0.0)]


def test_stability_index(tables):
    facts = tables[0]
    got = {r.date1: r.stability_index for r in kpis.stability_index(facts).collect()}
    assert got == {D(2021, 12, 19): 0.75, D(2021, 12, 20): 0.2, D(2021, 12, 22): None}


def test_quality_reports(tables):
    _, swaps, tickers, _ = tables
    dups = quality.swaps_duplicate_report(swaps).collect()
    assert [(r.exchange_id, r.copies) for r in dups] == [(2, 2)]
    unknown = quality.unknown_ticker_report(swaps, tickers).collect()
    assert [(r.ticker_id, r.swaps, r.volume) for r in unknown] == [(99, 1, None)]
    nulls = {r.date1: (r.swaps, r.null_amounts, r.zero_amounts, r.null_durations)
             for r in quality.daily_null_amounts(swaps).collect()}
    assert nulls[D(2021, 12, 19)] == (5, 1, 1, 1)
