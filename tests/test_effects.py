"""Tests of market shocks and slow processing: against every choice of days, and a fit with all constants written out."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from swaplens.plans import effects

START = dt.date(2023, 5, 1)
TICKERS = "ticker_id long, network_id long, currency_id long"


def _day(i: int) -> dt.date:
    return START + dt.timedelta(i)


def test_market_shocks_match_all_choices_of_days(spark):
    figures = [100, 101, 99, 300, 298, 301, 120, 119, 121, 122, 120]  # days 3 and 6 are shaken
    market = [(_day(i), c, f * c * (1 + 0.001 * c * i)) for c in (1, 2, 3) for i, f in enumerate(figures)]
    market += [(_day(4), 3, None), (_day(20), 1, 5.0)]
    own = {1: {1: 5.0, 2: 6.0, 3: 50.0, 4: 4.0, 6: 40.0, 7: 5.5, 10: 6.5}, 2: {i: 7.0 for i in range(11)}}
    swaps = [(_day(i), c, v) for c, days in own.items() for i, v in days.items()]
    swaps += [(_day(5), 1, None), (_day(10), 99, 1.0), (_day(0), None, 1.0), (_day(2), 4, 1.0)]
    got = {r.currency_id: r for r in effects.market_shock_response(
        spark.createDataFrame(swaps, "date1 date, ticker_id long, amount double"),
        spark.createDataFrame([(1, 1, 1), (2, 1, 2), (4, 1, None)], TICKERS),
        spark.createDataFrame(market, "date date, currency_id long, volume24h double")).collect()}
    assert set(got) == {1, 2}
    days = range(1, 11)
    moves = {i: median(abs(np.log(market[11 * c + i][2] / market[11 * c + i - 1][2])) for c in range(3)) for i in days}
    limit = np.quantile(list(moves.values()), 0.9)
    shocks = [i for i in days if moves[i] >= limit]
    for currency, volume in own.items():
        v = {i: volume.get(i, 0.0) for i in days}

        def gap(chosen):
            return abs(np.mean([v[i] for i in chosen]) - np.mean([v[i] for i in days if i not in chosen]))

        every = [gap(c) >= gap(shocks) - 1e-9 for c in combinations(days, len(shocks))]
        r = got[currency]
        assert (r.shock_days, r.other_days) == (len(shocks), 10 - len(shocks))
        assert r.shock_volume == pytest.approx(np.mean([v[i] for i in shocks]))
        assert r.other_volume == pytest.approx(np.mean([v[i] for i in days if i not in shocks]))
        assert r.p_value == pytest.approx(np.mean(every), abs=0.02)


def test_market_shocks_without_other_days_or_rows(spark):
    facts = spark.createDataFrame([(_day(1), 1, 2.0)], "date1 date, ticker_id long, amount double")
    tickers = spark.createDataFrame([(1, 1, 1)], TICKERS)
    market = spark.createDataFrame([(_day(0), 1, 1.0), (_day(1), 1, 2.0)], "date date, currency_id long, volume24h double")
    assert [tuple(r) for r in effects.market_shock_response(facts, tickers, market).collect()] == [(1, 1, 0, 2.0, None, None)]
    assert effects.market_shock_response(facts.limit(0), tickers, market).count() == 0
    assert effects.market_shock_response(facts, tickers, market.limit(0)).count() == 0


def _plain_fit(swaps):
    """Least squares with one column for each partner and each day."""
    by_day: dict = {}
    for day, partner, seconds in swaps:
        by_day.setdefault((partner, day), []).append(seconds)
    rows = []
    for (partner, day), seconds in by_day.items():
        known = [s for s in seconds if s is not None]
        after = by_day.get((partner, day + dt.timedelta(1)))
        if known and median(known) > 0 and after:
            rows.append((partner, day, np.log(median(known)), np.log(len(after))))
    partners, days = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.array([[r[2], *(r[0] == p for p in partners), *(r[1] == d for d in days)] for r in rows], float)
    y = np.array([r[3] for r in rows])
    fit, rank = np.linalg.lstsq(a, y, rcond=1e-10)[0], np.linalg.matrix_rank(a, tol=1e-8)
    free = len(rows) - rank
    spread = ((y - a @ fit) ** 2).sum() / free
    return len(rows), free, fit[0], np.sqrt(spread * np.linalg.pinv(a.T @ a, rcond=1e-10)[0, 0])


@pytest.mark.parametrize("factor", [1.0, 3600.0])
def test_slow_processing_matches_plain_least_squares(spark, factor):
    random = np.random.default_rng(3)
    swaps = [(_day(int(d)), int(p), None if random.random() < 0.1 else float(random.integers(0, 500)))
             for p in range(12) for d in random.choice(14, 25)]
    # Two partners whose days nobody else shares: they need constants of their own.
    swaps += [(_day(40 + d), p, 10.0 * (1 + d * p % 7)) for p in (20, 21) for d in range(6) for _ in range(1 + (d + p) % 3)]
    facts = spark.createDataFrame([(d, p, s and s * factor) for d, p, s in swaps], "date1 date, partner_id long, duration_seconds double")
    got = effects.slow_processing_effect(facts).first()
    want = _plain_fit(swaps)
    assert got[:2] == want[:2]
    assert got[2:] == pytest.approx(want[2:], rel=1e-6)


def test_slow_processing_without_an_answer(spark):
    facts = spark.createDataFrame([(_day(i), 1, 5.0 + i) for i in range(4)], "date1 date, partner_id long, duration_seconds double")
    assert tuple(effects.slow_processing_effect(facts).first()) == (3, 0, None, None)
    assert tuple(effects.slow_processing_effect(facts.limit(0)).first()) == (0, 0, None, None)
