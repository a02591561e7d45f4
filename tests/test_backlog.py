"""Swaps in processing, and the partner report that follows the loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from swaplens import jobs
from swaplens.operators.dedup import swap_facts
from swaplens.plans import backlog, backlog_sql, partner_refresh
from swaplens.sources import storage
from swaplens.sources.tables import SWAPS_SCHEMA, TICKERS_SCHEMA

from .oracle import assert_same

T, D = dt.datetime, dt.date


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_backlog_matches_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    assert_same(jobs.processing_backlog(spark, tables_dir), backlog_sql.PROCESSING_BACKLOG, tables_dir)


def _swaps(spark, rows):
    return spark.createDataFrame([(i, start, 1, 1, amount, took, loaded) for i, (start, took, amount, loaded) in enumerate(rows)],
                                 SWAPS_SCHEMA)


def test_backlog_by_hand(spark):
    loaded = T(2023, 5, 9)
    swaps = _swaps(spark, [(start, took, 1.0, loaded) for start, took in [
        (T(2023, 5, 1, 23), "49:00:00"),  # ends at 00:00 of the 4th, so it is not carried into it
        (T(2023, 5, 1, 23, 30), "00:30:00"),
        (T(2023, 5, 2), "00:00:00.000001"), (T(2023, 5, 2, 12), "00:00:00"), (T(2023, 5, 2, 12), None),
        (T(2023, 5, 2, 13, 0, 0, 5), "00:00:00.000005"), (T(2023, 5, 2, 13, 0, 0, 10), "00:00:01"),
        (T(2023, 5, 4, 8), None)]])
    rows = backlog.processing_backlog(swap_facts(swaps)).orderBy("date1").collect()
    assert [tuple(r) for r in rows] == [
        (D(2023, 5, 1), 2, 0, 2, T(2023, 5, 1, 23, 30)),
        (D(2023, 5, 2), 5, 1, 2, T(2023, 5, 2)),
        (D(2023, 5, 4), 1, 0, 0, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revisions_match_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    assert_same(jobs.partner_report_refresh(spark, tables_dir), backlog_sql.PARTNER_REPORT_REVISIONS, tables_dir)


@pytest.fixture(scope="module")
def loads(spark):
    """Three loads; the second and third bring late records, the third one without an amount."""
    first, second, third = T(2023, 5, 2, 1), T(2023, 5, 3, 1), T(2023, 5, 5)
    return _swaps(spark, [(T(2023, 5, 1, 1), "00:01:00", 5.0, first), (T(2023, 5, 1, 2), "00:01:00", None, third),
                          (T(2023, 5, 1, 3), "00:01:00", 2.0, second), (T(2023, 5, 2, 5), "00:01:00", 7.0, second)])


WANTED = [(D(2023, 5, 2), D(2023, 5, 1), 1, 1, 1, None, 5.0), (D(2023, 5, 3), D(2023, 5, 1), 1, 1, 2, 5.0, 7.0),
          (D(2023, 5, 3), D(2023, 5, 2), 1, 1, 1, None, 7.0), (D(2023, 5, 5), D(2023, 5, 1), 1, 1, 3, 7.0, 7.0)]


def _log(spark, root):
    return sorted(tuple(r) for r in partner_refresh.read_revisions(spark, root).collect())


@pytest.mark.parametrize("at_once", [1, 2, 30])
def test_loads_alone_or_together_give_the_same_log(spark, tmp_dir, loads, at_once):
    tickers = spark.createDataFrame([], TICKERS_SCHEMA)
    assert partner_refresh.refresh_partner_report(loads.where("loaded_at < '2023-05-03'"), tickers, tmp_dir + "/r", at_once) == 1
    assert partner_refresh.refresh_partner_report(loads, tickers, tmp_dir + "/r", at_once) == 2
    assert partner_refresh.refresh_partner_report(loads, tickers, tmp_dir + "/r", at_once) == 0
    assert _log(spark, tmp_dir + "/r") == WANTED
    report = sorted(tuple(r) for r in partner_refresh.read_report(spark, tmp_dir + "/r").collect())
    assert report == [(D(2023, 5, 1), 1, 3, 7.0), (D(2023, 5, 2), 1, 1, 7.0)]


def test_a_stop_at_any_step_loses_and_repeats_nothing(spark, tmp_dir, loads, monkeypatch):
    """Every write in turn is stopped before and after its data."""
    publish, tickers, root = storage.publish, spark.createDataFrame([], TICKERS_SCHEMA), tmp_dir + "/r"
    calls = {"left": 0}

    def stopping(spark, path, write):
        def half(folder):
            write(folder)
            raise RuntimeError("stopped")

        calls["left"] -= 1
        return publish(spark, path, half if calls["left"] == 0 else write)

    monkeypatch.setattr(storage, "publish", stopping)
    for stop in (1, 2, 3, 2, 2, 1, 3):
        calls["left"] = stop
        try:
            partner_refresh.refresh_partner_report(loads, tickers, root, 1)
        except RuntimeError:
            pass
    calls["left"] = -1
    partner_refresh.refresh_partner_report(loads, tickers, root, 1)
    assert _log(spark, root) == WANTED
