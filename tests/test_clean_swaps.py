"""Reports from a clean swap table: the same results as from the raw records, without removing copies again."""

from __future__ import annotations

import os

import pytest

from swaplens import jobs
from swaplens.session import CLEAN_SWAPS

from .oracle import assert_frames_close

REPORTS = [jobs.partner_daily_metrics, jobs.market_share, jobs.top_partners, jobs.ticker_daily_growth,
           jobs.processing_backlog, jobs.suspect_swap_amounts]


@pytest.fixture()
def clean_swaps(spark, tmp_dir):
    """Switches the session to a new clean table until the test ends."""
    yield lambda: spark.conf.set(CLEAN_SWAPS, f"{tmp_dir}/clean")
    spark.conf.unset(CLEAN_SWAPS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_equal_those_from_raw_records(spark, data_root, folder, clean_swaps):
    tables = os.path.join(data_root, folder)
    raw = [report(spark, tables) for report in REPORTS]
    clean_swaps()
    jobs.swaps_incremental_upsert(spark, tables)
    for report, want in zip(REPORTS, raw):
        assert_frames_close(report(spark, tables), want)
    plan = jobs.facts_from(spark, tables, keep=True)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
