"""Reports on what drives changes: against plain SQL and figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from swaplens import jobs
from swaplens.plans import drivers_sql as q

from .oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.slow_swap_sources, q.SLOW_SWAP_SOURCES),
    (jobs.turnover_change_drivers, q.TURNOVER_CHANGE_DRIVERS),
    (jobs.market_turnover_correlation, q.MARKET_TURNOVER_CORRELATION),
    (jobs.market_share_last_known, q.MARKET_SHARE_LAST_KNOWN),
    (jobs.suspect_swap_amounts, q.SUSPECT_SWAP_AMOUNTS)])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    assert_same(job(spark, tables_dir), sql, tables_dir)
