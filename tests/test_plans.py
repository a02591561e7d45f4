"""Physical plans: pruning, pushdown, one fact scan, no Python in the hot path,
and invariants that must hold whatever the partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from swaplens import jobs
from swaplens.operators.dedup import swap_facts
from swaplens.plans import kpis
from swaplens.sources.tables import read_swaps

from .oracle import assert_frames_close

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_swaps_are_scanned_once_and_no_python_runs(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    facts = _plan(jobs.facts_from(spark, src))
    assert facts.count("swaps.parquet") == 1
    scan = next(line for line in facts.splitlines() if "swaps.parquet" in line)
    assert "loaded_at" not in scan  # column pruning reaches the scan
    report = _plan(jobs.partner_daily_metrics(spark, src))
    assert "swaps.parquet" not in report  # all passes read the stored facts
    assert not any(node in facts + report for node in PYTHON_NODES)


def test_ticker_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.ticker_daily_growth(spark, os.path.join(data_root, "sf0.001")))
    scan = next(line for line in plan.splitlines() if "swaps.parquet" in line)
    assert "PushedFilters: [In(ticker_id" in scan


def test_dimension_join_is_broadcast(spark, data_root):
    plan = _plan(jobs.network_weekday_profile(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_counts_add_up_and_partitioning_changes_nothing(spark, data_root):
    src = os.path.join(data_root, "odd")
    swaps = read_swaps(spark, src)
    distinct = swaps.select("exchange_id").distinct().count()
    report = kpis.partner_daily_metrics(swap_facts(swaps))
    assert report.agg(F.sum("amount_of_exchange")).first()[0] == distinct
    reshuffled = kpis.partner_daily_metrics(swap_facts(swaps.repartition(13, "partner_id")))
    assert_frames_close(report, reshuffled)
