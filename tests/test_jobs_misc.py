"""The batch run and the segment significance test on the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from swaplens import jobs
from swaplens.operators.frames import materialize
from swaplens.plans import batch, kpis

from .oracle import assert_frames_close


def test_batch_run_writes_every_output(spark, data_root, tmp_dir):
    src = os.path.join(data_root, "sf0.001")
    summary = {r.output: r for r in jobs.analytics_batch_run(spark, src, tmp_dir).collect()}
    assert set(summary) == {
        "partner_daily_metrics", "network_daily_metrics", "currency_daily_metrics", "ticker_daily_metrics",
        "service_daily_metrics", "stability_index", "network_stability_index", "partner_stability_index",
        "ticker_daily_growth_all", "market_share", "market_share_unmatched", "late_arrival_report",
        "daily_null_amounts", "missing_coin"}
    assert all(r.rows == spark.read.parquet(r.path).count() for r in summary.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_reports_equal_the_single_ones(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    tickers, market = jobs.read_tickers(spark, src), jobs.read_market_volumes(spark, src)
    stats = materialize(kpis.statistics_by_dimension(jobs.facts_from(spark, src, keep=True), tickers), "all-statistics")
    for name, build in batch.daily_reports(stats, tickers, market).items():
        assert_frames_close(build(), getattr(jobs, name)(spark, src))


def test_batch_reads_the_facts_for_statistics_only(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    tickers, market = jobs.read_tickers(spark, src), jobs.read_market_volumes(spark, src)
    stats = materialize(kpis.statistics_by_dimension(jobs.facts_from(spark, src), tickers), "only-statistics")
    for build in batch.daily_reports(stats, tickers, market).values():
        assert not [f for f in build().inputFiles() if "swaps.parquet" in f]


def test_segment_significance_shape(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    rows = {r.metric: r for r in jobs.asset_segment_significance(spark, src).collect()}
    assert set(rows) == {"log_daily_volume", "daily_growth_pct"}
    for r in rows.values():
        assert set(r.segment_n) <= {"small", "mid", "large"}
        assert r.p_value is None or 0.0 <= r.p_value <= 1.0
    # Larger assets trade larger daily volumes.
    means = rows["log_daily_volume"].segment_mean
    assert means["small"] < means["large"]


def test_partner_report_stores_only_the_columns_it_reads(spark, data_root, monkeypatch):
    stored = []
    monkeypatch.setattr(jobs, "materialize", lambda df, name: stored.append(df.columns) or materialize(df, name))
    assert jobs.partner_daily_metrics(spark, os.path.join(data_root, "sf0.001")).count() > 0
    assert stored == [["date1", "partner_id", "amount", "duration_seconds"]]


def test_batch_run_stores_facts_by_day(spark, data_root, tmp_dir, monkeypatch):
    """Counts per day are combined before the shuffle only if a task sees few days."""
    days, seen = 40, {}
    swaps = spark.range(days * 50).select(
        F.col("id").alias("exchange_id"), F.expr(f"timestamp_ntz'2024-01-01 10:00:00' + make_dt_interval(cast(id % {days} as int))").alias("created_at"),
        (F.col("id") % 7).alias("partner_id"), (F.col("id") % 5).alias("ticker_id"), F.col("id").cast("double").alias("amount_in_base_currency"),
        F.lit(None).cast("string").alias("exchange_duration"), F.expr("timestamp_ntz'2024-03-01 00:00:00'").alias("loaded_at"))
    monkeypatch.setattr(jobs, "read_swaps", lambda *_: swaps)
    monkeypatch.setattr(batch, "run_all", lambda spark, swaps, facts, *_: seen.update(facts=facts))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        jobs.analytics_batch_run(spark, os.path.join(data_root, "sf0.001"), tmp_dir)
    finally:
        spark.conf.set(coalesce, before)
    files = seen["facts"].groupBy(F.input_file_name()).agg(F.countDistinct("date1").alias("days"), F.count("*").alias("n")).collect()
    assert len(files) > 1 and sum(f.n for f in files) == days * 50
    assert sum(f.days for f in files) < days + len(files)
