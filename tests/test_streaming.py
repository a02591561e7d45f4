"""Incremental and streaming loads: restarts, replays and repeated deliveries
end in the same tables as a one-shot batch run."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from swaplens import jobs
from swaplens.plans import curate
from swaplens.plans import reports_sql as rq
from swaplens.sources.tables import read_swaps, read_tickers

from .oracle import assert_same


def _copy_table(src_dir, dst_dir, name):
    pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")),
                   os.path.join(dst_dir, f"{name}.parquet"))


@pytest.fixture()
def staged(data_root, tmp_dir):
    """A table folder whose swaps arrive as several files, in load order."""
    src = os.path.join(data_root, "sf0.001")
    dst = os.path.join(tmp_dir, "tables")
    os.makedirs(dst)
    for name in ("tickers", "market_volumes", "supported_assets"):
        _copy_table(src, dst, name)
    swaps = pq.read_table(os.path.join(src, "swaps.parquet"))
    n = swaps.num_rows
    parts = [swaps.slice(0, n // 3), swaps.slice(n // 3, n // 3), swaps.slice(2 * (n // 3))]
    # A re-delivery of some early records arriving with the last part.
    parts.append(swaps.slice(10, 50))

    def deliver(i):
        pq.write_table(parts[i], os.path.join(dst, f"swaps-{i:03d}.parquet"))

    return src, dst, deliver, len(parts)


def test_incremental_load_restarts_without_duplicates(spark, data_root, tmp_dir):
    src = os.path.join(data_root, "sf0.001")
    swaps, tickers = read_swaps(spark, src), read_tickers(spark, src)
    target = os.path.join(tmp_dir, "curated")
    span = dt.timedelta(days=7)
    assert curate.incremental_load(swaps, tickers, target, span, max_batches=3) == 3
    # A stop after writing a batch but before committing it: the batch is merged again.
    first_uncommitted = swaps.where(F.col("loaded_at") > F.lit(
        curate.last_committed(spark, target).isoformat(sep=" ")).cast("timestamp_ntz"))
    curate.merge_into_curated(first_uncommitted.limit(200), tickers, target)
    curate.incremental_load(swaps, tickers, target, span)
    got = curate.read_curated(spark, target)
    curate.write_curated(curate.curate(swaps, tickers), os.path.join(tmp_dir, "oneshot"))
    oneshot = curate.read_curated(spark, os.path.join(tmp_dir, "oneshot"))
    assert got.count() == got.select("exchange_id").distinct().count() == oneshot.count()
    assert got.exceptAll(oneshot).count() == 0 and oneshot.exceptAll(got).count() == 0
    # Late records sit in the partition of their own creation day.
    assert got.where(F.col("date1") != F.to_date("created_at")).count() == 0


def test_streams_survive_restart_and_redelivery(spark, staged, tmp_dir):
    src, tables, deliver, parts = staged
    root = os.path.join(tmp_dir, "stream")
    deliver(0)
    jobs.stream_partner_daily_volume(spark, tables, root)
    for i in range(1, parts):
        deliver(i)
    # Restart from the same checkpoint with the rest of the files.
    volume = jobs.stream_partner_daily_volume(spark, tables, root)
    want = """WITH d AS (SELECT * FROM swaps QUALIFY row_number() OVER (PARTITION BY exchange_id) = 1)
              SELECT CAST(created_at AS DATE) AS date1, partner_id, count(*) AS swaps,
                     sum(amount_in_base_currency) AS volume FROM d GROUP BY ALL"""
    assert_same(volume, want, src)
    curated = curate.read_curated(spark, f"{root}/curated")
    assert curated.count() == curated.select("exchange_id").distinct().count()


def test_stream_reports_equal_batch_reports(spark, staged, tmp_dir):
    src, tables, deliver, parts = staged
    for i in range(parts):
        deliver(i)
    assert_same(jobs.stream_partner_daily_metrics(spark, tables, os.path.join(tmp_dir, "a")),
                rq.PARTNER_DAILY_METRICS, src)
    assert_same(jobs.stream_stability_index(spark, tables, os.path.join(tmp_dir, "b")),
                rq.STABILITY_INDEX, src)
    assert_same(jobs.stream_market_share(spark, tables, os.path.join(tmp_dir, "c")),
                rq.MARKET_SHARE, src)


def test_listing_stream_matches_batch(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    streamed = jobs.stream_missing_coins_history(spark, src)
    batch = jobs.missing_coins_history(spark, src)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_reports_over_the_curated_table(spark, data_root, tmp_dir):
    from swaplens.operators.dedup import facts_from_curated
    from swaplens.plans import kpis
    src = os.path.join(data_root, "sf0.001")
    path = os.path.join(tmp_dir, "curated")
    curate.write_curated(curate.curate(read_swaps(spark, src), read_tickers(spark, src)), path)
    facts = facts_from_curated(curate.read_curated(spark, path))
    assert_same(kpis.partner_daily_metrics(facts), rq.PARTNER_DAILY_METRICS, src)


def test_replayed_batch_adds_nothing_twice(spark, data_root, tmp_dir):
    from swaplens.streaming import swaps as swap_stream
    src = os.path.join(data_root, "sf0.001")
    swaps, tickers = read_swaps(spark, src), read_tickers(spark, src)
    curated, views = os.path.join(tmp_dir, "curated"), os.path.join(tmp_dir, "views")
    first, second = swaps.where("exchange_id % 2 = 0"), swaps.where("exchange_id % 2 = 1")
    for batch_id, part in ((0, first), (1, second)):
        days = curate.merge_into_curated(part, tickers, curated, load_batch=batch_id)
        swap_stream.apply_batch(spark, curated, views, tickers, swap_stream.PARTNER_VOLUME_SUMS,
                                batch_id, days)
    # Batch 1 is replayed after a failure: the merge and the view update run again.
    days = curate.merge_into_curated(second, tickers, curated, load_batch=1)
    swap_stream.apply_batch(spark, curated, views, tickers, swap_stream.PARTNER_VOLUME_SUMS, 1, days)
    got = swap_stream.partner_daily_volume(spark, views)
    want = """WITH d AS (SELECT * FROM swaps QUALIFY row_number() OVER (PARTITION BY exchange_id) = 1)
              SELECT CAST(created_at AS DATE) AS date1, partner_id, count(*) AS swaps,
                     sum(amount_in_base_currency) AS volume FROM d GROUP BY ALL"""
    assert_same(got, want, src)


def test_one_stream_feeds_all_daily_reports(spark, staged, tmp_dir):
    src, tables, deliver, parts = staged
    root = os.path.join(tmp_dir, "stream")
    for i in range(parts):  # restarted after every file
        deliver(i)
        got = jobs.stream_daily_reports(spark, tables, root)
    reports = {"service": (rq.SERVICE_DAILY_METRICS, rq.STABILITY_INDEX, "NULL"),
               "partner": (rq.PARTNER_DAILY_METRICS, rq.PARTNER_STABILITY_INDEX, "partner_id"),
               "network": (rq.NETWORK_DAILY_METRICS, rq.NETWORK_STABILITY_INDEX, "network_id"),
               "currency": (rq.CURRENCY_DAILY_METRICS, None, "currency_id")}
    for name, (metrics, stability, key) in reports.items():
        rows = got.where(F.col("report") == name)
        assert_same(rows.select("date1", "key_id", "swaps", "volume"),
                    f"SELECT date1, {key} AS key_id, amount_of_exchange AS swaps, our_volume_sum AS volume FROM ({metrics})", src)
        if stability:
            assert_same(rows.select("date1", "key_id", "stability_index"),
                        f"SELECT date1, {key} AS key_id, stability_index FROM ({stability})", src)


def test_no_swaps_give_no_rows(spark, data_root, tmp_dir):
    tables = os.path.join(tmp_dir, "tables")
    os.makedirs(tables)
    for name in ("tickers", "market_volumes"):
        _copy_table(os.path.join(data_root, "sf0.001"), tables, name)
    swaps = pq.read_table(os.path.join(data_root, "sf0.001", "swaps.parquet"))
    pq.write_table(swaps.slice(0, 0), os.path.join(tables, "swaps.parquet"))
    for job in (jobs.swaps_curate, jobs.swaps_incremental_upsert, jobs.stream_partner_daily_volume,
                jobs.stream_daily_reports, jobs.turnover_change_drivers, jobs.slow_swap_sources):
        assert job(spark, tables).count() == 0
