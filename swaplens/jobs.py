"""Job entry points: ``(spark, tables_dir) -> DataFrame``.

Each job reads the raw tables under ``tables_dir`` (``<name>.parquet``), builds
one row per swap, runs one analysis and returns its result as a lazy
DataFrame.  If the session's ``spark.swaplens.cleanSwaps`` names a clean swap
table (``swaps_incremental_upsert``), reports read that and deduplicate nothing.
Otherwise, reports that scan the swap facts more than once (the exact
medians and percentiles) first materialise the deduplicated, column-pruned
facts under the session's checkpoint folder, so the one full shuffle (on
``exchange_id``) runs once and later passes read compact Parquet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.dedup import facts_from_curated, swap_facts
from .operators.frames import materialize
from .plans import (backlog, batch, breaks, catalog, coin_matches, curate, drivers, effects, kpis, market, partner_refresh,
                    publish, quality, rankings, significance)
from .session import CLEAN_SWAPS, checkpoint_root, scratch_path
from .sources.tables import (read_listing_snapshots, read_market_volumes, read_supported_assets,
                             read_swaps, read_tickers, stream_table)
from .streaming import listings as listing_stream
from .streaming import swaps as swap_stream

log = logging.getLogger(__name__)

FACT_COLUMNS = ["date1", "created_at", "partner_id", "ticker_id", "amount", "duration_seconds"]


def facts_from(spark: SparkSession, tables_dir: str, ticker_ids: Sequence[int] | None = None,
               columns: Sequence[str] = FACT_COLUMNS, keep: bool = False, by_day: bool = False) -> DataFrame:
    """One row per swap with derived columns; ``keep`` materialises the result.

    With ``by_day`` each stored file holds a contiguous slice of days. Tasks that count per
    day then combine most of their rows before a shuffle, which pays where many counts follow.
    A clean swap table is stored already, and by day, so neither makes a further copy of it.
    """
    clean = spark.conf.get(CLEAN_SWAPS, None)
    swaps = curate.read_curated(spark, clean) if clean else read_swaps(spark, tables_dir)
    if ticker_ids is not None:
        # Copies share every column, so filtering before the dedup is exact
        # and lets the Parquet scan skip row groups.
        swaps = swaps.where(F.col("ticker_id").isin(list(ticker_ids)))
    if clean:
        return facts_from_curated(swaps).select(*columns)
    facts = swap_facts(swaps).select(*columns)
    if by_day:  # the other columns let a very busy day go to several tasks
        facts = facts.repartitionByRange("date1", *[c for c in columns if c != "date1"])
    return materialize(facts, "swap-facts") if keep else facts


# Daily KPI reports -----------------------------------------------------------

def partner_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "partner_id", "amount", "duration_seconds"], keep=True)
    return kpis.partner_daily_metrics(facts)


def network_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "ticker_id", "amount", "duration_seconds"], keep=True)
    return kpis.network_daily_metrics(facts, read_tickers(spark, tables_dir))


def currency_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "ticker_id", "amount", "duration_seconds"], keep=True)
    return kpis.currency_daily_metrics(facts, read_tickers(spark, tables_dir))


def ticker_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "ticker_id", "amount", "duration_seconds"], keep=True)
    return kpis.ticker_daily_metrics(facts)


def service_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "amount", "duration_seconds"], keep=True)
    return kpis.service_daily_metrics(facts)


def stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "duration_seconds"], keep=True)
    return kpis.stability_index(facts)


def network_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "ticker_id", "duration_seconds"], keep=True)
    return kpis.network_stability_index(facts, read_tickers(spark, tables_dir))


def partner_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "partner_id", "duration_seconds"], keep=True)
    return kpis.partner_stability_index(facts)


def approx_stability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_stability_index(facts_from(spark, tables_dir))


def approx_partner_daily_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_partner_daily_medians(facts_from(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.weekday_profile(facts_from(spark, tables_dir), read_tickers(spark, tables_dir))


def partner_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.partner_weekday_profile(facts_from(spark, tables_dir),
                                        read_tickers(spark, tables_dir))


def network_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.network_weekday_profile(facts_from(spark, tables_dir),
                                        read_tickers(spark, tables_dir))


# Rankings, growth and screens ------------------------------------------------

def top_tickers(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    return rankings.top_tickers(facts_from(spark, tables_dir), n)


def top_partners(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return rankings.top_partners(facts_from(spark, tables_dir), n)


def top_networks(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return rankings.top_networks(facts_from(spark, tables_dir), read_tickers(spark, tables_dir), n)


def top_tickers_per_network(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return rankings.top_tickers_per_network(facts_from(spark, tables_dir),
                                            read_tickers(spark, tables_dir), k)


def ticker_daily_growth(spark: SparkSession, tables_dir: str,
                        ticker_ids: Sequence[int] = (2, 86)) -> DataFrame:
    facts = facts_from(spark, tables_dir, ticker_ids=ticker_ids)
    return rankings.ticker_daily_growth(facts, ticker_ids)


def ticker_daily_growth_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.ticker_daily_growth_all(facts_from(spark, tables_dir))


def ticker_mean_median_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["ticker_id", "amount"], keep=True)
    return rankings.ticker_mean_median_gap(facts)


def skew_threshold(spark: SparkSession, tables_dir: str, p: float = 0.95) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["ticker_id", "amount"], keep=True)
    return rankings.skew_threshold(facts, p)


def partner_skew_threshold(spark: SparkSession, tables_dir: str, p: float = 0.95) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["partner_id", "amount"], keep=True)
    return rankings.partner_skew_threshold(facts, p)


def approx_skew_threshold(spark: SparkSession, tables_dir: str, p: float = 0.95) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["ticker_id", "amount"])
    return rankings.approx_skew_threshold(facts, p)


def stable_top_tickers(spark: SparkSession, tables_dir: str, max_diff: float = 9.0,
                       n: int = 20) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["ticker_id", "amount"], keep=True)
    return rankings.stable_top_tickers(facts, max_diff, n)


def stable_top_tickers_auto(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["ticker_id", "amount"], keep=True)
    return rankings.stable_top_tickers_auto(facts, n)


def stable_top_partners(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["partner_id", "amount"], keep=True)
    return rankings.stable_top_partners(facts, n)


def lagging_networks(spark: SparkSession, tables_dir: str, p: float = 0.05) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "ticker_id", "amount"])
    return rankings.lagging_networks(facts, read_tickers(spark, tables_dir), p)


def lagging_currencies(spark: SparkSession, tables_dir: str, p: float = 0.05) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "ticker_id", "amount"])
    return rankings.lagging_currencies(facts, read_tickers(spark, tables_dir), p)


def lagging_partners(spark: SparkSession, tables_dir: str, p: float = 0.05) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "partner_id", "amount"])
    return rankings.lagging_partners(facts, p)


def lagging_tickers(spark: SparkSession, tables_dir: str, p: float = 0.05) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "ticker_id", "amount"])
    return rankings.lagging_tickers(facts, p)


# Market share ---------------------------------------------------------------

def market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_share(facts_from(spark, tables_dir), read_tickers(spark, tables_dir),
                               read_market_volumes(spark, tables_dir))


def market_share_last_known(spark: SparkSession, tables_dir: str, max_age_days: int = 7) -> DataFrame:
    return market.market_share_last_known(facts_from(spark, tables_dir), read_tickers(spark, tables_dir),
                                          read_market_volumes(spark, tables_dir), max_age_days)


def market_share_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_share_unmatched(facts_from(spark, tables_dir),
                                         read_tickers(spark, tables_dir),
                                         read_market_volumes(spark, tables_dir))


def market_volume_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.market_volume_conflicts(read_market_volumes(spark, tables_dir))


# Drivers of change ----------------------------------------------------------

def slow_swap_sources(spark: SparkSession, tables_dir: str, p: float = 0.95) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["partner_id", "ticker_id", "duration_seconds"], keep=True)
    return drivers.slow_swap_sources(facts, read_tickers(spark, tables_dir), p)


def turnover_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "partner_id", "ticker_id", "amount"], keep=True)
    return drivers.turnover_change_drivers(facts, read_tickers(spark, tables_dir))


def market_turnover_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.market_turnover_correlation(facts_from(spark, tables_dir), read_tickers(spark, tables_dir),
                                               read_market_volumes(spark, tables_dir))


def weekday_effect_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drivers.weekday_effect_test(facts_from(spark, tables_dir), read_tickers(spark, tables_dir))


def market_shock_response(spark: SparkSession, tables_dir: str, p: float = 0.9) -> DataFrame:
    return effects.market_shock_response(facts_from(spark, tables_dir), read_tickers(spark, tables_dir),
                                         read_market_volumes(spark, tables_dir), p)


def slow_processing_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "partner_id", "duration_seconds"], keep=True)
    return effects.slow_processing_effect(facts)


def processing_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "created_at", "duration_seconds"], keep=True)
    return backlog.processing_backlog(facts)


def turnover_breaks(spark: SparkSession, tables_dir: str, alpha: float = 0.01) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "partner_id", "ticker_id", "amount"], keep=True)
    return breaks.turnover_breaks(facts, read_tickers(spark, tables_dir), alpha)


# Data quality ---------------------------------------------------------------

def swaps_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.swaps_duplicate_report(read_swaps(spark, tables_dir))


def suspect_swap_amounts(spark: SparkSession, tables_dir: str, min_swaps: int = 30, max_deviation: float = 6.0
                         ) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["exchange_id", "date1", "partner_id", "ticker_id", "amount"], keep=True)
    return quality.suspect_swap_amounts(facts, min_swaps, max_deviation)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_report(read_swaps(spark, tables_dir))


def unknown_ticker_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_ticker_report(read_swaps(spark, tables_dir),
                                         read_tickers(spark, tables_dir))


def daily_null_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.daily_null_amounts(read_swaps(spark, tables_dir))


def duration_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duration_format_audit(read_swaps(spark, tables_dir))


# Missing-coin catalogue -----------------------------------------------------

def _listing_inputs(spark: SparkSession, tables_dir: str):
    return (read_listing_snapshots(spark, tables_dir), read_supported_assets(spark, tables_dir))


def listing_ingest(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None
                   ) -> DataFrame:
    """Coins of usable listing responses; rejected responses are written, with
    their reason, to ``quarantine_path`` (a fresh scratch folder by default)."""
    coins, rejected = catalog.listing_ingest(read_listing_snapshots(spark, tables_dir))
    rejected.write.mode("append").parquet(quarantine_path or scratch_path(spark, "listing-quarantine"))
    return coins


def listing_snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.snapshot_validation(*_listing_inputs(spark, tables_dir))


def supported_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.supported_symbols(read_supported_assets(spark, tables_dir))


def missing_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.missing_coins(*_listing_inputs(spark, tables_dir))


def missing_coins_top(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return catalog.missing_coins_top(*_listing_inputs(spark, tables_dir), n)


def missing_coins_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.missing_coins_history(*_listing_inputs(spark, tables_dir))


def listing_duplicate_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.listing_duplicate_symbols(read_listing_snapshots(spark, tables_dir))


def supported_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.supported_coverage(*_listing_inputs(spark, tables_dir))


def missing_coin_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.missing_coin_persistence(*_listing_inputs(spark, tables_dir))


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.listing_changes(*_listing_inputs(spark, tables_dir))


def missing_coin_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coin_matches.missing_coin_matches(*_listing_inputs(spark, tables_dir))


def missing_coin_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.loadable_missing_coins(*_listing_inputs(spark, tables_dir))


def default_table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    digest = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/swaplens/tables/{name}-{digest}"


def missing_coins_refresh(spark: SparkSession, tables_dir: str, target: str | None = None
                          ) -> DataFrame:
    """Fully refresh the ``missing_coin`` table and return its content."""
    path = target or default_table_path(spark, tables_dir, "missing_coin")
    result = publish.refresh_table(missing_coin_rows(spark, tables_dir), path,
                                   publish.MISSING_COIN_SCHEMA)
    log.info("missing_coin refreshed at %s: %d rows", path, result.row_count)
    for row in result.preview.collect():
        log.info("missing_coin %s", tuple(row))
    return result.table


def missing_coin_load_audit(spark: SparkSession, tables_dir: str, target: str | None = None
                            ) -> DataFrame:
    """Refresh the ``missing_coin`` table, then report its row count (one row)."""
    table = missing_coins_refresh(spark, tables_dir, target)
    return table.agg(F.count(F.lit(1)).alias("rows"))


def missing_coin_load_preview(spark: SparkSession, tables_dir: str, target: str | None = None,
                              rows: int = 10) -> DataFrame:
    """Refresh the ``missing_coin`` table, then show its first rows by id."""
    return missing_coins_refresh(spark, tables_dir, target).orderBy("id").limit(rows)


def missing_coins_csv_export(spark: SparkSession, tables_dir: str, path: str | None = None
                             ) -> DataFrame:
    """Write the missing-coin rows as a CSV report and return them read back."""
    out = path or scratch_path(spark, "missing-coins-csv")
    # One listing response holds at most one page of coins, so one file.
    publish.export_csv(missing_coin_rows(spark, tables_dir), out, single_file=True)
    return publish.read_csv(spark, out, publish.MISSING_COIN_SCHEMA)


def partner_daily_metrics_csv_export(spark: SparkSession, tables_dir: str,
                                     path: str | None = None) -> DataFrame:
    """Write the daily partner KPIs as a CSV report and return them read back."""
    report = partner_daily_metrics(spark, tables_dir)
    out = path or scratch_path(spark, "partner-daily-metrics-csv")
    publish.export_csv(report, out)
    return publish.read_csv(spark, out, report.schema)


# Curated swap table and streams ---------------------------------------------

def swaps_curate(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw swaps into a curated table partitioned by date1 and return it."""
    path = target or scratch_path(spark, "swaps-curated")
    curate.write_curated(curate.curate(read_swaps(spark, tables_dir), read_tickers(spark, tables_dir)),
                         path)
    return curate.read_curated(spark, path)


def swaps_incremental_upsert(spark: SparkSession, tables_dir: str, target: str | None = None,
                             batch_span: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Merge the raw swaps into the curated table batch by batch in load order.

    The table is ``target``, the session's clean swap table, or else a new one.
    """
    path = target or spark.conf.get(CLEAN_SWAPS, None) or scratch_path(spark, "swaps-curated-incremental")
    curate.incremental_load(read_swaps(spark, tables_dir), read_tickers(spark, tables_dir), path,
                            batch_span)
    return curate.read_curated(spark, path)


def partner_report_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take up all new loads in the published partner volumes and return the log of revisions."""
    root = root or scratch_path(spark, "partner-report")
    partner_refresh.refresh_partner_report(read_swaps(spark, tables_dir), read_tickers(spark, tables_dir), root)
    return partner_refresh.read_revisions(spark, root)


def _run_swap_stream(spark: SparkSession, tables_dir: str, root: str | None,
                     views: Sequence[swap_stream.DailyView | swap_stream.AdditiveView]) -> str:
    root = root or scratch_path(spark, "swap-stream")
    query = swap_stream.start_swap_stream(
        stream_table(spark, tables_dir, "swaps"), read_tickers(spark, tables_dir),
        f"{root}/curated", f"{root}/views", f"{root}/checkpoint", views)
    query.awaitTermination()
    return root


def stream_swaps_curate(spark: SparkSession, tables_dir: str, root: str | None = None
                        ) -> DataFrame:
    root = _run_swap_stream(spark, tables_dir, root, [])
    return curate.read_curated(spark, f"{root}/curated")


def stream_partner_daily_volume(spark: SparkSession, tables_dir: str, root: str | None = None
                                ) -> DataFrame:
    root = _run_swap_stream(spark, tables_dir, root, [swap_stream.PARTNER_VOLUME_SUMS])
    return swap_stream.partner_daily_volume(spark, f"{root}/views")


def stream_partner_daily_metrics(spark: SparkSession, tables_dir: str, root: str | None = None
                                 ) -> DataFrame:
    root = _run_swap_stream(spark, tables_dir, root, [swap_stream.PARTNER_DAILY_METRICS])
    return swap_stream.partner_daily_metrics(spark, f"{root}/views")


def stream_stability_index(spark: SparkSession, tables_dir: str, root: str | None = None
                           ) -> DataFrame:
    root = _run_swap_stream(spark, tables_dir, root, [swap_stream.DAILY_DURATION_STATS])
    return swap_stream.stability_index(spark, f"{root}/views")


def stream_market_share(spark: SparkSession, tables_dir: str, root: str | None = None
                        ) -> DataFrame:
    root = _run_swap_stream(spark, tables_dir, root, [swap_stream.CURRENCY_VOLUME_SUMS])
    return swap_stream.market_share(spark, f"{root}/views", read_market_volumes(spark, tables_dir))


def stream_daily_reports(spark: SparkSession, tables_dir: str, root: str | None = None
                         ) -> DataFrame:
    """Service, partner, network and currency reports, all fed by one stream of swaps."""
    root = _run_swap_stream(spark, tables_dir, root, [swap_stream.DAILY_REPORTS])
    return swap_stream.daily_reports(spark, f"{root}/views")


def stream_missing_coins_history(spark: SparkSession, tables_dir: str, root: str | None = None
                                 ) -> DataFrame:
    root = root or scratch_path(spark, "listing-stream")
    query = listing_stream.start_listing_stream(
        stream_table(spark, tables_dir, "listing_snapshots"),
        read_supported_assets(spark, tables_dir), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return listing_stream.missing_coins_history(spark, f"{root}/out")


def asset_segment_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "ticker_id", "amount"], keep=True)
    return significance.asset_segment_significance(facts, read_tickers(spark, tables_dir))


def analytics_batch_run(spark: SparkSession, tables_dir: str, out_root: str | None = None
                        ) -> DataFrame:
    """Run every daily report and the missing-coin refresh; one summary row per output."""
    out = out_root or scratch_path(spark, "analytics-run")
    facts = facts_from(spark, tables_dir, columns=batch.FACT_COLUMNS, keep=True, by_day=True)
    return batch.run_all(spark, read_swaps(spark, tables_dir), facts, read_tickers(spark, tables_dir),
                         read_market_volumes(spark, tables_dir),
                         read_listing_snapshots(spark, tables_dir),
                         read_supported_assets(spark, tables_dir), out)


def top_partner_decile(spark: SparkSession, tables_dir: str, p: float = 0.9) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "partner_id", "amount"], keep=True)
    return rankings.top_partner_decile(facts, p)


def ticker_volume_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.ticker_volume_volatility(
        facts_from(spark, tables_dir, columns=["date1", "ticker_id", "amount"]))


def network_volume_dips(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = facts_from(spark, tables_dir, columns=["date1", "ticker_id", "amount"])
    return rankings.network_volume_dips(facts, read_tickers(spark, tables_dir))
