"""Every swap report against its reference SQL, on the smallest given tables
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from swaplens import jobs
from swaplens.plans import reports_sql as q

from .oracle import assert_same

CASES = {
    "partner_daily_metrics": (jobs.partner_daily_metrics, q.PARTNER_DAILY_METRICS, False),
    "network_daily_metrics": (jobs.network_daily_metrics, q.NETWORK_DAILY_METRICS, False),
    "currency_daily_metrics": (jobs.currency_daily_metrics, q.CURRENCY_DAILY_METRICS, False),
    "ticker_daily_metrics": (jobs.ticker_daily_metrics, q.TICKER_DAILY_METRICS, False),
    "service_daily_metrics": (jobs.service_daily_metrics, q.SERVICE_DAILY_METRICS, False),
    "stability_index": (jobs.stability_index, q.STABILITY_INDEX, False),
    "network_stability_index": (jobs.network_stability_index, q.NETWORK_STABILITY_INDEX, False),
    "partner_stability_index": (jobs.partner_stability_index, q.PARTNER_STABILITY_INDEX, False),
    "weekday_profile": (jobs.weekday_profile, q.WEEKDAY_PROFILE, False),
    "partner_weekday_profile": (jobs.partner_weekday_profile, q.PARTNER_WEEKDAY_PROFILE, False),
    "network_weekday_profile": (jobs.network_weekday_profile, q.NETWORK_WEEKDAY_PROFILE, False),
    "market_share": (jobs.market_share, q.MARKET_SHARE, False),
    "market_share_unmatched": (jobs.market_share_unmatched, q.MARKET_SHARE_UNMATCHED, False),
    "market_volume_conflicts": (jobs.market_volume_conflicts, q.MARKET_VOLUME_CONFLICTS, False),
    "top_tickers": (jobs.top_tickers, q.TOP_TICKERS, True),
    "top_partners": (jobs.top_partners, q.TOP_PARTNERS, True),
    "top_networks": (jobs.top_networks, q.TOP_NETWORKS, True),
    "top_tickers_per_network": (jobs.top_tickers_per_network, q.TOP_TICKERS_PER_NETWORK, False),
    "ticker_daily_growth": (jobs.ticker_daily_growth, q.TICKER_DAILY_GROWTH, False),
    "ticker_daily_growth_all": (jobs.ticker_daily_growth_all, q.TICKER_DAILY_GROWTH_ALL, False),
    "ticker_mean_median_gap": (jobs.ticker_mean_median_gap, q.TICKER_MEAN_MEDIAN_GAP, False),
    "skew_threshold": (jobs.skew_threshold, q.SKEW_THRESHOLD, False),
    "partner_skew_threshold": (jobs.partner_skew_threshold, q.PARTNER_SKEW_THRESHOLD, False),
    "stable_top_tickers": (jobs.stable_top_tickers, q.STABLE_TOP_TICKERS, True),
    "stable_top_tickers_auto": (jobs.stable_top_tickers_auto, q.STABLE_TOP_TICKERS_AUTO, True),
    "stable_top_partners": (jobs.stable_top_partners, q.STABLE_TOP_PARTNERS, True),
    "lagging_networks": (jobs.lagging_networks, q.LAGGING_NETWORKS, True),
    "lagging_currencies": (jobs.lagging_currencies, q.LAGGING_CURRENCIES, True),
    "lagging_partners": (jobs.lagging_partners, q.LAGGING_PARTNERS, True),
    "lagging_tickers": (jobs.lagging_tickers, q.LAGGING_TICKERS, True),
    "swaps_duplicate_report": (jobs.swaps_duplicate_report, q.SWAPS_DUPLICATE_REPORT, False),
    "late_arrival_report": (jobs.late_arrival_report, q.LATE_ARRIVAL_REPORT, False),
    "unknown_ticker_report": (jobs.unknown_ticker_report, q.UNKNOWN_TICKER_REPORT, False),
    "daily_null_amounts": (jobs.daily_null_amounts, q.DAILY_NULL_AMOUNTS, False),
    "duration_format_audit": (jobs.duration_format_audit, q.DURATION_FORMAT_AUDIT, False),
    "top_partner_decile": (jobs.top_partner_decile, q.TOP_PARTNER_DECILE, True),
    "ticker_volume_volatility": (jobs.ticker_volume_volatility, q.TICKER_VOLUME_VOLATILITY, False),
    "network_volume_dips": (jobs.network_volume_dips, q.NETWORK_VOLUME_DIPS, False),
    "swaps_curate": (jobs.swaps_curate, q.SWAPS_CURATED, False),
    "swaps_incremental_upsert": (jobs.swaps_incremental_upsert, q.SWAPS_CURATED, False),
    "stream_swaps_curate": (jobs.stream_swaps_curate, q.SWAPS_CURATED, False),
    "stream_partner_daily_volume": (jobs.stream_partner_daily_volume, q.STREAM_PARTNER_DAILY_VOLUME,
                                    False),
    "stream_partner_daily_metrics": (jobs.stream_partner_daily_metrics, q.PARTNER_DAILY_METRICS,
                                     False),
    "stream_stability_index": (jobs.stream_stability_index, q.STABILITY_INDEX, False),
    "stream_market_share": (jobs.stream_market_share, q.MARKET_SHARE, False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"{folder} not present")
    job, sql, ordered = CASES[name]
    assert_same(job(spark, tables_dir), sql, tables_dir, ordered=ordered)
