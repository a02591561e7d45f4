"""One scheduled job that runs every daily report and the missing-coin refresh.

One pass over the facts (one row per swap) gives the daily counts, sums and medians of the service and of each
partner, ticker, network and currency; every daily report is then made from that
small table and doesn't read the facts again.  Each result becomes a new version of
the table ``out_root/<report>``; the job returns one summary row per output with
the folder of that version.  Without a valid listing the job stops before it
writes anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.frames import materialize
from ..sources import storage
from . import catalog, kpis, market, quality, rankings

SUMMARY_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("path", T.StringType()),
])

FACT_COLUMNS = ["date1", "ticker_id", "partner_id", "amount", "duration_seconds"]


def daily_reports(stats: DataFrame, tickers: DataFrame, market_volumes: DataFrame
                  ) -> dict[str, Callable[[], DataFrame]]:
    """All reports that follow from stored ``kpis.statistics_by_dimension``."""
    def metrics(dimension: str, *keys: str) -> Callable[[], DataFrame]:
        return lambda: kpis.metrics_from(kpis.of_dimension(stats, dimension), keys)

    def stability(dimension: str, *keys: str) -> Callable[[], DataFrame]:
        return lambda: kpis.stability_from(kpis.of_dimension(stats, dimension), keys)

    # Reports that only add up volumes take a ticker's daily sum like one large swap.
    sums = kpis.of_dimension(stats, "ticker").select("date1", "ticker_id", F.col("median_volume_sum").alias("amount"))
    return {
        "partner_daily_metrics": metrics("partner", "partner_id"),
        "network_daily_metrics": metrics("network", "network_id"),
        "currency_daily_metrics": metrics("currency", "currency_id"),
        "ticker_daily_metrics": metrics("ticker", "ticker_id"),
        "service_daily_metrics": metrics("service"),
        "stability_index": stability("service"),
        "network_stability_index": stability("network", "network_id"),
        "partner_stability_index": stability("partner", "partner_id"),
        "ticker_daily_growth_all": lambda: rankings.ticker_daily_growth_all(sums),
        "market_share": lambda: market.market_share(sums, tickers, market_volumes),
        "market_share_unmatched": lambda: market.market_share_unmatched(sums, tickers, market_volumes),
    }


def run_all(spark: SparkSession, swaps: DataFrame, facts: DataFrame, tickers: DataFrame,
            market_volumes: DataFrame, snapshots: DataFrame, supported_assets: DataFrame,
            out_root: str) -> DataFrame:
    coins = materialize(catalog.loadable_missing_coins(snapshots, supported_assets), "batch-coins")
    stats = materialize(kpis.statistics_by_dimension(facts, tickers), "batch-statistics")
    reports = daily_reports(stats, tickers, market_volumes) | {
        "late_arrival_report": lambda: quality.late_arrival_report(swaps),
        "daily_null_amounts": lambda: quality.daily_null_amounts(swaps),
        "missing_coin": lambda: coins,
    }
    summary = []
    for name, build in reports.items():
        folder = storage.publish(spark, f"{out_root}/{name}", build().write.parquet)
        summary.append((name, spark.read.parquet(folder).count(), folder))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
