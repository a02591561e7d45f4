"""Daily KPI reports, stability indices and weekday profiles.

All reports take ``facts``: one row per swap as produced by
``operators.dedup.swap_facts`` (columns date1, created_at, partner_id,
ticker_id, amount, duration_seconds, ...), plus the asset dimension where a
report is keyed by network or currency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_of_week, weekday_name
from ..functions.growth import growth_pct, safe_ratio, stability
from ..operators.frames import with_previous
from ..operators.percentile import grouped_statistics
from .common import with_tickers

METRIC_COLUMNS = [
    "avg_duration_seconds", "median_duration_seconds", "amount_of_exchange",
    "our_volume_sum", "median_volume", "avg_volume_per_exchange", "prev_volume",
    "volume_growth_pct",
]


def daily_statistics(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts, sums and exact medians of durations and swap sizes per ``date1`` and ``keys``."""
    return grouped_statistics(facts, ["date1", *keys], {"median_duration_seconds": "duration_seconds",
                                                        "median_volume": "amount"})


def daily_metrics(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``date1`` and ``keys``: mean and median duration, swap count, volume
    sum, median volume, volume per swap, previous observed day's volume and the
    growth against it.

    Counts, sums and medians come from one distributed pass; the previous-day lag
    runs over the small per-day result, partitioned by key.
    """
    return metrics_from(daily_statistics(facts, keys), keys)


def metrics_from(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The daily metrics of ``daily_statistics`` that were already computed."""
    keys = list(keys)
    return finish_daily(stats.select(
        "date1", *keys,
        F.round(safe_ratio("median_duration_seconds_sum", "median_duration_seconds_count"), 2).alias("avg_duration_seconds"),
        F.col("row_count").alias("amount_of_exchange"), F.col("median_volume_sum").alias("our_volume_sum"),
        "median_duration_seconds", "median_volume"), keys)


DIMENSIONS = {"service": None, "partner": "partner_id", "ticker": "ticker_id", "network": "network_id", "currency": "currency_id"}


def statistics_by_dimension(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    """``daily_statistics`` of the service and of each partner, ticker, network and currency together.

    ``dimension`` and ``key_id`` say whose figures a row holds. All dimensions share the scans of
    ``facts``. Swaps with a null or unknown ticker don't count for networks and currencies.
    """
    known = tickers.select("ticker_id", "network_id", "currency_id", F.lit(True).alias("known"))
    keys = []
    for dimension, column in DIMENSIONS.items():
        key = F.struct(F.lit(dimension).alias("dimension"), (F.col(column) if column else F.lit(None)).cast("long").alias("key_id"))
        keys.append(F.when(F.col("known"), key) if dimension in ("network", "currency") else key)
    rows = (facts.join(known, "ticker_id", "left")
            .select("date1", "duration_seconds", "amount", F.explode(F.array(*keys)).alias("key")).where("key is not null")
            .select("date1", "key.*", "duration_seconds", "amount"))
    return daily_statistics(rows, ["dimension", "key_id"])


def of_dimension(stats: DataFrame, dimension: str) -> DataFrame:
    """The rows of ``statistics_by_dimension`` for one dimension, keyed by its own column."""
    own, column = stats.where(F.col("dimension") == dimension).drop("dimension"), DIMENSIONS[dimension]
    return own.withColumnRenamed("key_id", column) if column else own.drop("key_id")


def finish_daily(out: DataFrame, keys: list[str]) -> DataFrame:
    """Add volume per swap and growth to daily counts, sums and medians."""
    grp = ["date1", *keys]
    out = out.withColumn("avg_volume_per_exchange",
                         safe_ratio("our_volume_sum", "amount_of_exchange"))
    out = with_previous(out, keys, "date1", "our_volume_sum", "prev_volume")
    out = out.withColumn("volume_growth_pct",
                         F.round(growth_pct("our_volume_sum", "prev_volume"), 2))
    return out.select(*grp, *METRIC_COLUMNS)


def partner_daily_metrics(facts: DataFrame) -> DataFrame:
    return daily_metrics(facts, ["partner_id"])


def network_daily_metrics(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    return daily_metrics(with_tickers(facts, tickers), ["network_id"])


def currency_daily_metrics(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    return daily_metrics(with_tickers(facts, tickers), ["currency_id"])


def ticker_daily_metrics(facts: DataFrame) -> DataFrame:
    return daily_metrics(facts, ["ticker_id"])


def service_daily_metrics(facts: DataFrame) -> DataFrame:
    return daily_metrics(facts, [])


def stability_index(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``date1`` (and ``keys``): ``1 - (mean - median) / mean`` of the swap
    durations, rounded to 2 places; null without durations or with a zero mean."""
    return stability_from(grouped_statistics(facts, ["date1", *keys], {"median_duration_seconds": "duration_seconds"}), keys)


def stability_from(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The stability index of ``daily_statistics`` that were already computed."""
    mean = safe_ratio("median_duration_seconds_sum", "median_duration_seconds_count")
    return stats.select("date1", *keys, stability(mean, "median_duration_seconds").alias("stability_index"))


def network_stability_index(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    return stability_index(with_tickers(facts, tickers), ["network_id"])


def partner_stability_index(facts: DataFrame) -> DataFrame:
    return stability_index(facts, ["partner_id"])


def approx_stability_index(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily stability index with ``percentile_approx`` medians.

    The approximate median is a mergeable sketch, so it is one pass with
    map-side combining; its rank error is at most ``1/accuracy`` of the group.
    """
    out = facts.groupBy("date1").agg(
        F.avg("duration_seconds").alias("_mean"),
        F.percentile_approx("duration_seconds", 0.5, accuracy).alias("_median"))
    return out.select("date1", stability("_mean", "_median").alias("stability_index"))


def approx_partner_daily_medians(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median duration and median swap size per partner."""
    return facts.groupBy("date1", "partner_id").agg(
        F.percentile_approx("duration_seconds", 0.5, accuracy).cast("double")
        .alias("median_duration_seconds"),
        F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("median_volume"))


def weekday_profile(facts: DataFrame, tickers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Volume, mean swap size and swap count per weekday (and ``keys``); only
    swaps with a known ticker count."""
    joined = with_tickers(facts, tickers)
    out = (joined.groupBy(*keys, day_of_week("date1").alias("day_of_week"))
           .agg(F.sum("amount").alias("our_volume_sum"),
                F.avg("amount").alias("avg_exchange_volume"),
                F.count(F.lit(1)).alias("exchange_count")))
    return out.select(*keys, weekday_name("day_of_week").alias("weekday"), "day_of_week", "our_volume_sum",
                      "avg_exchange_volume", "exchange_count")


def partner_weekday_profile(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    return weekday_profile(facts, tickers, ["partner_id"])


def network_weekday_profile(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    return weekday_profile(facts, tickers, ["network_id"])
