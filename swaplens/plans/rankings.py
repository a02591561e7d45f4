"""Rankings, growth series, outlier screens and lagging-entity screens.

``facts`` is one row per swap (``operators.dedup.swap_facts``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.growth import growth_pct, safe_ratio
from ..operators.frames import with_previous
from ..operators.percentile import grouped_statistics
from .common import with_tickers


def volume_by(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Swap count and non-null volume sum per key (partial aggregation first)."""
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("amount_of_exchange"),
        F.sum("amount").alias("our_volume_sum"))


def top_tickers(facts: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` tickers with the largest total volume.  No join, so unknown and
    null tickers compete; a null sum sorts first, as in a descending SQL sort."""
    sums = facts.groupBy("ticker_id").agg(F.sum("amount").alias("our_volume_sum"))
    return (sums.orderBy(F.desc_nulls_first("our_volume_sum"), F.asc_nulls_last("ticker_id"))
            .limit(n))


def top_by_volume(facts: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` keys with the largest non-null volume, with their swap counts."""
    sums = volume_by(facts, [key]).where(F.col("our_volume_sum").isNotNull())
    return (sums.orderBy(F.desc("our_volume_sum"), F.asc_nulls_last(key)).limit(n)
            .select(key, "amount_of_exchange", "our_volume_sum"))


def top_partners(facts: DataFrame, n: int = 20) -> DataFrame:
    return top_by_volume(facts, "partner_id", n)


def top_networks(facts: DataFrame, tickers: DataFrame, n: int = 20) -> DataFrame:
    return top_by_volume(with_tickers(facts, tickers), "network_id", n)


def top_tickers_per_network(facts: DataFrame, tickers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest tickers by volume inside each network.

    The window runs over one row per (network, ticker), so no partition holds
    more rows than a network has tickers.
    """
    sums = (with_tickers(facts, tickers).groupBy("network_id", "ticker_id")
            .agg(F.sum("amount").alias("our_volume_sum"),
                 F.count(F.lit(1)).alias("exchange_count"))
            .where(F.col("our_volume_sum").isNotNull()))
    w = Window.partitionBy("network_id").orderBy(F.desc("our_volume_sum"), F.asc("ticker_id"))
    ranked = sums.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked.where(F.col("rank") <= k)
            .select("network_id", "rank", "ticker_id", "our_volume_sum", "exchange_count"))


def daily_growth(facts: DataFrame, keys: Sequence[str], rounded: bool = True) -> DataFrame:
    """Per key and observed day: volume sum and growth against the key's previous
    observed day (gaps skipped)."""
    daily = facts.groupBy("date1", *keys).agg(F.sum("amount").alias("our_volume_sum"))
    daily = with_previous(daily, keys, "date1", "our_volume_sum", "_prev")
    g = growth_pct("our_volume_sum", "_prev")
    return daily.withColumn("volume_growth_pct", F.round(g, 2) if rounded else g).drop("_prev")


def ticker_daily_growth(facts: DataFrame, ticker_ids: Sequence[int] = (2, 86)) -> DataFrame:
    """Daily volume and growth of chosen tickers.

    Swap copies share their ticker, so the ticker filter may run before the
    deduplication; callers pass facts built from pre-filtered swaps to get the
    filter pushed into the Parquet scan.
    """
    chosen = facts.where(F.col("ticker_id").isin(list(ticker_ids)))
    return daily_growth(chosen, ["ticker_id"]).select(
        "date1", "ticker_id", "our_volume_sum", "volume_growth_pct")


def ticker_daily_growth_all(facts: DataFrame) -> DataFrame:
    return daily_growth(facts, ["ticker_id"]).select(
        "date1", "ticker_id", "our_volume_sum", "volume_growth_pct")


def mean_median_gap(facts: DataFrame, key: str) -> DataFrame:
    """Per key: swap count, volume sum, volume per swap (over all swaps, nulls
    included in the count), exact median of the non-null amounts, and
    ``diff = volume_per_exchange - median_volume``."""
    out = grouped_statistics(facts, [key], {"median_volume": "amount"})
    per = safe_ratio("median_volume_sum", "row_count")
    return out.select(key, F.col("row_count").alias("exchange_count"), F.col("median_volume_sum").alias("our_volume_sum"),
                      per.alias("volume_per_exchange"), "median_volume",
                      (per - F.col("median_volume")).alias("diff"))


def ticker_mean_median_gap(facts: DataFrame) -> DataFrame:
    return mean_median_gap(facts, "ticker_id")


def gap_threshold(gaps: DataFrame, p: float = 0.95) -> DataFrame:
    """One row: the exact ``p``-th percentile of the non-null ``diff`` values."""
    return gaps.agg(F.percentile("diff", p).alias("diff_threshold"))


def skew_threshold(facts: DataFrame, p: float = 0.95, key: str = "ticker_id") -> DataFrame:
    return gap_threshold(mean_median_gap(facts, key), p)


def partner_skew_threshold(facts: DataFrame, p: float = 0.95) -> DataFrame:
    return skew_threshold(facts, p, "partner_id")


def approx_skew_threshold(facts: DataFrame, p: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """The skew threshold with sketch medians per ticker (``percentile_approx``)
    and an exact percentile over the per-ticker gaps."""
    per = facts.groupBy("ticker_id").agg(
        F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("amount", 0.5, accuracy).alias("_median"))
    gaps = per.select((safe_ratio("_sum", "_n") - F.col("_median")).alias("diff"))
    return gap_threshold(gaps, p)


def stable_top(facts: DataFrame, key: str, max_diff: float | None = 9.0,
               n: int = 20, p: float = 0.95) -> DataFrame:
    """Largest keys by volume whose mean-minus-median gap is strictly below
    ``max_diff``; with ``max_diff=None`` the bound is the data's own ``p``-th
    percentile of the gaps."""
    # One row per key, computed once and reused by the threshold and the filter.
    gaps = mean_median_gap(facts, key).checkpoint(eager=True)
    if max_diff is None:
        bound = gap_threshold(gaps, p).scalar()
    else:
        bound = F.lit(float(max_diff))
    kept = gaps.where(F.col("diff") < bound)
    return (kept.orderBy(F.desc_nulls_first("our_volume_sum"), F.asc_nulls_last(key)).limit(n)
            .select(key, "our_volume_sum", "diff"))


def stable_top_tickers(facts: DataFrame, max_diff: float | None = 9.0, n: int = 20) -> DataFrame:
    return stable_top(facts, "ticker_id", max_diff, n)


def stable_top_tickers_auto(facts: DataFrame, n: int = 20, p: float = 0.95) -> DataFrame:
    return stable_top(facts, "ticker_id", None, n, p)


def stable_top_partners(facts: DataFrame, n: int = 20, p: float = 0.95) -> DataFrame:
    return stable_top(facts, "partner_id", None, n, p)


def lagging(facts: DataFrame, key: str, p: float = 0.05) -> DataFrame:
    """Keys whose mean unrounded daily growth is at or below the ``p``-th
    percentile of all keys' mean growth, largest first."""
    growth = daily_growth(facts, [key], rounded=False)
    # One row per key, computed once and reused by the cutoff and the filter.
    means = (growth.groupBy(key).agg(F.avg("volume_growth_pct").alias("avg_growth"))
             .where(F.col("avg_growth").isNotNull())).checkpoint(eager=True)
    cutoff = means.agg(F.percentile("avg_growth", p)).scalar()
    return (means.where(F.col("avg_growth") <= cutoff)
            .orderBy(F.desc("avg_growth"), F.asc_nulls_last(key))
            .select(key, "avg_growth"))


def lagging_networks(facts: DataFrame, tickers: DataFrame, p: float = 0.05) -> DataFrame:
    return lagging(with_tickers(facts, tickers), "network_id", p)


def lagging_currencies(facts: DataFrame, tickers: DataFrame, p: float = 0.05) -> DataFrame:
    return lagging(with_tickers(facts, tickers), "currency_id", p)


def lagging_partners(facts: DataFrame, p: float = 0.05) -> DataFrame:
    return lagging(facts, "partner_id", p)


def lagging_tickers(facts: DataFrame, p: float = 0.05) -> DataFrame:
    return lagging(facts, "ticker_id", p)


def top_partner_decile(facts: DataFrame, p: float = 0.9) -> DataFrame:
    """Partners whose total volume is at or above the ``p``-th percentile of
    partner volumes, with their swap count and mean unrounded daily growth -
    the candidates for a personal manager: large and still growing or not."""
    totals = (volume_by(facts, ["partner_id"]).where(F.col("our_volume_sum").isNotNull())
              ).checkpoint(eager=True)
    cutoff = totals.agg(F.percentile("our_volume_sum", p)).scalar()
    growth = (daily_growth(facts, ["partner_id"], rounded=False)
              .groupBy("partner_id").agg(F.avg("volume_growth_pct").alias("avg_growth")))
    top = totals.where(F.col("our_volume_sum") >= cutoff)
    return (top.join(growth, "partner_id", "left")
            .orderBy(F.desc("our_volume_sum"), F.asc("partner_id"))
            .select("partner_id", "amount_of_exchange", "our_volume_sum", "avg_growth"))


def ticker_volume_volatility(facts: DataFrame) -> DataFrame:
    """Per ticker (no join; null is a ticker): observed days, mean and sample
    standard deviation of the unrounded day-over-day volume growth."""
    growth = daily_growth(facts, ["ticker_id"], rounded=False)
    return growth.groupBy("ticker_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("volume_growth_pct").alias("avg_growth"),
        F.stddev_samp("volume_growth_pct").alias("growth_stddev"))


def network_volume_dips(facts: DataFrame, tickers: DataFrame, window_days: int = 7,
                        dip_ratio: float = 0.5) -> DataFrame:
    """Per network and observed day: volume, the median volume of the network's
    previous ``window_days`` observed days, their ratio, and whether the day is
    a dip (ratio below ``dip_ratio``) - days to check for a network outage.

    The trailing window runs over one row per network and day, so a window
    partition holds at most the network's observed days.
    """
    daily = (with_tickers(facts, tickers).groupBy("network_id", "date1")
             .agg(F.sum("amount").alias("our_volume_sum")))
    w = Window.partitionBy("network_id").orderBy("date1").rowsBetween(-window_days, -1)
    out = daily.withColumn("trailing_median", F.percentile("our_volume_sum", 0.5).over(w))
    ratio = safe_ratio("our_volume_sum", "trailing_median")
    return out.select("date1", "network_id", "our_volume_sum", "trailing_median",
                      ratio.alias("volume_ratio"), (ratio < dip_ratio).alias("is_dip"))
