"""Swap records as a stream: exactly-once curated load plus daily views.

Each micro-batch (``foreachBatch``) is merged into the curated table on
exchange_id; the rows it inserts carry the batch id.  Then:

* additive views (counts, sums) aggregate only that batch's inserted rows and
  keep them in a folder of their own. Readers add the batches up. A replayed
  batch replaces its own folder, so nothing is lost or added twice.
* views that need all of a day's values (exact medians) recompute the days
  the batch touched from the curated table.

Structured Streaming re-runs the last uncommitted batch with the same id
after a failure; both kinds of update are idempotent for it, and late records
land in their own day.

Deduplication lives in the curated table rather than in streaming state, so
there is no watermark: a copy or a late record is handled however late it
arrives, and state does not grow in memory with the number of swaps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.growth import safe_ratio, stability
from ..operators.frames import join_on_keys
from ..operators.percentile import exact_percentiles
from ..plans.curate import merge_into_curated, read_curated, read_stored
from ..plans.kpis import finish_daily
from ..sources import storage


@dataclass(frozen=True)
class DailyView:
    """A table of per-day rows derived from the curated swaps of those days."""
    name: str
    compute: Callable[[DataFrame, DataFrame], DataFrame]  # (curated days, tickers) -> rows with date1
    schema: str


def _partner_volume(curated: DataFrame, tickers: DataFrame) -> DataFrame:
    return curated.groupBy("date1", "partner_id").agg(
        F.count(F.lit(1)).alias("swaps"), F.sum("amount_in_base_currency").alias("volume"))


def _partner_metrics(curated: DataFrame, tickers: DataFrame) -> DataFrame:
    grp = ["date1", "partner_id"]
    base = curated.groupBy(*grp).agg(
        F.round(F.avg("duration_seconds"), 2).alias("avg_duration_seconds"),
        F.count(F.lit(1)).alias("amount_of_exchange"),
        F.sum("amount_in_base_currency").alias("our_volume_sum"))
    med = exact_percentiles(curated, grp, {"median_duration_seconds": "duration_seconds",
                                           "median_volume": "amount_in_base_currency"})
    return join_on_keys(base, med, grp, "left")


def _duration_stats(curated: DataFrame, tickers: DataFrame) -> DataFrame:
    means = curated.groupBy("date1").agg(F.avg("duration_seconds").alias("mean_seconds"))
    med = exact_percentiles(curated, ["date1"], {"median_seconds": "duration_seconds"})
    return join_on_keys(means, med, ["date1"], "left")


def _currency_volume(curated: DataFrame, tickers: DataFrame) -> DataFrame:
    return (curated.join(tickers.select("ticker_id", "currency_id"), "ticker_id", "inner")
            .groupBy("date1", "currency_id")
            .agg(F.sum("amount_in_base_currency").alias("our_24h_volume")))


def _daily_reports(curated: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count, volume and duration figures per day for the service, partners, networks and currencies."""
    def key(report: str, value: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), value.cast("long").alias("key_id"))

    known = F.col("network_id").isNotNull()  # networks are never null, so null means an unknown ticker
    keys = F.array(key("service", F.lit(None)), key("partner", F.col("partner_id")),
                   F.when(known, key("network", F.col("network_id"))),
                   F.when(known, key("currency", F.col("currency_id"))))
    rows = (curated.join(tickers, "ticker_id", "left")
            .select("date1", "amount_in_base_currency", "duration_seconds", F.explode(keys).alias("k"))
            .where("k is not null").select("k.*", "date1", "amount_in_base_currency", "duration_seconds"))
    grp = ["report", "date1", "key_id"]
    sums = rows.groupBy(*grp).agg(F.count(F.lit(1)).alias("swaps"), F.sum("amount_in_base_currency").alias("volume"),
                                  F.avg("duration_seconds").alias("mean_seconds"))
    return join_on_keys(sums, exact_percentiles(rows, grp, {"median_seconds": "duration_seconds"}), grp, "left")


PARTNER_DAILY_METRICS = DailyView(
    "partner_daily_metrics", _partner_metrics,
    "date1 date, partner_id long, avg_duration_seconds double, amount_of_exchange long, our_volume_sum double, "
    "median_duration_seconds double, median_volume double")
DAILY_DURATION_STATS = DailyView("daily_duration_stats", _duration_stats,
                                 "date1 date, mean_seconds double, median_seconds double")
DAILY_REPORTS = DailyView("daily_reports", _daily_reports,
                          "report string, date1 date, key_id long, swaps long, volume double, "
                          "mean_seconds double, median_seconds double")


@dataclass(frozen=True)
class AdditiveView:
    """Per-day counts and sums, kept per batch and added up on reading."""
    name: str
    keys: tuple[str, ...]
    delta: Callable[[DataFrame, DataFrame], DataFrame]  # (new rows, tickers) -> date1, keys, measures
    measures: tuple[str, ...]
    schema: str


PARTNER_VOLUME_SUMS = AdditiveView("partner_daily_volume", ("partner_id",), _partner_volume, ("swaps", "volume"),
                                   "date1 date, partner_id long, swaps long, volume double")
CURRENCY_VOLUME_SUMS = AdditiveView("daily_currency_volume", ("currency_id",), _currency_volume, ("our_24h_volume",),
                                    "date1 date, currency_id long, our_24h_volume double")


def apply_batch(spark: SparkSession, curated_path: str, out_root: str, tickers: DataFrame,
                view: AdditiveView, batch_id: int, days: Sequence[dt.date]) -> None:
    """Store what the rows inserted by batch ``batch_id`` add to ``view``."""
    if not days:
        return
    inserted = (read_stored(spark, curated_path)
                .where(F.col("date1").isin(list(days)) & (F.col("load_batch") == batch_id)))
    view.delta(inserted, tickers).write.mode("overwrite").parquet(f"{out_root}/{view.name}/batch={batch_id}")


def refresh_days(spark: SparkSession, curated_path: str, out_root: str, tickers: DataFrame,
                 views: Sequence[DailyView], days: Sequence[dt.date]) -> None:
    """Recompute ``views`` for ``days`` from the curated table and overwrite
    exactly those day partitions."""
    if not days:
        return
    subset = read_curated(spark, curated_path).where(F.col("date1").isin(list(days)))
    for view in views:
        rows = view.compute(subset, tickers)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date1").parquet(f"{out_root}/{view.name}"))


def start_swap_stream(stream: DataFrame, tickers: DataFrame, curated_path: str, out_root: str,
                      checkpoint: str, views: Sequence[DailyView | AdditiveView] = (),
                      available_now: bool = True):
    """Start the streaming load; returns the ``StreamingQuery``.

    ``available_now`` processes everything present and stops (a scheduled
    incremental run); otherwise the query keeps running on a 1-minute trigger.
    """
    spark = stream.sparkSession
    storage.open_table(spark, curated_path)
    for view in views:  # readable before the first batch, and when there is none
        storage.make_folder(spark, f"{out_root}/{view.name}")

    additive = [v for v in views if isinstance(v, AdditiveView)]
    recomputed = [v for v in views if isinstance(v, DailyView)]

    def process(batch: DataFrame, batch_id: int) -> None:
        days = merge_into_curated(batch, tickers, curated_path, load_batch=batch_id)
        for view in additive:
            apply_batch(spark, curated_path, out_root, tickers, view, batch_id, days)
        refresh_days(spark, curated_path, out_root, tickers, recomputed, days)

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .queryName(f"swaps-{abs(hash(checkpoint)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_view(spark: SparkSession, out_root: str, view: DailyView | AdditiveView) -> DataFrame:
    rows = spark.read.schema(view.schema).parquet(f"{out_root}/{view.name}")
    if isinstance(view, DailyView):
        return rows
    return rows.groupBy("date1", *view.keys).agg(*[F.sum(m).alias(m) for m in view.measures])


def daily_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """Daily swaps, volume and stability of the service and of each partner, network and currency."""
    return read_view(spark, out_root, DAILY_REPORTS).select(
        "report", "date1", "key_id", "swaps", "volume", stability("mean_seconds", "median_seconds").alias("stability_index"))


def partner_daily_volume(spark: SparkSession, out_root: str) -> DataFrame:
    return read_view(spark, out_root, PARTNER_VOLUME_SUMS).select(
        "date1", "partner_id", "swaps", "volume")


def partner_daily_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    """The partner KPI report over the maintained daily rows; the previous-day
    growth is computed at read time over one row per partner and day."""
    return finish_daily(read_view(spark, out_root, PARTNER_DAILY_METRICS), ["partner_id"])


def stability_index(spark: SparkSession, out_root: str) -> DataFrame:
    stats = read_view(spark, out_root, DAILY_DURATION_STATS)
    return stats.select("date1", stability("mean_seconds", "median_seconds")
                        .alias("stability_index"))


def market_share(spark: SparkSession, out_root: str, market_volumes: DataFrame) -> DataFrame:
    daily = (read_view(spark, out_root, CURRENCY_VOLUME_SUMS)
             .where(F.col("our_24h_volume").isNotNull()))
    market = market_volumes.select(F.col("date").alias("date1"), "currency_id", "volume24h")
    joined = daily.join(market, ["date1", "currency_id"], "inner")
    return joined.select("date1", "currency_id", "our_24h_volume", "volume24h",
                         (safe_ratio("our_24h_volume", "volume24h") * 100.0).alias("market_share"))
