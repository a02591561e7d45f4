"""Daily partner volumes kept up to date load by load, with a log of every revised figure.

Late records change figures that are already published. Each load is merged into the clean swap
table, the days it touches are summed again from there, the report is published anew, and the
revisions are logged. The log of a load is written last and marks the load as finished, so a run
that was stopped goes on with the first unfinished load. Repeating a load changes nothing: the
merge adds no swap twice, and a load has one log.

Folders under the root: ``clean``, ``report`` and ``revisions/<last load date>``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import calendar_date
from ..sources import storage
from . import curate

log = logging.getLogger(__name__)

REVISION_SCHEMA = ("load_date date, date1 date, partner_id long, new_swaps long, swaps_after long, "
                   "volume_before double, volume_after double")
REPORT_SCHEMA = "date1 date, partner_id long, swaps long, volume double"


def _logs(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """Folders of the finished loads' logs, by their last load date."""
    names = storage.children(spark, f"{root}/revisions")
    found = {dt.date.fromisoformat(n): storage.current(spark, f"{root}/revisions/{n}") for n in names}
    return {day: folder for day, folder in found.items() if folder}


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    """One row per load date, day and partner with swaps in that load."""
    return spark.read.schema(REVISION_SCHEMA).parquet(*_logs(spark, root).values())


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The published report: swaps and volume per day and partner."""
    return spark.read.schema(REPORT_SCHEMA).parquet(storage.published(spark, f"{root}/report"))


def _loaded(first: dt.date | None, last: dt.date | None) -> Column:
    """Whether a record was loaded from ``first`` to ``last``, in a form that reaches the scan."""
    at = F.col("loaded_at")
    after = at >= F.lit(first).cast("timestamp_ntz") if first else F.lit(True)
    return after & (at < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")) if last else after


def _publish(spark: SparkSession, root: str, days: list[dt.date], first: dt.date, last: dt.date) -> None:
    """Sum the touched days of the clean table, renew them in the report and log the revisions."""
    clean = curate.read_curated(spark, f"{root}/clean").where(F.col("date1").isin(days) & _loaded(None, last))
    loads = clean.groupBy("date1", "partner_id", calendar_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("new_swaps"), F.sum("amount_in_base_currency").alias("volume"))
    figures = Window.partitionBy("date1", "partner_id").orderBy("load_date")
    before = figures.rowsBetween(Window.unboundedPreceding, -1)
    loads = loads.select(
        "load_date", "date1", "partner_id", "new_swaps", F.sum("new_swaps").over(figures).alias("swaps_after"),
        F.sum("volume").over(before).alias("volume_before"), F.sum("volume").over(figures).alias("volume_after"),
        F.lead("load_date").over(figures).isNull().alias("latest")).persist()
    try:
        report = loads.where("latest").select("date1", "partner_id", F.col("swaps_after").alias("swaps"),
                                              F.col("volume_after").alias("volume"))
        if storage.current(spark, f"{root}/report"):
            report = report.union(read_report(spark, root).where(~F.col("date1").isin(days)))
        storage.publish(spark, f"{root}/report", report.write.parquet)
        revisions = loads.where(F.col("load_date") >= F.lit(first)).drop("latest")
        storage.publish(spark, f"{root}/revisions/{last}", revisions.write.parquet)
    finally:
        loads.unpersist()


def refresh_partner_report(swaps: DataFrame, tickers: DataFrame, root: str, loads_at_once: int = 30) -> int:
    """Take up all loads since the last finished one, in order, and return how many there were.

    A daily run finds one load. A backlog is taken up in steps of ``loads_at_once`` loads, each
    step as a whole; every load in it still gets the log it would have had alone.
    """
    spark = swaps.sparkSession
    finished = max(_logs(spark, root), default=None)
    pending = swaps.where(_loaded(finished and finished + dt.timedelta(days=1), None))
    loads = sorted(r[0] for r in pending.select(calendar_date("loaded_at")).distinct().collect())
    for start in range(0, len(loads), loads_at_once):
        first, last = loads[start], loads[start:start + loads_at_once][-1]
        days = curate.merge_into_curated(swaps.where(_loaded(first, last)), tickers, f"{root}/clean")
        _publish(spark, root, days, first, last)
        log.info("partner report refreshed with the loads of %s to %s: %d days", first, last, len(days))
    return len(loads)
