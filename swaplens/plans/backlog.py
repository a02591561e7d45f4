"""How many swaps are in processing at once, and when each day has the most.

A swap adds one when it starts and takes one away when it ends. The running sum of these
changes is the number in processing. No task puts all changes in order: they are summed by
moment first, then the sum runs within each second, over the seconds of each day, and over
the days. Each of these levels only needs the sums of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.calendar import calendar_date


def _each(df: DataFrame, names: list[str], *rows: tuple) -> DataFrame:
    """Turn each row into ``rows`` of values with these ``names``."""
    return df.select(F.inline(F.array(*[
        F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(n) for n, v in zip(names, row)]) for row in rows])))


def _highest(level: str) -> Column:
    """The highest ``level`` and the earliest moment that has it."""
    return F.min(F.struct((-F.col(level)).alias("minus"), "at")).alias("top")


def _levels(parts: WindowSpec) -> list:
    """Lift each part's highest number by what the parts before it leave in processing."""
    before = F.sum("change").over(parts.rowsBetween(Window.unboundedPreceding, -1))
    return ["change", F.col("top.at").alias("at"), (F.coalesce(before, F.lit(0)) - F.col("top.minus")).alias("level")]


def processing_backlog(facts: DataFrame) -> DataFrame:
    """Per day with swaps: ``started_swaps``, ``carried_over`` from earlier days at 00:00, and
    ``peak_in_processing`` with the earliest moment ``peak_at`` that has it (null for 0).

    A swap counts from its start until just before its end, over as many days as it takes. Swaps
    without a duration, or with one of 0, only count as started.
    """
    # One row per day, per second of a day, and per moment of a second.
    by_day, by_second = Window.orderBy("date1"), Window.partitionBy("date1").orderBy("second")
    by_moment = Window.partitionBy("date1", "second").orderBy("at")
    micros = F.make_dt_interval(secs=F.lit(0.000001))
    ended = F.col("created_at") + F.make_dt_interval(secs=F.coalesce("duration_seconds", F.lit(0.0)))
    spans = facts.select("date1", "created_at", ended.alias("ended")).withColumn(
        "last_day", F.greatest("date1", calendar_date(F.col("ended") - micros)))
    days = _each(spans, ["date1", "started", "carried"],
                 (F.col("date1"), 1, 0), (F.date_add("date1", 1), 0, 1), (F.date_add("last_day", 1), 0, -1))
    days = days.groupBy("date1").agg(
        F.sum("started").alias("started_swaps"), F.sum("carried").alias("carried"))
    days = days.withColumn("carried_over", F.sum("carried").over(by_day)).where("started_swaps > 0")

    midnights = days.select(F.col("date1").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    changes = _each(spans.where("ended > created_at"), ["at", "change"], (F.col("created_at"), 1), (F.col("ended"), -1))
    moments = changes.union(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    second = F.hour("at") * 3600 + F.minute("at") * 60 + F.second("at")
    moments = moments.select("at", "change", calendar_date("at").alias("date1"), second.alias("second"))
    seconds = (moments.withColumn("level", F.sum("change").over(by_moment)).groupBy("date1", "second")
               .agg(_highest("level"), F.sum("change").alias("change")).select("date1", *_levels(by_second)))
    peaks = (seconds.groupBy("date1").agg(_highest("level"), F.sum("change").alias("change"))
             .select("date1", *_levels(by_day)))
    return days.join(peaks, "date1").select(
        "date1", "started_swaps", "carried_over", F.col("level").alias("peak_in_processing"),
        F.when(F.col("level") > 0, F.col("at")).alias("peak_at"))
