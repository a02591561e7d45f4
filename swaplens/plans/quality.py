"""Data-quality reports over the raw swap records.

These run before the volume and duration reports: they show what the
reports will silently collapse (repeated deliveries), drop (unknown tickers,
null amounts) or reject (unparseable durations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_date, seconds_between
from ..functions.durations import DURATION_FORMS, duration_form, duration_seconds
from ..functions.growth import safe_ratio
from ..operators.dedup import collapse_copies, one_row_per_swap
from ..operators.frames import join_on_keys, materialize
from ..operators.percentile import grouped_statistics


def swaps_duplicate_report(swaps: DataFrame) -> DataFrame:
    """Swap ids delivered more than once, with copy count and load-time range.

    Only the id and load time are shuffled, after map-side combining."""
    return (swaps.groupBy("exchange_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") > 1))


def late_arrival_report(swaps: DataFrame, late_after_seconds: float = 86400.0) -> DataFrame:
    """Per day: distinct swaps, those landing more than a day after creation,
    and the largest load delay in seconds."""
    facts = one_row_per_swap(swaps, ["exchange_id", "created_at", "loaded_at"])
    delay = seconds_between("created_at", "loaded_at")
    return (facts.groupBy(calendar_date("created_at").alias("date1"))
            .agg(F.count(F.lit(1)).alias("swaps"),
                 F.count(F.when(delay > late_after_seconds, 1)).alias("late_swaps"),
                 F.max(delay).alias("max_delay_seconds")))


def unknown_ticker_report(swaps: DataFrame, tickers: DataFrame) -> DataFrame:
    """Swaps whose ticker is null or absent from the asset dimension, per ticker
    value (null is one row)."""
    facts = one_row_per_swap(
        swaps, ["exchange_id", "created_at", "ticker_id", "amount_in_base_currency"])
    unknown = facts.join(tickers.select("ticker_id"), "ticker_id", "left_anti")
    return (unknown.groupBy("ticker_id")
            .agg(F.count(F.lit(1)).alias("swaps"),
                 F.sum("amount_in_base_currency").alias("volume"),
                 F.min("created_at").alias("first_created_at"),
                 F.max("created_at").alias("last_created_at")))


def daily_null_amounts(swaps: DataFrame) -> DataFrame:
    """Per day: distinct swaps and those with a null amount, a zero amount or a
    null duration."""
    amount = F.col("amount_in_base_currency")
    # Flags instead of texts: the deduplication then hashes small fixed-width rows.
    flags = collapse_copies(swaps.select(
        "exchange_id", calendar_date("created_at").alias("date1"), amount.isNull().alias("no_amount"),
        (amount == 0).alias("zero"), F.col("exchange_duration").isNull().alias("no_duration")), ["exchange_id"])
    return flags.groupBy("date1").agg(
        F.count(F.lit(1)).alias("swaps"), F.count_if("no_amount").alias("null_amounts"),
        F.count_if("zero").alias("zero_amounts"), F.count_if("no_duration").alias("null_durations"))


def duration_format_audit(swaps: DataFrame) -> DataFrame:
    """Distinct swaps per duration text form, with the largest parsed value."""
    forms = F.array(*map(F.lit, DURATION_FORMS))
    # The form's number instead of its text: the deduplication then hashes small fixed-width rows.
    rows = collapse_copies(swaps.select(
        "exchange_id", F.array_position(forms, duration_form("exchange_duration")).cast("int").alias("number"),
        duration_seconds("exchange_duration", strict=False).alias("seconds")), ["exchange_id"])
    return (rows.groupBy("number").agg(F.count(F.lit(1)).alias("swaps"), F.max("seconds").alias("max_seconds"))
            .select(F.element_at(forms, F.col("number")).alias("form"), "swaps", "max_seconds"))


def suspect_swap_amounts(facts: DataFrame, min_swaps: int = 30, max_deviation: float = 6.0) -> DataFrame:
    """Swaps whose size is far out of line with their ticker, such as amounts in a wrong unit.

    Sizes are compared by their logarithms, so a thousandth is as suspect as a thousandfold.
    ``deviation`` is the distance from the ticker's median, in median absolute distances.
    Tickers with fewer than ``min_swaps`` positive amounts, or whose median distance is 0, are
    not judged. ``day_share`` is the swap's part of that day's turnover.

    Both medians are exact and distributed; per ticker, one row goes back to the swaps.
    """
    sized = facts.where("amount > 0").withColumn("size", F.ln("amount"))
    centres = grouped_statistics(sized, ["ticker_id"], {"centre": "size"})
    centres = materialize(centres.where(F.col("centre_count") >= min_swaps).select("ticker_id", "centre"), "ticker-centres")
    sized = join_on_keys(sized, centres, ["ticker_id"]).withColumn("off", F.col("size") - F.col("centre"))
    spreads = grouped_statistics(sized, ["ticker_id"], {"spread": F.abs("off")})
    spreads = materialize(spreads.where("spread > 0").select("ticker_id", "spread"), "ticker-spreads")
    days = facts.groupBy("date1").agg(F.sum("amount").alias("turnover"))
    deviation = F.col("off") / F.col("spread")
    suspect = join_on_keys(sized, spreads, ["ticker_id"]).where(F.abs(deviation) > max_deviation)
    return suspect.join(days, "date1").select(
        "exchange_id", "date1", "partner_id", "ticker_id", F.col("amount").alias("amount_in_base_currency"),
        F.exp("centre").alias("typical_amount"), deviation.alias("deviation"),
        safe_ratio("amount", "turnover").alias("day_share"))
