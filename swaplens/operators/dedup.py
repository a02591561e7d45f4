"""One row per swap.

The raw table can hold the same swap more than once; rows that share an
``exchange_id`` are exact copies.  Deduplication needs every copy in one place,
so it is a shuffle on ``exchange_id`` - the only full shuffle of the fact
table.  Callers project first so the shuffle carries only the columns a report
needs, and filters on swap attributes may be applied before it because copies
agree on every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_date
from ..functions.durations import duration_seconds


def collapse_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys``, for rows whose equal keys mark exact copies.

    Copies agree on every column, so the ``max`` of each column is the copy
    itself.  ``max`` is used instead of ``dropDuplicates`` (which keeps
    ``first``): its map-side partial result is one slot per column, whereas
    ``first`` adds a "value seen" flag per column, so the combined rows that
    cross the deduplication shuffle are close to half as wide.  Unused columns
    are still pruned away before the shuffle.
    """
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys]
    if not others:
        return rows.select(*keys).distinct()
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others]).select(*rows.columns)


def one_row_per_swap(swaps: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns or swaps.columns)
    if "exchange_id" not in cols:
        cols = ["exchange_id", *cols]
    return collapse_copies(swaps.select(*cols), ["exchange_id"])


def swap_facts(swaps: DataFrame, strict_durations: bool = True) -> DataFrame:
    """Deduplicated swaps with the derived columns every report uses.

    Columns: exchange_id, created_at, date1, partner_id, ticker_id, amount,
    duration_seconds, loaded_at.  Derivations run before the dedup shuffle so it
    moves a date and a double instead of a timestamp and a string; column
    pruning drops whatever the consuming report does not read.
    """
    derived = swaps.select(
        "exchange_id",
        "created_at",
        calendar_date("created_at").alias("date1"),
        "partner_id",
        "ticker_id",
        F.col("amount_in_base_currency").alias("amount"),
        duration_seconds("exchange_duration", strict=strict_durations).alias("duration_seconds"),
        F.col("exchange_duration").isNull().alias("duration_missing"),
        "loaded_at",
    )
    return collapse_copies(derived, ["exchange_id"])


def facts_from_curated(curated: DataFrame) -> DataFrame:
    """Report facts from the curated swap table (``plans.curate``).

    The curated table already holds one row per swap with parsed durations,
    so reports built on it skip the deduplication shuffle entirely, and a
    filter on ``date1`` prunes whole day partitions.
    """
    return curated.select(
        "exchange_id", "created_at", "date1", "partner_id", "ticker_id",
        F.col("amount_in_base_currency").alias("amount"), "duration_seconds",
        F.col("duration_seconds").isNull().alias("duration_missing"), "loaded_at")
