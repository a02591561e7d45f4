"""Exact grouped percentiles that scale to skewed groups.

``percentile_cont``-style results: linear interpolation between the two ranks
around ``p * (n - 1)`` of each group's sorted non-null values.

Spark's built-in exact ``percentile``/``median`` keeps every distinct value of
a group in one aggregation buffer, so one hot partner or ticker holding a third
of the rows would land in one task.  ``grouped_statistics`` finds the values by
counting instead, whatever the size of the groups:

1. Every value gets a bucket code that keeps the order of the values.  Rows and
   sums per group and bucket are one aggregation with map-side combining.  A group
   has some dozens of buckets however many rows it has, so neither the shuffle nor a
   task's memory grows with them.  The same pass gives the groups' row counts and
   sums, so reports need no other one.
2. A running count over each group's buckets finds the ones that hold the two
   target ranks.  They are written out, one row per group, so the join that follows
   knows their real size and Spark decides whether to broadcast them.
3. The values in those buckets are counted, and a second running count picks the
   value of each rank.

A bucket spans an eighth of a doubling.  Only the few hundredths of the values that
share a bucket with a target rank are shuffled one by one.  Windows run over
a group's bucket counts or over the distinct values of one bucket, never over a
group's rows, and Spark spills a window that outgrows its memory.

For tables that already hold one row per partner, ticker or network, Spark's
``percentile`` is the simpler choice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import join_on_keys, materialize

BUCKETS_PER_DOUBLING = 8
_OFFSET = 1 << 27  # makes the codes of all finite positive doubles positive
_LONG_MAX = 9223372036854775807


def order_code(v: Column) -> Column:
    """A long that never decreases as ``v`` grows; null for null.

    Java's logarithm never decreases as its argument grows, and neither do scaling and
    rounding down, so each code stands for one contiguous range of values.
    """
    size = F.floor(F.log2(F.abs(v)) * BUCKETS_PER_DOUBLING) + _OFFSET
    return (F.when(F.isnan(v), F.lit(_LONG_MAX))
            .when(v == float("inf"), F.lit(_LONG_MAX - 1))
            .when(v == float("-inf"), F.lit(-_LONG_MAX))
            .when(v > 0, size).when(v < 0, -size).when(v == 0, F.lit(0)))


def _running(df: DataFrame, part: Sequence[str], order: str, count: Column | str) -> DataFrame:
    """Add ``_end``: rows up to and including this one, in ``order`` within ``part``."""
    w = (Window.partitionBy(*part).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn("_end", F.sum(count).over(w))


def _holds(rank: Column) -> Column:
    """Whether a row of ``_n`` equal entries that ends at ``_end`` holds ``rank`` (from 0)."""
    return (rank >= F.col("_end") - F.col("_n")) & (rank < F.col("_end"))


def grouped_statistics(df: DataFrame, keys: Sequence[str],
                       values: Mapping[str, Column | str], p: float = 0.5) -> DataFrame:
    """Row count, and count, sum and exact ``p``-th percentile of each value column, per group.

    Returns ``keys``, ``row_count`` and, for each name in ``values``, ``<name>_count`` and
    ``<name>_sum`` of its non-null values and their percentile as ``<name>``.  Sums and
    percentiles are null where a group has no such value.  ``keys`` may be empty for one
    overall row.  Nulls in key columns form their own group.

    ``df`` is scanned twice; pass a materialised frame when it is expensive to compute.
    """
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    keys, names = list(keys), list(values)
    columns = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in values.values()]
    entries = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(i).alias("_m"), c.alias("_v")) for i, c in enumerate(columns)])))
    entries = entries.withColumn("_c", order_code(F.col("_v")))
    g = [*keys, "_m"]

    # Buckets of each group. Nulls are a bucket of their own that holds no rank.
    buckets = entries.groupBy(*g, "_c").agg(F.count(F.lit(1)).alias("_all"), F.sum("_v").alias("_s"))
    buckets = buckets.withColumn("_n", F.when(F.col("_c").isNotNull(), F.col("_all")).otherwise(0))
    buckets = _running(buckets, g, "_c", "_n").withColumn("_valid", F.sum("_n").over(Window.partitionBy(*g)))
    at = F.lit(p) * (F.col("_valid") - 1)
    low, high = (F.max(F.when(_holds(rank), F.struct("_c", (rank - F.col("_end") + F.col("_n")).alias("rank"))))
                 for rank in (F.floor(at), F.ceil(at)))
    groups = materialize(buckets.groupBy(*g).agg(
        F.sum("_all").alias("_all"), F.sum("_s").alias("_s"), F.max("_valid").alias("_valid"),
        low.alias("_low"), high.alias("_high")), "percentile-buckets")

    # Values in the buckets of the two ranks, which are often the same bucket.
    same = F.col("_low._c") == F.col("_high._c")
    wanted = groups.select(*g, F.inline(F.array(
        F.struct(F.col("_low._c").alias("_c"), F.col("_low.rank").alias("_low"), F.when(same, F.col("_high.rank")).alias("_high")),
        F.struct(F.when(~same, F.col("_high._c")).alias("_c"), F.lit(None).cast("long").alias("_low"),
                 F.col("_high.rank").alias("_high"))))).where("_c is not null")
    found = (join_on_keys(entries.where("_v is not null"), wanted, [*g, "_c"])
             .groupBy(*g, "_c", "_low", "_high", "_v").agg(F.count(F.lit(1)).alias("_n")))
    found = _running(found, [*g, "_c"], "_v", "_n").select(
        *g, *[F.when(_holds(F.col(c)), F.col("_v")).alias(f"{c}_value") for c in ("_low", "_high")])

    def of(i: int, column: str) -> Column:
        return F.max(F.when(F.col("_m") == i, F.col(column)))

    def percentile(i: int) -> Column:
        """The same arithmetic as Spark's ``percentile``; equal ranks need none, which keeps infinities."""
        low, high, at = of(i, "_low_value"), of(i, "_high_value"), F.lit(p) * (of(i, "_valid") - 1)
        return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)

    measures = [F.coalesce(of(0, "_all"), F.lit(0)).alias("row_count")]
    for i, name in enumerate(names):
        measures += [F.coalesce(of(i, "_valid"), F.lit(0)).alias(f"{name}_count"), of(i, "_s").alias(f"{name}_sum"),
                     percentile(i).alias(name)]
    rows = groups.drop("_low", "_high").unionByName(found, allowMissingColumns=True)
    return rows.groupBy(*keys).agg(*measures)


def exact_percentiles(df: DataFrame, keys: Sequence[str],
                      values: Mapping[str, Column | str], p: float = 0.5) -> DataFrame:
    """Only the percentiles of ``grouped_statistics``: ``keys`` and one column per name.

    Groups without any non-null value do not appear; without ``keys`` there is always one row.
    """
    stats = grouped_statistics(df, keys, values, p)
    if keys:
        stats = stats.where(sum(F.col(f"{name}_count") for name in values) > 0)
    return stats.select(*keys, *values)
