"""Small DataFrame utilities: null-safe key joins, materialisation and
previous-value windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value (``<=>``).

    Grouped reports keep a null ticker or currency as its own group, so their
    partial results must meet again on null keys too.  For full outer joins
    each output row takes its keys from whichever side it came from.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    full = how in ("full", "outer", "fullouter", "full_outer")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    if full:
        left = left.withColumn("__l_present", F.lit(True))
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if full:
        present = F.coalesce(F.col("__l_present"), F.lit(False))
        for k in keys:
            joined = joined.withColumn(k, F.when(present, F.col(k)).otherwise(F.col(f"__r_{k}")))
        joined = joined.drop("__l_present")
    return joined.drop(*[f"__r_{k}" for k in keys])


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a plan: it is computed
    once, the lineage is cut (a lost executor does not recompute the upstream
    shuffle) and every branch scans only the columns it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # a folder without rows may have no file to tell the schema


def with_previous(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  alias: str) -> DataFrame:
    """Add ``value`` of the same key's previous ``order`` row (previous observed
    day: absent days are skipped, not filled).

    Without ``keys`` the window is one partition; callers use that only on
    already aggregated daily series (one row per day), never on raw rows.
    """
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    return df.withColumn(alias, F.lag(value).over(w))

