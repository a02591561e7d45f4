"""Does daily volume or growth differ between asset-size segments?

Tickers (known to the asset dimension) are split into three segments by their
total swap volume at the exact 1/3 and 2/3 percentiles across tickers: small,
mid, large.  Each ticker contributes one observation per observed day: its
log daily volume (``ln(1 + volume)``, volumes are heavy-tailed) and its
unrounded day-over-day growth.  Welch's one-way ANOVA, which does not assume
equal variances, compares the segments for each metric.

Spark computes the per-day series and the per-segment count, mean and
variance; only those few numbers reach the driver for the F distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import welch_anova
from .common import with_tickers
from .rankings import daily_growth

SEGMENTS = ["small", "mid", "large"]

RESULT_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("segment_n", T.MapType(T.StringType(), T.LongType())),
    T.StructField("segment_mean", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("f_statistic", T.DoubleType()),
    T.StructField("df_between", T.DoubleType()),
    T.StructField("df_within", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("significant", T.BooleanType()),
])


def ticker_segments(facts: DataFrame, tickers: DataFrame) -> DataFrame:
    """ticker_id and its size segment by total volume (tickers with volume)."""
    totals = (with_tickers(facts, tickers).groupBy("ticker_id")
              .agg(F.sum("amount").alias("total")).where(F.col("total").isNotNull())
              ).checkpoint(eager=True)
    lo = totals.agg(F.percentile("total", 1 / 3)).scalar()
    hi = totals.agg(F.percentile("total", 2 / 3)).scalar()
    seg = (F.when(F.col("total") <= lo, "small").when(F.col("total") <= hi, "mid")
           .otherwise("large"))
    return totals.select("ticker_id", seg.alias("segment"))


def asset_segment_significance(facts: DataFrame, tickers: DataFrame,
                               alpha: float = 0.05) -> DataFrame:
    known = with_tickers(facts, tickers)
    segments = ticker_segments(facts, tickers)
    series = (daily_growth(known, ["ticker_id"], rounded=False)
              .join(segments, "ticker_id", "inner")
              .select("segment",
                      F.log1p(F.greatest(F.col("our_volume_sum"), F.lit(0.0))).alias("log_volume"),
                      F.col("volume_growth_pct").alias("growth_pct")))
    metrics = {"log_daily_volume": "log_volume", "daily_growth_pct": "growth_pct"}
    stats = series.groupBy("segment").agg(*[
        agg for name, col in metrics.items() for agg in (
            F.count(col).alias(f"{name}_n"), F.avg(col).alias(f"{name}_mean"),
            F.var_samp(col).alias(f"{name}_var"))]).collect()
    rows = []
    for name in metrics:
        groups = [(r[f"{name}_n"], r[f"{name}_mean"], r[f"{name}_var"]) for r in stats]
        f, df1, df2, p = welch_anova(groups)
        clean = (lambda v: None if v != v else float(v))
        rows.append((name,
                     {r.segment: int(r[f"{name}_n"]) for r in stats},
                     {r.segment: r[f"{name}_mean"] for r in stats},
                     clean(f), clean(df1), clean(df2), clean(p),
                     None if p != p else bool(p < alpha)))
    return facts.sparkSession.createDataFrame(rows, RESULT_SCHEMA)
