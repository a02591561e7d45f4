"""Tests of two explanations for changes in turnover: shocks of the whole market, and slow processing.

Both reports take ``facts``, one row per swap (``operators.dedup.swap_facts``). Spark reduces the
swaps to daily figures; what follows depends on the number of days, not on that of swaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.frames import materialize, with_previous
from ..operators.percentile import grouped_statistics

# Random choices of days per test. The standard error of a p-value is at most 0.0036.
DRAWS = 20_000
_DRAWS_AT_ONCE = 500


def market_moves(market_volumes: DataFrame) -> DataFrame:
    """``date1`` and ``move``: the median over currencies of |ln(figure / figure of the day before)|.

    A re-fetched figure counts with the mean of its values. Days without any such pair are left out.
    """
    figures = (market_volumes.groupBy(F.col("date").alias("date1"), "currency_id")
               .agg(F.avg("volume24h").alias("figure")).where("figure > 0"))
    days = with_previous(figures, ["currency_id"], "date1", "figure", "before")
    days = with_previous(days, ["currency_id"], "date1", "date1", "date0")
    return (days.where(F.datediff("date1", "date0") == 1).groupBy("date1")
            .agg(F.median(F.abs(F.log(F.col("figure") / F.col("before")))).alias("move")))


def resampled_chance(shock: list[np.ndarray], other: list[np.ndarray], n_shock: int, n_other: int,
                     draws: int = DRAWS) -> np.ndarray:
    """For each series, how often a random choice of ``n_shock`` days differs as much from the rest.

    ``shock`` and ``other`` hold the daily values of each series on both kinds of days; days
    that are missing count 0. The draws are the same on every call.
    """
    values = np.zeros((n_shock + n_other, len(shock)))
    for i, (a, b) in enumerate(zip(shock, other)):
        values[:len(a), i] = a
        values[n_shock:n_shock + len(b), i] = b
    total = values.sum(axis=0)

    def gap(chosen: np.ndarray) -> np.ndarray:
        return np.abs(chosen / n_shock - (total - chosen) / n_other)

    rounding = 1e-12 * np.abs(values).sum(axis=0)
    least = gap(values[:n_shock].sum(axis=0)) - rounding
    random, met = np.random.default_rng(5), np.zeros(len(shock))
    for start in range(0, draws, _DRAWS_AT_ONCE):
        keys = random.random((min(_DRAWS_AT_ONCE, draws - start), len(values)))
        last = np.partition(keys, n_shock - 1, axis=1)[:, n_shock - 1:n_shock]
        met += (gap((keys <= last).astype(float) @ values) >= least).sum(axis=0)
    return met / draws


def market_shock_response(facts: DataFrame, tickers: DataFrame, market_volumes: DataFrame, p: float = 0.9) -> DataFrame:
    """Per currency: mean daily turnover on days of market shocks and on others, with a resampling test.

    Shock days are those whose market move reaches the ``p``-th percentile of all moves between the
    first and the last swap. ``p_value`` is the share of random choices of as many days whose mean
    differs from that of the other days at least as much. It is null if all days are shock days.
    """
    daily = materialize(facts.join(tickers.select("ticker_id", "currency_id"), "ticker_id", "left")
                        .groupBy("currency_id", "date1").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("volume")),
                        "currency-days")
    first, last = daily.agg(F.min("date1"), F.max("date1")).first()
    observed = materialize(market_moves(market_volumes).where(F.col("date1").between(first, last)), "market-moves")
    days = observed.join(observed.agg(F.percentile("move", p).alias("limit")), F.col("move") >= F.col("limit"), "left")
    days = days.select("date1", F.col("limit").isNotNull().alias("shock"))
    n_shock, n_all = days.agg(F.count_if("shock"), F.count("*")).first()
    n_other = n_all - n_shock

    def series(shock: bool):
        chosen = F.when(F.col("shock") == shock, F.struct("date1", "volume"))
        return F.transform(F.array_sort(F.collect_list(chosen)), lambda x: x["volume"])  # one entry a day

    found = (daily.where("currency_id is not null").join(days, "date1").groupBy("currency_id")
             .agg(series(True).alias("shock"), series(False).alias("other")))

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = pd.DataFrame({"currency_id": rows["currency_id"], "shock_days": n_shock, "other_days": n_other})
            out["shock_volume"] = [sum(v) / n_shock for v in rows["shock"]]
            out["other_volume"] = [sum(v) / n_other if n_other else None for v in rows["other"]]
            out["p_value"] = resampled_chance(list(rows["shock"]), list(rows["other"]), n_shock, n_other) if n_other else None
            yield out

    return found.mapInPandas(test, "currency_id long, shock_days long, other_days long, shock_volume double, "
                                   "other_volume double, p_value double")


def slow_processing_effect(facts: DataFrame) -> DataFrame:
    """One row: how a partner's swap count follows its median swap duration of the day before.

    Fits ln(swaps of the next day) = slope * ln(median duration) + a constant per partner + a constant
    per day, over all partners and days with a median above 0 and swaps on the next calendar day.
    A negative slope says that slow days cost swaps. It is null if the data do not determine it.

    Each partner's constant is removed within its own rows. What the days' constants need is a sum
    of day-by-day tables, one entry per pair of days, whatever the number of partners and swaps.
    """
    daily = grouped_statistics(facts, ["partner_id", "date1"], {"median": "duration_seconds"})
    following = Window.partitionBy("partner_id").orderBy("date1")
    pairs = (daily.withColumn("next_date", F.lead("date1").over(following))
             .withColumn("next_count", F.lead("row_count").over(following))
             .where((F.datediff("next_date", "date1") == 1) & (F.col("median") > 0))
             .select("partner_id", F.unix_date("date1").alias("day"), F.log("median").alias("x"), F.log("next_count").alias("y")))
    pairs = materialize(pairs, "partner-day-pairs")
    first, last = pairs.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return facts.sparkSession.createDataFrame([(0, 0, None, None)], _EFFECT)
    size = last - first + 1

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Products of the days' indicators, x and y, each less its mean per partner."""
        table, rows, partners = np.zeros((size + 2, size + 2)), 0, 0
        for batch in batches:
            for days, x, y in zip(batch["days"], batch["x"], batch["y"]):
                at = np.append(np.asarray(days) - first, [size, size + 1])
                own = np.zeros((len(days), len(at)))
                np.fill_diagonal(own, 1.0)
                own[:, -2], own[:, -1] = x, y
                own -= own.mean(axis=0)
                table[np.ix_(at, at)] += own.T @ own
                rows, partners = rows + len(days), partners + 1
        if partners:
            yield pd.DataFrame({"line": range(size + 2), "sums": list(table), "rows": rows, "partners": partners})

    partners = pairs.groupBy("partner_id").agg(*[F.collect_list(c).alias(a) for c, a in (("day", "days"), ("x", "x"), ("y", "y"))])
    sums = (partners.mapInPandas(moments, "line int, sums array<double>, rows long, partners long")
            .select("line", "rows", "partners", F.posexplode("sums").alias("column", "value"))
            .groupBy("line", "column").agg(F.sum("value").alias("value"), F.sum("rows").alias("rows"), F.sum("partners").alias("partners"))
            .toPandas())
    table = np.zeros((size + 2, size + 2))
    table[sums["line"], sums["column"]] = sums["value"]
    return facts.sparkSession.createDataFrame([_fit(table, int(sums["rows"][0]), int(sums["partners"][0]))], _EFFECT)


_EFFECT = "observations long, degrees_of_freedom long, slope double, standard_error double"


def _fit(table: np.ndarray, rows: int, partners: int) -> tuple:
    """Remove the days' constants from x and y, whose products with all columns come last in ``table``."""
    between, sides = table[:-2, :-2], table[:-2, -2:]
    lengths, axes = np.linalg.eigh(between)
    real = lengths > 1e-10 * max(1.0, lengths.max())
    along = axes[:, real].T @ sides
    xy = table[-2:, -2:] - along.T @ (along / lengths[real, None])
    free = rows - partners - int(real.sum())
    if free <= 0 or xy[0, 0] <= 1e-12 * max(table[-2, -2], 1e-12 * rows):
        return rows, free, None, None
    slope = xy[0, 1] / xy[0, 0]
    free -= 1
    error = float(np.sqrt(max(0.0, xy[1, 1] - slope * xy[0, 1]) / free / xy[0, 0])) if free else None
    return rows, free, float(slope), error
