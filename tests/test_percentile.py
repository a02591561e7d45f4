"""The distributed exact percentile against brute force (numpy) on odd inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from swaplens.operators.percentile import exact_percentiles, grouped_statistics, order_code


def _brute(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    pos = p * (len(vals) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    # A hot key with most rows, repeated values, negatives and zeros.
    for _ in range(6000):
        v = rnd.choice([0.0, 1.0, 1.0, 2.5, -3.25]) if rnd.random() < 0.2 else rnd.lognormvariate(0, 2)
        if rnd.random() < 0.1:
            v = -v
        rows.append(("hot", 1, v if rnd.random() > 0.05 else None, rnd.choice([600.0, 601.5, 59.0])))
    for k in range(40):
        for _ in range(rnd.randint(1, 30)):
            rows.append((f"k{k}", None if k % 7 == 0 else k, rnd.uniform(-1e6, 1e6), rnd.random()))
    rows.append(("nulls", 3, None, None))
    rows.append((None, None, 5.0, 1e-300))
    rows.append((None, None, 5.0 + 1e-12, 2e-300))
    return rows


@pytest.mark.parametrize("p", [0.5, 0.05, 0.95, 0.0, 1.0])
def test_matches_brute_force(spark, p):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, j int, a double, b double").repartition(5)
    got = exact_percentiles(df, ["k", "j"], {"pa": "a", "pb": F.col("b")}, p).collect()
    got = {(r.k, r.j): (r.pa, r.pb) for r in got}
    groups = {}
    for k, j, a, b in rows:
        groups.setdefault((k, j), ([], []))
        groups[(k, j)][0].append(a)
        groups[(k, j)][1].append(b)
    for key, (a_vals, b_vals) in groups.items():
        want_a, want_b = _brute(a_vals, p), _brute(b_vals, p)
        if want_a is None and want_b is None:
            assert got.get(key, (None, None)) == (None, None)
            continue
        ga, gb = got[key]
        for want, have in ((want_a, ga), (want_b, gb)):
            if want is None:
                assert have is None
            else:
                assert have == pytest.approx(want, rel=1e-12, abs=1e-300)


def test_overall_percentile_without_keys(spark):
    vals = list(np.random.default_rng(3).normal(size=2001))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    rows = exact_percentiles(df, [], {"q": "v"}, 0.95).collect()
    assert len(rows) == 1
    assert rows[0].q == pytest.approx(float(np.quantile(vals, 0.95)), rel=1e-12)


def test_overall_percentile_of_nothing_is_one_null_row(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    rows = exact_percentiles(df, [], {"q": "v"}, 0.5).collect()
    assert [r.q for r in rows] == [None]


def test_agrees_with_spark_median(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, j int, a double, b double")
    ours = exact_percentiles(df, ["k"], {"m": "a"}).withColumnRenamed("m", "ours")
    theirs = df.groupBy("k").agg(F.median("a").alias("theirs"))
    for r in ours.join(theirs, ours.k.eqNullSafe(theirs.k)).collect():
        assert r.ours == pytest.approx(r.theirs, rel=1e-12)


def test_counts_and_sums_come_with_the_percentiles(spark):
    rows = [("a", 1.0, None), ("a", 2.0, None), ("a", None, None), (None, -4.0, 0.5)]
    df = spark.createDataFrame(rows, "k string, v double, w double")
    got = grouped_statistics(df, ["k"], {"m": "v", "q": "w"}).orderBy("k").collect()
    assert [tuple(r) for r in got] == [(None, 1, 1, -4.0, -4.0, 1, 0.5, 0.5), ("a", 3, 2, 3.0, 1.5, 0, None, None)]
    assert [tuple(r) for r in grouped_statistics(df.limit(0), [], {"m": "v"}).collect()] == [(0, 0, None, None)]


def test_buckets_of_a_group_do_not_grow_with_its_rows(spark):
    df = spark.range(100_000).select((F.exp(F.randn(4)) * 100).alias("v"))
    assert df.select(order_code(F.col("v"))).distinct().count() < 200
