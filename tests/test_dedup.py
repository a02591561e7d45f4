"""Collapsing repeated deliveries of one swap into one row.

The rows are made up for the test; they include nulls, NaN, text, booleans,
a null key and many copies of one swap.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import types as T

from swaplens.operators.dedup import collapse_copies, one_row_per_swap

SCHEMA = T.StructType([
    T.StructField("exchange_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("note", T.StringType()),
    T.StructField("flag", T.BooleanType()),
])


def _rows():
    t = dt.datetime(2022, 1, 1, 12, 30)
    distinct = [
        (1, t, 7, 1.5, "a", True),
        (2, t, None, None, None, None),
        (3, t, 8, float("nan"), "", False),
        (4, t, 8, -0.25, "ß", True),
        (None, t, 9, 2.0, "null key", False),
    ]
    # Swap 1 arrives many times, swap 2 (all nulls) twice, the null key twice.
    return distinct, distinct + [distinct[0]] * 50 + [distinct[1], distinct[4]]


def _canon(rows):
    return sorted(
        (tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows),
        key=repr)


def test_collapse_copies_matches_distinct_rows(spark):
    distinct, delivered = _rows()
    df = spark.createDataFrame(delivered, SCHEMA).repartition(4)
    out = collapse_copies(df, ["exchange_id"])
    assert out.columns == df.columns
    assert _canon(out.collect()) == _canon(distinct)
    assert _canon(out.collect()) == _canon(df.distinct().collect())


def test_collapse_copies_on_key_columns_only(spark):
    _, delivered = _rows()
    df = spark.createDataFrame(delivered, SCHEMA).select("exchange_id")
    got = sorted((r.exchange_id for r in collapse_copies(df, ["exchange_id"]).collect()),
                 key=lambda v: (v is not None, v))
    assert got == [None, 1, 2, 3, 4]


def test_one_row_per_swap_keeps_chosen_columns(spark):
    distinct, delivered = _rows()
    df = spark.createDataFrame(delivered, SCHEMA)
    out = one_row_per_swap(df, ["partner_id", "amount"])
    assert out.columns == ["exchange_id", "partner_id", "amount"]
    assert _canon(out.collect()) == _canon([(r[0], r[2], r[3]) for r in distinct])
