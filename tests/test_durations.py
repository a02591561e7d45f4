"""Duration text to seconds, and the form classification."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from swaplens.functions.durations import duration_form, duration_seconds

CASES = [
    ("00:12:34.5", 754.5, "fraction"),
    ("27:00:00", 97200.0, "plain"),
    ("1 day 02:03:04", 93784.0, "day"),
    ("0 days 00:12:34", 754.0, "day"),
    ("3 days 100:00:00.25", 3 * 86400 + 360000.25, "day"),
    ("00:00:00", 0.0, "plain"),
    (None, None, "null"),
]


def test_seconds_and_forms(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "t string")
    got = df.select("t", duration_seconds("t").alias("s"), duration_form("t").alias("f")).collect()
    by_text = {r.t: (r.s, r.f) for r in got}
    for text, seconds, form in CASES:
        assert by_text[text] == (seconds, form)


@pytest.mark.parametrize("bad", ["soon", "12:3:04", "1 week 00:00:00", "00:00", " 00:00:01"])
def test_strict_parse_raises_on_other_text(spark, bad):
    df = spark.createDataFrame([(bad,)], "t string")
    with pytest.raises(Exception, match="unparseable exchange_duration"):
        df.select(duration_seconds("t")).collect()
    lenient = df.select(duration_seconds("t", strict=False).alias("s"),
                        duration_form("t").alias("f")).collect()[0]
    assert lenient.s is None and lenient.f == "other"


def test_unused_durations_are_not_parsed(spark):
    df = spark.createDataFrame([("soon", 1)], "t string, x int")
    assert df.select(duration_seconds("t").alias("s"), "x").select("x").collect()[0].x == 1
    assert df.where(F.col("x") == 1).count() == 1


def _python_seconds(text):
    """Plain-Python reading of the accepted form, for comparison."""
    days = 0
    if " " in text:
        day_part, _, clock = text.rpartition(" ")
        days = int(day_part.split(" ")[0])
    else:
        clock = text
    hours, minutes, seconds = clock.split(":")
    return float(days * 86400 + int(hours) * 3600 + int(minutes) * 60) + float(seconds)


def test_seconds_match_plain_python_on_generated_texts(spark):
    import random
    rng = random.Random(20220101)
    texts = []
    for _ in range(3000):
        hours = str(rng.randrange(0, 10 ** rng.randint(1, 6))).zfill(rng.randint(1, 3))
        clock = f"{hours}:{rng.randrange(100):02d}:{rng.randrange(100):02d}"
        if rng.random() < 0.4:
            clock += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 9)))
        if rng.random() < 0.3:
            n = rng.randrange(0, 5000)
            clock = f"{n} {rng.choice(['day', 'days'])} {clock}"
        texts.append(clock)
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(4)
    got = {r.t: r.s for r in df.select("t", duration_seconds("t").alias("s")).collect()}
    assert got == {t: _python_seconds(t) for t in texts}
