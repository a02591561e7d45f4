"""Odd input: broken listings, text at the edge of a pattern, CSV values and table layouts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from swaplens.functions.durations import DURATION_PATTERN
from swaplens.operators.percentile import exact_percentiles
from swaplens.plans.curate import merge_into_curated, read_curated
from swaplens.plans.publish import export_csv, read_csv
from swaplens.sources import storage
from swaplens.sources.listing import listing_coins, parse_envelopes
from swaplens.sources.tables import read_swaps, read_tickers, stream_table


def test_listing_elements_and_trailing_text(spark):
    # Payloads made up for the test.
    coin = '{"id": 1, "name": "A", "symbol": "AA", "rank": 1, "quotes": []}'
    good = '{"data": {"cryptoCurrencyList": [%s]}}'
    rows = [(1, 200, good % coin), (2, 200, good % f"{coin}, 7"), (3, 200, good % coin + " x"), (4, 200, good % f'{coin}, "b"')]
    parsed = parse_envelopes(spark.createDataFrame(rows, "snapshot_id long, http_status int, payload string")
                             .withColumn("fetched_at", F.lit(None).cast("timestamp_ntz")))
    reasons = {r.snapshot_id: r.envelope_reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "bad_json", 4: None}
    symbols = {(r.snapshot_id, r.pos): r.symbol for r in listing_coins(parsed).collect()}
    assert symbols == {(1, 0): "AA", (2, 0): "AA", (2, 1): None, (4, 0): "AA", (4, 1): None}


def test_duration_with_final_line_break(spark):
    df = spark.createDataFrame([("00:01:00",), ("00:01:00\n",)], "t string")
    assert [r[0] for r in df.select(F.col("t").rlike(DURATION_PATTERN)).collect()] == [True, False]


def test_csv_values_come_back(spark, tmp_dir):
    rows = [(1, "", "a\nb"), (2, None, 'say "x", y'), (3, "plain", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    export_csv(df, os.path.join(tmp_dir, "csv"))
    assert sorted(map(tuple, read_csv(spark, os.path.join(tmp_dir, "csv"), df.schema).collect())) == rows


def test_infinite_median(spark):
    df = spark.createDataFrame([(float("inf"),), (float("inf"),), (1.0,)], "v double")
    assert exact_percentiles(df, [], {"q": "v"}, 0.5).first()[0] == float("inf")


def test_stream_reads_a_folder_of_parts(spark, data_root, tmp_dir):
    swaps = read_swaps(spark, os.path.join(data_root, "sf0.001"))
    swaps.repartition(3).write.parquet(os.path.join(tmp_dir, "swaps.parquet"))
    query = (stream_table(spark, tmp_dir, "swaps").writeStream.format("memory").queryName("parts")
             .trigger(availableNow=True).option("checkpointLocation", os.path.join(tmp_dir, "state")).start())
    query.awaitTermination()
    assert spark.table("parts").count() == swaps.count()


def test_merge_repeats_a_first_write_that_stopped_before_its_data(spark, data_root, tmp_dir):
    src, path = os.path.join(data_root, "odd"), os.path.join(tmp_dir, "curated")
    storage.mark(spark, path)
    swaps = read_swaps(spark, src)
    for _ in range(2):
        merge_into_curated(swaps, read_tickers(spark, src), path)
        assert read_curated(spark, path).count() == swaps.select("exchange_id").distinct().count()
