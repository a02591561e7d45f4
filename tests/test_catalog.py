"""The missing-coin catalogue on hand-made listing responses.

All listing payloads and symbols here are made up for the test, including the
deliberately broken responses.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from swaplens.plans import catalog, publish
from swaplens.sources import storage
from swaplens.sources.tables import LISTING_SNAPSHOTS_SCHEMA, SUPPORTED_ASSETS_SCHEMA


def coin(pos, name, symbol, usd, quotes=3):
    q = [{"name": "BTC", "volume24h": 111.0 + pos}, {"name": "ETH", "volume24h": 222.0 + pos},
         {"name": "USD", "volume24h": usd}][:quotes]
    return {"id": 100 + pos, "name": name, "symbol": symbol, "rank": pos + 1, "quotes": q}


GOOD = [coin(0, "Major", "Btc", 900.0), coin(1, "Zeta", "zzz", 0.0), coin(2, "Twin A", "dup", 50.0),
        coin(3, "Twin B", "DUP", 70.0), coin(4, "测试", "测试", 10.0),
        coin(5, 'Four, "Ltd"', "4", 0.0), coin(6, "Street", "straße", 1.0),
        coin(7, "Short but supported", "ETH", None, quotes=2)]


def payload(coins):
    return json.dumps({"data": {"cryptoCurrencyList": coins, "totalCount": str(len(coins))},
                       "status": {"error_code": "0"}})


def snapshots(spark, rows):
    return spark.createDataFrame(rows, LISTING_SNAPSHOTS_SCHEMA)


@pytest.fixture(scope="module")
def supported(spark):
    rows = [("btc", "Bitcoin", "bitcoin"), ("BTC", "Bitcoin", "lightning"),
            ("eth", "Ether", "ethereum"), ("STRASSE", "Street", "x")]
    return spark.createDataFrame(rows, SUPPORTED_ASSETS_SCHEMA)


def ts(day):
    return dt.datetime(2023, 4, day)


def test_missing_coins_order_ties_and_symbols(spark, supported):
    snaps = snapshots(spark, [(1, ts(1), 200, payload(GOOD))])
    got = sorted(tuple(r) for r in catalog.missing_coins(snaps, supported).collect())
    assert got == [(1, "Twin B", "DUP", 70.0), (2, "Twin A", "DUP", 50.0),
                   (3, "测试", "测试", 10.0), (4, "Zeta", "ZZZ", 0.0), (5, 'Four, "Ltd"', "4", 0.0)]
    top = sorted(tuple(r) for r in catalog.missing_coins_top(snaps, supported).collect())
    assert [r[0] for r in top] == [1, 2, 3]


def test_validation_reasons_in_order(spark, supported):
    rows = [
        (1, ts(1), 429, '{"status": {"error_code": 429}}'),
        (2, ts(2), 200, None),
        (3, ts(3), 200, payload(GOOD)[:50]),
        (4, ts(4), 200, '{"data": {}, "status": {}}'),
        (5, ts(5), 200, payload(GOOD + [coin(9, "Nameless", None, 5.0)])),
        (6, ts(6), 200, payload(GOOD + [coin(9, "Two quotes", "TWO", 5.0, quotes=2)])),
        (7, ts(7), 200, payload(GOOD)),
        (8, ts(8), 200, payload([])),
    ]
    got = {r.snapshot_id: (r.is_valid, r.reason, r.coins)
           for r in catalog.snapshot_validation(snapshots(spark, rows), supported).collect()}
    assert got == {1: (False, "http_status", None), 2: (False, "no_payload", None),
                   3: (False, "bad_json", None), 4: (False, "no_listing", None),
                   5: (False, "null_symbol", 9), 6: (False, "short_quotes", 9),
                   7: (True, None, 8), 8: (True, None, 0)}
    # The latest valid response is the empty one, so nothing is missing.
    assert catalog.missing_coins(snapshots(spark, rows), supported).count() == 0
    history = catalog.missing_coins_history(snapshots(spark, rows), supported)
    assert {r.snapshot_id for r in history.collect()} == {7}


def test_latest_valid_snapshot_ties_on_id(spark, supported):
    rows = [(1, ts(1), 200, payload(GOOD[:2])), (2, ts(1), 200, payload(GOOD[:3])),
            (3, ts(9), 500, None)]
    latest = catalog.latest_valid_snapshot(snapshots(spark, rows), supported).collect()
    assert [r.snapshot_id for r in latest] == [2]


def test_duplicates_coverage_and_persistence(spark, supported):
    rows = [(1, ts(1), 200, payload(GOOD)), (2, ts(2), 200, payload(GOOD[:3]))]
    snaps = snapshots(spark, rows)
    dups = [tuple(r) for r in catalog.listing_duplicate_symbols(snaps).collect()]
    assert dups == [(1, "DUP", 2, ["Twin A", "Twin B"])]
    cov = {r.snapshot_id: tuple(r)[2:] for r in catalog.supported_coverage(snaps, supported).collect()}
    assert cov[2] == (3, 1, 2, 900.0, 50.0, 900.0 / 950.0)
    per = {r.symbol: (r.snapshots, r.max_volume24h)
           for r in catalog.missing_coin_persistence(snaps, supported).collect()}
    assert per["DUP"] == (2, 70.0) and per["ZZZ"] == (2, 0.0) and per["4"] == (1, 0.0)


def test_share_is_one_when_every_coin_is_supported(spark, supported):
    snaps = snapshots(spark, [(1, ts(1), 200, payload(GOOD[:1])), (2, ts(2), 200, payload([]))])
    got = {r.snapshot_id: tuple(r)[2:] for r in catalog.supported_coverage(snaps, supported).collect()}
    assert got == {1: (1, 1, 0, 900.0, None, 1.0), 2: (0, 0, 0, None, None, None)}


def test_refresh_replaces_and_survives_failures(spark, supported, tmp_dir):
    target = os.path.join(tmp_dir, "missing_coin")
    good = snapshots(spark, [(1, ts(1), 200, payload(GOOD))])

    def content(snaps):
        return catalog.missing_coins(snaps, supported).withColumnRenamed("position", "id")

    for _ in range(2):
        result = publish.refresh_table(content(good), target, publish.MISSING_COIN_SCHEMA)
        assert result.row_count == 5
        assert [r.id for r in result.preview.collect()] == [1, 2, 3, 4, 5]
    before = sorted(tuple(r) for r in result.table.collect())

    def failing():
        # New content whose evaluation hits a data error part-way.
        from pyspark.sql import functions as F
        return content(good).withColumn("name", F.raise_error(F.lit("bad listing")).cast("string"))

    with pytest.raises(Exception, match="bad listing"):
        publish.refresh_table(failing(), target, publish.MISSING_COIN_SCHEMA)
    after = sorted(tuple(r) for r in publish.read_table(spark, target, publish.MISSING_COIN_SCHEMA).collect())
    assert after == before


def test_csv_round_trip_keeps_values(spark, supported, tmp_dir):
    snaps = snapshots(spark, [(1, ts(1), 200, payload(GOOD + [coin(8, "Blank", "pad ", 3.0)]))])
    rows = catalog.missing_coins(snaps, supported).withColumnRenamed("position", "id")
    path = os.path.join(tmp_dir, "csv")
    publish.export_csv(rows, path)
    back = publish.read_csv(spark, path, publish.MISSING_COIN_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())


def test_csv_single_file_and_parts_hold_the_same_rows(spark, supported, tmp_dir):
    snaps = snapshots(spark, [(1, ts(1), 200, payload(GOOD + [coin(8, "Blank", "pad ", 3.0)]))])
    rows = catalog.missing_coins(snaps, supported).withColumnRenamed("position", "id")
    expected = sorted(tuple(r) for r in rows.collect())
    one, parts = os.path.join(tmp_dir, "one"), os.path.join(tmp_dir, "parts")
    folder = publish.export_csv(rows, one, single_file=True)
    publish.export_csv(rows.repartition(3), parts)
    assert len(glob.glob(os.path.join(folder, "part-*.csv"))) == 1
    for path in (one, parts):
        back = publish.read_csv(spark, path, publish.MISSING_COIN_SCHEMA)
        assert sorted(tuple(r) for r in back.collect()) == expected


def test_listing_and_catalogue_files(spark, supported, tmp_dir):
    listing_dir = os.path.join(tmp_dir, "listing")
    os.makedirs(listing_dir)
    with open(os.path.join(listing_dir, "resp-1.json"), "w", encoding="utf-8") as fh:
        fh.write(payload(GOOD))
    catalogue = os.path.join(tmp_dir, "supported.json")
    with open(catalogue, "w", encoding="utf-8") as fh:
        json.dump([{"symbol": "btc", "name": "Bitcoin", "network": "bitcoin"},
                   {"symbol": "eth", "name": "Ether", "network": "ethereum"},
                   {"symbol": "STRASSE", "name": "Street", "network": "x"}], fh)
    from swaplens.sources.listing import read_listing_files, read_supported_files
    snaps = read_listing_files(spark, listing_dir)
    cat = read_supported_files(spark, catalogue)
    assert cat.count() == 3
    got = sorted(r.symbol for r in catalog.missing_coins(snaps, cat).collect())
    assert got == sorted(["DUP", "DUP", "测试", "ZZZ", "4"])


def test_stopped_refresh_keeps_the_table_and_can_be_repeated(spark, tmp_dir):
    path = os.path.join(tmp_dir, "table")
    schema = publish.MISSING_COIN_SCHEMA

    def stopped(folder):  # some files are there, the version is not complete
        spark.createDataFrame([(9, "half", "H", 0.0)], schema).write.parquet(folder)
        raise RuntimeError("stopped")

    for n in (1, 2):
        with pytest.raises(RuntimeError, match="stopped"):
            storage.publish(spark, path, stopped)
        if n == 1:
            assert storage.current(spark, path) is None
        else:
            assert publish.read_table(spark, path, schema).first().id == 1
        publish.refresh_table(spark.createDataFrame([(n, "A", "A", 1.0)], schema), path, schema)
        assert [r.id for r in publish.read_table(spark, path, schema).collect()] == [n]


def test_listing_changes(spark, supported):
    rows = [(7, ts(1), 200, payload([coin(1, "Bitcoin", "BTC", 1.0), coin(2, "Gone", "GONE", 1.0)])),
            (8, ts(2), 500, None),
            (3, ts(3), 200, payload([coin(1, "Bitcoin", "BTC", 2.0), coin(4, "New", None, 1.0)]))]
    got = sorted(tuple(r) for r in catalog.listing_changes(snapshots(spark, rows), supported).collect())
    assert got == [(3, 102, 7, ts(3), "left", "Gone", "GONE", False), (3, 104, 7, ts(3), "entered", "New", None, None)]


def test_refresh_refuses_a_folder_it_did_not_create(spark, tmp_dir):
    foreign = os.path.join(tmp_dir, "someone-elses-data")
    os.makedirs(foreign)
    with open(os.path.join(foreign, "keep.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a swaplens table")
    rows = spark.createDataFrame([(1, "A", "A", 1.0)], publish.MISSING_COIN_SCHEMA)
    with pytest.raises(ValueError, match="not created by swaplens"):
        publish.refresh_table(rows, foreign, publish.MISSING_COIN_SCHEMA)
    assert os.listdir(foreign) == ["keep.txt"]


def test_a_saved_error_body_is_no_catalogue(spark, tmp_dir):
    from swaplens.sources.listing import read_supported_files
    path = os.path.join(tmp_dir, "error.json")
    with open(path, "w") as f:
        f.write('{"error": "made up for this test"}')
    with pytest.raises(Exception, match="without a symbol"):
        read_supported_files(spark, path).collect()
