"""Missing coins that match a supported asset, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re

import pytest

from swaplens import jobs
from swaplens.plans.coin_matches import missing_coin_matches
from swaplens.sources.tables import LISTING_SNAPSHOTS_SCHEMA, SUPPORTED_ASSETS_SCHEMA, read_supported_assets


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def spelled(name: str) -> str:
    return re.sub(r"[\W_]", "", name.upper())


def all_pairs(coins, assets):
    """``coins`` and ``assets`` are sets of name and symbol."""
    supported = {s.upper() for _, s in assets}
    found = set()
    for name, symbol in {(n, s.upper()) for n, s in coins if n is not None and s is not None and s.upper() not in supported}:
        for other, its in {(n, s.upper()) for n, s in assets}:
            a, b = spelled(name), spelled(other)
            same, d = symbol.strip() == its.strip(), distance(a, b)
            if same or (a and b and 8 * d <= max(len(a), len(b))):
                found.add((name, symbol, other, its, same, d))
    return found


def test_matches_equal_a_comparison_of_all_pairs(spark):
    random.seed(4)
    names = ["".join(random.choices("abc de", k=random.randint(1, 40))) for _ in range(60)]
    names += ["Straße Coin", "--", "", "Bitcoin", "Wrapped Bitcoin"]

    def changed(name):
        for _ in range(random.randint(0, 5)):
            at = random.randint(0, len(name))
            name = name[:at] + random.choice(["", "x", "a"]) + name[at + random.randint(0, 1):]
        return name

    assets = [(f"s{i}", n) for i, n in enumerate(names)] + [("ABC ", "First"), ("s1", names[1])]
    coins = [{"name": changed(n), "symbol": f"c{i}", "quotes": []} for i, n in enumerate(names * 3)]
    coins += [{"name": "Other", "symbol": "abc", "quotes": []}, {"name": None, "symbol": "zz"}, {"name": "Bitcoin", "symbol": None},
              {"name": "STRASSE coin", "symbol": "q"}, {"name": "Bitcoin", "symbol": "S3"}]
    payload = json.dumps({"data": {"cryptoCurrencyList": coins}})
    now = dt.datetime(2023, 5, 1)
    snapshots = spark.createDataFrame([(1, now, 200, payload), (2, now, 200, payload), (3, now, 500, payload)], LISTING_SNAPSHOTS_SCHEMA)
    supported = spark.createDataFrame([(s, n, "net") for s, n in assets], SUPPORTED_ASSETS_SCHEMA)
    got = [tuple(r) for r in missing_coin_matches(snapshots, supported).collect()]
    want = all_pairs({(c["name"], c["symbol"]) for c in coins}, {(n, s) for s, n in assets})
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    listed = jobs.missing_coins_history(spark, tables_dir).select("name", "symbol").distinct().collect()
    assets = {(r.name, r.symbol) for r in read_supported_assets(spark, tables_dir).select("name", "symbol").collect()}
    got = {tuple(r) for r in jobs.missing_coin_matches(spark, tables_dir).collect()}
    assert all_pairs({tuple(r) for r in listed}, assets) <= got
