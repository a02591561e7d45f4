"""The missing-coin catalogue against its reference SQL on the given tables."""

from __future__ import annotations

import os

import pytest

from swaplens import jobs
from swaplens.plans import catalog_sql as q

from .oracle import assert_same

CASES = {
    "listing_snapshot_validation": (jobs.listing_snapshot_validation, q.LISTING_SNAPSHOT_VALIDATION),
    "listing_ingest": (jobs.listing_ingest, q.LISTING_INGEST),
    "supported_symbols": (jobs.supported_symbols, q.SUPPORTED_SYMBOLS),
    "missing_coins": (jobs.missing_coins, q.MISSING_COINS),
    "missing_coins_top": (jobs.missing_coins_top, q.MISSING_COINS_TOP),
    "missing_coins_history": (jobs.missing_coins_history, q.MISSING_COINS_HISTORY),
    "listing_duplicate_symbols": (jobs.listing_duplicate_symbols, q.LISTING_DUPLICATE_SYMBOLS),
    "supported_coverage": (jobs.supported_coverage, q.SUPPORTED_COVERAGE),
    "missing_coin_persistence": (jobs.missing_coin_persistence, q.MISSING_COIN_PERSISTENCE),
    "missing_coins_refresh": (jobs.missing_coins_refresh, q.MISSING_COIN_TABLE),
    "missing_coins_csv_export": (jobs.missing_coins_csv_export, q.MISSING_COIN_TABLE),
    "missing_coin_load_audit": (jobs.missing_coin_load_audit, q.MISSING_COIN_LOAD_AUDIT),
    "missing_coin_load_preview": (jobs.missing_coin_load_preview, q.MISSING_COIN_LOAD_PREVIEW),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_catalog_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), sql, tables_dir)
