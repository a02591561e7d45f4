"""Reference SQL (DuckDB dialect) for the missing-coin catalogue in ``catalog``.

DuckDB upper-cases ``ß`` to ``ẞ`` where Spark (full Unicode case mapping)
gives ``SS``, so the symbol key replaces it first.
"""

from __future__ import annotations

_COIN_TYPE = ('[{"id": "BIGINT", "name": "VARCHAR", "symbol": "VARCHAR", "rank": "INTEGER", '
              '"quotes": [{"name": "VARCHAR", "volume24h": "DOUBLE"}]}]')

# Per response: why it is unusable (null if usable) and its parsed coin list;
# one row per coin of usable responses; coins flagged as supported or not.
LISTING_CTE = f"""
WITH env AS (
    SELECT snapshot_id, fetched_at, http_status, payload,
           CASE WHEN http_status <> 200 THEN 'http_status'
                WHEN payload IS NULL THEN 'no_payload'
                WHEN NOT json_valid(payload) THEN 'bad_json'
                WHEN coalesce(json_type(payload, '$.data.cryptoCurrencyList') <> 'ARRAY', true)
                     THEN 'no_listing'
           END AS env_reason
    FROM listing_snapshots
), parsed AS (
    SELECT snapshot_id, fetched_at, env_reason,
           CASE WHEN env_reason IS NULL
                THEN from_json(json_extract(payload, '$.data.cryptoCurrencyList'), '{_COIN_TYPE}')
           END AS lst
    FROM env
), coins AS (
    SELECT p.snapshot_id, p.fetched_at, CAST(i - 1 AS INTEGER) AS pos,
           p.lst[i].id AS coin_id, p.lst[i].name AS name, p.lst[i].symbol AS symbol,
           p.lst[i].rank AS rank,
           CAST(coalesce(len(p.lst[i].quotes), 0) AS INTEGER) AS quote_count,
           p.lst[i].quotes[3].volume24h AS usd_volume24h,
           upper(replace(p.lst[i].symbol, 'ß', 'SS')) AS symbol_key
    FROM parsed p, LATERAL (SELECT unnest(range(1, len(p.lst) + 1)) AS i)
    WHERE p.env_reason IS NULL
), keys AS (
    SELECT DISTINCT upper(replace(symbol, 'ß', 'SS')) AS symbol_key FROM supported_assets
), flagged AS (
    SELECT c.*, k.symbol_key IS NOT NULL AS supported
    FROM coins c LEFT JOIN keys k USING (symbol_key)
), flags AS (
    SELECT snapshot_id, bool_or(symbol IS NULL) AS null_symbol,
           bool_or(NOT supported AND usd_volume24h IS NULL) AS short_quotes
    FROM flagged GROUP BY snapshot_id
), validation AS (
    SELECT p.snapshot_id, p.fetched_at,
           coalesce(p.env_reason,
                    CASE WHEN f.null_symbol THEN 'null_symbol' END,
                    CASE WHEN f.short_quotes THEN 'short_quotes' END) AS reason,
           CASE WHEN p.env_reason IS NULL THEN CAST(len(p.lst) AS INTEGER) END AS coins
    FROM parsed p LEFT JOIN flags f USING (snapshot_id)
), valid_coins AS (
    SELECT * FROM flagged
    WHERE snapshot_id IN (SELECT snapshot_id FROM validation WHERE reason IS NULL)
), missing AS (
    SELECT snapshot_id, fetched_at,
           row_number() OVER (PARTITION BY snapshot_id ORDER BY usd_volume24h DESC, pos) AS position,
           name, symbol_key AS symbol, usd_volume24h AS volume24h
    FROM valid_coins WHERE NOT supported
), latest AS (
    SELECT snapshot_id FROM validation WHERE reason IS NULL
    ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
)"""

LISTING_SNAPSHOT_VALIDATION = LISTING_CTE + """
SELECT snapshot_id, fetched_at, reason IS NULL AS is_valid, reason, coins FROM validation
"""

LISTING_INGEST = LISTING_CTE + """
SELECT snapshot_id, fetched_at, pos, coin_id, name, symbol, rank, quote_count, usd_volume24h
FROM coins
"""

SUPPORTED_SYMBOLS = """
SELECT DISTINCT upper(replace(symbol, 'ß', 'SS')) AS symbol FROM supported_assets
"""

MISSING_COINS = LISTING_CTE + """
SELECT CAST(position AS BIGINT) AS position, name, symbol, volume24h
FROM missing WHERE snapshot_id IN (SELECT snapshot_id FROM latest)
"""

MISSING_COINS_TOP = LISTING_CTE + """
SELECT CAST(position AS BIGINT) AS position, name, symbol, volume24h
FROM missing WHERE snapshot_id IN (SELECT snapshot_id FROM latest) AND position <= 3
"""

MISSING_COIN_TABLE = LISTING_CTE + """
SELECT CAST(position AS BIGINT) AS id, name, symbol, volume24h
FROM missing WHERE snapshot_id IN (SELECT snapshot_id FROM latest)
"""

MISSING_COINS_HISTORY = LISTING_CTE + """
SELECT snapshot_id, fetched_at, CAST(position AS BIGINT) AS position, name, symbol, volume24h
FROM missing
"""

LISTING_DUPLICATE_SYMBOLS = LISTING_CTE + """
SELECT snapshot_id, symbol_key AS symbol, count(*) AS coins, list(name ORDER BY pos) AS names
FROM coins WHERE symbol IS NOT NULL
GROUP BY snapshot_id, symbol_key HAVING count(*) > 1
"""

SUPPORTED_COVERAGE = LISTING_CTE + """, agg AS (
    SELECT snapshot_id, count(*) AS coins,
           count(*) FILTER (WHERE supported) AS supported_coins,
           count(*) FILTER (WHERE NOT supported) AS missing_coins,
           sum(usd_volume24h) FILTER (WHERE supported) AS supported_volume,
           sum(usd_volume24h) FILTER (WHERE NOT supported) AS missing_volume
    FROM valid_coins GROUP BY snapshot_id
)
SELECT v.snapshot_id, v.fetched_at, coalesce(a.coins, 0) AS coins,
       coalesce(a.supported_coins, 0) AS supported_coins,
       coalesce(a.missing_coins, 0) AS missing_coins,
       a.supported_volume, a.missing_volume,
       coalesce(a.supported_volume, 0)
           / nullif(coalesce(a.supported_volume, 0) + coalesce(a.missing_volume, 0), 0) AS supported_share
FROM validation v LEFT JOIN agg a USING (snapshot_id)
WHERE v.reason IS NULL
"""

MISSING_COIN_PERSISTENCE = LISTING_CTE + """
SELECT symbol, count(DISTINCT snapshot_id) AS snapshots, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, max(volume24h) AS max_volume24h
FROM missing GROUP BY symbol
"""

MISSING_COIN_LOAD_AUDIT = LISTING_CTE + """
SELECT count(*) AS rows FROM missing WHERE snapshot_id IN (SELECT snapshot_id FROM latest)
"""

MISSING_COIN_LOAD_PREVIEW = LISTING_CTE + """
SELECT CAST(position AS BIGINT) AS id, name, symbol, volume24h
FROM missing WHERE snapshot_id IN (SELECT snapshot_id FROM latest)
ORDER BY id LIMIT 10
"""
