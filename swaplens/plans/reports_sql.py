"""Reference SQL (DuckDB dialect) for the swap reports.

Each constant states, in plain SQL over the raw tables (``swaps``,
``tickers``, ``market_volumes``), what the report of the same name in
``kpis``, ``rankings``, ``market`` and ``quality`` returns.  The tests run them
in DuckDB and compare with the Spark results.  They are specifications, not
an execution path: the Spark plans are written for scale, these for clarity.

Rounding mirrors Spark's: the shortest decimal text of the double, rounded
half away from zero.
"""

from __future__ import annotations

# One row per swap with calendar day and parsed duration seconds.
FACTS_CTE = r"""
WITH dedup AS (
    SELECT * FROM swaps
    QUALIFY row_number() OVER (PARTITION BY exchange_id ORDER BY loaded_at) = 1
), clock AS (
    SELECT *, regexp_extract(exchange_duration, '([0-9]+:[0-9]{2}:[0-9.]+)$', 1) AS hms
    FROM dedup
), facts AS (
    SELECT exchange_id, created_at, CAST(created_at AS DATE) AS date1, partner_id, ticker_id,
           amount_in_base_currency AS amount, exchange_duration, loaded_at,
           CASE WHEN exchange_duration IS NULL THEN NULL
                ELSE (CASE WHEN exchange_duration LIKE '% %'
                           THEN CAST(split_part(exchange_duration, ' ', 1) AS DOUBLE)
                           ELSE 0.0 END) * 86400.0
                     + CAST(split_part(hms, ':', 1) AS DOUBLE) * 3600.0
                     + CAST(split_part(hms, ':', 2) AS DOUBLE) * 60.0
                     + CAST(split_part(hms, ':', 3) AS DOUBLE)
           END AS duration_seconds
    FROM clock
)"""


def _round2(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


def _daily_metrics(key: str | None, join_tickers: bool) -> str:
    source = "facts JOIN tickers USING (ticker_id)" if join_tickers else "facts"
    keys = f"date1, {key}" if key else "date1"
    part = f"PARTITION BY {key} " if key else ""
    return FACTS_CTE + f""", g AS (
    SELECT {keys},
           {_round2("avg(duration_seconds)")} AS avg_duration_seconds,
           quantile_cont(duration_seconds, 0.5) AS median_duration_seconds,
           count(*) AS amount_of_exchange,
           sum(amount) AS our_volume_sum,
           quantile_cont(amount, 0.5) AS median_volume,
           sum(amount) / count(*) AS avg_volume_per_exchange
    FROM {source}
    GROUP BY {keys}
), l AS (
    SELECT *, lag(our_volume_sum) OVER ({part}ORDER BY date1) AS prev_volume FROM g
)
SELECT {keys}, avg_duration_seconds, median_duration_seconds, amount_of_exchange,
       our_volume_sum, median_volume, avg_volume_per_exchange, prev_volume,
       {_round2("(our_volume_sum - prev_volume) / nullif(prev_volume, 0) * 100")} AS volume_growth_pct
FROM l
"""


PARTNER_DAILY_METRICS = _daily_metrics("partner_id", False)
NETWORK_DAILY_METRICS = _daily_metrics("network_id", True)
CURRENCY_DAILY_METRICS = _daily_metrics("currency_id", True)
TICKER_DAILY_METRICS = _daily_metrics("ticker_id", False)
SERVICE_DAILY_METRICS = _daily_metrics(None, False)


def _stability(key: str | None, join_tickers: bool) -> str:
    source = "facts JOIN tickers USING (ticker_id)" if join_tickers else "facts"
    keys = f"date1, {key}" if key else "date1"
    mean = "avg(duration_seconds)"
    median = "quantile_cont(duration_seconds, 0.5)"
    return FACTS_CTE + f"""
SELECT {keys}, {_round2(f"1 - ({mean} - {median}) / nullif({mean}, 0)")} AS stability_index
FROM {source}
GROUP BY {keys}
"""


STABILITY_INDEX = _stability(None, False)
NETWORK_STABILITY_INDEX = _stability("network_id", True)
PARTNER_STABILITY_INDEX = _stability("partner_id", False)


def _weekday(key: str | None) -> str:
    lead = f"{key}, " if key else ""
    return FACTS_CTE + f"""
SELECT {lead}strftime(created_at, '%a') AS weekday, CAST(dayofweek(created_at) AS INTEGER) AS day_of_week,
       sum(amount) AS our_volume_sum, avg(amount) AS avg_exchange_volume, count(*) AS exchange_count
FROM facts JOIN tickers USING (ticker_id)
GROUP BY ALL
"""


WEEKDAY_PROFILE = _weekday(None)
PARTNER_WEEKDAY_PROFILE = _weekday("partner_id")
NETWORK_WEEKDAY_PROFILE = _weekday("network_id")

MARKET_SHARE = FACTS_CTE + """, d AS (
    SELECT date1, currency_id, sum(amount) AS our_24h_volume
    FROM facts JOIN tickers USING (ticker_id)
    GROUP BY ALL HAVING sum(amount) IS NOT NULL
)
SELECT d.date1, d.currency_id, d.our_24h_volume, m.volume24h,
       d.our_24h_volume / nullif(m.volume24h, 0) * 100 AS market_share
FROM d JOIN market_volumes m ON m.date = d.date1 AND m.currency_id = d.currency_id
"""

MARKET_SHARE_UNMATCHED = FACTS_CTE + """, d AS (
    SELECT date1, currency_id, sum(amount) AS our_24h_volume
    FROM facts JOIN tickers USING (ticker_id)
    GROUP BY ALL HAVING sum(amount) IS NOT NULL
)
SELECT date1, currency_id, our_24h_volume FROM d
WHERE NOT EXISTS (SELECT 1 FROM market_volumes m
                  WHERE m.date = d.date1 AND m.currency_id = d.currency_id)
"""

MARKET_VOLUME_CONFLICTS = """
SELECT date, currency_id, count(*) AS rows, min(volume24h) AS min_volume24h,
       max(volume24h) AS max_volume24h
FROM market_volumes GROUP BY date, currency_id HAVING count(*) > 1
"""

TOP_TICKERS = FACTS_CTE + """
SELECT ticker_id, sum(amount) AS our_volume_sum FROM facts GROUP BY ticker_id
ORDER BY our_volume_sum DESC NULLS FIRST, ticker_id ASC NULLS LAST LIMIT 1
"""

TOP_PARTNERS = FACTS_CTE + """
SELECT partner_id, count(*) AS amount_of_exchange, sum(amount) AS our_volume_sum
FROM facts GROUP BY partner_id HAVING sum(amount) IS NOT NULL
ORDER BY our_volume_sum DESC, partner_id LIMIT 20
"""

TOP_NETWORKS = FACTS_CTE + """
SELECT network_id, count(*) AS amount_of_exchange, sum(amount) AS our_volume_sum
FROM facts JOIN tickers USING (ticker_id) GROUP BY network_id HAVING sum(amount) IS NOT NULL
ORDER BY our_volume_sum DESC, network_id LIMIT 20
"""

TOP_TICKERS_PER_NETWORK = FACTS_CTE + """, s AS (
    SELECT network_id, ticker_id, sum(amount) AS our_volume_sum, count(*) AS exchange_count
    FROM facts JOIN tickers USING (ticker_id) GROUP BY ALL HAVING sum(amount) IS NOT NULL
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY network_id
                                      ORDER BY our_volume_sum DESC, ticker_id) AS INTEGER) AS rank
    FROM s
)
SELECT network_id, rank, ticker_id, our_volume_sum, exchange_count FROM r WHERE rank <= 3
"""


def _ticker_growth(where: str) -> str:
    return FACTS_CTE + f""", d AS (
    SELECT date1, ticker_id, sum(amount) AS our_volume_sum FROM facts {where} GROUP BY ALL
), l AS (
    SELECT *, lag(our_volume_sum) OVER (PARTITION BY ticker_id ORDER BY date1) AS prev FROM d
)
SELECT date1, ticker_id, our_volume_sum,
       {_round2("(our_volume_sum - prev) / nullif(prev, 0) * 100")} AS volume_growth_pct
FROM l
"""


TICKER_DAILY_GROWTH = _ticker_growth("WHERE ticker_id IN (2, 86)")
TICKER_DAILY_GROWTH_ALL = _ticker_growth("")


def _gaps(key: str) -> str:
    return f""", gaps AS (
    SELECT {key}, count(*) AS exchange_count, sum(amount) AS our_volume_sum,
           sum(amount) / count(*) AS volume_per_exchange,
           quantile_cont(amount, 0.5) AS median_volume,
           sum(amount) / count(*) - quantile_cont(amount, 0.5) AS diff
    FROM facts GROUP BY {key}
)"""


TICKER_MEAN_MEDIAN_GAP = FACTS_CTE + _gaps("ticker_id") + """
SELECT ticker_id, exchange_count, our_volume_sum, volume_per_exchange, median_volume, diff FROM gaps
"""

SKEW_THRESHOLD = FACTS_CTE + _gaps("ticker_id") + """
SELECT quantile_cont(diff, 0.95) AS diff_threshold FROM gaps
"""

PARTNER_SKEW_THRESHOLD = FACTS_CTE + _gaps("partner_id") + """
SELECT quantile_cont(diff, 0.95) AS diff_threshold FROM gaps
"""

STABLE_TOP_TICKERS = FACTS_CTE + _gaps("ticker_id") + """
SELECT ticker_id, our_volume_sum, diff FROM gaps WHERE diff < 9
ORDER BY our_volume_sum DESC NULLS FIRST, ticker_id ASC NULLS LAST LIMIT 20
"""

STABLE_TOP_TICKERS_AUTO = FACTS_CTE + _gaps("ticker_id") + """
SELECT ticker_id, our_volume_sum, diff FROM gaps
WHERE diff < (SELECT quantile_cont(diff, 0.95) FROM gaps)
ORDER BY our_volume_sum DESC NULLS FIRST, ticker_id ASC NULLS LAST LIMIT 20
"""

STABLE_TOP_PARTNERS = FACTS_CTE + _gaps("partner_id") + """
SELECT partner_id, our_volume_sum, diff FROM gaps
WHERE diff < (SELECT quantile_cont(diff, 0.95) FROM gaps)
ORDER BY our_volume_sum DESC NULLS FIRST, partner_id ASC NULLS LAST LIMIT 20
"""


def _lagging(key: str, join_tickers: bool) -> str:
    source = "facts JOIN tickers USING (ticker_id)" if join_tickers else "facts"
    return FACTS_CTE + f""", d AS (
    SELECT {key}, date1, sum(amount) AS s FROM {source} GROUP BY ALL
), gr AS (
    SELECT {key}, (s - lag(s) OVER w) / nullif(lag(s) OVER w, 0) * 100 AS g
    FROM d WINDOW w AS (PARTITION BY {key} ORDER BY date1)
), a AS (
    SELECT {key}, avg(g) AS avg_growth FROM gr GROUP BY {key} HAVING avg(g) IS NOT NULL
)
SELECT {key}, avg_growth FROM a
WHERE avg_growth <= (SELECT quantile_cont(avg_growth, 0.05) FROM a)
ORDER BY avg_growth DESC
"""


LAGGING_NETWORKS = _lagging("network_id", True)
LAGGING_CURRENCIES = _lagging("currency_id", True)
LAGGING_PARTNERS = _lagging("partner_id", False)
LAGGING_TICKERS = _lagging("ticker_id", False)

SWAPS_DUPLICATE_REPORT = """
SELECT exchange_id, count(*) AS copies, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM swaps GROUP BY exchange_id HAVING count(*) > 1
"""

LATE_ARRIVAL_REPORT = FACTS_CTE + """
SELECT date1, count(*) AS swaps,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(created_at) > 86400000000) AS late_swaps,
       max((epoch_us(loaded_at) - epoch_us(created_at)) / 1e6) AS max_delay_seconds
FROM facts GROUP BY date1
"""

UNKNOWN_TICKER_REPORT = FACTS_CTE + """
SELECT ticker_id, count(*) AS swaps, sum(amount) AS volume,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM facts
WHERE ticker_id IS NULL OR ticker_id NOT IN (SELECT ticker_id FROM tickers)
GROUP BY ticker_id
"""

DAILY_NULL_AMOUNTS = FACTS_CTE + """
SELECT date1, count(*) AS swaps,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE amount = 0) AS zero_amounts,
       count(*) FILTER (WHERE exchange_duration IS NULL) AS null_durations
FROM facts GROUP BY date1
"""

DURATION_FORMAT_AUDIT = FACTS_CTE + r""", f AS (
    SELECT *, CASE
        WHEN exchange_duration IS NULL THEN 'null'
        WHEN regexp_full_match(exchange_duration, '[0-9]+ days? [0-9]+:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN 'day'
        WHEN regexp_full_match(exchange_duration, '[0-9]+:[0-9]{2}:[0-9]{2}\.[0-9]+') THEN 'fraction'
        WHEN regexp_full_match(exchange_duration, '[0-9]+:[0-9]{2}:[0-9]{2}') THEN 'plain'
        ELSE 'other' END AS form
    FROM facts
)
SELECT form, count(*) AS swaps,
       max(CASE WHEN form IN ('day', 'fraction', 'plain') THEN duration_seconds END) AS max_seconds
FROM f GROUP BY form
"""

SWAPS_CURATED = FACTS_CTE + """
SELECT exchange_id, created_at, date1, partner_id, ticker_id,
       coalesce(ticker_id IN (SELECT ticker_id FROM tickers), false) AS ticker_known,
       amount AS amount_in_base_currency, duration_seconds, loaded_at
FROM facts
"""

STREAM_PARTNER_DAILY_VOLUME = FACTS_CTE + """
SELECT date1, partner_id, count(*) AS swaps, sum(amount) AS volume FROM facts GROUP BY ALL
"""

TOP_PARTNER_DECILE = FACTS_CTE + """, t AS (
    SELECT partner_id, count(*) AS amount_of_exchange, sum(amount) AS our_volume_sum
    FROM facts GROUP BY partner_id HAVING sum(amount) IS NOT NULL
), d AS (
    SELECT partner_id, date1, sum(amount) AS s FROM facts GROUP BY ALL
), gr AS (
    SELECT partner_id, (s - lag(s) OVER w) / nullif(lag(s) OVER w, 0) * 100 AS g
    FROM d WINDOW w AS (PARTITION BY partner_id ORDER BY date1)
), g AS (
    SELECT partner_id, avg(g) AS avg_growth FROM gr GROUP BY partner_id
)
SELECT t.partner_id, t.amount_of_exchange, t.our_volume_sum, g.avg_growth
FROM t LEFT JOIN g USING (partner_id)
WHERE t.our_volume_sum >= (SELECT quantile_cont(our_volume_sum, 0.9) FROM t)
ORDER BY t.our_volume_sum DESC, t.partner_id
"""

TICKER_VOLUME_VOLATILITY = FACTS_CTE + """, d AS (
    SELECT ticker_id, date1, sum(amount) AS s FROM facts GROUP BY ALL
), gr AS (
    SELECT ticker_id, (s - lag(s) OVER w) / nullif(lag(s) OVER w, 0) * 100 AS g
    FROM d WINDOW w AS (PARTITION BY ticker_id ORDER BY date1)
)
SELECT ticker_id, count(*) AS days, avg(g) AS avg_growth, stddev_samp(g) AS growth_stddev
FROM gr GROUP BY ticker_id
"""

NETWORK_VOLUME_DIPS = FACTS_CTE + """, d AS (
    SELECT network_id, date1, sum(amount) AS our_volume_sum
    FROM facts JOIN tickers USING (ticker_id) GROUP BY ALL
), m AS (
    SELECT *, quantile_cont(our_volume_sum, 0.5) OVER (
                  PARTITION BY network_id ORDER BY date1
                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trailing_median
    FROM d
)
SELECT date1, network_id, our_volume_sum, trailing_median,
       our_volume_sum / nullif(trailing_median, 0) AS volume_ratio,
       our_volume_sum / nullif(trailing_median, 0) < 0.5 AS is_dip
FROM m
"""
