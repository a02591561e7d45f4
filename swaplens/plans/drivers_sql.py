"""Reference SQL (DuckDB dialect) for the reports in ``drivers``; see ``reports_sql``."""

from __future__ import annotations

from .reports_sql import FACTS_CTE

SLOW_SWAP_SOURCES = FACTS_CTE + """, timed AS (
    SELECT f.*, t.network_id FROM facts f LEFT JOIN tickers t USING (ticker_id) WHERE duration_seconds IS NOT NULL
), lim AS (SELECT quantile_cont(duration_seconds, 0.95) AS q FROM timed)
SELECT network_id, partner_id, count(*) AS timed_swaps, count(*) FILTER (duration_seconds > q) AS slow_swaps,
       count(*) FILTER (duration_seconds > q) / count(*) AS slow_share,
       sum(greatest(duration_seconds - q, 0)) AS excess_seconds, any_value(q) AS threshold_seconds
FROM timed, lim GROUP BY network_id, partner_id"""

TURNOVER_CHANGE_DRIVERS = FACTS_CTE + """, keyed AS (
    SELECT date1, 'partner' AS dimension, partner_id AS key_id, amount FROM facts
    UNION ALL SELECT date1, 'ticker', ticker_id, amount FROM facts
    UNION ALL SELECT date1, 'network', network_id, amount FROM facts LEFT JOIN tickers USING (ticker_id)
), days AS (
    SELECT date1, lag(date1) OVER (ORDER BY date1) AS prev, lag(total) OVER (ORDER BY date1) AS prev_total
    FROM (SELECT date1, coalesce(sum(amount), 0) AS total FROM facts GROUP BY date1)
), sums AS (
    SELECT d.date1, dimension, key_id, any_value(prev_total) AS prev_total,
           coalesce(sum(amount) FILTER (k.date1 = d.date1), 0) AS now,
           coalesce(sum(amount) FILTER (k.date1 = d.prev), 0) AS before
    FROM days d JOIN keyed k ON k.date1 IN (d.date1, d.prev) WHERE prev IS NOT NULL GROUP BY ALL
)
SELECT date1, dimension, key_id, now AS our_volume_sum, before AS prev_volume,
       (now - before) / nullif(prev_total, 0) * 100 AS contribution_pct
FROM sums"""

MARKET_TURNOVER_CORRELATION = FACTS_CTE + """, own AS (
    SELECT date1, currency_id, sum(amount) AS v FROM facts JOIN tickers USING (ticker_id) GROUP BY ALL
), market AS (
    SELECT date AS date1, currency_id, avg(volume24h) AS m FROM market_volumes GROUP BY ALL
), days AS (
    SELECT currency_id, v / nullif(lag(v) OVER w, 0) - 1 AS x, m / nullif(lag(m) OVER w, 0) - 1 AS y
    FROM own JOIN market USING (date1, currency_id) WHERE v IS NOT NULL AND m IS NOT NULL
    WINDOW w AS (PARTITION BY currency_id ORDER BY date1)
)
SELECT currency_id, count(*) AS observed_days, count(x + y) AS growth_days,
       CASE WHEN count(x + y) > 1 THEN corr(x, y) END AS correlation
FROM days GROUP BY currency_id"""

MARKET_SHARE_LAST_KNOWN = FACTS_CTE + """, figures AS (
    SELECT date, currency_id, avg(volume24h) AS figure FROM market_volumes GROUP BY ALL HAVING avg(volume24h) IS NOT NULL
), daily AS (
    SELECT date1, currency_id, sum(amount) AS our_24h_volume FROM facts JOIN tickers USING (ticker_id)
    WHERE currency_id IS NOT NULL GROUP BY ALL HAVING sum(amount) IS NOT NULL
)
SELECT date1, d.currency_id, our_24h_volume, figure AS volume24h, CAST(date1 - date AS INTEGER) AS figure_age_days,
       our_24h_volume / nullif(figure, 0) * 100 AS market_share
FROM daily d LEFT JOIN figures f ON f.currency_id = d.currency_id AND date BETWEEN date1 - 7 AND date1
QUALIFY row_number() OVER (PARTITION BY date1, d.currency_id ORDER BY date DESC) = 1"""

SUSPECT_SWAP_AMOUNTS = FACTS_CTE + """, sized AS (
    SELECT *, ln(amount) - quantile_cont(ln(amount), 0.5) OVER t AS off, count(*) OVER t AS n,
           quantile_cont(ln(amount), 0.5) OVER t AS centre
    FROM facts WHERE amount > 0 WINDOW t AS (PARTITION BY ticker_id)
), judged AS (SELECT *, quantile_cont(abs(off), 0.5) OVER (PARTITION BY ticker_id) AS spread FROM sized WHERE n >= 30
), days AS (SELECT date1, sum(amount) AS turnover FROM facts GROUP BY date1)
SELECT exchange_id, date1, partner_id, ticker_id, amount AS amount_in_base_currency, exp(centre) AS typical_amount,
       off / spread AS deviation, amount / nullif(turnover, 0) AS day_share
FROM judged JOIN days USING (date1) WHERE spread > 0 AND abs(off / spread) > 6"""
