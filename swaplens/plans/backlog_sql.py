"""Reference SQL (DuckDB dialect) for ``backlog`` and ``partner_refresh``; see ``reports_sql``."""

from __future__ import annotations

from .reports_sql import FACTS_CTE

PROCESSING_BACKLOG = FACTS_CTE + """, spans AS (
    SELECT date1, created_at, created_at + to_microseconds(CAST(round(duration_seconds * 1e6) AS BIGINT)) AS ended
    FROM facts WHERE duration_seconds > 0
), days AS (SELECT date1, count(*) AS started_swaps FROM facts GROUP BY date1
), changes AS (
    SELECT created_at AS moment, 1 AS change FROM spans UNION ALL SELECT ended, -1 FROM spans
    UNION ALL SELECT CAST(date1 AS TIMESTAMP), 0 FROM days
), levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS n FROM changes GROUP BY moment
)
SELECT date1, started_swaps,
       (SELECT count(*) FROM spans s WHERE s.date1 < days.date1 AND s.ended > days.date1) AS carried_over,
       CAST(n AS BIGINT) AS peak_in_processing, CASE WHEN n > 0 THEN moment END AS peak_at
FROM days JOIN levels ON CAST(moment AS DATE) = date1
QUALIFY row_number() OVER (PARTITION BY date1 ORDER BY n DESC, moment) = 1"""

PARTNER_REPORT_REVISIONS = FACTS_CTE + """, loads AS (
    SELECT CAST(loaded_at AS DATE) AS load_date, date1, partner_id, count(*) AS new_swaps, sum(amount) AS volume
    FROM facts GROUP BY ALL
)
SELECT load_date, date1, partner_id, new_swaps, CAST(sum(new_swaps) OVER upto AS BIGINT) AS swaps_after,
       sum(volume) OVER (upto ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS volume_before,
       sum(volume) OVER upto AS volume_after
FROM loads WINDOW upto AS (PARTITION BY date1, partner_id ORDER BY load_date)"""
