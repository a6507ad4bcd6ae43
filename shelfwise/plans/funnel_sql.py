"""Reference SQL (DuckDB) for the funnel jobs, run by the tests against Spark."""

from __future__ import annotations

from shelfwise.plans.sql_fragments import iso_date

_USABLE = f"SELECT *, {iso_date('date')} AS day FROM funnel_export"

_WINNERS = f"""
SELECT nm_id, day AS date, arg_max_null(views, (source_file, row_no)) AS views
FROM ({_USABLE}) WHERE day IS NOT NULL GROUP BY nm_id, day
"""

FUNNEL_VIEWS_BACKFILL = f"""
SELECT j.nm_id, j.date, CASE WHEN w.nm_id IS NOT NULL THEN w.views ELSE j.views END AS views,
       j.clicks, j.orders
FROM journey j LEFT JOIN ({_WINNERS}) w ON w.nm_id = j.nm_id AND w.date = j.date
"""

FUNNEL_DATE_QUARANTINE = f"""
SELECT source_file, row_no, nm_id, date, views FROM ({_USABLE}) WHERE day IS NULL
"""

FUNNEL_UNMATCHED_ROWS = f"""
SELECT source_file, row_no, nm_id, day AS date, views FROM ({_USABLE}) u
WHERE day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM journey j WHERE j.nm_id = u.nm_id AND j.date = u.day)
"""

FUNNEL_CHANGED_FACTS = f"""
SELECT j.nm_id, j.date, j.views AS old_views, w.views AS new_views
FROM journey j JOIN ({_WINNERS}) w ON w.nm_id = j.nm_id AND w.date = j.date
WHERE j.views IS DISTINCT FROM w.views
"""

JOURNEY_DAILY_TOTALS = f"""
SELECT date, count(*) AS cards, CAST(sum(views) AS BIGINT) AS views, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(orders) AS BIGINT) AS orders
FROM ({FUNNEL_VIEWS_BACKFILL}) GROUP BY date
"""

CARD_CONVERSION = f"""
SELECT nm_id, count(*) AS days, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(orders) AS BIGINT) AS orders,
       CASE WHEN sum(views) <> 0 THEN CAST(sum(clicks) AS DOUBLE) / sum(views) END AS click_rate
FROM ({FUNNEL_VIEWS_BACKFILL}) GROUP BY nm_id
"""

TOP_CARDS_BY_VIEWS = """
SELECT nm_id, CAST(sum(views) AS DOUBLE) AS views_est FROM journey GROUP BY nm_id
HAVING sum(views) >= 0.001 * (SELECT sum(views) FROM journey)
"""

FUNNEL_EXPORT_DUPLICATES = f"""
WITH u AS ({_USABLE}),
w AS (SELECT nm_id, day, arg_max_null(source_file, (source_file, row_no)) AS wf,
             arg_max_null(row_no, (source_file, row_no)) AS wr,
             arg_max_null(views, (source_file, row_no)) AS wv
      FROM u WHERE day IS NOT NULL GROUP BY nm_id, day)
SELECT u.source_file, u.row_no, u.nm_id, u.day AS date, u.views,
       w.wf AS winning_file, w.wr AS winning_row_no, w.wv AS winning_views
FROM u JOIN w ON w.nm_id = u.nm_id AND w.day = u.day
WHERE u.source_file <> w.wf OR u.row_no <> w.wr
"""

JOURNEY_GAPS = """
SELECT nm_id, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date - prev - 1 AS BIGINT) AS missing_days
FROM (SELECT nm_id, date, lag(date) OVER (PARTITION BY nm_id ORDER BY date) AS prev
      FROM (SELECT DISTINCT nm_id, date FROM journey))
WHERE date - prev > 1
"""
