"""Reference SQL (DuckDB) for the card reports, run by the tests against Spark.

Run date 2025-03-15, as in the scheduled run the tests use.
"""

from __future__ import annotations

from shelfwise.plans.funnel_sql import FUNNEL_VIEWS_BACKFILL
from shelfwise.plans.pricing_sql import PRICE_BOOK_REFRESH
from shelfwise.plans.stock_sql import SKU_STORE_TOTALS, WAREHOUSE_SNAPSHOT

REVENUE_CLASSES = """
WITH earned AS (
    SELECT c.nm_id, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
           CAST(coalesce(o.orders, 0) * b.price_retail AS BIGINT) AS revenue
    FROM (SELECT DISTINCT nm_id, vendor_code FROM cards) c
    JOIN price_book b ON b.mdc = c.vendor_code
    LEFT JOIN (SELECT nm_id, sum(orders) AS orders FROM journey GROUP BY nm_id) o ON o.nm_id = c.nm_id
),
ranked AS (
    SELECT *, sum(revenue) OVER () AS total,
           coalesce(sum(revenue) OVER (ORDER BY revenue DESC
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS ahead
    FROM earned
)
SELECT nm_id, orders, revenue,
       CASE WHEN 100 * ahead < 80 * total THEN 'A' WHEN 100 * ahead < 95 * total THEN 'B' ELSE 'C' END
           AS revenue_class
FROM ranked
"""

REPRICING_BASE = f"""
SELECT c.nm_id, c.vendor_code AS mdc, b.price_retail, b.cost, s.units AS store_units,
       w.total AS warehouse_units, f.views, f.clicks, f.orders
FROM (SELECT DISTINCT nm_id, vendor_code FROM cards) c
LEFT JOIN ({PRICE_BOOK_REFRESH}) b ON b.mdc = c.vendor_code
LEFT JOIN ({SKU_STORE_TOTALS}) s ON s.mdc = c.vendor_code
LEFT JOIN (SELECT mdc, sum(total) AS total FROM ({WAREHOUSE_SNAPSHOT}) GROUP BY mdc) w ON w.mdc = c.vendor_code
LEFT JOIN (SELECT nm_id, CAST(sum(views) AS BIGINT) AS views, CAST(sum(clicks) AS BIGINT) AS clicks,
                  CAST(sum(orders) AS BIGINT) AS orders
           FROM ({FUNNEL_VIEWS_BACKFILL})
           WHERE date BETWEEN DATE '2025-03-08' AND DATE '2025-03-14' GROUP BY nm_id) f ON f.nm_id = c.nm_id
"""
