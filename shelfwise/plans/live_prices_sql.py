"""Reference SQL (DuckDB) for the jobs on accepted prices, run by the tests against Spark."""

from __future__ import annotations

from shelfwise.plans.funnel_sql import FUNNEL_VIEWS_BACKFILL

_DISCOUNT_ITEMS = """
SELECT 'discount' AS kind,
       'discount:' || source_file || '#'
           || ((row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1) // 999 + 1) AS request_id,
       row_no, CAST(nm_id AS VARCHAR) AS card_id, CAST(price AS DOUBLE) AS price, discount,
       CAST(NULL AS DOUBLE) AS sale_price
FROM discount_sheet
"""

_SALE_ITEMS = """
SELECT 'sale', 'sale:' || source_file || '#1', row_no, nm_id, price, CAST(NULL AS BIGINT),
       CASE WHEN sale_price <> '' THEN CAST(trim(sale_price) AS DOUBLE) END
FROM sale_sheet
"""

_REJECTED = """
EXISTS (SELECT 1 FROM (SELECT unnest(CAST(json_extract(
            CASE WHEN json_valid(r.body) THEN r.body ELSE '{}' END, '$.errors[*]') AS JSON[])) AS error) e
        WHERE json_extract_string(e.error, '$.sku') = i.card_id)
"""

_APPLIED = f"""
SELECT i.*, r.sent_at
FROM ({_DISCOUNT_ITEMS} UNION ALL {_SALE_ITEMS}) i
JOIN api_responses r ON r.request_id = i.request_id AND r.status = 200
WHERE i.card_id IS NOT NULL AND i.price IS NOT NULL AND NOT (i.kind = 'sale' AND {_REJECTED})
"""

LIVE_CARD_PRICES = f"""
SELECT kind, card_id, price, discount, sale_price, request_id, sent_at
FROM (SELECT *, row_number() OVER (PARTITION BY kind, card_id
                                   ORDER BY sent_at DESC, request_id DESC, row_no DESC) AS latest
      FROM ({_APPLIED}))
WHERE latest = 1
"""

RESULTS_BY_PRICE = f"""
WITH priced AS (
    SELECT f.*, a.price, a.discount,
           row_number() OVER (PARTITION BY f.nm_id, f.date
                              ORDER BY a.sent_at DESC, a.request_id DESC, a.row_no DESC) AS latest
    FROM ({FUNNEL_VIEWS_BACKFILL}) f
    JOIN (SELECT * FROM ({_APPLIED}) WHERE kind = 'discount') a
        ON a.card_id = f.nm_id AND a.sent_at <= CAST(f.date AS TIMESTAMP)
)
SELECT nm_id, CAST(price AS BIGINT) AS price, discount, count(*) AS days, min(date) AS first_date,
       max(date) AS last_date, CAST(sum(views) AS BIGINT) AS views, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(orders) AS BIGINT) AS orders
FROM priced WHERE latest = 1
GROUP BY nm_id, price, discount
"""


def _sum(name: str, first: int, last: int) -> str:
    days = f"f.date BETWEEN r.day + {first} AND r.day + {last}"
    return f"CAST(coalesce(sum(f.{name}) FILTER (WHERE {days}), 0) AS BIGINT)"


DISCOUNT_EFFECT = f"""
WITH repricings AS (
    SELECT i.request_id, i.card_id, arg_max_null(i.discount, i.row_no) AS discount, any_value(a.day) AS day
    FROM ({_DISCOUNT_ITEMS}) i
    JOIN (SELECT request_id, CAST(min(sent_at) AS DATE) AS day FROM api_responses WHERE status = 200
          GROUP BY request_id) a ON a.request_id = i.request_id
    WHERE i.card_id IS NOT NULL GROUP BY i.request_id, i.card_id
)
SELECT r.discount, count(DISTINCT (r.request_id, r.card_id)) AS repricings,
       {_sum('views', -7, -1)} AS views_before, {_sum('clicks', -7, -1)} AS clicks_before,
       {_sum('orders', -7, -1)} AS orders_before, {_sum('views', 1, 7)} AS views_after,
       {_sum('clicks', 1, 7)} AS clicks_after, {_sum('orders', 1, 7)} AS orders_after
FROM repricings r
LEFT JOIN ({FUNNEL_VIEWS_BACKFILL}) f ON f.nm_id = r.card_id AND f.date BETWEEN r.day - 7 AND r.day + 7
GROUP BY r.discount
"""

PRICE_SYNC_REQUESTS = f"""
WITH items AS (
    SELECT c.nm_id, b.price_retail AS price, l.discount,
           (row_number() OVER (ORDER BY c.nm_id) - 1) // 999 + 1 AS batch
    FROM (SELECT DISTINCT CAST(trim(nm_id) AS BIGINT) AS nm_id, vendor_code FROM cards) c
    JOIN price_book b ON b.mdc = c.vendor_code AND b.price_retail > 0
    LEFT JOIN (SELECT * FROM ({LIVE_CARD_PRICES}) WHERE kind = 'discount') l ON l.card_id = CAST(c.nm_id AS VARCHAR)
    WHERE l.price IS DISTINCT FROM b.price_retail
)
SELECT 'discount' AS kind, 'discount:price_book/2025-03-15#' || CAST(batch AS VARCHAR) AS request_id,
       count(*) AS n_items,
       CAST(to_json({{'data': list({{'nmID': nm_id, 'price': price, 'discount': discount}} ORDER BY nm_id)}})
            AS VARCHAR) AS body
FROM items GROUP BY batch
"""
