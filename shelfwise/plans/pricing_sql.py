"""Reference SQL (DuckDB) for the pricing jobs, run by the tests against Spark.

Parameters are those of the scheduled run the tests use: run date
2025-03-15 and the excluded SKU YW607-01X.
"""

from __future__ import annotations

from shelfwise.plans.sql_fragments import money, normalize, price_type, quantity, zone_brand

AS_OF = "2025-03-15"

LATEST_COST_LOAD = """
SELECT MDK, CostRUB, DateUP FROM cost_files
WHERE DateUP = (SELECT max(DateUP) FROM cost_files)
"""

TOP_COST_PER_SKU = f"""
SELECT MDK, CostRUB, {money('CostRUB')} AS cost
FROM (SELECT MDK, max(CostRUB) AS CostRUB FROM ({LATEST_COST_LOAD}) GROUP BY MDK)
"""

TOP_COST_NUMERIC = f"""
SELECT MDK, max({money('CostRUB')}) AS cost FROM ({LATEST_COST_LOAD}) GROUP BY MDK
"""

COST_LOAD_HISTORY = f"""
SELECT DateUP, MDK, CostRUB, {money('CostRUB')} AS cost
FROM (SELECT DateUP, MDK, max(CostRUB) AS CostRUB FROM cost_files GROUP BY DateUP, MDK)
"""

COST_CHANGES = f"""
SELECT MDK, DateUP, prev_DateUP, cost, prev_cost
FROM (SELECT MDK, DateUP, cost,
             lag(DateUP) OVER (PARTITION BY MDK ORDER BY DateUP) AS prev_DateUP,
             lag(cost) OVER (PARTITION BY MDK ORDER BY DateUP) AS prev_cost
      FROM ({COST_LOAD_HISTORY}))
WHERE prev_DateUP IS NOT NULL AND cost IS DISTINCT FROM prev_cost
"""

PARSE_MONEY = f"""
SELECT text, {money('text')} AS money
FROM (SELECT Price AS text FROM price_list UNION SELECT CostRUB FROM cost_files)
"""

PARSE_QUANTITY = f"""
SELECT text, {quantity('text')} AS quantity
FROM (SELECT QuantityInPack AS text FROM warehouse_stock UNION SELECT Total FROM warehouse_stock)
"""

ZONE_BRAND = f"""
SELECT zone, {zone_brand('zone')} AS zone_brand
FROM (SELECT DISTINCT PriceZone AS zone FROM price_list)
"""

PRICE_TYPE_DECODE = f"""
SELECT reason, {price_type('reason')} AS price_type
FROM (SELECT DISTINCT ReasonforPriceChange AS reason FROM price_list)
"""

NORMALIZE_SKU = f"""
SELECT mdk, {normalize('mdk')} AS mdc
FROM (SELECT DISTINCT MDK AS mdk FROM price_list WHERE MDK IS NOT NULL)
"""


def _price_rows(cost_table: str, as_of: str = AS_OF) -> str:
    """Distinct projected zone-1 rows with nullable cost and a cost-row marker."""
    return f"""
SELECT DISTINCT p.MDK AS mdc, p.Brand AS brand_name, p.Season AS season_code,
       p.Department AS department_name, p.Class AS mainclass_name,
       p.Subclass AS subclass_name, p.Intake AS intake,
       {price_type('p.ReasonforPriceChange')} AS price_type,
       {money('p.Price')} AS price, c.cost AS cost, c.MDK IS NOT NULL AS has_cost_row
FROM price_list p LEFT JOIN ({cost_table}) c ON c.MDK = p.MDK
WHERE p.PricesOnDate >= DATE '{as_of}' AND right(p.PriceZone, 3) = 'ПЗ1'
  AND p.MDK IS NOT NULL AND p.MDK NOT IN ('YW607-01X')
  AND {zone_brand('p.PriceZone')} = p.Brand
"""


def _cleaned(rows: str) -> str:
    return f"""
SELECT {normalize('mdc')} AS mdc, brand_name, season_code, department_name,
       mainclass_name, subclass_name, intake, price_type,
       coalesce(CAST(trunc(price) AS BIGINT), 0) AS price_retail,
       CAST(coalesce(cost, 0) AS DECIMAL(18,2)) AS cost
FROM ({rows})
"""


PRICE_BOOK_ROWS = _cleaned(_price_rows(TOP_COST_PER_SKU))

PRICE_BOOK_NUMERIC_COST = _cleaned(_price_rows(TOP_COST_NUMERIC))

PRICE_BOOK_REPEATED_SKUS = f"""
SELECT mdc, count(*) AS variants FROM (SELECT DISTINCT * FROM ({PRICE_BOOK_ROWS}))
GROUP BY mdc HAVING count(*) >= 2
"""

MISSING_COST_SKUS = f"""
SELECT {normalize('mdc')} AS mdc,
       min(CASE WHEN has_cost_row THEN 'unparsed_cost' ELSE 'no_cost_row' END) AS reason
FROM ({_price_rows(TOP_COST_PER_SKU)}) WHERE cost IS NULL
GROUP BY 1
"""

SKU_LOOKALIKE_COLLISIONS = f"""
SELECT mdc, list_sort(list(MDK)) AS spellings
FROM (SELECT DISTINCT MDK, {normalize('MDK')} AS mdc
      FROM (SELECT MDK FROM price_list UNION SELECT MDK FROM cost_files)
      WHERE MDK IS NOT NULL)
GROUP BY mdc HAVING count(*) >= 2
"""

PRICE_BOOK_REFRESH = f"""
WITH cand AS (SELECT DISTINCT * FROM ({PRICE_BOOK_ROWS})),
ok AS (SELECT * FROM cand WHERE mdc IN (SELECT mdc FROM cand GROUP BY mdc HAVING count(*) = 1))
SELECT b.* FROM price_book b WHERE b.mdc NOT IN (SELECT mdc FROM ok)
UNION ALL
SELECT * FROM ok
"""

PRICE_BOOK_PRICE_PATCH = """
WITH src AS (
  SELECT mdc, arg_max_null(price, (source_file, row_no)) AS price
  FROM discount_sheet WHERE mdc IS NOT NULL GROUP BY mdc)
SELECT coalesce(b.mdc, s.mdc) AS mdc, b.brand_name, b.season_code, b.department_name,
       b.mainclass_name, b.subclass_name, b.intake, b.price_type,
       CASE WHEN s.mdc IS NOT NULL THEN s.price ELSE b.price_retail END AS price_retail,
       b.cost
FROM price_book b FULL OUTER JOIN src s ON b.mdc = s.mdc
"""

UNLISTED_PRICED_SKUS = """
SELECT mdc, brand_name, price_retail FROM price_book b
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.vendor_code = b.mdc)
"""

PRICE_BOOK_QUARANTINE = f"""
WITH cand AS (SELECT DISTINCT * FROM ({PRICE_BOOK_ROWS}))
SELECT * FROM cand WHERE mdc IN (SELECT mdc FROM cand GROUP BY mdc HAVING count(*) >= 2)
"""

PRICE_BOOK_CHANGES = f"""
WITH n AS ({PRICE_BOOK_REFRESH})
SELECT coalesce(o.mdc, n.mdc) AS mdc,
       CASE WHEN o.mdc IS NULL THEN 'insert' WHEN n.mdc IS NULL THEN 'delete' ELSE 'update' END
         AS change,
       o.price_retail AS old_price_retail, n.price_retail AS new_price_retail,
       o.cost AS old_cost, n.cost AS new_cost
FROM price_book o FULL OUTER JOIN n ON o.mdc = n.mdc
WHERE o.mdc IS NULL OR n.mdc IS NULL
   OR o.brand_name IS DISTINCT FROM n.brand_name OR o.season_code IS DISTINCT FROM n.season_code
   OR o.department_name IS DISTINCT FROM n.department_name
   OR o.mainclass_name IS DISTINCT FROM n.mainclass_name
   OR o.subclass_name IS DISTINCT FROM n.subclass_name OR o.intake IS DISTINCT FROM n.intake
   OR o.price_type IS DISTINCT FROM n.price_type OR o.price_retail IS DISTINCT FROM n.price_retail
   OR o.cost IS DISTINCT FROM n.cost
"""

PRICE_BOOK_MARGINS = """
SELECT brand_name, season_code, count(*) AS skus,
       count(*) FILTER (WHERE price_retail > 0 AND cost > 0) AS costed_skus,
       CAST(sum(price_retail) FILTER (WHERE price_retail > 0 AND cost > 0) AS DECIMAL(38,2))
         AS retail_total,
       CAST(sum(cost) FILTER (WHERE price_retail > 0 AND cost > 0) AS DECIMAL(38,2)) AS cost_total,
       count(*) FILTER (WHERE price_retail > 0 AND cost > 0 AND price_retail < cost)
         AS below_cost_skus,
       CASE WHEN sum(price_retail) FILTER (WHERE price_retail > 0 AND cost > 0) > 0
            THEN 1 - CAST(sum(cost) FILTER (WHERE price_retail > 0 AND cost > 0) AS DOUBLE)
                   / CAST(sum(price_retail) FILTER (WHERE price_retail > 0 AND cost > 0) AS DOUBLE)
       END AS margin
FROM price_book GROUP BY brand_name, season_code
"""

REPLAY_FROM = "2025-03-01"

_DATED_ROWS = f"""
SELECT {normalize('p.MDK')} AS mdc, p.Brand AS brand_name, p.Season AS season_code,
       p.Department AS department_name, p.Class AS mainclass_name,
       p.Subclass AS subclass_name, p.Intake AS intake,
       {price_type('p.ReasonforPriceChange')} AS price_type,
       coalesce(CAST(trunc({money('p.Price')}) AS BIGINT), 0) AS price_retail,
       CAST(coalesce(c.cost, 0) AS DECIMAL(18,2)) AS cost,
       p.PricesOnDate AS seen_on
FROM price_list p LEFT JOIN ({TOP_COST_PER_SKU}) c ON c.MDK = p.MDK
WHERE p.PricesOnDate >= DATE '{REPLAY_FROM}' AND right(p.PriceZone, 3) = 'ПЗ1'
  AND p.MDK IS NOT NULL AND p.MDK NOT IN ('YW607-01X')
  AND {zone_brand('p.PriceZone')} = p.Brand
"""

PRICE_BOOK_REPLAY = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '{REPLAY_FROM}', DATE '{AS_OF}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
cand AS (
  SELECT DISTINCT days.day, r.mdc, r.brand_name, r.season_code, r.department_name,
         r.mainclass_name, r.subclass_name, r.intake, r.price_type, r.price_retail, r.cost
  FROM days JOIN ({_DATED_ROWS}) r ON r.seen_on >= days.day),
single AS (
  SELECT day, mdc FROM cand GROUP BY day, mdc HAVING count(*) = 1),
last_day AS (SELECT mdc, max(day) AS day FROM single GROUP BY mdc),
applied AS (
  SELECT c.mdc, c.brand_name, c.season_code, c.department_name, c.mainclass_name,
         c.subclass_name, c.intake, c.price_type, c.price_retail, c.cost
  FROM cand c JOIN last_day l ON l.mdc = c.mdc AND l.day = c.day)
SELECT b.* FROM price_book b WHERE b.mdc NOT IN (SELECT mdc FROM applied)
UNION ALL
SELECT * FROM applied
"""

PRICE_MOVES = f"""
WITH daily AS (
  SELECT {normalize('MDK')} AS mdc, PriceZone AS zone, PricesOnDate AS date,
         max(CAST(trunc({money('Price')}) AS BIGINT)) AS price
  FROM price_list
  WHERE right(PriceZone, 3) = 'ПЗ1' AND MDK IS NOT NULL AND MDK NOT IN ('YW607-01X')
    AND {zone_brand('PriceZone')} = Brand
    AND {money('Price')} IS NOT NULL AND PricesOnDate IS NOT NULL
  GROUP BY 1, 2, 3),
moves AS (
  SELECT mdc, zone, date, lag(date) OVER (PARTITION BY mdc, zone ORDER BY date) AS prev_date,
         price, lag(price) OVER (PARTITION BY mdc, zone ORDER BY date) AS prev_price
  FROM daily)
SELECT mdc, zone, date, prev_date, price, prev_price, price - prev_price AS change
FROM moves WHERE prev_date IS NOT NULL AND price <> prev_price
"""

PRICE_ZONE_GAPS = f"""
WITH per_sku AS (
  SELECT {normalize('MDK')} AS mdc, count(*) AS rows,
         bool_or(coalesce(right(PriceZone, 3) = 'ПЗ1', false)) AS zone1,
         bool_or(coalesce(right(PriceZone, 3) = 'ПЗ1', false)
                 AND coalesce({zone_brand('PriceZone')} = Brand, false)) AS feeds
  FROM price_list
  WHERE PricesOnDate >= DATE '{AS_OF}' AND MDK IS NOT NULL AND MDK NOT IN ('YW607-01X')
  GROUP BY 1)
SELECT mdc, CASE WHEN zone1 THEN 'other_brand_zone' ELSE 'no_zone1_row' END AS reason, rows
FROM per_sku WHERE NOT feeds AND mdc IN (SELECT mdc FROM price_book)
"""

CARD_PRICE_COVERAGE = """
WITH flags AS (
  SELECT b.brand_name,
         b.mdc IN (SELECT vendor_code FROM cards) AS has_card,
         b.mdc IN (SELECT mdc FROM discount_sheet WHERE mdc IS NOT NULL) AS has_sheet
  FROM price_book b)
SELECT brand_name, count(*) AS skus,
       count(*) FILTER (WHERE has_card) AS with_card,
       count(*) FILTER (WHERE has_sheet) AS with_discount_row,
       count(*) FILTER (WHERE has_card AND has_sheet) AS with_both,
       CAST(count(*) FILTER (WHERE has_card) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS card_share
FROM flags GROUP BY brand_name
"""

DISCOUNT_VS_BOOK = """
WITH w AS (
  SELECT mdc, arg_max_null(price, (source_file, row_no)) AS sheet_price,
         arg_max_null(source_file, (source_file, row_no)) AS source_file,
         arg_max_null(row_no, (source_file, row_no)) AS row_no
  FROM discount_sheet WHERE mdc IS NOT NULL GROUP BY mdc)
SELECT w.mdc, b.price_retail AS book_price, w.sheet_price,
       w.sheet_price - b.price_retail AS difference, w.source_file, w.row_no
FROM w LEFT JOIN price_book b ON b.mdc = w.mdc
"""
