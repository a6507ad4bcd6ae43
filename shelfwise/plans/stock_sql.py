"""Reference SQL (DuckDB) for the stock jobs, run by the tests against Spark.

Run date 2025-03-15, as in the scheduled run the tests use.
"""

from __future__ import annotations

from shelfwise.plans.sql_fragments import quantity

AS_OF = "2025-03-15"

STORE_SNAPSHOT = f"""
SELECT DATE '{AS_OF}' AS date, MDK AS mdc, WarehouseNumber AS store_number,
       CAST(sum(InitialStatus) AS BIGINT) AS eop_u
FROM store_balances
WHERE EndPeriod >= TIMESTAMP '{AS_OF}' - INTERVAL 1 DAY AND EndPeriod < TIMESTAMP '{AS_OF}'
GROUP BY MDK, WarehouseNumber
"""

STORE_STOCK_HISTORY = """
SELECT CAST(CAST(EndPeriod AS DATE) + INTERVAL 1 DAY AS DATE) AS date, MDK AS mdc,
       WarehouseNumber AS store_number, CAST(sum(InitialStatus) AS BIGINT) AS eop_u
FROM store_balances GROUP BY 1, 2, 3
"""

STORE_STOCK_DELTAS = f"""
WITH h AS ({STORE_STOCK_HISTORY})
SELECT h.date, h.mdc, h.store_number, h.eop_u, p.eop_u AS prev_eop_u,
       h.eop_u - p.eop_u AS delta
FROM h LEFT JOIN h p
  ON p.mdc IS NOT DISTINCT FROM h.mdc AND p.store_number IS NOT DISTINCT FROM h.store_number
 AND p.date = CAST(h.date - INTERVAL 1 DAY AS DATE)
"""

SKU_STORE_TOTALS = f"""
SELECT mdc, count(store_number) AS stores, count(*) FILTER (WHERE eop_u > 0) AS stocked_stores,
       CAST(sum(eop_u) AS BIGINT) AS units
FROM ({STORE_SNAPSHOT}) GROUP BY mdc
"""

PRICED_STOCK_VALUE = f"""
SELECT s.store_number,
       CAST(coalesce(sum(s.eop_u), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CASE WHEN b.mdc IS NOT NULL THEN s.eop_u * b.price_retail END), 0)
         AS BIGINT) AS retail_value,
       CAST(coalesce(sum(CASE WHEN b.mdc IS NULL THEN s.eop_u END), 0) AS BIGINT) AS unpriced_units
FROM ({STORE_SNAPSHOT}) s LEFT JOIN price_book b ON b.mdc = s.mdc
GROUP BY s.store_number
"""

LATE_BALANCE_ROWS = """
SELECT MDK AS mdc, WarehouseNumber AS store_number, InitialStatus, EndPeriod, LoadedAt,
       CAST((epoch_us(LoadedAt) - epoch_us(EndPeriod)) // 3600000000 AS BIGINT)
         AS delay_hours
FROM store_balances WHERE LoadedAt > EndPeriod + INTERVAL 24 HOUR
"""

WAREHOUSE_SNAPSHOT = f"""
SELECT DATE '{AS_OF}' AS date, Brand AS brand, Season AS season, Department AS department,
       Class AS class, Subclass AS subclass, Collection AS collection, Model AS model,
       MDK AS mdc, Article AS article, Barcode AS barcode, Nomenclature AS nomenclature,
       Intake AS intake, Prepack AS prepack,
       {quantity('QuantityInPack')} AS quantity_in_pack, {quantity('Total')} AS total
FROM warehouse_stock WHERE Date >= DATE '{AS_OF}'
"""

WAREHOUSE_BRAND_TOTALS = f"""
SELECT brand, season, count(*) AS n_rows, sum(total) AS total,
       count(*) FILTER (WHERE total IS NULL) AS unparsed
FROM ({WAREHOUSE_SNAPSHOT}) GROUP BY brand, season
"""

BARCODE_CONFLICTS = """
SELECT Barcode AS barcode, list_sort(list(DISTINCT MDK)) AS skus
FROM warehouse_stock WHERE Barcode IS NOT NULL AND MDK IS NOT NULL
GROUP BY Barcode HAVING count(DISTINCT MDK) >= 2
"""

EXACT_DISTINCT_SKUS_PER_STORE = """
SELECT WarehouseNumber AS store_number, CAST(count(DISTINCT MDK) AS DOUBLE) AS skus
FROM store_balances WHERE WarehouseNumber IS NOT NULL GROUP BY WarehouseNumber
"""
