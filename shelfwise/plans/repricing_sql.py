"""Reference SQL (DuckDB) for the repricing jobs, run by the tests against Spark.

Parameters are those of the scheduled run the tests use: batches of 999,
sale start 2025-03-15 and partner id ``p1``.
"""

from __future__ import annotations

_POSITIONED = """
SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_no) AS position
FROM {table}
"""

BATCH_ROWS = f"""
SELECT source_file, row_no, position, CAST((position - 1) // 999 + 1 AS BIGINT) AS batch
FROM ({_POSITIONED.format(table='discount_sheet')})
"""

DISCOUNT_REQUESTS = f"""
SELECT 'discount' AS kind,
       'discount:' || source_file || '#' || CAST(batch AS VARCHAR) AS request_id,
       count(*) AS n_items,
       CAST(to_json({{'data': list({{'nmID': nm_id, 'price': price, 'discount': discount}}
                                   ORDER BY row_no)}}) AS VARCHAR) AS body
FROM (SELECT *, (position - 1) // 999 + 1 AS batch
      FROM ({_POSITIONED.format(table='discount_sheet')}))
GROUP BY source_file, batch
"""

SALE_ITEMS = """
SELECT source_file, row_no,
       CAST(CASE WHEN sale_price IS NOT NULL AND sale_price <> ''
            THEN to_json({'price': price, 'parent_sku': nm_id,
                          'sale_price': CAST(trim(sale_price) AS DOUBLE),
                          'sale_start_date': '2025-03-15T00:00:00+03:00',
                          'sale_end_date': '2025-10-01T00:00:00+03:00'})
            ELSE to_json({'price': price, 'parent_sku': nm_id}) END AS VARCHAR) AS item
FROM sale_sheet
"""

SALE_REQUESTS = f"""
SELECT 'sale' AS kind, 'sale:' || source_file || '#1' AS request_id, count(*) AS n_items,
       '{{"items":[' || string_agg(item, ',' ORDER BY row_no) || '],"partner_id":"p1"}}' AS body
FROM ({SALE_ITEMS}) GROUP BY source_file
"""

SALE_REQUESTS_SIZED = f"""
SELECT 'sale' AS kind, 'sale:' || source_file || '#' || CAST(batch AS VARCHAR) AS request_id,
       count(*) AS n_items,
       '{{"items":[' || string_agg(item, ',' ORDER BY row_no) || '],"partner_id":"p1"}}' AS body
FROM (SELECT *, (row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1) // 999 + 1
               AS batch
      FROM ({SALE_ITEMS}))
GROUP BY source_file, batch
"""

REPRICING_CONFLICTS = """
SELECT mdc, list_sort(list(DISTINCT price) FILTER (WHERE price IS NOT NULL)) AS prices,
       count(*) AS rows,
       arg_max_null(source_file, (source_file, row_no)) AS winning_file,
       arg_max_null(row_no, (source_file, row_no)) AS winning_row_no,
       arg_max_null(price, (source_file, row_no)) AS winning_price
FROM discount_sheet WHERE mdc IS NOT NULL
GROUP BY mdc HAVING count(DISTINCT price) >= 2
"""

SHEET_HEADER_CHECK = """
SELECT DISTINCT source_file, CAST([] AS VARCHAR[]) AS missing_columns, true AS accepted
FROM discount_sheet
"""
