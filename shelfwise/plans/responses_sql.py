"""Reference SQL (DuckDB) for the reply jobs, run by the tests against Spark."""

from __future__ import annotations

from shelfwise.plans.catalog_sql import CARD_MERGE_REQUESTS
from shelfwise.plans.repricing_sql import DISCOUNT_REQUESTS, SALE_REQUESTS


def _int_field(key: str) -> str:
    return (
        f"(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
        f"AND json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract(body, '$.{key}') AS BIGINT) END)"
    )


RESPONSE_SUMMARY = f"""
SELECT kind, count(*) AS attempts, count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok_attempts,
       count(*) FILTER (WHERE status IS NULL) AS failed_sends,
       CAST(coalesce(sum({_int_field('successCount')}), 0) AS BIGINT) AS success_count,
       CAST(coalesce(sum({_int_field('errorCount')}), 0) AS BIGINT) AS error_count
FROM api_responses GROUP BY kind
"""

RESPONSE_ERRORS = f"""
SELECT r.request_id, r.sent_at, CAST(g.i AS BIGINT) AS position,
       CAST(json_extract(r.body, '$.errors[' || CAST(g.i - 1 AS VARCHAR) || ']') AS VARCHAR) AS error
FROM (SELECT * FROM api_responses
      WHERE kind = 'sale' AND {_int_field('errorCount')} > 0
        AND json_type(body, '$.errors') = 'ARRAY') r,
     generate_series(1, CAST(json_array_length(r.body, '$.errors') AS BIGINT)) g(i)
"""

REQUEST_STATUS = """
SELECT request_id, kind, attempts, sent_at AS last_sent_at, status AS last_status, succeeded
FROM (SELECT *,
        count(*) OVER (PARTITION BY request_id) AS attempts,
        bool_or(coalesce(status = 200, false)) OVER (PARTITION BY request_id) AS succeeded,
        row_number() OVER (PARTITION BY request_id
                           ORDER BY sent_at DESC, status DESC NULLS LAST, kind DESC) AS rn
      FROM api_responses)
WHERE rn = 1
"""

PENDING_REQUESTS = f"""
SELECT * FROM ({DISCOUNT_REQUESTS} UNION ALL {SALE_REQUESTS} UNION ALL {CARD_MERGE_REQUESTS})
WHERE request_id NOT IN (SELECT request_id FROM api_responses WHERE status = 200)
"""
