"""Reference SQL (DuckDB) for the catalogue jobs, run by the tests against Spark."""

from __future__ import annotations

_TRIMMED = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _valid_id(x: str) -> str:
    t = _TRIMMED.format(x=x)
    return f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"


_BASE = """
SELECT split_part(vendor_code, '-', 1) AS md, vendor_code,
       CAST(trim(nm_id) AS BIGINT) AS nm_id, CAST(trim(imt_id) AS BIGINT) AS bundle_id
FROM cards
"""

SPLIT_MODELS = f"""
SELECT md, count(DISTINCT bundle_id) AS bundle_count, count(*) AS total_mdc,
       CASE WHEN bool_or(bundle_id IS NULL)
            THEN list_append(list_sort(list(DISTINCT bundle_id) FILTER (WHERE bundle_id IS NOT NULL)), NULL)
            ELSE list_sort(list(DISTINCT bundle_id)) END AS bundle_ids,
       list_sort(list(DISTINCT vendor_code)) AS vendor_codes,
       list_sort(list(DISTINCT nm_id)) AS nm_ids
FROM ({_BASE}) GROUP BY md HAVING count(DISTINCT bundle_id) > 1
"""

CARD_ID_CHECK = f"""
SELECT vendor_code, nm_id, imt_id FROM cards
WHERE nm_id IS NULL OR NOT {_valid_id('nm_id')}
   OR (imt_id IS NOT NULL AND NOT {_valid_id('imt_id')})
"""

BUNDLE_MIXED_MODELS = f"""
SELECT bundle_id AS imt_id, count(DISTINCT md) AS model_count,
       list_sort(list(DISTINCT md)) AS models
FROM ({_BASE}) WHERE bundle_id IS NOT NULL
GROUP BY bundle_id HAVING count(DISTINCT md) >= 2
"""

CARD_MERGE_REQUESTS = f"""
SELECT 'merge' AS kind, 'merge:' || md AS request_id, CAST(len(nm_ids) AS BIGINT) AS n_items,
       CAST(to_json({{'targetIMT': list_min(bundle_ids), 'nmIDs': nm_ids}}) AS VARCHAR) AS body
FROM ({SPLIT_MODELS})
"""

BUNDLE_MERGE_PREVIEW = f"""
WITH c AS (SELECT DISTINCT md, nm_id, bundle_id FROM ({_BASE})),
t AS (SELECT md, min(bundle_id) AS to_bundle FROM c GROUP BY md
      HAVING count(DISTINCT bundle_id) > 1)
SELECT c.md, c.nm_id, c.bundle_id AS from_bundle, t.to_bundle
FROM c JOIN t ON t.md = c.md
WHERE c.bundle_id IS DISTINCT FROM t.to_bundle
"""

MERGE_OUTCOME = f"""
WITH wanted AS (SELECT 'merge:' || md AS request_id, list_min(bundle_ids) AS target_imt,
                       unnest(nm_ids) AS nm_id FROM ({SPLIT_MODELS})),
later AS (SELECT CAST(trim(nm_id) AS BIGINT) AS nm_id, CAST(trim(imt_id) AS BIGINT) AS imt FROM cards_next)
SELECT request_id, target_imt, count(*) AS n_cards,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM later l WHERE l.nm_id = w.nm_id AND l.imt = w.target_imt))
           AS in_target,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM later l WHERE l.nm_id = w.nm_id)) AS absent,
       count(*) = count(*) FILTER (
           WHERE EXISTS (SELECT 1 FROM later l WHERE l.nm_id = w.nm_id AND l.imt = w.target_imt)) AS merged
FROM wanted w GROUP BY request_id, target_imt
"""
