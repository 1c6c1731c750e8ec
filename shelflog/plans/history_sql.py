"""DuckDB reference queries for `shelflog.plans.history`, using its default parameters."""

from shelflog.functions.records import ANY_ENTITY_FIELDS, PRODUCT_FIELDS, field_paths
from shelflog.model import CATEGORY, PRODUCT
from shelflog.plans.common_sql import (
    BY_KEY,
    any_differs,
    flat_columns,
    live,
    union_per_entity,
    reference_key,
)

_BEFORE_CUTOFF = "ts < TIMESTAMP '2025-03-01'"
_PATHS = field_paths(PRODUCT.payload)
_ALL_BUT_STATUS = [name for name in _PATHS if name != "status"]
_PRODUCTS_WITH_PREVIOUS = f"""(
    SELECT *, lag(payload) OVER {BY_KEY} AS before, lag(seq) OVER {BY_KEY} AS previous_seq
    FROM product_changelog)"""

CHANGELOG_COMPACTION = union_per_entity(lambda e: f"""
    SELECT record_key, seq, ts, payload IS NULL AS is_tombstone, {flat_columns(e, ("name", "status"))},
           count(*) OVER (PARTITION BY record_key) - 1 AS rows_removed
    FROM {e}_changelog
    QUALIFY seq = max(seq) OVER (PARTITION BY record_key)
        AND NOT (payload IS NULL AND ts < max(ts) OVER () - INTERVAL 7 DAY)""")

PRODUCT_VERSIONS = f"""
WITH turns AS (
    SELECT *, lead(seq) OVER {BY_KEY} AS valid_to_seq,
           lead(if(payload IS NULL, 'deleted', 'replaced')) OVER {BY_KEY} AS ended_by
    FROM {_PRODUCTS_WITH_PREVIOUS}
    WHERE payload IS NULL OR before IS NULL OR {any_differs(PRODUCT, "payload", "before")})
SELECT record_key, row_number() OVER {BY_KEY} AS version_no, seq AS valid_from_seq, valid_to_seq,
       ended_by, {flat_columns(PRODUCT, PRODUCT_FIELDS)}
FROM turns WHERE payload IS NOT NULL"""

CATALOG_AS_OF = union_per_entity(
    lambda e: f"""SELECT record_key, seq, ts, {flat_columns(e, ANY_ENTITY_FIELDS)}
                  FROM {live(f"{e}_changelog WHERE {_BEFORE_CUTOFF}")}"""
)

CATALOG_DIFF = f"""
WITH log AS (SELECT *, {reference_key(CATEGORY)} AS category_key FROM product_changelog)
SELECT record_key,
       CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed'
            WHEN {any_differs(PRODUCT, "o.payload", "n.payload", _ALL_BUT_STATUS)}
                THEN 'changed' END AS change,
       o.seq AS old_seq, n.seq AS new_seq, o.payload.name AS old_name, n.payload.name AS new_name,
       o.category_key AS old_category_key, n.category_key AS new_category_key,
       o.payload.price_cents AS old_price_cents, n.payload.price_cents AS new_price_cents
FROM {live(f"log WHERE {_BEFORE_CUTOFF}")} o FULL JOIN {live("log")} n USING (record_key)
WHERE change IS NOT NULL"""

PRODUCT_FIELD_CHANGES = "UNION ALL".join(f"""
    SELECT seq, '{name}' AS field_name, record_key, previous_seq,
           before.{_PATHS[name]}::VARCHAR AS old_value, payload.{_PATHS[name]}::VARCHAR AS new_value
    FROM {_PRODUCTS_WITH_PREVIOUS}
    WHERE payload IS NOT NULL AND before IS NOT NULL AND old_value IS DISTINCT FROM new_value
    """ for name in PRODUCT_FIELDS if name != "status")

ENTITY_LIFESPANS = union_per_entity(lambda e: f"""
    SELECT w.record_key,
           row_number() OVER (PARTITION BY w.record_key ORDER BY min(w.seq)) AS life_no,
           min(w.seq) AS start_seq, arg_min(w.ts, w.seq) AS start_ts, d.seq AS end_seq,
           d.ts AS end_ts, count(*) AS writes
    FROM {e}_changelog w
    ASOF LEFT JOIN (FROM {e}_changelog WHERE payload IS NULL) d
        ON d.record_key = w.record_key AND w.seq < d.seq
    WHERE w.payload IS NOT NULL
    GROUP BY w.record_key, d.seq, d.ts""")

CATALOG_SIZE_DAILY = union_per_entity(lambda e: f"""
    SELECT *, (sum(added - removed) OVER (ORDER BY change_date))::BIGINT AS live_total FROM (
        SELECT ts::DATE AS change_date,
               count(*) FILTER (payload IS NOT NULL AND before IS NULL) AS added,
               count(*) FILTER (payload IS NOT NULL AND before IS NOT NULL) AS rewritten,
               count(*) FILTER (payload IS NULL AND before IS NOT NULL) AS removed
        FROM (SELECT *, lag(payload) OVER {BY_KEY} AS before FROM {e}_changelog)
        GROUP BY change_date)""")

CATEGORY_MOVES = f"""
WITH routes AS (
    SELECT {reference_key(CATEGORY, "before")} AS from_key, {reference_key(CATEGORY)} AS to_key,
           count(*) AS moves, count(DISTINCT record_key) AS products, max(seq) AS last_seq
    FROM {_PRODUCTS_WITH_PREVIOUS}
    WHERE payload IS NOT NULL AND before IS NOT NULL AND from_key <> to_key
    GROUP BY ALL)
SELECT r.*, coalesce(back.moves, 0) AS reverse_moves
FROM routes r LEFT JOIN routes back ON back.from_key = r.to_key AND back.to_key = r.from_key"""
