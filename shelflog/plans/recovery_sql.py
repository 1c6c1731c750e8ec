"""DuckDB SQL equivalents of the jobs in `shelflog.plans.recovery`."""

from shelflog.functions.records import ANY_ENTITY_FIELDS
from shelflog.model import PRODUCT, REFERENCES
from shelflog.plans.common_sql import (
    any_differs,
    flat_columns,
    union_per_entity,
    service_ctes,
    uuid_of,
)

REJECTED_ATTEMPTS = f"""{service_ctes()}
SELECT a.seq, attempt, a.record_key AS product_id, a.payload.name AS name,
       a.payload.brand.name AS brand_name, 'REJECTED' AS status, c.seq AS last_change_seq
FROM attempts a ASOF LEFT JOIN product_changes c ON c.record_key = a.record_key AND a.seq > c.seq
WHERE (attempt = 'update') = (c.payload IS NULL)"""

ENTITY_DELETES = service_ctes(resumed=True) + union_per_entity(
    lambda e: f"""
    SELECT d.seq, d.record_key, gone.payload IS NOT NULL AS existed,
           {flat_columns(e, ANY_ENTITY_FIELDS, "gone.payload")}
    FROM {e}_deletes d
    ASOF LEFT JOIN {e}_log gone ON gone.record_key = d.record_key AND d.pos > gone.pos"""
)

REDRIVE_DROPPED_PRODUCTS = f"""{service_ctes()},
dropped AS (
    SELECT seq, if(brand IS NULL, 'unknown_brand', 'unknown_category') AS reason, brand_key,
           category_key, {uuid_of()} AS derived_id
    FROM checked WHERE payload.status = 'PENDING' AND (brand IS NULL OR category IS NULL)),
moments AS (
    SELECT d.*, c.seq AS moment FROM dropped d JOIN brand_changes c ON c.record_key = brand_key
    UNION ALL
    SELECT d.*, c.seq FROM dropped d JOIN category_changes c ON c.record_key = category_key),
ready AS (
    SELECT m.seq, min(moment) AS ready_seq
    FROM moments m
    ASOF JOIN brand_changes b ON b.record_key = brand_key AND moment >= b.seq
    ASOF JOIN category_changes c ON c.record_key = category_key AND moment >= c.seq
    WHERE moment > m.seq AND b.payload IS NOT NULL AND c.payload IS NOT NULL
    GROUP BY m.seq)
SELECT seq, reason, brand_key, category_key, ready_seq,
       EXISTS (FROM product_changes c WHERE c.record_key = derived_id AND c.seq > d.seq)
           AS superseded
FROM dropped d LEFT JOIN ready USING (seq)"""

MISSING_REFERENCES = service_ctes() + union_per_entity(
    lambda e: f"""
    SELECT {e}_key AS missing_key, count(*) AS commands, count(DISTINCT {uuid_of()}) AS products,
           min(seq) AS first_seq, max(seq) AS last_seq,
           {e}_key IN (SELECT record_key FROM {e}_created) AS ever_created
    FROM checked WHERE payload.status = 'PENDING' AND {e} IS NULL GROUP BY {e}_key""",
    REFERENCES,
)

IGNORED_BRAND_EDITS = f"""{service_ctes()}
SELECT c.seq, c.record_key AS brand_key, s.seq AS stored_seq, s.payload.picture AS stored_picture,
       c.payload.picture AS sent_picture
FROM brand_keyed c ASOF JOIN brand_changes s ON s.record_key = c.record_key AND c.seq > s.seq
WHERE c.payload.status = 'PENDING' AND s.payload IS NOT NULL
  AND coalesce(c.payload.picture, '') <> coalesce(s.payload.picture, '')"""

EVENT_TIME_REPLAY_DIFF = f"""
SELECT record_key AS product_id,
       CASE WHEN e.seq IS NULL THEN 'only_arrival'
            WHEN a.seq IS NULL THEN 'only_event_time'
            WHEN {any_differs(PRODUCT, "a.payload", "e.payload")} THEN 'payload' END AS difference,
       a.seq AS arrival_seq, e.seq AS event_time_seq
FROM ({service_ctes()} FROM product_table) a
FULL JOIN ({service_ctes(order="ts, rank, seq")} FROM product_table) e USING (record_key)
WHERE difference IS NOT NULL"""

_CONTENT = (
    "name",
    "brand_name",
    "category_name",
    "category_parent",
    "price_cents",
    "description",
)

REBUILD_RECONCILIATION = f"""
SELECT record_key AS product_id,
       CASE WHEN b.seq IS NULL THEN 'only_resumed'
            WHEN a.seq IS NULL THEN 'only_rebuilt'
            WHEN {any_differs(PRODUCT, "a.payload", "b.payload", _CONTENT)} THEN 'content'
            WHEN a.payload.brand.picture IS DISTINCT FROM b.payload.brand.picture THEN 'picture'
       END AS difference,
       a.payload.name AS resumed_name, b.payload.name AS rebuilt_name
FROM ({service_ctes(resumed=True)} FROM product_table) a
FULL JOIN ({service_ctes()} FROM product_table) b USING (record_key)
WHERE difference IS NOT NULL"""
