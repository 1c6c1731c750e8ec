"""DuckDB SQL queries that reproduce the final results of `shelflog.streaming.jobs`."""

from shelflog.functions.records import PRODUCT_FIELDS
from shelflog.model import BRAND, CATEGORY, PRODUCT, REFERENCES
from shelflog.plans.common_sql import (
    BY_KEY,
    LIVE_PRODUCTS,
    TOMBSTONE,
    flat_columns,
    latest_per_key,
    live,
    union_per_entity,
    reference_key,
    service_ctes,
    uuid_of,
)
from shelflog.plans.service_sql import CATALOG_REPLAY, CATALOG_RESUME

CATALOG_STREAM = CATALOG_REPLAY

CATALOG_STREAM_RESTART = CATALOG_RESUME

_DEDUPLICATE_RETRIES_CTE = """
WITH product_commands AS (
    SELECT min(seq) AS seq, ts, record_key, payload FROM main.product_commands GROUP BY ALL)"""

STREAM_SERVICE_CHAIN = f"""{_DEDUPLICATE_RETRIES_CTE}
FROM ({service_ctes()} SELECT record_key, seq, {flat_columns(PRODUCT, PRODUCT_FIELDS)} FROM product_table)"""

BRAND_LISTENER = f"""
SELECT seq, record_key, payload IS NOT NULL AS has_payload, {flat_columns(BRAND)},
       to_json(payload)::VARCHAR AS brand_text
FROM brand_commands"""

STREAM_CHANGELOG_LISTENER = union_per_entity(
    lambda e: f"""
    SELECT seq, record_key, payload IS NULL AS is_tombstone, {flat_columns(e, ("name", "status"))},
           to_json(payload)::VARCHAR AS payload_text
    FROM {e}_changelog""",
    (CATEGORY, PRODUCT),
)

STREAM_RETRY_FILTER = f"""
SELECT min(seq) AS seq, ts, record_key, payload IS NOT NULL AS has_payload,
       {flat_columns(PRODUCT, ("id", "name", "price_cents"))}
FROM product_commands GROUP BY ts, record_key, payload"""

STREAM_ENRICH_PRODUCTS = f"""
SELECT seq, route, {flat_columns(PRODUCT)} FROM (
    SELECT p.seq,
           CASE WHEN b.seq IS NULL THEN 'unknown_brand' WHEN c.seq IS NULL THEN 'unknown_category'
                ELSE 'accepted' END AS route,
           if(route = 'accepted',
              struct_update(p.payload, brand := b.payload, category := c.payload),
              p.payload) AS payload
    FROM product_commands p
    LEFT JOIN {live("brand_changelog")} b ON b.record_key = {reference_key(BRAND, "p.payload")}
    LEFT JOIN {live("category_changelog")} c
        ON c.record_key = {reference_key(CATEGORY, "p.payload")}
    WHERE p.payload IS NOT NULL)"""

STREAM_CATALOG_TABLE = f"""
SELECT record_key, seq, {flat_columns(PRODUCT, PRODUCT_FIELDS)} FROM {LIVE_PRODUCTS}"""

STREAM_BRAND_COUNTS = f"""
WITH versions AS (
    SELECT {reference_key(BRAND)} AS brand_key, seq, lead(seq) OVER {BY_KEY} AS next_seq
    FROM product_changelog QUALIFY payload IS NOT NULL),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY brand_key ORDER BY seq) AS products
    FROM (SELECT brand_key, seq, 1 AS step FROM versions
          UNION ALL SELECT brand_key, next_seq, -1 FROM versions WHERE next_seq IS NOT NULL))
SELECT brand_key, sum(step)::BIGINT AS live_products, max(products)::BIGINT AS peak_products
FROM levels GROUP BY brand_key"""

STREAM_ORPHAN_WATCH = union_per_entity(
    lambda e: f"""
    SELECT {e}_key AS missing_key, count(*) AS products, r.seq AS deleted_seq
    FROM {LIVE_PRODUCTS} p LEFT JOIN {latest_per_key(f"{e}_changelog")} r ON r.record_key = {e}_key
    WHERE r.payload IS NULL GROUP BY ALL""",
    REFERENCES,
)

STREAM_COMMAND_RATES = union_per_entity(
    lambda e: f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, ts) - back * INTERVAL 15 MINUTE AS window_start,
           count(*) AS commands, count(*) FILTER (payload.status = 'PENDING') AS pending,
           count(*) FILTER {TOMBSTONE} AS tombstones,
           count(*) FILTER (payload IS NULL AND record_key IS NULL) AS empty_records
    FROM (SELECT *, unnest(range(4)) AS back FROM {e}_commands) GROUP BY window_start"""
)

STREAM_UPLOAD_SESSIONS = f"""
WITH paused AS (
    SELECT *, {reference_key(BRAND)} AS brand_key,
           ts - lag(ts) OVER (PARTITION BY brand_key ORDER BY ts) AS pause
    FROM product_commands WHERE payload IS NOT NULL)
SELECT brand_key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS commands,
       count(*) FILTER (payload.id <> '') AS with_id
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                OVER (PARTITION BY brand_key ORDER BY ts) AS session
      FROM paused)
GROUP BY brand_key, session"""

STREAM_DELETE_RACES = f"""
SELECT DISTINCT d.seq AS tombstone_seq, w.seq AS command_seq, product_id,
       epoch_us(d.ts) - epoch_us(w.ts) AS gap_us
FROM product_commands d
JOIN (SELECT seq, ts, unnest([payload.id, {uuid_of()}]) AS product_id
      FROM product_commands WHERE payload.status = 'PENDING') w ON product_id = d.record_key
WHERE d.payload IS NULL AND gap_us BETWEEN 0 AND 600000000"""
