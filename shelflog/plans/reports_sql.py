"""DuckDB SQL equivalents of the exact reports in `shelflog.plans.reports`."""

from shelflog.model import BRAND
from shelflog.plans.common_sql import (
    ALL_OUTCOMES,
    LIVE_PRODUCTS,
    union_per_entity,
    reference_key,
    service_ctes,
)

OUTCOME_COUNTS_DAILY = f"""{service_ctes()}
SELECT *, commands / sum(commands) OVER (PARTITION BY command_date, entity) AS share
FROM (SELECT ts::DATE AS command_date, entity, outcome, count(*) AS commands,
             sum(changes)::BIGINT AS changes
      FROM ({ALL_OUTCOMES}) GROUP BY ALL)"""

BRAND_SCORECARD = f"""{service_ctes()}
SELECT brand_key, count(*) AS commands, count(*) FILTER (changes > 0) AS accepted,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'not_pending') AS not_pending,
       count(*) FILTER (outcome = 'unknown_brand') AS unknown_brand,
       count(*) FILTER (outcome = 'unknown_category') AS unknown_category,
       accepted / commands AS accepted_share,
       (SELECT count(*) FROM product_table t WHERE {reference_key(BRAND, "t.payload")} = brand_key)
           AS live_products
FROM checked JOIN ({ALL_OUTCOMES}) USING (seq)
WHERE entity = 'product'
GROUP BY brand_key"""

PRODUCT_LINEAGE = f"""{service_ctes()},
links AS (
    SELECT DISTINCT unnest([u.record_key, c.record_key]) AS one,
                    unnest([c.record_key, u.record_key]) AS other
    FROM product_updated u JOIN product_created c USING (seq)),
reached AS (
    SELECT one AS origin, one AS product_id FROM links
    UNION
    SELECT origin, other FROM reached JOIN links ON one = product_id WHERE other > origin)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       (SELECT min(seq) FROM product_created WHERE record_key = product_id) AS first_created_seq,
       product_id IN (SELECT record_key FROM product_table) AS is_live
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id)"""

CATALOG_FACET_COUNTS = "UNION ALL".join(
    f"""
    SELECT '{facet}' AS facet, {brand} AS brand_key, {category} AS category_key,
           count(*) AS products, count(*) FILTER (payload.status = 'UPDATED') AS updated,
           count(DISTINCT coalesce(payload.name, '')) AS distinct_names
    FROM {LIVE_PRODUCTS} GROUP BY ALL HAVING products > 0
    """
    for facet, brand, category in [
        ("brand_category", "brand_key", "category_key"),
        ("brand", "brand_key", "'*'"),
        ("category", "'*'", "category_key"),
        ("total", "'*'", "'*'"),
    ]
)

TOP_BRANDS_PER_CATEGORY = f"""
SELECT category_key,
       (row_number() OVER (PARTITION BY category_key ORDER BY products DESC, brand_key))::INT
           AS brand_rank,
       brand_key, products, products / sum(products) OVER (PARTITION BY category_key) AS share
FROM (SELECT category_key, brand_key, count(*) AS products FROM {LIVE_PRODUCTS} GROUP BY ALL)
QUALIFY brand_rank <= 3"""

COMMAND_LATENESS = union_per_entity(lambda e: f"""
    SELECT ts::DATE AS command_date, count(*) AS commands, count(*) FILTER (behind > 0) AS late,
           count(*) FILTER (behind > 60000000) AS late_over_minute,
           count(*) FILTER (behind > 3600000000) AS late_over_hour, max(behind) AS max_lateness_us
    FROM (SELECT ts, epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts) AS behind
          FROM {e}_commands)
    GROUP BY command_date""")
