"""DuckDB SQL equivalents of the jobs in `shelflog.plans.integrity`."""

from shelflog.model import BRAND, CATEGORY, PRODUCT, REFERENCES, Entity
from shelflog.plans.common_sql import (
    BY_KEY,
    LIVE_PRODUCTS,
    any_differs,
    flat_columns,
    key_of,
    latest_per_key,
    live,
    union_per_entity,
    reference_key,
    uuid_of,
)


def _violations(entity: Entity) -> str:
    rules = {
        "key_mismatch": f"record_key <> {key_of(entity)}",
        "bad_status": "payload.status IS DISTINCT FROM 'CREATED'",
        "double_create": "payload.status = 'CREATED' AND before IS NOT NULL",
    }
    if entity is PRODUCT:
        rules["bad_status"] += " AND payload.status IS DISTINCT FROM 'UPDATED'"
        rules["update_of_absent"] = "payload.status = 'UPDATED' AND before IS NULL"
        rules["wrong_id"] = f"payload.status = 'CREATED' AND record_key <> {uuid_of()}"
    return " UNION ALL ".join(
        f"""SELECT seq, '{rule}' AS violation, record_key
            FROM (SELECT *, lag(payload) OVER {BY_KEY} AS before FROM {entity}_changelog)
            WHERE payload IS NOT NULL AND {condition}"""
        for rule, condition in rules.items()
    )


CHANGELOG_VALIDATION = union_per_entity(_violations)

_STALE_REFERENCES = union_per_entity(
    lambda e: f"""
    SELECT p.seq, p.record_key, reference_key,
           CASE WHEN r.seq IS NULL THEN 'not_yet_stored' WHEN r.payload IS NULL THEN 'deleted'
                WHEN {any_differs(e, "r.payload", f"p.payload.{e}")} THEN 'copy_differs'
           END AS finding,
           r.seq AS reference_seq
    FROM (SELECT *, {reference_key(e)} AS reference_key FROM product_changelog) p
    ASOF LEFT JOIN {e}_changelog r ON r.record_key = reference_key AND p.seq >= r.seq
    WHERE p.payload IS NOT NULL AND finding IS NOT NULL""",
    REFERENCES,
)
HISTORIC_REFERENCE_CHECK = f"SELECT seq, * EXCLUDE seq FROM ({_STALE_REFERENCES})"

ORPHAN_PRODUCTS = f"""
SELECT p.record_key, p.payload.name AS name, brand_key, category_key,
       if(b.seq IS NULL, 'never_stored', if(b.payload IS NULL, 'deleted', 'live')) AS brand_state,
       if(c.seq IS NULL, 'never_stored', if(c.payload IS NULL, 'deleted', 'live')) AS category_state
FROM {LIVE_PRODUCTS} p
LEFT JOIN {latest_per_key("brand_changelog")} b ON b.record_key = brand_key
LEFT JOIN {latest_per_key("category_changelog")} c ON c.record_key = category_key
WHERE b.payload IS NULL OR c.payload IS NULL"""

REFRESH_EMBEDDED_COPIES = f"""
SELECT record_key, {any_differs(BRAND, "payload.brand", "fresh.brand")} AS brand_refreshed,
       {any_differs(CATEGORY, "payload.category", "fresh.category")} AS category_refreshed,
       {flat_columns(PRODUCT, struct="fresh")}
FROM (SELECT p.*, struct_update(p.payload, brand := coalesce(b.payload, p.payload.brand),
                                category := coalesce(c.payload, p.payload.category)) AS fresh
      FROM {LIVE_PRODUCTS} p
      LEFT JOIN {live("brand_changelog")} b ON b.record_key = brand_key
      LEFT JOIN {live("category_changelog")} c ON c.record_key = category_key)"""

DELETE_IMPACT = union_per_entity(
    lambda e: f"""
    SELECT d.seq, d.record_key, count(v.seq) AS products_then, count(now.seq) AS products_still
    FROM {e}_changelog d
    LEFT JOIN (SELECT *, {reference_key(e)} AS embedded, lead(seq) OVER {BY_KEY} AS next_seq
               FROM product_changelog QUALIFY payload IS NOT NULL) v
        ON embedded = d.record_key AND v.seq < d.seq AND coalesce(next_seq >= d.seq, true)
    LEFT JOIN {LIVE_PRODUCTS} now ON now.record_key = v.record_key AND now.{e}_key = embedded
    WHERE d.payload IS NULL
    GROUP BY ALL""",
    REFERENCES,
)

MERGE_RENAME_TWINS = f"""
SELECT record_key, derived_id, count(*) OVER (PARTITION BY derived_id) AS group_size,
       first_value(record_key) OVER (
           PARTITION BY derived_id ORDER BY record_key <> derived_id, seq DESC) AS survivor_key,
       record_key = survivor_key AS is_survivor
FROM (SELECT *, {uuid_of()} AS derived_id FROM {LIVE_PRODUCTS})
QUALIFY group_size > 1"""

KEY_COLLISIONS = union_per_entity(
    lambda e: f"""
    FROM (SELECT coalesce(payload.name, '') AS first_text,
                 coalesce(payload.{"parent" if e is CATEGORY else "brand.name"}, '') AS second_text,
                 first_text || ':' || second_text AS joined_key,
                 count(*) AS commands, min(seq) AS first_seq
          FROM {e}_commands WHERE payload IS NOT NULL GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY joined_key) > 1""",
    (CATEGORY, PRODUCT),
)
