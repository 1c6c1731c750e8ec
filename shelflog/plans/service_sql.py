"""DuckDB SQL equivalents of the jobs in `shelflog.plans.service`."""

from shelflog.functions.records import ANY_ENTITY_FIELDS, PRODUCT_FIELDS
from shelflog.model import BRAND, CATEGORY, PRODUCT
from shelflog.plans.common_sql import (
    ALL_CHANGES,
    ALL_OUTCOMES,
    flat_columns,
    live,
    union_per_entity,
    service_ctes,
)

_CHANGE_COLUMNS = "seq, record_key, payload IS NULL AS is_tombstone"

CATALOG_REPLAY = f"{service_ctes()} {ALL_CHANGES}"

CATALOG_RESUME = f"{service_ctes(resumed=True)} {ALL_CHANGES}"

BRAND_CHANGES = f"{service_ctes()} SELECT {_CHANGE_COLUMNS}, {flat_columns(BRAND)} FROM brand_changes"

CATEGORY_CHANGES = f"{service_ctes()} SELECT {_CHANGE_COLUMNS}, {flat_columns(CATEGORY)} FROM category_changes"

PRODUCT_CHANGES = f"""{service_ctes()}
SELECT {_CHANGE_COLUMNS}, {flat_columns(PRODUCT, PRODUCT_FIELDS)} FROM product_changes"""

CURRENT_CATALOG = f"""{service_ctes()}
SELECT record_key AS product_id, seq AS last_seq, {flat_columns(PRODUCT, PRODUCT_FIELDS)}
FROM product_table"""

ENRICH_PRODUCTS = f"{service_ctes()} SELECT seq, brand_seq, category_seq, {flat_columns(PRODUCT)} FROM enriched"

COMMAND_AUDIT = (
    f"{service_ctes()} SELECT entity, seq, outcome, changes FROM ({ALL_OUTCOMES})"
)

RESTORE_STATE = union_per_entity(
    lambda e: f"""SELECT record_key, seq, ts, {flat_columns(e, ANY_ENTITY_FIELDS)}
                  FROM {live(f"{e}_changelog")}"""
)

CATALOG_TABLE_UPSERT = f"""{service_ctes(resumed=True)}
SELECT record_key,
       CASE WHEN pos = 0 THEN 'kept'
            WHEN record_key IN (SELECT record_key FROM product_stored) THEN 'replaced'
            ELSE 'inserted' END AS merge_action,
       {flat_columns(PRODUCT, PRODUCT_FIELDS)}
FROM product_table"""
