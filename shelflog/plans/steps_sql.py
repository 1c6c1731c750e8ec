"""DuckDB SQL equivalents of the jobs in `shelflog.plans.steps`."""

from shelflog.functions.records import ANY_ENTITY_FIELDS
from shelflog.model import BRAND, CATEGORY, PRODUCT, REFERENCES, Entity
from shelflog.plans.common_sql import (
    ALL_CHANGES,
    TOMBSTONE,
    flat_columns,
    concat_key,
    key_of,
    union_per_entity,
    reference_key,
    service_ctes,
    uuid_of,
)

_SENT_PRODUCTS = "FROM product_commands WHERE payload IS NOT NULL"
_NAME_COLUMNS = flat_columns(PRODUCT, ("name", "brand_name"))


def _commands(columns: str, condition: str) -> str:
    return union_per_entity(
        lambda e: f"""SELECT {columns}, {flat_columns(e, ANY_ENTITY_FIELDS)}
                      FROM {e}_commands WHERE {condition}"""
    )


def _select_target_keys(entity: Entity) -> str:
    return f"""
    SELECT seq, record_key AS sent_key, if(payload IS NULL, record_key, {key_of(entity)}) AS record_key
    FROM {entity}_commands WHERE payload IS NOT NULL OR {TOMBSTONE}"""


def _lookup_references(entity: Entity) -> str:
    return f"""{service_ctes()}
    SELECT seq, record_key, stored_seq, {flat_columns(entity)} FROM (
        SELECT c.seq, c.record_key, if(s.payload IS NULL, NULL, s.seq) AS stored_seq,
               coalesce(s.payload, c.payload) AS payload
        FROM {entity}_keyed c
        ASOF LEFT JOIN {entity}_changes s ON s.record_key = c.record_key AND c.seq > s.seq)"""


def _with_reference(entity: Entity) -> str:
    return f"""{service_ctes()}
    SELECT seq, {flat_columns(PRODUCT)} FROM (
        SELECT seq, struct_update(payload, {entity} := {entity}) AS payload
        FROM checked WHERE {entity} IS NOT NULL)"""


ALL_COMMANDS = _commands(
    "seq, ts, record_key, payload IS NOT NULL AS has_payload", "true"
)
PAYLOAD_COMMANDS = _commands("seq, record_key", "payload IS NOT NULL")
PENDING_COMMANDS = _commands("seq, record_key", "payload.status = 'PENDING'")
TOMBSTONE_COMMANDS = union_per_entity(
    lambda e: f"SELECT seq, record_key FROM {e}_commands WHERE {TOMBSTONE}"
)

ADDRESSED_BRANDS = _select_target_keys(BRAND)
ADDRESSED_CATEGORIES = _select_target_keys(CATEGORY)
ADDRESSED_PRODUCTS = _select_target_keys(PRODUCT)

PRODUCT_REFERENCE_KEYS = f"""
SELECT seq, {reference_key(BRAND)} AS brand_key, {reference_key(CATEGORY)} AS category_key
{_SENT_PRODUCTS}"""

JOINED_TEXTS = f"""
SELECT 'category' AS entity, seq, {key_of(CATEGORY)} AS joined_key
FROM category_commands WHERE payload IS NOT NULL
UNION ALL
SELECT 'product', seq, {concat_key("payload.name", "payload.brand.name")} {_SENT_PRODUCTS}"""

DERIVED_PRODUCT_IDS = (
    f"SELECT seq, {_NAME_COLUMNS}, {uuid_of()} AS derived_id {_SENT_PRODUCTS}"
)
SENT_PRODUCT_FIELDS = f"SELECT seq, {flat_columns(PRODUCT)} {_SENT_PRODUCTS}"

BRAND_LOOKUPS = _lookup_references(BRAND)
CATEGORY_LOOKUPS = _lookup_references(CATEGORY)

CREATED_REFERENCES = service_ctes() + union_per_entity(
    lambda e: f"""SELECT seq, record_key, {flat_columns(e, ("name", "picture", "parent", "status"))}
                  FROM {e}_changes WHERE payload IS NOT NULL""",
    REFERENCES,
)

PRODUCTS_WITH_BRAND = _with_reference(BRAND)
PRODUCTS_WITH_CATEGORY = _with_reference(CATEGORY)

PRODUCT_ATTEMPTS = f"""{service_ctes()}
SELECT seq, attempt, record_key, {_NAME_COLUMNS}, 'PENDING' AS status FROM attempts"""

CREATION_KEYS = f"""{service_ctes()}
SELECT seq, record_key, {_NAME_COLUMNS}, 'PENDING' AS status FROM attempts WHERE attempt = 'create'"""

ATTEMPT_VERDICTS = f"""{service_ctes()}
SELECT seq, attempt, record_key, {_NAME_COLUMNS},
       CASE WHEN attempt = 'update' AND seq IN (SELECT seq FROM product_updated) THEN 'PENDING'
            WHEN attempt = 'create' AND seq IN (SELECT seq FROM product_created) THEN 'PENDING'
            ELSE 'REJECTED' END AS status
FROM attempts"""

UPDATES_OF_PRESENT = f"""{service_ctes()}
SELECT seq, record_key, {_NAME_COLUMNS}, 'PENDING' AS status FROM product_updated"""

CREATIONS_OF_ABSENT = f"""{service_ctes()}
SELECT seq, record_key, {_NAME_COLUMNS}, 'PENDING' AS status FROM product_created"""

ASSIGNED_PRODUCT_IDS = f"""{service_ctes()}
SELECT seq, sent.payload.id AS sent_id, made.payload.id AS id, made.payload.status AS status
FROM product_created made JOIN product_commands sent USING (seq)"""

CREATED_PRODUCTS = f"{service_ctes()} SELECT seq, record_key, {flat_columns(PRODUCT)} FROM product_created"
UPDATED_PRODUCTS = f"{service_ctes()} SELECT seq, record_key, {flat_columns(PRODUCT)} FROM product_updated"
MERGED_CHANGES = f"{service_ctes()} {ALL_CHANGES}"
