"""The results of `shelflog.plans.imports` in DuckDB SQL."""

from shelflog.plans.common_sql import concat_key, live, uuid_of


def _json_integer(path: str) -> str:
    return f"""if(json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT'),
                  try_cast(doc ->> '{path}' AS BIGINT), NULL)"""


def _json_string(path: str) -> str:
    return f"if(json_type(doc, '{path}') = 'VARCHAR', doc ->> '{path}', NULL)"


# DuckDB reads the first of repeated members and allows trailing commas, unlike the job.
LOAD_JSON_LINES = f"""
WITH parsed AS (
    SELECT line_no, try_cast(line_text AS JSON) AS doc
    FROM catalog_lines WHERE trim(line_text, ' ') <> ''),
shaped AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN {_json_integer("$.id")} IS NULL THEN 'no_id'
        WHEN list_has_any(json_keys(doc), ['brand', 'category']) THEN 'product'
        WHEN list_contains(json_keys(doc), 'parent') THEN 'category'
        WHEN list_contains(json_keys(doc), 'picture') THEN 'brand'
        ELSE 'unknown' END AS shape
    FROM parsed)
SELECT line_no, shape,
       if(shape IN ('brand', 'category', 'product'), {_json_integer("$.id")}, NULL) AS source_id,
       if(shape IN ('brand', 'category', 'product'), {_json_string("$.name")}, NULL) AS name,
       if(shape = 'brand', {_json_string("$.picture")}, NULL) AS picture,
       if(shape = 'category', {_json_integer("$.parent")}, NULL) AS parent_id,
       if(shape = 'product', {_json_integer("$.brand.id")}, NULL) AS brand_id,
       if(shape = 'product', {_json_integer("$.category.id")}, NULL) AS category_id
FROM shaped"""

JSON_LINES_TO_COMMANDS = f"""
WITH winners AS (
    SELECT * REPLACE (coalesce(name, '') AS name) FROM ({LOAD_JSON_LINES})
    QUALIFY line_no = max(line_no) OVER (PARTITION BY shape, source_id)),
brands AS (SELECT shape, source_id, name, picture FROM winners WHERE shape = 'brand'),
categories AS (
    SELECT c.shape, c.source_id, c.name, if(coalesce(c.parent_id, -1) = -1, '', p.name) AS parent
    FROM winners c LEFT JOIN winners p ON p.shape = c.shape AND p.source_id = c.parent_id
    WHERE c.shape = 'category' AND parent IS NOT NULL),
products AS (
    SELECT p.shape, p.source_id, p.name, b.name AS brand_name, c.name AS category_name,
           c.parent AS category_parent
    FROM winners p
    JOIN brands b ON b.source_id = p.brand_id
    JOIN categories c ON c.source_id = p.category_id)
SELECT * RENAME (shape AS entity), 'PENDING' AS status
FROM (FROM brands UNION ALL BY NAME FROM categories UNION ALL BY NAME FROM products)"""

_FEED = """(
    SELECT DISTINCT row_id, coalesce(product_name, '') AS name,
           coalesce(brand_name, '') AS brand_name, coalesce(category_name, '') AS category_name,
           coalesce(category_parent, '') AS category_parent, price_cents
    FROM product_feed)"""

COMMANDS_FROM_TABLE = f"""
SELECT row_number() OVER (ORDER BY is_tombstone, row_id, entity, record_key) AS seq, entity,
       record_key, is_tombstone, name, brand_name, category_name, category_parent, status,
       price_cents
FROM (SELECT *, 'product' AS entity, false AS is_tombstone, 'PENDING' AS status FROM {_FEED}
      UNION ALL BY NAME
      SELECT DISTINCT entity, record_key, true AS is_tombstone FROM retired_keys
      WHERE record_key IS NOT NULL AND entity IN ('brand', 'category', 'product'))"""

BULK_LOAD_PARTS = f"""
SELECT product_id, p_partkey, coalesce(p_name, '') AS name, coalesce(p_brand, '') AS brand_name,
       coalesce(p_type, '') AS category_name, 'CREATED' AS status, p_size, p_retailprice,
       count(*) OVER (PARTITION BY product_id) - 1 AS duplicates
FROM (SELECT *, {uuid_of("p_name", "p_brand")} AS product_id FROM part)
QUALIFY p_partkey = min(p_partkey) OVER (PARTITION BY product_id)"""

FEED_PRECHECK = f"""
WITH keyed AS (
    SELECT row_id, brand_name AS brand_key,
           {concat_key("category_name", "category_parent")} AS category_key,
           {uuid_of("name", "if(b.payload IS NULL, brand_name, b.payload.name)")} AS product_id,
           CASE WHEN b.payload IS NULL THEN 'unknown_brand'
                WHEN category_key NOT IN (SELECT record_key FROM {live("category_changelog")})
                    THEN 'unknown_category'
                WHEN product_id IN (SELECT record_key FROM {live("product_changelog")})
                    THEN 'exists' END AS refusal
    FROM {_FEED} LEFT JOIN {live("brand_changelog")} b ON b.record_key = brand_name)
SELECT row_id, brand_key, category_key, product_id,
       coalesce(refusal, if(row_id = min(row_id) OVER (PARTITION BY product_id, refusal),
                            'new', 'repeated')) AS verdict
FROM keyed"""

FEED_SYNC_COMMANDS = f"""
WITH wanted AS (
    FROM (SELECT *, {uuid_of("name", "brand_name")} AS record_key FROM {_FEED})
    QUALIFY row_id = max(row_id) OVER (PARTITION BY record_key)),
compared AS (
    SELECT record_key AS product_id, CASE
               WHEN payload IS NULL THEN 'create'
               WHEN row_id IS NULL THEN if(
                   coalesce(payload.brand.name, '') IN (SELECT brand_name FROM {_FEED}),
                   'delete', NULL)
               WHEN name <> coalesce(payload.name, '')
                   OR brand_name <> coalesce(payload.brand.name, '')
                   OR category_name <> coalesce(payload.category.name, '')
                   OR category_parent <> coalesce(payload.category.parent, '')
                   OR price_cents IS DISTINCT FROM payload.price_cents THEN 'update' END AS action,
           name, brand_name, category_name, category_parent, price_cents
    FROM wanted FULL JOIN {live("product_changelog")} USING (record_key))
FROM compared WHERE action IS NOT NULL"""
