"""DuckDB reference queries for `shelflog.plans.hierarchy`."""

from shelflog.plans.common_sql import LIVE_PRODUCTS, live

_HIERARCHY = f"""
WITH RECURSIVE categories AS (
    SELECT record_key AS category_key, payload.name AS name, nullif(payload.parent, '') AS parent
    FROM {live("category_changelog")}),
parents AS (
    SELECT c.category_key AS child_key, p.category_key AS parent_key
    FROM categories c JOIN categories p ON p.name = c.parent),
ancestors (category_key, ancestor_key, distance) USING KEY (category_key, ancestor_key) AS (
    SELECT category_key, category_key, 0 FROM categories
    UNION ALL
    SELECT a.category_key, parent_key, distance + 1
    FROM ancestors a JOIN parents ON child_key = a.ancestor_key
    WHERE NOT EXISTS (FROM recurring.ancestors known
                      WHERE known.category_key = a.category_key
                        AND known.ancestor_key = parent_key)),
depths AS (
    SELECT category_key, min(distance) AS depth FROM ancestors
    WHERE ancestor_key IN (SELECT category_key FROM categories WHERE parent IS NULL)
    GROUP BY category_key)"""

CATEGORY_ANCESTORS = f"{_HIERARCHY} FROM ancestors"

CATEGORY_PATHS = f"""{_HIERARCHY},
chosen AS (
    SELECT child_key, first(parent_key ORDER BY depth, parent_key) AS parent_key
    FROM parents JOIN depths ON category_key = parent_key GROUP BY child_key),
paths AS (
    SELECT category_key, 0 AS depth, NULL::VARCHAR AS parent_key, category_key AS root_key,
           coalesce(name, '') AS path
    FROM categories WHERE parent IS NULL
    UNION ALL
    SELECT child_key, depth + 1, p.category_key, root_key, path || ' > ' || coalesce(name, '')
    FROM paths p
    JOIN chosen ON chosen.parent_key = p.category_key
    JOIN categories c ON c.category_key = child_key)
SELECT category_key, depth, parent_key, root_key, path
FROM categories LEFT JOIN paths USING (category_key)"""

CATEGORY_FAULTS = f"""{_HIERARCHY},
counted AS (
    SELECT *, (SELECT count(*) FROM parents WHERE child_key = category_key) AS parents
    FROM categories WHERE parent IS NOT NULL),
faults AS (
    SELECT category_key, 'missing_parent' AS fault FROM counted WHERE parents = 0
    UNION SELECT category_key, 'ambiguous_parent' FROM counted WHERE parents > 1
    UNION SELECT child_key, 'on_cycle' FROM parents
          JOIN ancestors ON category_key = parent_key AND ancestor_key = child_key
    UNION SELECT category_key, 'unrooted' FROM counted ANTI JOIN depths USING (category_key))
SELECT category_key, fault, parent AS parent_name, parents
FROM faults JOIN counted USING (category_key)"""

CATEGORY_SUBTREE_COUNTS = f"""{_HIERARCHY}
SELECT ancestor_key AS category_key, count(record_key) FILTER (distance = 0) AS direct_products,
       count(DISTINCT a.category_key) AS subtree_categories, count(record_key) AS subtree_products,
       count(DISTINCT brand_key) AS subtree_brands
FROM ancestors a LEFT JOIN {LIVE_PRODUCTS} p ON p.category_key = a.category_key
GROUP BY ancestor_key"""

CASCADE_RETIREMENT = f"""{_HIERARCHY},
brands_gone AS (
    SELECT 'brand' AS entity, record_key, 'listed' AS cause FROM {live("brand_changelog")}
    WHERE record_key IN (SELECT record_key FROM retired_keys WHERE entity = 'brand')),
categories_gone AS (
    SELECT entity, category_key AS record_key, if(min(distance) = 0, 'listed', 'ancestor')
    FROM ancestors JOIN retired_keys ON entity = 'category' AND record_key = ancestor_key
    GROUP BY entity, category_key),
products AS (
    SELECT 'product', record_key, CASE
        WHEN record_key IN (SELECT record_key FROM retired_keys WHERE entity = 'product')
            THEN 'listed'
        WHEN brand_key IN (SELECT record_key FROM brands_gone) THEN 'brand'
        WHEN category_key IN (SELECT record_key FROM categories_gone) THEN 'category' END AS cause
    FROM {LIVE_PRODUCTS})
FROM brands_gone UNION ALL FROM categories_gone UNION ALL FROM products WHERE cause IS NOT NULL"""
