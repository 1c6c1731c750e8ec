"""DuckDB SQL equivalents of the jobs in `shelflog.plans.names`, using default parameters."""

from shelflog.plans.common_sql import LIVE_PRODUCTS, live, uuid_of

BRAND_SPELLING_VARIANTS = rf"""
SELECT *, first_value(brand_key) OVER (PARTITION BY normal_form ORDER BY products DESC, brand_key)
          AS preferred_key
FROM (SELECT record_key AS brand_key,
             trim(regexp_replace(lower(nfc_normalize(record_key)), '[ \t\n\r]+', ' ', 'g'), ' ')
                 AS normal_form,
             (SELECT count(*) FROM {LIVE_PRODUCTS} p WHERE p.brand_key = b.record_key) AS products
      FROM {live("brand_changelog")} b)
QUALIFY count(*) OVER (PARTITION BY normal_form) > 1"""

MERGE_BRAND_VARIANTS = f"""
WITH affected AS (
    SELECT p.seq, p.record_key, brand_key, preferred_key,
           {uuid_of("p.payload.name", "b.payload.name")} AS new_id,
           category_key IN (SELECT record_key FROM {live("category_changelog")}) AS can_move
    FROM {LIVE_PRODUCTS} p JOIN ({BRAND_SPELLING_VARIANTS}) v USING (brand_key)
    JOIN {live("brand_changelog")} b ON b.record_key = preferred_key
    WHERE brand_key <> preferred_key),
staying AS (
    SELECT record_key FROM {LIVE_PRODUCTS} EXCEPT SELECT record_key FROM affected WHERE can_move)
SELECT record_key, brand_key, preferred_key, new_id,
       CASE WHEN NOT can_move THEN 'blocked'
            WHEN new_id IN (FROM staying) THEN 'merged'
            WHEN seq < max(seq) FILTER (can_move) OVER (PARTITION BY new_id) THEN 'merged'
            ELSE 'moved' END AS action
FROM affected"""

# DuckDB's levenshtein counts bytes, so it is only a prefilter for the character-level comparison.
BRAND_TYPO_SUGGESTIONS = f"""
WITH brands AS (SELECT record_key, lower(record_key) AS b FROM {live("brand_changelog")}),
sent AS (
    SELECT payload.brand.name AS sent_name, lower(sent_name) AS a, count(*) AS commands
    FROM product_commands
    WHERE sent_name <> '' AND sent_name NOT IN (SELECT record_key FROM brands)
    GROUP BY ALL),
near AS MATERIALIZED (
    FROM sent JOIN brands ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4),
matches AS (
    SELECT DISTINCT sent_name, record_key, (a <> b)::INT AS distance
    FROM (SELECT *, unnest(range(length(a) + 1)) AS same FROM near)
    WHERE left(a, same) = left(b, same) AND (
        a[same + 2:] = b[same + 2:] OR a[same + 1:] = b[same + 2:] OR a[same + 2:] = b[same + 1:]))
SELECT sent_name, commands, count(record_key) AS candidates,
       first(record_key ORDER BY distance, record_key) AS suggested_key, min(distance) AS distance
FROM sent LEFT JOIN matches USING (sent_name)
GROUP BY sent_name, commands"""

SIMILAR_PRODUCTS = rf"""
WITH named AS (
    SELECT record_key, brand_key,
           list_distinct(regexp_extract_all(lower(payload.name), '[^ \t\n\r]+')) AS words
    FROM {LIVE_PRODUCTS} WHERE len(words) > 0)
SELECT a.record_key AS left_key, b.record_key AS right_key, brand_key,
       len(list_intersect(a.words, b.words)) / list_unique(a.words || b.words) AS similarity
FROM named a JOIN named b USING (brand_key)
WHERE left_key < right_key AND similarity >= 0.8"""
