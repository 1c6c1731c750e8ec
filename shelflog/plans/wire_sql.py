"""DuckDB SQL equivalents of the jobs in `shelflog.plans.wire` that do not involve Protobuf."""

from shelflog.model import PRODUCT
from shelflog.plans.common_sql import flat_columns

ORDER_WIRE_COMMANDS = """
WITH timed AS (
    SELECT topic, partition_no, log_offset,
           max(ts) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS effective_ts
    FROM (SELECT DISTINCT topic, partition_no, log_offset, ts FROM wire_records)
    WHERE topic IN ('in-brands', 'in-categories', 'in-products'))
SELECT *, row_number() OVER (ORDER BY effective_ts, topic, partition_no, log_offset) AS command_no
FROM timed"""

OFFSET_COVERAGE = """
WITH ranked AS (
    SELECT *, log_offset::HUGEINT
              - dense_rank() OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS run
    FROM wire_records),
runs AS (
    SELECT topic, partition_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           count(*) - count(DISTINCT log_offset) AS repeated_rows
    FROM ranked GROUP BY topic, partition_no, run)
SELECT *, lead(first_offset) OVER (PARTITION BY topic, partition_no ORDER BY first_offset)
          - last_offset - 1 AS missing_after
FROM runs"""

CHANGELOG_JSON_EXPORT = f"""
SELECT seq, ts, record_key, payload IS NULL AS is_tombstone,
       payload.brand IS NOT NULL AS has_brand, payload.category IS NOT NULL AS has_category,
       {flat_columns(PRODUCT)}
FROM product_changelog"""
