"""Approximate aggregates from mergeable sketches: one pass, fixed memory, no raw-row shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    to_date,
    xxhash64,
)

from shelflog.functions.keys import (
    brand_key,
    category_key,
    composite_key,
    derive_product_id,
)
from shelflog.functions.records import has_payload
from shelflog.settings import shuffle_partitions

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A frequent-items sketch that tracks n keys overcounts by at most this factor times total / n.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_distinct_products(commands: DataFrame) -> DataFrame:
    """Return exact command counts and approximate distinct products by brand, by day and overall."""
    product_commands = commands.where(has_payload()).select(
        brand_key("payload.brand").alias("brand"),
        to_date("ts").alias("day"),
        xxhash64(composite_key("payload.name", "payload.brand.name")).alias("product"),
    )
    counts = product_commands.groupingSets(
        [["brand"], ["day"], []], "brand", "day"
    ).agg(
        count("*").alias("commands"),
        hll_sketch_estimate(hll_sketch_agg("product", _HLL_LOG_REGISTERS)).alias(
            "estimate"
        ),
    )
    return counts.selectExpr(
        "nvl2(brand, 'brand', nvl2(day, 'day', 'all')) AS scope",
        "coalesce(brand, string(day), '') AS scope_key",
        "commands",
        "estimate AS approx_products",
    )


def find_hot_keys(commands: DataFrame, share: float, tolerance: float) -> DataFrame:
    """Find the brands, categories and products that account for at least ``share`` of commands.

    There are no false negatives, and each count's error is at most ``tolerance`` times the total.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("tolerance and share must rise in this order between 0 and 1")
    keys = {
        "brand": brand_key("payload.brand"),
        "category": category_key("payload.category"),
        "product": derive_product_id(),
    }
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    top_k = math.ceil(1 / (share - tolerance))
    # Merge sketches in two stages so that no task receives one from every input partition.
    bucket = spark_partition_id() % math.isqrt(
        shuffle_partitions(commands.sparkSession)
    )
    bucketed_keys = commands.where(has_payload()).select(
        bucket.alias("lane"), *[key.alias(entity) for entity, key in keys.items()]
    )
    partial_sketches = bucketed_keys.groupBy("lane").agg(
        count("*").alias("total"),
        *[
            expr(f"approx_top_k_accumulate({entity}, {max_items_tracked}) AS {entity}")
            for entity in keys
        ],
    )
    merged_sketches = partial_sketches.groupBy(lit(0).alias("all")).agg(
        F.sum("total").alias("total"),
        *[
            expr(f"approx_top_k_combine({entity}, {max_items_tracked}) AS {entity}")
            for entity in keys
        ],
    )
    top_k_entries = ", ".join(
        f"'{entity}', approx_top_k_estimate({entity}, {top_k})" for entity in keys
    )
    return (
        merged_sketches.selectExpr(
            f"explode(map({top_k_entries})) AS (entity, top)", "total"
        )
        .selectExpr("entity", "inline(top) AS (hot_key, approx_commands)", "total")
        .where(col("approx_commands") / col("total") >= share)
    )


def estimate_gap_percentiles(gaps: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return each entity's gap count and approximate gap percentiles, within 0.01% rank error."""
    estimates = gaps.groupBy("entity").agg(
        count("*").alias("gaps"),
        percentile_approx("gap_us", [p / 100 for p in percentiles], 10_000).alias(
            "estimates"
        ),
    )
    gap_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    exploded = estimates.select(
        "*", explode(gap_by_percentile).alias("percentile", "gap_us")
    )
    return exploded.select("entity", "percentile", "gaps", "gap_us")
