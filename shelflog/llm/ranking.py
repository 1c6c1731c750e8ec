"""Distributed prefix sums over a uniform sort key, without sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from shelflog.operators.joins import lookup_join
from shelflog.settings import shuffle_partitions

_BUCKETS_PER_TASK = 16


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows in each group, or 0 for the first row.

    The first of ``order_cols`` must be uniformly distributed between 0 and 1. It splits every
    group, however large, into range buckets that are summed independently. A row's result is its
    prefix sum within the bucket plus the total of earlier buckets. ``group_cols`` must be non-null.
    """
    n_buckets = _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    bucket_keys = [*group_cols, "_stripe"]
    bucketed = df.withColumn("_stripe", floor(col(order_cols[0]) * n_buckets))
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *bucket_keys,
            _exclusive_prefix_sum(col("_weight"), group_cols, ["_stripe"]).alias(
                "_start"
            )
        )
    )
    with_offsets = lookup_join(bucketed, bucket_offsets, bucket_keys, order_cols[0])
    prefix_sum = col("_start") + _exclusive_prefix_sum(weight, bucket_keys, order_cols)
    return with_offsets.withColumn(output_col, prefix_sum).drop("_stripe", "_start")


def _exclusive_prefix_sum(
    weight: Column, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight
