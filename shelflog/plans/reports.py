"""Exact and approximate reports on command processing and the live catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelflog.operators import history, reports, sketches
from shelflog.operators.audit import audit_commands, evaluate_product_commands
from shelflog.sources.tables import read_changelogs, read_commands, read_table

GAP_PERCENTILES = (25, 50, 75, 90, 99)


def outcome_counts_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count command outcomes per day and entity.

    Commands are evaluated in arrival order but grouped by event date. ``share`` is the outcome's
    fraction of the entity's commands on that date.
    """
    return reports.count_daily_outcomes(audit_commands(read_commands(spark, source)))


def brand_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Count accepted product commands, failures by reason and live products for each brand.

    Every brand name in a product command gets a row, whether stored or not, so a seller's
    misspelling appears as a brand with no accepted commands.
    """
    return reports.build_brand_scorecard(
        evaluate_product_commands(read_commands(spark, source))
    )


def product_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Group product ids linked by renames and brand changes.

    A command that updates one id and creates another links the two. Returns one row per linked id
    with its family (connected component), identified by the smallest id in that family.
    """
    return reports.group_product_lineage(
        evaluate_product_commands(read_commands(spark, source))
    )


def catalog_facet_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count live products by brand, by category, by both and in total.

    ``facet`` identifies the aggregation level. Keys not grouped on at that level are ``*``.
    """
    return reports.facet_counts(read_table(spark, source, "product_changelog"))


def top_brands_per_category(
    spark: SparkSession, source: str, places: int = 3
) -> DataFrame:
    """Rank brands by live product count within each category.

    Returns the top ``places`` brands with their share of the category. Ties are broken by
    ascending brand key.
    """
    return reports.top_brands(read_table(spark, source, "product_changelog"), places)


def command_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Measure daily event-time lateness for each command log.

    Lateness is how far a command's event time lags the maximum event time seen before it. This
    shows what a downstream watermark would drop.
    """
    return reports.daily_lateness(read_commands(spark, source))


def approx_distinct_products(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct products in the commands per brand, per day and overall.

    Use this to size the service's state. Command counts are exact; the estimates come from
    HyperLogLog sketches with a standard error below one percent.
    """
    return sketches.estimate_distinct_products(
        read_table(spark, source, "product_commands")
    )


def approx_hot_keys(
    spark: SparkSession, source: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find hot brand, category and product keys in the product commands.

    Returns every key with at least ``share`` of the commands, which can reveal a producer stuck
    in a loop. Counts may be overestimated by up to ``tolerance`` of the total.
    """
    return sketches.find_hot_keys(
        read_table(spark, source, "product_commands"), share, tolerance
    )


def approx_change_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the time between consecutive changes to the same key.

    This indicates how long a cached brand, category or product stays valid. Returns one row per
    entity and percentile, with the gap in microseconds.
    """
    gaps = history.change_gaps(read_changelogs(spark, source))
    return sketches.estimate_gap_percentiles(gaps, GAP_PERCENTILES)
