"""Integrity checks and repair jobs for the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelflog.functions.records import flat_fields
from shelflog.model import CATEGORY, PRODUCT, REFERENCES, stack
from shelflog.operators import integrity
from shelflog.operators.commands import as_command_log
from shelflog.operators.ordered import number_rows
from shelflog.runtime import map_concurrently
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import read_changelogs, read_commands, read_table


def changelog_validation(spark: SparkSession, source: str) -> DataFrame:
    """Validate changelogs against service rules to detect race conditions and external writes.

    Returns one row per change and ``violation``: ``key_mismatch``, ``bad_status``,
    ``double_create``, ``update_of_absent`` or ``wrong_id``. Changelogs produced by a replay have
    no violations.
    """
    logs = read_changelogs(spark, source)
    return stack(
        map_concurrently(
            spark, lambda e: integrity.find_rule_violations(e, logs[e]), logs
        )
    )


def historic_reference_check(spark: SparkSession, source: str) -> DataFrame:
    """Find product changes whose embedded brand or category was not current at the time.

    ``finding`` is ``not_yet_stored`` or ``deleted`` if the referenced record did not exist, or
    ``copy_differs`` if the embedded copy did not match it.
    """
    logs = read_changelogs(spark, source)
    findings = map_concurrently(
        spark,
        lambda e: integrity.find_stale_references(e, logs[PRODUCT], logs[e]),
        REFERENCES,
    )
    return stack(findings).select(
        "seq", "entity", "record_key", "reference_key", "finding", "reference_seq"
    )


def orphan_products(spark: SparkSession, source: str) -> DataFrame:
    """Find live products whose brand or category no longer exists, as deletes do not cascade.

    Orphaned products can no longer be updated. Each reference is reported as ``live``,
    ``deleted`` or ``never_stored``.
    """
    return integrity.find_orphaned_products(read_changelogs(spark, source))


def refresh_embedded_copies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Refresh each product's embedded brand and category with their current values.

    A copy is left unchanged if the referenced record no longer exists. Writes and returns
    ``product_table``, with a flag for each copy that changed.
    """
    refreshed = integrity.refresh_embedded_references(read_changelogs(spark, source))
    published = OutputFolder(spark, output).publish("product_table", refreshed)
    return published.select(
        "record_key", "brand_refreshed", "category_refreshed", *flat_fields(PRODUCT)
    )


def delete_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count the products orphaned by each brand or category delete.

    ``products_then`` counts the products that referenced the key when it was deleted, and
    ``products_still`` counts how many of those reference it now.
    """
    return integrity.count_orphans_per_delete(read_changelogs(spark, source))


def merge_rename_twins(
    spark: SparkSession, source: str, output: str | None = None, first_seq: int = 1
) -> DataFrame:
    """Deduplicate live products by name and brand, redirecting deleted ids to the survivor.

    These duplicates arise because a rename both updates the old id and creates a new one. Writes
    tombstones to ``product_commands``, numbered from ``first_seq``, and the id mapping to
    ``product_redirects``. Returns every product in a duplicate group with the group's survivor.
    """
    duplicates = integrity.find_rename_duplicates(
        read_table(spark, source, "product_changelog")
    )
    duplicates = number_rows(duplicates, "seq", start=first_seq)
    to_delete = duplicates.where("NOT is_survivor")
    OutputFolder(spark, output).publish_all(
        {
            "product_commands": as_command_log(PRODUCT, to_delete),
            "product_redirects": to_delete.select("record_key", "survivor_key"),
        }
    )
    return duplicates.drop("seq")


def key_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find distinct categories or products whose keys collide because colons are not escaped.

    The service treats ``a:b`` under ``c`` as a duplicate of ``a`` under ``b:c``. Returns one row
    per pair of key components that collides with another pair.
    """
    return integrity.key_collisions(read_commands(spark, source, (CATEGORY, PRODUCT)))
