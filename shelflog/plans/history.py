"""Catalog history jobs: compaction, versioning, time travel and growth metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelflog.functions.records import PRODUCT_FIELDS, flat_fields
from shelflog.model import PRODUCT, stack
from shelflog.operators import history
from shelflog.operators.changelog import live_rows
from shelflog.plans.layout import flatten, tombstone_flag
from shelflog.runtime import map_concurrently, materialize
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import read_changelogs, read_table

DEFAULT_CUTOFF = datetime(2025, 3, 1)


def changelog_compaction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    retention_days: float = 7.0,
) -> DataFrame:
    """Compact the changelogs to the latest change per key.

    Recent tombstones are retained for lagging consumers. Writes ``<entity>_changelog`` tables
    that have the original schema and restore the same state; the source is not modified.
    Returns the retained rows with the number of rows each supersedes.
    """
    changelogs = read_changelogs(spark, source)
    retention = timedelta(days=retention_days)
    compacted = map_concurrently(
        spark,
        lambda e: materialize(history.compact(changelogs[e], retention)),
        changelogs,
    )
    OutputFolder(spark, output).publish_per_entity(
        "changelog",
        {entity: df.drop("rows_removed") for entity, df in compacted.items()},
    )
    columns = (
        "seq",
        "ts",
        tombstone_flag(),
        "payload.name",
        "payload.status",
        "rows_removed",
    )
    return stack({e: df.select("record_key", *columns) for e, df in compacted.items()})


def product_versions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 product history table, with a validity range for each version.

    No-op updates do not create a version. ``valid_to_seq`` is null for a current version;
    otherwise ``ended_by`` indicates whether it was replaced or deleted. Writes and returns
    ``product_versions``.
    """
    versions = history.product_versions(read_table(spark, source, "product_changelog"))
    published = OutputFolder(spark, output).publish("product_versions", versions)
    return published.select("*", *flat_fields(PRODUCT, PRODUCT_FIELDS)).drop("payload")


def catalog_as_of(
    spark: SparkSession, source: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return a point-in-time snapshot of the brands, categories and products.

    Uses changes with an event time before ``cutoff`` (UTC). The latest change per key is
    selected by write order, not by timestamp.
    """
    changelogs = read_changelogs(spark, source)
    snapshots = {
        e: live_rows(log.where(history.sent_before(cutoff)))
        for e, log in changelogs.items()
    }
    return flatten(snapshots, "record_key", "seq", "ts")


def catalog_diff(
    spark: SparkSession, source: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the net product changes since ``cutoff``, for incremental exports.

    Each product is ``added``, ``removed`` or ``changed``. Products that were created and then
    deleted, or reverted to their previous values, are omitted.
    """
    return history.net_changes(read_table(spark, source, "product_changelog"), cutoff)


def product_field_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compute a field-level diff for each product update.

    Updates contain the full product, so the changelog does not record which fields changed.
    Returns one row per changed field, with the old and new values as strings.
    """
    return history.field_changes(read_table(spark, source, "product_changelog"))


def entity_lifespans(spark: SparkSession, source: str) -> DataFrame:
    """Return each interval during which a brand, category or product existed.

    A key that is deleted and recreated has multiple intervals, numbered by ``life_no``. An open
    interval has a null end, and ``writes`` counts the changes in each interval.
    """
    return history.lifespans(read_changelogs(spark, source))


def catalog_size_daily(spark: SparkSession, source: str) -> DataFrame:
    """Count daily inserts, updates and deletes, with a running total of the catalog size.

    Returns one row per entity and date with changes. Late-arriving changes count by event date.
    """
    return history.daily_sizes(read_changelogs(spark, source))


def category_moves(spark: SparkSession, source: str) -> DataFrame:
    """Count product moves between categories to identify overlapping or misused categories.

    Returns one row per direction. High ``reverse_moves`` indicates that sellers confuse the two.
    """
    return history.category_moves(read_table(spark, source, "product_changelog"))
