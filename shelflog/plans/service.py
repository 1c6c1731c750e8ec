"""Batch jobs that replay or resume the catalog service and build its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflog.catalog import Catalog
from shelflog.functions.records import PRODUCT_FIELDS, flat_fields
from shelflog.model import BRAND, CATEGORY, PRODUCT, Entity, schemas_of
from shelflog.operators.audit import audit_commands
from shelflog.operators.changelog import live_rows, merge_into
from shelflog.operators.enrichment import enrich
from shelflog.operators.references import reference_changes
from shelflog.operators.service import (
    apply_commands,
    apply_reference_commands,
    build_initial_state,
)
from shelflog.plans.layout import flatten_changes, flatten, tombstone_flag
from shelflog.sources.output import OutputFolder
from shelflog.sources.progress import Backlog
from shelflog.sources.tables import (
    command_tables,
    read_changelogs,
    read_commands,
    read_table,
)


def catalog_replay(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay all three command logs from empty state to produce the three changelogs.

    Commands are applied in ``seq`` order, each against the state left by all earlier changes.
    Writes ``<entity>_changelog`` with nested payloads, and ``progress``, which lets
    `catalog_resume` continue in the same folder. A rerun overwrites the changelogs. Returns the
    changelogs as read back from the output.
    """
    commands, files = Backlog.of(spark, command_tables(spark, source))
    catalog = Catalog(OutputFolder(spark, output), schemas_of(commands))
    return flatten_changes(catalog.rebuild(commands, files))


def catalog_resume(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resume from stored changelogs, appending the changes from unprocessed commands.

    The first run into ``output`` uses the changelogs in ``source`` in place; later runs need only
    commands, from any source. ``progress`` tracks processed commands, so each is applied exactly
    once, even if it arrives late or reuses a ``seq``. Returns all changes appended by commands
    so far.
    """
    commands = command_tables(spark, source)
    catalog = Catalog(OutputFolder(spark, output), schemas_of(commands))
    catalog.adopt(source)
    catalog.catch_up(commands)
    return flatten_changes(catalog.appended())


def brand_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the brand changelog by creating brands that do not exist and forwarding deletes.

    Brands are never updated: the first pending command for a name stays in effect until a delete.
    Writes and returns ``brand_changelog``.
    """
    return _write_reference_changelog(spark, source, output, BRAND)


def category_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the category changelog by creating categories that do not exist and forwarding deletes.

    The key is ``name:parent``, and the parent does not need to exist. Writes and returns
    ``category_changelog``.
    """
    return _write_reference_changelog(spark, source, output, CATEGORY)


def product_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the product changelog: validate and embed references, then create, update or delete.

    A product whose brand or category does not exist on arrival is dropped without retry. One
    command can both update the id it specifies and create the id derived from its name and brand.
    Writes and returns ``product_changelog``.
    """
    changes = apply_commands(read_commands(spark, source))[PRODUCT]
    published = OutputFolder(spark, output).publish("product_changelog", changes)
    return published.select(
        "seq", "record_key", tombstone_flag(), *flat_fields(PRODUCT, PRODUCT_FIELDS)
    )


def current_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the live brands, categories and products after applying all commands.

    Overwrites ``<entity>_table`` and returns the products. Each product keeps the brand and
    category embedded by its latest change, even if they have since been deleted.
    """
    changes = apply_commands(read_commands(spark, source))
    snapshots = {entity: live_rows(log) for entity, log in changes.items()}
    products = OutputFolder(spark, output).publish_per_entity("table", snapshots)[
        PRODUCT
    ]
    return products.select(
        col("record_key").alias("product_id"),
        col("seq").alias("last_seq"),
        *flat_fields(PRODUCT, PRODUCT_FIELDS),
    )


def enrich_products(spark: SparkSession, source: str) -> DataFrame:
    """Return product commands whose references exist on arrival, with those records embedded.

    Commands of any status are checked. ``brand_seq`` and ``category_seq`` identify the changes
    that created the embedded records.
    """
    commands = read_commands(spark, source)
    return enrich(commands[PRODUCT], apply_reference_commands(commands)).select(
        "seq",
        col("stored_brand.seq").alias("brand_seq"),
        col("stored_category.seq").alias("category_seq"),
        *flat_fields(PRODUCT),
    )


def command_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Record the outcome of every command, including the reason if it was dropped.

    The service does not respond to producers, so this is the only record of no-op commands.
    Writes and returns ``command_audit``; see `audit_commands` for the possible outcomes.
    """
    audit = audit_commands(read_commands(spark, source))
    return OutputFolder(spark, output).publish("command_audit", audit).drop("ts")


def restore_state(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the current brand, category and product tables from their stored changelogs.

    Keeps the latest change per key by ``seq``, unless it is a tombstone. Writes
    ``<entity>_table`` with nested payloads and returns the union of the three tables.
    """
    snapshots = {
        entity: live_rows(log) for entity, log in read_changelogs(spark, source).items()
    }
    tables = OutputFolder(spark, output).publish_per_entity("table", snapshots)
    return flatten(tables, "record_key", "seq", "ts")


def catalog_table_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the stored product table, then merge the changes from new commands into it.

    The merged ``product_table`` replaces the previous version only once fully written. Returns it
    as read back; ``merge_action`` indicates whether a product was kept, replaced or inserted.
    """
    folder = OutputFolder(spark, output)
    changelogs = read_changelogs(spark, source)
    product_table = folder.publish("product_table", live_rows(changelogs[PRODUCT]))
    initial_state = {**build_initial_state(changelogs), PRODUCT: product_table}
    changes = apply_commands(read_commands(spark, source), initial_state)[PRODUCT]
    merged = folder.publish("product_table", merge_into(product_table, changes))
    return merged.select(
        "record_key", "merge_action", *flat_fields(PRODUCT, PRODUCT_FIELDS)
    )


def _write_reference_changelog(
    spark: SparkSession, source: str, output: str | None, entity: Entity
) -> DataFrame:
    changes = reference_changes(
        entity, read_table(spark, source, f"{entity.name}_commands")
    )
    published = OutputFolder(spark, output).publish(f"{entity.name}_changelog", changes)
    return published.select("seq", "record_key", tombstone_flag(), *flat_fields(entity))
