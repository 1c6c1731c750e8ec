"""Ingestion jobs for JSON exports, seller feeds, retired keys and product master data.

Jobs that write commands number them from ``first_seq``. A running catalog applies them after all
existing commands, regardless of their sequence numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shelflog.catalog import Catalog
from shelflog.functions.keys import derive_product_id
from shelflog.functions.records import flat_fields
from shelflog.model import ENTITIES, PRODUCT, schemas_of
from shelflog.operators import exports, feeds
from shelflog.operators.commands import as_command_logs, entity_rank
from shelflog.operators.ordered import number_rows
from shelflog.plans.layout import flatten, tombstone_flag
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import read_changelogs, read_table

_REFERENCE_NAMES = ("brand_name", "category_name", "category_parent")


def load_json_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load a mixed JSON Lines export into one typed table per entity, quarantining invalid lines.

    Each line is classified as a brand, category or product by its JSON keys. Writes valid lines
    to ``<entity>_lines`` and the rest, with their raw text, to ``quarantine``. Returns one row
    per non-blank line.
    """
    parsed = exports.parse_lines(read_table(spark, source, "catalog_lines"))
    shape = col("shape")
    tables = {
        f"{name}_lines": parsed.where(shape == name).select("line_no", *columns)
        for name, columns in exports.FIELDS_BY_ENTITY.items()
    }
    invalid = parsed.where(~shape.isin(*exports.FIELDS_BY_ENTITY)).select(
        "line_no", "shape", "line_text"
    )
    OutputFolder(spark, output).publish_all(tables | {"quarantine": invalid})
    return parsed.drop("line_text")


def json_lines_to_commands(
    spark: SparkSession, source: str, output: str | None = None, first_seq: int = 1
) -> DataFrame:
    """Convert an export with numeric foreign keys into commands that reference entities by name.

    Writes ``<entity>_commands``, ordering brands and categories before dependent products.
    Rows with unresolved references go to ``quarantine``. Returns the resolved rows.
    """
    records = exports.resolve_ids(
        exports.parse_lines(read_table(spark, source, "catalog_lines"))
    )
    sort_keys = [desc("resolved"), entity_rank(ENTITIES), "source_id"]
    records = number_rows(records, "seq", sort_keys, first_seq)
    resolved = records.where("resolved")
    tables = {f"{e.name}_commands": log for e, log in as_command_logs(resolved).items()}
    unresolved = records.where("NOT resolved").drop("resolved", "seq", "status")
    OutputFolder(spark, output).publish_all(tables | {"quarantine": unresolved})
    return resolved.select(
        "entity", "source_id", "name", "picture", "parent", *_REFERENCE_NAMES, "status"
    )


def commands_from_table(
    spark: SparkSession, source: str, output: str | None = None, first_seq: int = 1
) -> DataFrame:
    """Generate pending product commands from a flat feed, followed by tombstones for retired keys.

    Redelivered rows are deduplicated. Validation is left to the service; use `feed_precheck` to
    predict the outcome. Writes ``<entity>_commands`` and returns the commands.
    """
    feed, retired_keys = (
        read_table(spark, source, name) for name in ("product_feed", "retired_keys")
    )
    logs = as_command_logs(feeds.build_bulk_commands(feed, retired_keys, first_seq))
    published = OutputFolder(spark, output).publish_per_entity("commands", logs)
    fields = ("name", *_REFERENCE_NAMES, "status", "price_cents")
    flattened = flatten(published, "seq", "record_key", tombstone_flag(), fields=fields)
    return flattened.select("seq", "entity", "record_key", "is_tombstone", *fields)


def bulk_load_parts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Bulk-load a parts table into an empty catalog, preserving extra columns as product fields.

    Parts are deduplicated by name and brand, keeping the smallest key; ``duplicates`` counts the
    dropped rows. Writes ``<entity>_changelog`` and returns the products.
    """
    parts = read_table(spark, source, "part")
    renames = {"p_name": "name", "p_brand": "brand_name", "p_type": "category_name"}
    master = parts.withColumnsRenamed(renames).withColumn("seq", col("p_partkey"))
    commands = feeds.build_master_commands(
        master, [c for c in parts.columns if c not in renames]
    )
    changes = Catalog(OutputFolder(spark, output), schemas_of(commands)).rebuild(
        commands
    )
    command_counts = (
        commands[PRODUCT].groupBy(derive_product_id().alias("record_key")).count()
    )
    created = changes[PRODUCT].join(command_counts, "record_key")
    return created.select(
        col("record_key").alias("product_id"),
        "payload.p_partkey",
        *flat_fields(PRODUCT, ("name", "brand_name", "category_name", "status")),
        "payload.p_size",
        "payload.p_retailprice",
        (col("count") - 1).alias("duplicates"),
    )


def feed_precheck(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run a seller feed: derive each row's product id and report whether it would be created.

    ``verdict`` is ``new`` or a rejection reason: ``unknown_brand``, ``unknown_category``,
    ``exists`` (already in the catalog) or ``repeated`` (duplicate in the feed). Writes nothing.
    """
    return feeds.precheck_feed(
        read_table(spark, source, "product_feed"), read_changelogs(spark, source)
    )


def feed_sync_commands(
    spark: SparkSession, source: str, output: str | None = None, first_seq: int = 1
) -> DataFrame:
    """Generate commands to sync the stored products with the sellers' full snapshot feed.

    A product missing from the feed is deleted only if its brand still appears in the feed.
    Writes ``product_commands`` and returns each product's ``action``: create, update or delete.
    """
    feed, changelog = (
        read_table(spark, source, t) for t in ("product_feed", "product_changelog")
    )
    actions = number_rows(
        feeds.plan_sync_actions(feed, changelog), "seq", start=first_seq
    )
    OutputFolder(spark, output).publish(
        "product_commands", feeds.build_sync_commands(actions)
    )
    return actions.select("product_id", "action", *feeds.FEED_FIELDS)
