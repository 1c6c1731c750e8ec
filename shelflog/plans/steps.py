"""Step-by-step views of the service, for debugging the outcome of a command.

Each job returns the output of one processing step for all commands, starting from empty state
and using the same operators as the service itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, create_map, explode, isnotnull, lit

from shelflog.functions import keys
from shelflog.functions.records import (
    flat_fields,
    has_payload,
    is_pending,
    is_tombstone,
)
from shelflog.model import BRAND, CATEGORY, CREATED, PRODUCT, UPDATED, Entity, stack
from shelflog.operators import audit, enrichment, products
from shelflog.operators.references import (
    with_target_key,
    reference_changes,
    with_stored_version,
)
from shelflog.operators.service import apply_commands, apply_reference_commands
from shelflog.plans.layout import flatten_changes, flatten
from shelflog.sources.tables import read_commands, read_table


def all_commands(spark: SparkSession, source: str) -> DataFrame:
    """Return all commands from the three command logs, as received."""
    payload_flag = has_payload().alias("has_payload")
    return flatten(
        read_commands(spark, source), "seq", "ts", "record_key", payload_flag
    )


def payload_commands(spark: SparkSession, source: str) -> DataFrame:
    """Return the commands that have a payload, regardless of their key."""
    return _filter_commands(spark, source, has_payload())


def pending_commands(spark: SparkSession, source: str) -> DataFrame:
    """Return the commands with status ``PENDING``, which request a change."""
    return _filter_commands(spark, source, is_pending())


def tombstone_commands(spark: SparkSession, source: str) -> DataFrame:
    """Return the commands that delete a key."""
    return _filter_commands(spark, source, is_tombstone()).select(
        "entity", "seq", "record_key"
    )


def addressed_brands(spark: SparkSession, source: str) -> DataFrame:
    """Return the target key of each brand command alongside its original key."""
    return _select_target_keys(spark, source, BRAND)


def addressed_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return the target key of each category command alongside its original key."""
    return _select_target_keys(spark, source, CATEGORY)


def addressed_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the id each product command would update or delete, alongside its original key."""
    return _select_target_keys(spark, source, PRODUCT)


def product_reference_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the brand and category keys that each product command references."""
    products_df = _read_sent_products(spark, source).withColumns(keys.reference_keys())
    return products_df.select("seq", "brand_key", "category_key")


def joined_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the colon-separated composite key of each incoming category and product."""
    key_suffix_cols = {CATEGORY: "payload.parent", PRODUCT: "payload.brand.name"}
    keys_by_entity = {
        entity: log.where(has_payload()).select(
            "seq",
            keys.composite_key("payload.name", key_suffix_cols[entity]).alias(
                "joined_key"
            ),
        )
        for entity, log in read_commands(spark, source, key_suffix_cols).items()
    }
    return stack(keys_by_entity)


def derived_product_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the id derived by hashing each incoming product's name and brand."""
    return _read_sent_products(spark, source).select(
        "seq",
        *flat_fields(PRODUCT, ("name", "brand_name")),
        keys.derive_product_id().alias("derived_id"),
    )


def sent_product_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return all fields of each incoming product, including its nested brand and category."""
    return _read_sent_products(spark, source).select("seq", *flat_fields(PRODUCT))


def brand_lookups(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored version of each incoming brand, falling back to its own payload."""
    return _lookup_references(spark, source, BRAND)


def category_lookups(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored version of each incoming category, falling back to its own payload."""
    return _lookup_references(spark, source, CATEGORY)


def created_references(spark: SparkSession, source: str) -> DataFrame:
    """Return the brands and categories that are created."""
    changes = apply_reference_commands(read_commands(spark, source, (BRAND, CATEGORY)))
    created = {entity: df.where(has_payload()) for entity, df in changes.items()}
    return flatten(
        created, "seq", "record_key", fields=("name", "picture", "parent", "status")
    )


def products_with_brand(spark: SparkSession, source: str) -> DataFrame:
    """Return incoming products whose brand exists on arrival, enriched with that brand."""
    return _with_reference(spark, source, BRAND)


def products_with_category(spark: SparkSession, source: str) -> DataFrame:
    """Return incoming products whose category exists on arrival, enriched with that category."""
    return _with_reference(spark, source, CATEGORY)


def product_attempts(spark: SparkSession, source: str) -> DataFrame:
    """Explode each valid product command into an update attempt and a create attempt."""
    ids = {"update": keys.product_key("payload"), "create": keys.derive_product_id()}
    attempt_map = create_map(
        *[col for attempt, key in ids.items() for col in (lit(attempt), key)]
    )
    exploded = explode(attempt_map).alias("attempt", "record_key")
    return _valid_products(spark, source).select("seq", exploded, *_attempt_fields())


def creation_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the id that each valid product command attempts to create."""
    valid_df = _valid_products(spark, source)
    return valid_df.select(
        "seq", keys.derive_product_id().alias("record_key"), *_attempt_fields()
    )


def attempt_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return all update and create attempts; failed attempts have status ``REJECTED``."""
    return _evaluate_product_attempts(spark, source).drop("accepted")


def updates_of_present(spark: SparkSession, source: str) -> DataFrame:
    """Return the update attempts whose id exists on arrival."""
    updates_df = _evaluate_product_attempts(spark, source).where(
        "accepted AND attempt = 'update'"
    )
    return updates_df.drop("accepted", "attempt")


def creations_of_absent(spark: SparkSession, source: str) -> DataFrame:
    """Return the create attempts whose derived id does not exist on arrival."""
    creates_df = _evaluate_product_attempts(spark, source).where(
        "accepted AND attempt = 'create'"
    )
    return creates_df.drop("accepted", "attempt")


def assigned_product_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the original id and the assigned id of each created product."""
    commands = read_commands(spark, source)
    products_df = products.select_rule_fields(commands[PRODUCT]).withColumn(
        "sent_id", F.col("payload.id")
    )
    changes_df = apply_commands({**commands, PRODUCT: products_df})[PRODUCT]
    created_df = changes_df.where(F.col("payload.status") == CREATED)
    return created_df.select("seq", "sent_id", "payload.id", "payload.status")


def created_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the changes that create a product."""
    return _product_changes(spark, source, CREATED)


def updated_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the changes that update a product."""
    return _product_changes(spark, source, UPDATED)


def merged_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the union of all creates, updates and deletes, without writing any output."""
    return flatten_changes(apply_commands(read_commands(spark, source)))


def _filter_commands(spark: SparkSession, source: str, condition: Column) -> DataFrame:
    filtered = {
        entity: log.where(condition)
        for entity, log in read_commands(spark, source).items()
    }
    return flatten(filtered, "seq", "record_key")


def _read_sent_products(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "product_commands").where(has_payload())


def _select_target_keys(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    commands_df = read_table(spark, source, f"{entity.name}_commands")
    keyed_df = with_target_key(
        entity, commands_df.withColumn("sent_key", F.col("record_key"))
    )
    return keyed_df.select("seq", "sent_key", "record_key")


def _lookup_references(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    with_stored_df = with_stored_version(
        entity, read_table(spark, source, f"{entity.name}_commands")
    )
    resolved_df = with_stored_df.where(has_payload()).withColumn(
        "winner", coalesce("stored.payload", "payload")
    )
    stored_seq = F.col("stored.seq").alias("stored_seq")
    return resolved_df.select(
        "seq", "record_key", stored_seq, *flat_fields(entity, payload="winner")
    )


def _with_reference(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    commands = read_commands(spark, source, (entity, PRODUCT))
    changes_df = reference_changes(entity, commands[entity])
    joined_df = enrichment.with_references(
        commands[PRODUCT].where(has_payload()), {entity: changes_df}
    )
    matched_df = joined_df.where(isnotnull(f"stored_{entity.name}.payload"))
    enriched_df = matched_df.withColumn(
        "payload", enrichment.embedded_payload([entity])
    )
    return enriched_df.select("seq", *flat_fields(PRODUCT))


def _valid_products(spark: SparkSession, source: str) -> DataFrame:
    commands = read_commands(spark, source)
    products_df = products.select_rule_fields(commands[PRODUCT])
    return enrichment.valid_products(products_df, apply_reference_commands(commands))


def _evaluate_product_attempts(spark: SparkSession, source: str) -> DataFrame:
    commands = read_commands(spark, source)
    products_df = products.select_rule_fields(commands[PRODUCT])
    attempts_df = audit.verdicts(products_df, apply_reference_commands(commands))
    return attempts_df.select(
        "seq", "attempt", "record_key", *_attempt_fields(), "accepted"
    )


def _attempt_fields() -> list[Column]:
    return flat_fields(PRODUCT, ("name", "brand_name", "status"))


def _product_changes(spark: SparkSession, source: str, status: str) -> DataFrame:
    changes_df = apply_commands(read_commands(spark, source))[PRODUCT]
    filtered_df = changes_df.where(F.col("payload.status") == status)
    return filtered_df.select("seq", "record_key", *flat_fields(PRODUCT))
