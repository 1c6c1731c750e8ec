"""Reconcile flat seller feeds and external product master data with the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from shelflog.functions.keys import composite_key, null_to_empty, product_id_for
from shelflog.functions.records import is_distinct_from, field_paths
from shelflog.model import BRAND, CATEGORY, ENTITIES, PENDING, PRODUCT, Logs, union_all
from shelflog.operators.changelog import last_changes, live_keys, live_values
from shelflog.operators.commands import as_command_log
from shelflog.operators.joins import lookup_join
from shelflog.operators.ordered import look_back, nearest, number_rows

_TEXT_FIELDS = ("name", "brand_name", "category_name", "category_parent")
# The flat product fields that a feed provides.
FEED_FIELDS = (*_TEXT_FIELDS, "price_cents")


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Select ``row_id`` and the `FEED_FIELDS`, replacing null text with empty strings."""
    renamed = feed.withColumnRenamed("product_name", "name")
    return renamed.select("row_id", *FEED_FIELDS).fillna("", list(_TEXT_FIELDS))


def build_bulk_commands(
    feed: DataFrame, retired: DataFrame, first_seq: int = 1
) -> DataFrame:
    """Build numbered flat commands: a pending product per row, then a delete per retired key."""
    requests = normalize_feed(feed).withColumns(
        {"entity": lit(PRODUCT.name), "status": lit(PENDING)}
    )
    is_valid = isnotnull("record_key") & col("entity").isin([e.name for e in ENTITIES])
    deletes = retired.where(is_valid).select("entity", "record_key")
    order = [asc_nulls_last("row_id"), "entity", "record_key"]
    numbered = number_rows(
        union_all(requests, deletes).distinct(), "seq", order, first_seq
    )
    return numbered.drop("row_id")


def build_master_commands(master: DataFrame, extra_fields: list[str]) -> Logs:
    """Build commands that load a product master: brands and root categories, then products.

    ``master`` has ``seq``, ``name``, ``brand_name``, ``category_name`` and the ``extra_fields``,
    which are added to the product payload. Each brand or category takes the ``seq`` of its first
    product and is ordered before that product on the tie.
    """
    products = master.fillna("", ["name", "brand_name", "category_name"]).withColumns(
        {"category_parent": lit(""), "parent": lit(""), "status": lit(PENDING)}
    )

    def extract_references(name_col: str) -> DataFrame:
        grouped = products.groupBy(col(name_col).alias("name"), "parent", "status")
        return grouped.agg(F.min("seq").alias("seq"))

    return {
        BRAND: as_command_log(BRAND, extract_references("brand_name")),
        CATEGORY: as_command_log(CATEGORY, extract_references("category_name")),
        PRODUCT: as_command_log(PRODUCT, products, extra_fields),
    }


def precheck_feed(feed: DataFrame, changelogs: Logs) -> DataFrame:
    """Return each distinct feed row's keys, ``product_id`` and expected service ``verdict``."""
    rows = feed.select(
        "row_id",
        "product_name",
        null_to_empty("brand_name").alias("brand_key"),
        composite_key("category_name", "category_parent").alias("category_key"),
    ).distinct()
    brands = live_values(changelogs[BRAND], stored_brand=null_to_empty("payload.name"))
    brands = brands.selectExpr("record_key AS brand_key", "stored_brand")
    categories = live_keys(changelogs[CATEGORY], "category_key").withColumn(
        "known", lit(True)
    )
    rows = lookup_join(rows, brands, ["brand_key"], "row_id", "left")
    rows = lookup_join(rows, categories, ["category_key"], "row_id", "left")
    checked = rows.select(
        "row_id",
        "brand_key",
        "category_key",
        product_id_for("product_name", coalesce("stored_brand", "brand_key")).alias(
            "product_id"
        ),
        when(isnull("stored_brand"), "unknown_brand")
        .when(isnull("known"), "unknown_category")
        .alias("refusal"),
    )
    # Stored products have a null row_id, so they sort before feed rows with the same product_id.
    scanned = look_back(
        union_all(checked, live_keys(changelogs[PRODUCT], "product_id")),
        ["product_id"],
        ["row_id"],
        stored=nearest(when(isnull("row_id"), "exists")),
        listed=nearest(when(isnull("refusal"), "repeated")),
    )
    verdict = coalesce("refusal", "stored", "listed", lit("new"))
    return scanned.where(isnotnull("row_id")).select(
        "row_id", "brand_key", "category_key", "product_id", verdict.alias("verdict")
    )


def plan_sync_actions(feed: DataFrame, changelog: DataFrame) -> DataFrame:
    """Plan the creates, updates and deletes that sync stored products with full seller feeds.

    Deletes are limited to brands that occur in the feed. An update keeps the stored
    ``description``, which feeds do not provide.
    """
    feed_rows = normalize_feed(feed).withColumn(
        "record_key", product_id_for("name", "brand_name")
    )
    desired = last_changes(feed_rows, order="row_id")

    paths = field_paths(PRODUCT.payload)
    text_cols = [
        null_to_empty(f"payload.{paths[name]}").alias(name) for name in _TEXT_FIELDS
    ]
    stored = live_values(
        changelog,
        stored=struct(*text_cols, "payload.price_cents"),
        description=col("payload.description"),
    )
    stored = stored.withColumn("brand_key", col("stored.brand_name"))
    feed_brands = feed_rows.selectExpr(
        "brand_name AS brand_key", "true AS brand_listed"
    ).distinct()
    stored = lookup_join(stored, feed_brands, ["brand_key"], "record_key", "left")

    action = (
        when(isnull("stored"), "create")
        .when(isnull("row_id"), when(col("brand_listed"), "delete"))
        .when(is_distinct_from(struct(*FEED_FIELDS), "stored"), "update")
    )
    actions = desired.join(stored, "record_key", "full").select(
        col("record_key").alias("product_id"),
        action.alias("action"),
        *FEED_FIELDS,
        "description",
    )
    return actions.where(isnotnull("action"))


def build_sync_commands(actions: DataFrame) -> DataFrame:
    """Build the product command log from numbered `plan_sync_actions` output."""
    action = col("action")
    product_id = col("product_id")
    flat_commands = actions.withColumns(
        {
            "record_key": when(action == "delete", product_id),
            "id": when(action == "update", product_id),
            "status": lit(PENDING),
        }
    )
    return as_command_log(PRODUCT, flat_commands)
