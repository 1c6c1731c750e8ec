"""Merge a brand's spelling variants. Product ids include the brand, so products are rekeyed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelflog.functions.keys import brand_key, product_id_for, reference_keys
from shelflog.functions.records import flat_fields
from shelflog.model import BRAND, CATEGORY, PENDING, PRODUCT, Logs, union_all
from shelflog.operators.changelog import live_keys, live_values
from shelflog.operators.joins import lookup_join
from shelflog.operators.similarity import find_spelling_variants
from shelflog.runtime import materialize, materialize_if_expensive

_MOVED_FIELDS = (
    "name",
    "category_name",
    "category_parent",
    "price_cents",
    "description",
)


def find_brand_variants(changelogs: Logs) -> DataFrame:
    """Map each variant ``brand_key`` to its ``preferred_key`` and that brand's stored name."""
    names = live_values(changelogs[BRAND], preferred_name=brand_key("payload"))
    spellings = find_spelling_variants(changelogs[BRAND], changelogs[PRODUCT])
    variants = spellings.where("brand_key <> preferred_key").select(
        "brand_key", "preferred_key"
    )
    preferred = names.selectExpr("record_key AS preferred_key", "preferred_name")
    return materialize(lookup_join(variants, preferred, ["preferred_key"], "brand_key"))


def plan_product_moves(variants: DataFrame, changelogs: Logs) -> DataFrame:
    """Return each live product of a variant brand with its ``seq``, ``new_id`` and ``action``."""
    products = materialize_if_expensive(
        live_values(changelogs[PRODUCT], name=col("payload.name"), **reference_keys())
    )
    categories = live_keys(changelogs[CATEGORY], "category_key").withColumn(
        "can_move", lit(True)
    )
    affected = lookup_join(products, variants, ["brand_key"], "record_key")
    affected = lookup_join(affected, categories, ["category_key"], "record_key", "left")
    affected = materialize(
        affected.withColumn("new_id", product_id_for("name", "preferred_name"))
    )

    movable = affected.where("can_move")
    retained_ids = products.join(movable, "record_key", "left_anti").selectExpr(
        "record_key AS new_id"
    )
    latest_per_id = movable.groupBy("new_id").agg(F.max("seq").alias("moving_seq"))
    available_ids = latest_per_id.join(retained_ids, "new_id", "left_anti")
    action = expr(
        "if(can_move, if(seq = moving_seq, 'moved', 'merged'), 'blocked') AS action"
    )
    return lookup_join(
        affected, available_ids, ["new_id"], "record_key", "left"
    ).select("seq", "record_key", "brand_key", "preferred_key", "new_id", action)


def build_merge_commands(
    variants: DataFrame, moves: DataFrame, changelog: DataFrame
) -> DataFrame:
    """Build the flat commands that apply the moves, to be sent in ``step``, ``subject`` order.

    Product deletes come first because a moved product may reuse another product's id.
    """
    product_deletes = moves.where("action <> 'blocked'").selectExpr(
        "1 AS step", "'product' AS entity", "record_key AS subject", "record_key"
    )
    moved = moves.where("action = 'moved'").selectExpr(
        "seq",
        "2 AS step",
        "'product' AS entity",
        "new_id AS subject",
        "preferred_key AS brand_name",
        f"'{PENDING}' AS status",
    )
    payloads = changelog.select("seq", *flat_fields(PRODUCT, _MOVED_FIELDS))
    referenced_brands = moves.where("action = 'blocked'").select("brand_key").distinct()
    brand_deletes = variants.join(
        referenced_brands, "brand_key", "left_anti"
    ).selectExpr(
        "3 AS step",
        "'brand' AS entity",
        "brand_key AS subject",
        "brand_key AS record_key",
    )
    return union_all(
        product_deletes,
        lookup_join(payloads, moved, ["seq"], "seq").drop("seq"),
        brand_deletes,
    )
