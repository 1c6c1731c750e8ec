"""Migrate a JSON Lines export whose products, brands and categories are linked by numeric id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    trim,
    try_parse_json,
    when,
)

from shelflog.functions.json import (
    CHECKSUM_FIELD,
    has_json_field,
    json_checksum,
    wrap_with_checksum,
    get_typed_field,
)
from shelflog.functions.keys import null_to_empty
from shelflog.model import PENDING, union_all
from shelflog.operators.changelog import last_changes
from shelflog.operators.joins import lookup_join
from shelflog.runtime import (
    repartition_for_parallelism,
    materialize,
    materialize_if_expensive,
)
from shelflog.settings import session_setting

# Maps each parsed column to its JSON path and data type.
JSON_FIELDS = {
    "source_id": ("id", "bigint"),
    "name": ("name", "string"),
    "picture": ("picture", "string"),
    "parent_id": ("parent", "bigint"),
    "brand_id": ("brand.id", "bigint"),
    "category_id": ("category.id", "bigint"),
}
# The columns that apply to each entity type.
FIELDS_BY_ENTITY = {
    "brand": ("source_id", "name", "picture"),
    "category": ("source_id", "name", "parent_id"),
    "product": ("source_id", "name", "brand_id", "category_id"),
}
ROOT_PARENT_ID = -1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into its ``shape`` and that shape's typed columns.

    The shape is an entity name, inferred from the fields present, or else ``malformed``,
    ``no_id`` or ``unknown``; only those invalid lines keep their ``line_text``. A field of the
    wrong JSON type is read as null, and duplicate keys use the last value. Materializes the result.
    """

    def has_field(path: str) -> Column:
        return has_json_field("elements", f"$[0].{path}")

    def extract_field(column: str) -> Column:
        path, data_type = JSON_FIELDS[column]
        return get_typed_field("elements", f"$[0].{path}", data_type)

    def extract_if_applicable(column: str) -> Column:
        shapes = [
            shape for shape, columns in FIELDS_BY_ENTITY.items() if column in columns
        ]
        return when(col("shape").isin(shapes), extract_field(column)).alias(column)

    checksum_matches = json_checksum("line_text").eqNullSafe(
        get_typed_field("elements", f"$[1].{CHECKSUM_FIELD}", "bigint")
    )
    shape = (
        when(~checksum_matches | ~col("line_text").rlike(r"^\s*\{"), "malformed")
        .when(extract_field("source_id").isNull(), "no_id")
        .when(has_field("brand") | has_field("category"), "product")
        .when(has_field("parent"), "category")
        .when(has_field("picture"), "brand")
        .otherwise("unknown")
    )
    invalid_text = when(~col("shape").isin(*FIELDS_BY_ENTITY), col("line_text")).alias(
        "line_text"
    )
    with session_setting(
        lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return materialize(
            repartition_for_parallelism(lines.where(trim("line_text") != ""), "line_no")
            .withColumn("elements", try_parse_json(wrap_with_checksum("line_text")))
            .withColumn("shape", shape)
            .select(
                "line_no",
                invalid_text,
                "shape",
                *map(extract_if_applicable, JSON_FIELDS),
            )
        )


def resolve_ids(parsed: DataFrame) -> DataFrame:
    """Resolve numeric foreign keys to names, keeping the last line per entity and id.

    Returns one flat pending row per ``entity`` and ``source_id``. ``resolved`` is false for a
    category whose parent is missing and for a product without its brand or a resolved category.
    """
    entities = parsed.drop("line_text").where(isnotnull("source_id"))
    latest = materialize_if_expensive(
        last_changes(entities, keys=("shape", "source_id"), order="line_no")
        .withColumnRenamed("shape", "entity")
        .withColumn("name", null_to_empty("name"))
    )
    brands, categories, products = (
        latest.where(col("entity") == shape) for shape in FIELDS_BY_ENTITY
    )

    def join_by_id(
        df: DataFrame, targets: DataFrame, join_key: str, *exprs: str
    ) -> DataFrame:
        lookup = targets.selectExpr(f"source_id AS {join_key}", *exprs)
        return lookup_join(df, lookup, [join_key], "source_id", "left")

    is_root = coalesce("parent_id", lit(ROOT_PARENT_ID)) == ROOT_PARENT_ID
    categories = join_by_id(
        categories, categories, "parent_id", "name AS parent"
    ).withColumn("parent", when(is_root, "").otherwise(col("parent")))
    products = join_by_id(products, brands, "brand_id", "name AS brand_name")
    products = join_by_id(
        products,
        categories,
        "category_id",
        "name AS category_name",
        "parent AS category_parent",
    )
    return union_all(
        brands.withColumn("resolved", lit(True)),
        categories.withColumn("resolved", isnotnull("parent")),
        products.withColumn(
            "resolved", isnotnull("brand_name") & isnotnull("category_parent")
        ),
    ).withColumn("status", lit(PENDING))
