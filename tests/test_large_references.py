"""Tests for the service's query plan when brands and categories are too large to broadcast."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit

from shelflog import BRAND, CATEGORY, PRODUCT, apply_commands
from shelflog.functions.keys import product_id_for
from shelflog.sources.tables import read_commands
from tests.builders import brand, category, create_log_df, product, product_id, row
from tests.support import (
    PLAN_CONFIGS,
    create_session,
    get_shuffle_schemas,
    collect_tuples,
)

REFERENCE_COMMANDS = {
    BRAND: [row(0, brand("Alder"))],
    CATEGORY: [row(0, category("Tea"))],
}


def apply_product_commands(spark, product_commands: list[dict]):
    session = create_session(spark, PLAN_CONFIGS["shuffled"])
    commands = REFERENCE_COMMANDS | {PRODUCT: product_commands}
    return apply_commands(
        {e: create_log_df(session, e, rows) for e, rows in commands.items()}
    )[PRODUCT]


def test_reference_lookups_do_not_shuffle_product_payloads(spark, messy_source):
    commands = read_commands(
        create_session(spark, PLAN_CONFIGS["shuffled"]), messy_source
    )
    schemas = get_shuffle_schemas(apply_commands(commands)[PRODUCT])
    assert sum(bool(re.search(r"\bts ", schema)) for schema in schemas) == 1
    assert not any(
        "brand_key" in schema and "id: STRING" in schema for schema in schemas
    )


def test_ids_with_colliding_hashes_are_processed_independently(spark):
    ids_df = spark.range(300_000).selectExpr("string(id) AS name")
    ids_df = ids_df.withColumn("id", product_id_for("name", lit("Alder")))
    names_by_hash_df = ids_df.groupBy(F.hash("id")).agg(
        collect_list("name").alias("names")
    )
    names = names_by_hash_df.where("size(names) = 2").first().names
    changes_df = apply_product_commands(
        spark, [row(seq, product(name)) for seq, name in enumerate(names * 2)]
    )
    assert collect_tuples(changes_df, "seq", "record_key") == [
        (seq, product_id(name, "Alder")) for seq, name in enumerate(names)
    ]


def test_commands_with_same_seq_resolve_references_independently(spark):
    payloads = [
        product("Sencha", "Alder", "Absent", price_cents=1),
        product("Sencha", price_cents=2),
    ]
    changes_df = apply_product_commands(
        spark, [row(1, payload) for payload in payloads * 2]
    )
    assert collect_tuples(
        changes_df, "payload.category.name", "payload.price_cents"
    ) == [("Tea", 2)]
