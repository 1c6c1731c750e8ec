"""Tests for the service's rules, using handwritten commands and the row-by-row reference model."""

import pytest
from pyspark.sql.functions import expr, lit

from shelflog import (
    BRAND,
    CATEGORY,
    ENTITIES,
    PRODUCT,
    apply_commands,
    audit_commands,
    live_rows,
)
from shelflog.functions.keys import name_uuid, product_id_for
from shelflog.operators.service import build_initial_state
from tests.builders import (
    RandomTableGenerator,
    brand,
    category,
    create_log_df,
    product,
    product_id,
    row,
)
from tests.model import CatalogModel, get_entity_logs
from tests.support import assert_same_rows, collect_rows, collect_tuples

SENCHA, MATCHA, SENCHA_XL = (
    product_id(n, "Alder") for n in ("Sencha", "Matcha", "Sencha XL")
)
FIG_JAM_ID = product_id("Fig Jam", "Birch")

# Commands in arrival order, as (entity, payload or key to delete, expected outcome).
COMMAND_SCENARIO = [
    (BRAND, brand("Alder", "first.png"), "created"),
    (CATEGORY, category("Tea"), "created"),
    (CATEGORY, category("Green", "Unknown"), "created"),
    (PRODUCT, product("Sencha", price_cents=450), "created"),
    (PRODUCT, product("Matcha"), "created"),
    (PRODUCT, product("Fig Jam", "Birch"), "unknown_brand"),
    (BRAND, brand("Birch", status="CREATED"), "not_pending"),
    (BRAND, brand("Birch"), "created"),
    (BRAND, brand("Alder", "second.png"), "duplicate"),
    (CATEGORY, category("Tea", None), "duplicate"),
    (PRODUCT, product("Fig Jam", "Birch", id="foreign"), "created"),
    (PRODUCT, product("Sencha", "Alder", "Green", "Unknown"), "duplicate"),
    (PRODUCT, product("Sencha", "Alder", "Green", "Unknown", id=SENCHA), "updated"),
    (PRODUCT, product("Sencha XL", id=SENCHA), "updated_and_created"),
    (PRODUCT, product("Matcha", "Alder", "Green", id=MATCHA), "unknown_category"),
    (PRODUCT, product("Matcha", id=MATCHA, status=None), "not_pending"),
    (PRODUCT, MATCHA, "deleted"),
    (PRODUCT, product("Matcha", id=MATCHA), "created"),
    (BRAND, "Birch", "deleted"),
    (PRODUCT, product("Fig Jam", "Birch", id=FIG_JAM_ID), "unknown_brand"),
    (CATEGORY, "Tea", "deleted_absent"),
    (PRODUCT, None, "empty"),
    (PRODUCT, MATCHA, "deleted"),
]


def create_log_dfs(spark, rows: dict) -> dict:
    return {
        entity: create_log_df(spark, entity, rows.get(entity, []))
        for entity in ENTITIES
    }


@pytest.fixture
def story(spark) -> dict:
    rows = {entity: [] for entity in ENTITIES}
    for seq, (entity, command, _) in enumerate(COMMAND_SCENARIO):
        rows[entity].append(
            row(seq, command) if isinstance(command, dict) else row(seq, key=command)
        )
    return create_log_dfs(spark, rows)


def test_audit_reports_expected_outcome_for_each_command(story):
    expected = [(seq, outcome) for seq, (*_, outcome) in enumerate(COMMAND_SCENARIO)]
    assert collect_tuples(audit_commands(story), "seq", "outcome") == expected


def test_products_keep_embedded_references_and_updates_replace_full_payload(story):
    products_df = live_rows(apply_commands(story)[PRODUCT]).select(
        "record_key", "payload.*"
    )
    assert collect_tuples(
        products_df, "id", "name", "brand.picture", "price_cents", "status"
    ) == sorted(
        [
            (SENCHA, "Sencha XL", "first.png", None, "UPDATED"),
            (SENCHA_XL, "Sencha XL", "first.png", None, "CREATED"),
            (FIG_JAM_ID, "Fig Jam", None, None, "CREATED"),
        ]
    )


def test_references_are_applied_before_products_with_same_seq(any_plan):
    commands = {
        BRAND: [row(1, brand("Alder")), row(2, key="Alder")],
        CATEGORY: [row(1, category("Tea"))],
        PRODUCT: [row(1, product("Sencha")), row(2, product("Matcha"))],
    }
    changes = apply_commands(create_log_dfs(any_plan, commands))
    assert collect_tuples(changes[PRODUCT], "record_key") == [(SENCHA,)]


def test_stored_pending_brand_is_created_regardless_of_command_status(spark):
    state = build_initial_state(
        create_log_dfs(spark, {BRAND: [row(9, brand("Alder", "stored.png"), "Alder")]})
    )
    commands = [row(1, brand("Alder", "sent.png", "UPDATED")), row(2, brand("Alder"))]
    changes = apply_commands(create_log_dfs(spark, {BRAND: commands}), state)
    assert collect_rows(changes[BRAND]) == [
        row(1, brand("Alder", "stored.png", "CREATED"), "Alder")
    ]


def test_externally_written_rows_are_looked_up_by_stored_key(any_plan):
    changelogs = {
        BRAND: [row(1, brand("Elm", status=None), "Alder")],
        CATEGORY: [row(1, category("Tea", status="CREATED"), "Tea:")],
        PRODUCT: [row(1, product("Nameless"), "")],
    }
    commands = create_log_dfs(any_plan, {PRODUCT: [row(0, product("Sencha"))]})
    changes = apply_commands(
        commands, build_initial_state(create_log_dfs(any_plan, changelogs))
    )
    created_id = product_id("Sencha", "Elm")
    assert collect_tuples(
        changes[PRODUCT], "record_key", "payload.id", "payload.status"
    ) == [
        ("", None, "UPDATED"),
        (created_id, created_id, "CREATED"),
    ]


def test_extra_fields_and_columns_are_passed_through(story):
    extra = expr("map('sizes', array(seq))")
    commands = {
        entity: df.withColumns(
            {"payload": df.payload.withField("extra", extra), "via": -df.seq}
        )
        for entity, df in story.items()
    }
    first_change = apply_commands(commands)[PRODUCT].orderBy("seq").first()
    assert first_change.via == -3
    assert first_change.payload.extra == {"sizes": [3]}
    assert first_change.payload.brand.extra == {"sizes": [0]}


@pytest.mark.parametrize("seed, resumed", [(2, False), (3, True)])
def test_changes_match_reference_model_on_random_logs(any_plan, seed, resumed):
    tables = RandomTableGenerator(seed).all()
    commands = get_entity_logs(tables, "commands")
    changelogs = get_entity_logs(tables, "changelog") if resumed else None
    state = changelogs and build_initial_state(create_log_dfs(any_plan, changelogs))
    changes = apply_commands(create_log_dfs(any_plan, commands), state)
    for entity, expected in CatalogModel(changelogs).apply(commands).items():
        assert_same_rows(changes[entity], expected)


def test_ids_are_version_3_uuids_of_name_and_brand(spark):
    pairs = [
        (None, None),
        ("", "a:b"),
        ("Piña", "茶🍵"),
        *[(str(n), "Alder") for n in range(200)],
    ]
    df = spark.createDataFrame(pairs, "name string, brand string")
    ids = df.select(product_id_for("name", "brand")).collect()
    assert [actual_id for (actual_id,) in ids] == [product_id(*pair) for pair in pairs]
    assert (
        df.select(name_uuid(lit(":"))).first()[0]
        == "853ae90f-0351-324b-973e-a615e6487517"
    )
