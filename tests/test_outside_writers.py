"""Tests for commands that arrive while external producers write directly to the changelogs."""

import pytest

from shelflog import BRAND, CATEGORY, ENTITIES, PRODUCT, apply_commands
from shelflog.operators.service import build_initial_state
from shelflog.operators.wire import UndecodableRecord
from shelflog.plans.wire import catalog_shared_topics, catalog_wire_service
from shelflog.sources.output import OutputFolder
from tests.builders import (
    RandomTableGenerator,
    brand,
    category,
    create_log_df,
    product,
    product_id,
    kafka_record,
    build_changelog,
    encode_payload,
    write_tables,
)
from tests.model import CatalogModel, RowsByEntity, get_entity_logs
from tests.support import PLAN_CONFIGS, assert_same_rows, create_session, collect_tuples


def renumber_logs(logs: RowsByEntity, parity: int) -> RowsByEntity:
    return {
        e: [r | {"seq": 2 * r["seq"] + parity} for r in rows]
        for e, rows in logs.items()
    }


@pytest.mark.parametrize(
    "plan, resumes", [("plain", False), ("broadcast", True), ("shuffled", True)]
)
def test_interleaved_changes_match_reference_model(spark, messy_tables, plan, resumes):
    session = create_session(spark, PLAN_CONFIGS[plan])
    generator = RandomTableGenerator(seed=2)
    commands = renumber_logs(get_entity_logs(messy_tables, "commands"), 0)
    external_changes = renumber_logs(
        {entity: generator.changelog(entity, 200) for entity in ENTITIES}, 1
    )
    changelogs = get_entity_logs(messy_tables, "changelog") if resumes else None

    def create_log_dfs(logs: RowsByEntity):
        return {
            entity: create_log_df(session, entity, rows)
            for entity, rows in logs.items()
        }

    state = changelogs and build_initial_state(create_log_dfs(changelogs))
    actual = apply_commands(
        create_log_dfs(commands), state, outside=create_log_dfs(external_changes)
    )
    expected = CatalogModel(changelogs).apply(commands, external_changes)
    without_external = CatalogModel(changelogs).apply(commands)
    for entity in ENTITIES:
        assert expected[entity] != without_external[entity]
        assert_same_rows(actual[entity], expected[entity])


@pytest.mark.parametrize("plan", ["plain", "shuffled"])
def test_commands_see_earlier_external_writes(spark, tmp_path, output, plan):
    key = product_id("Sencha", "Alder")
    sencha = encode_payload(PRODUCT, product("Sencha", id=key))
    command_records = [
        kafka_record("in-products", minute, sencha, minute=minute)
        for minute in (0, 10, 20, 30, 40)
    ]
    old_brand, new_brand = (
        encode_payload(BRAND, brand("Alder", picture, "CREATED"))
        for picture in ("old", "new")
    )
    external_records = [
        kafka_record("brands", 1, old_brand, b"Alder", minute=10),
        kafka_record("brands", 2, new_brand, b"Alder", minute=15),
        kafka_record("brands", 3, old_brand, key=None, minute=16),
        # A deliberately corrupt value that must not be treated as a tombstone.
        kafka_record("brands", 4, b"", b"Alder", minute=17),
        kafka_record("products", 1, None, key.encode(), minute=25),
        kafka_record("brands", 7, None, b"Birch", minute=35),
        # Earlier timestamp but a higher offset than the previous record in its partition.
        kafka_record("brands", 8, None, b"Alder", minute=1),
    ]
    category_changelog = build_changelog(CATEGORY, [category("Tea")])
    tables = {
        "wire_records": command_records,
        "outside_records": external_records * 2,
        "category_changelog": category_changelog,
    }
    source = write_tables(tmp_path / "source", **tables)
    session = create_session(spark, PLAN_CONFIGS[plan])

    result_df = catalog_shared_topics(session, source, output)
    assert collect_tuples(
        result_df, "log_offset", "topic", "record_key", "status", "brand_picture"
    ) == [
        (10, "products", key, "CREATED", "old"),
        (20, "products", key, "UPDATED", "new"),
        (30, "products", key, "CREATED", "new"),
    ]
    quarantine_df = OutputFolder(spark, output).table("quarantine").read()
    assert collect_tuples(quarantine_df, "topic", "log_offset", "reason") == [
        ("brands", 4, "bad_header")
    ]
    with pytest.raises(UndecodableRecord, match="topic brands"):
        catalog_shared_topics(session, source, strict=True)


def test_matches_wire_service_without_external_writes_or_state(
    spark, messy_tables, tmp_path
):
    source = write_tables(tmp_path, wire_records=messy_tables["wire_records"])
    assert_same_rows(
        catalog_shared_topics(spark, source), catalog_wire_service(spark, source)
    )
