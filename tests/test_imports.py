"""Tests for JSON Lines parsing and for generated commands, which are applied to the catalog model."""

import json

import pytest

from shelflog import BRAND, CATEGORY, ENTITIES, PRODUCT
from shelflog.plans import hierarchy, imports, integrity, recovery, service
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import read_commands, read_table
from tests.builders import (
    brand,
    category,
    product,
    product_id,
    row,
    build_changelog,
    get_record_key,
    write_tables,
)
from tests.model import CatalogModel, get_entity_logs
from tests.support import collect_rows, collect_tuples

# Synthetic edge-case export lines, as (line, expected shape, expected values).
JSON_LINE_CASES = [
    (
        '{"id": 1, "name": "a\\u00e9\\n\\"", "picture": null}',
        "brand",
        {"name": 'aé\n"'},
    ),
    ('{"id": 1, "name": 5, "picture": ["x"], "extra": {}}', "brand", {}),
    ('\t{"id": 1, "parent": -1, "picture": "p"} ', "category", {"parent_id": -1}),
    ('{"id": 1, "parent": 2.0}', "category", {}),
    ('{"id": 1, "brand": null, "parent": 2}', "product", {}),
    ('{"id": 1, "brand": {"id": "2"}, "category": [{"id": 3}]}', "product", {}),
    (
        '{"id": 1, "brand": "{\\"id\\": 2}", "category": {"id": 3}}',
        "product",
        {"category_id": 3},
    ),
    ('{"id": "x", "id": 1, "brand": {"id": 2, "id": 3}}', "product", {"brand_id": 3}),
    (
        '{"id": 1, "name": "old", "name": null, "brand": {"id": 2}, "brand": 4}',
        "product",
        {},
    ),
    (
        '{"id": 9223372036854775807, "parent": null}',
        "category",
        {"source_id": 2**63 - 1},
    ),
    ('{"id": 1, "Picture": "p"}', "unknown", {}),
    *[
        (f'{{"id": {n}, "picture": ""}}', "no_id", {})
        for n in (2**63, "1.0", "1e2", '"1"', "true")
    ],
    ('{"ID": 1, "picture": ""}', "no_id", {}),
    *[
        (text, "malformed", {})
        for text in (
            '{"id": 1, "picture": ""} x',
            '{"id": 1, "picture": ""}, {"id": 2}',
            '{"id": 1, "picture": ""}, {"_seal": 0}]',
            '{"id": 1, "picture": "",}',
            '{"id": 1, "picture": NaN}',
            "{'id': 1, 'picture': ''}",
            '[{"id": 1, "picture": ""}]',
            '{"id": 1, "pict',
            "null",
            "\t",
        )
    ],
]
VALID_LINE = (
    '{"seq": 1, "ts": "2025-03-01T10:00:00", "record_key": "Elm", "payload": null}'
)


def read_output_commands(spark, output: str, entities=ENTITIES) -> dict:
    logs = read_commands(spark, output, entities)
    return {
        entity: collect_rows(logs[entity]) if entity in logs else []
        for entity in ENTITIES
    }


def test_json_lines_are_classified_and_parsed_to_typed_values(spark, tmp_path, output):
    texts = [text for text, _, _ in JSON_LINE_CASES] + [None, "", "   "]
    lines = [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(texts)
    ]
    parsed_df = imports.load_json_lines(
        spark, write_tables(tmp_path, catalog_lines=lines), output
    )
    for actual, (text, shape, values) in zip(
        collect_rows(parsed_df.orderBy("line_no")), JSON_LINE_CASES, strict=True
    ):
        id_field = {"source_id": 1} if shape in ("brand", "category", "product") else {}
        non_null = {name: value for name, value in actual.items() if value is not None}
        assert (
            non_null
            == {"line_no": actual["line_no"], "shape": shape} | id_field | values
        ), text

    quarantine_df = OutputFolder(spark, output).table("quarantine").read()
    invalid_lines = [
        (text,)
        for text, shape, _ in JSON_LINE_CASES
        if shape in ("malformed", "no_id", "unknown")
    ]
    assert collect_tuples(quarantine_df, "line_text") == sorted(invalid_lines)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_reads_commands_from_json_lines(spark, tmp_path):
    create_command = json.loads(VALID_LINE) | {
        "seq": 2,
        "payload": brand("Elm"),
        "comment": "ignored",
    }
    (tmp_path / "brand_commands.jsonl").write_text(
        f"{VALID_LINE}\n\n{json.dumps(create_command)}\n"
    )
    changes_df = service.brand_changes(spark, str(tmp_path))
    assert collect_tuples(changes_df, "seq", "is_tombstone") == [(1, True), (2, False)]


# Deliberately malformed lines that a permissive parser would misread as deletes.
@pytest.mark.parametrize(
    "line",
    [
        VALID_LINE[:-5],
        VALID_LINE + " trailing",
        VALID_LINE + "]",
        VALID_LINE.replace("null", '"text"'),
        VALID_LINE.replace("payload", "paylaod"),
        "null",
    ],
)
def test_read_raises_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "brand_commands.jsonl").write_text(f"{VALID_LINE}\n{line}\n")
    with pytest.raises(Exception, match="unreadable JSON line|MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "brand_commands").select(
            "record_key"
        ).collect()


def test_service_accepts_every_migrated_product(spark, messy_source, output):
    imports.json_lines_to_commands(spark, messy_source, output, first_seq=500)
    commands = read_output_commands(spark, output)
    catalog = CatalogModel()
    catalog.apply(commands)
    payloads = [command["payload"] for command in commands[PRODUCT]]
    assert payloads
    assert set(catalog.live[PRODUCT]) == {
        product_id(p["name"], p["brand"]["name"]) for p in payloads
    }
    assert min(command["seq"] for command in commands[BRAND]) == 500


def test_sync_commands_upsert_feed_rows_into_catalog(spark, tmp_path, output):
    products = [
        product("Sencha", price_cents=400, description="Steamed"),
        product("Matcha", price_cents=900),
        product("Bancha"),
        product("Fig Jam", "Birch"),
    ]
    feed_prices = [("Sencha", 410), ("Sencha", 450), ("Matcha", 900), ("Hojicha", None)]
    common_fields = {
        "brand_name": "Alder",
        "category_name": "Tea",
        "category_parent": None,
    }
    tables = {
        "brand_changelog": build_changelog(BRAND, [brand("Alder", status="CREATED")]),
        "category_changelog": build_changelog(
            CATEGORY, [category("Tea", status="CREATED")]
        ),
        "product_changelog": build_changelog(PRODUCT, products),
        "product_feed": [
            {
                "row_id": row_id,
                "product_name": name,
                "price_cents": price,
                **common_fields,
            }
            for row_id, (name, price) in enumerate(feed_prices)
        ],
    }
    imports.feed_sync_commands(spark, write_tables(tmp_path, **tables), output)
    commands = read_output_commands(spark, output, [PRODUCT])
    catalog = CatalogModel(get_entity_logs(tables, "changelog"))
    assert len(catalog.apply(commands)[PRODUCT]) == 3
    live = {
        p["name"]: (p["price_cents"], p["description"])
        for p in catalog.live[PRODUCT].values()
    }
    assert live == {
        "Sencha": (450, "Steamed"),
        "Matcha": (900, None),
        "Hojicha": (None, None),
        "Fig Jam": (None, None),
    }


def test_cascading_deletes_create_no_new_orphans(
    spark, messy_source, messy_tables, output
):
    catalog = CatalogModel(get_entity_logs(messy_tables, "changelog"))

    def find_orphans() -> set[str]:
        return {
            key
            for key, payload in catalog.live[PRODUCT].items()
            for entity in (BRAND, CATEGORY)
            if get_record_key(entity, payload[entity.name]) not in catalog.live[entity]
        }

    orphans_before = find_orphans()
    retired_df = hierarchy.cascade_retirement(spark, messy_source, output)
    changes = catalog.apply(read_output_commands(spark, output))
    assert sum(map(len, changes.values())) == retired_df.count() > 0
    assert find_orphans() <= orphans_before


def test_merge_deduplicates_products_by_name_and_brand(
    spark, messy_source, messy_tables, output
):
    integrity.merge_rename_twins(spark, messy_source, output)
    catalog = CatalogModel(get_entity_logs(messy_tables, "changelog"))
    deleted = catalog.apply(read_output_commands(spark, output, [PRODUCT]))[PRODUCT]
    live = catalog.live[PRODUCT]
    ids = [
        product_id(p["name"], get_record_key(BRAND, p["brand"])) for p in live.values()
    ]
    assert deleted and len(ids) == len(set(ids))
    redirects = dict(
        collect_tuples(OutputFolder(spark, output).table("product_redirects").read())
    )
    assert set(redirects) == {change["record_key"] for change in deleted}
    assert set(redirects.values()) <= set(live)


def test_resubmits_only_ready_non_superseded_products(spark, tmp_path, output):
    retryable_command = row(1, product("Sencha", description="Steamed"), "seller")
    source = write_tables(
        tmp_path,
        brand_commands=[
            row(4, brand("Alder")),
            row(5, key="Alder"),
            row(7, brand("Alder")),
        ],
        category_commands=[row(5, category("Tea"))],
        product_commands=[
            retryable_command,
            row(2, product("Matcha")),
            row(3, product("Fig Jam", "Birch")),
            row(8, product("Matcha")),
        ],
    )
    dropped_df = recovery.redrive_dropped_products(spark, source, output)
    expected = [(1, 7, False), (2, 7, True), (3, None, False)]
    assert collect_tuples(dropped_df, "seq", "ready_seq", "superseded") == expected
    resubmissions_df = OutputFolder(spark, output).table("product_resubmissions").read()
    assert collect_rows(resubmissions_df) == [retryable_command | {"ready_seq": 7}]
