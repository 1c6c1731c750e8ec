"""Check each job against hand-computed results for a small synthetic catalog history."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from shelflog.cli import JOBS
from shelflog.sources.tables import SCHEMAS
from tests.builders import (
    brand,
    category,
    product,
    product_id,
    kafka_record,
    row,
    write_tables,
)
from tests.support import collect_tuples

# Minute 120 is midnight, and the default cutoff of the history jobs.
FEB, MAR = date(2025, 2, 28), date(2025, 3, 1)
SENCHA = product_id("Sencha", "Alder")
BANCHA = product_id("Bancha", "Alder")
FIG = product_id("Fig", "Birch")
CHAI = product_id("Chai", "Alder")
ALDER = brand("Alder", "a.png", "CREATED")
BIRCH = brand("Birch", "b.png", "CREATED")


def stored_product(
    name: str, brand_payload: dict, category_name: str, **overrides
) -> dict:
    embedded_copies = {
        "brand": brand_payload,
        "category": category(category_name, status="CREATED"),
    }
    return product(name, status="CREATED") | embedded_copies | overrides


def table(name: str, rows: list[tuple]) -> dict[str, list[dict]]:
    return {name: [dict(zip(SCHEMAS[name].names, values)) for values in rows]}


TABLES = {
    "brand_changelog": [
        row(1, ALDER, "Alder"),
        row(2, BIRCH, "Birch"),
        row(20, None, "Birch", minute=130),
        row(21, ALDER | {"picture": "a2.png"}, "Alder", minute=130),
    ],
    "category_changelog": [
        row(3, category("Tea", status="CREATED"), "Tea:"),
        row(4, category("Jam", status="CREATED"), "Jam:"),
        row(22, None, "Oil:"),
    ],
    "product_changelog": [
        row(10, stored_product("Sencha", ALDER, "Tea", price_cents=100), SENCHA),
        row(11, stored_product("Fig", BIRCH, "Jam", description='a "b"\n'), FIG),
        row(12, stored_product("Mate", BIRCH, "Nuts"), "gone", minute=119),
        row(13, stored_product("Sencha", ALDER, "Tea", price_cents=100), SENCHA),
        row(
            23,
            stored_product("Sencha", ALDER, "Jam", price_cents=120, status="UPDATED"),
            SENCHA,
            120,
        ),
        row(24, None, "gone", minute=125),
        row(
            25, stored_product("Olive", BIRCH, "Oil", description=""), "new", minute=140
        ),
    ],
    "brand_commands": [
        row(100, brand("Alder", "c.png"), minute=10),
        row(103, brand("Alder", "d.png"), minute=11),
        row(120, None, "Birch", minute=12),
        row(121, brand("Elm"), minute=5),
    ],
    "category_commands": [row(101, category("Tea"), minute=10), row(122, minute=200)],
    "product_commands": [
        row(110, product("Sencha", price_cents=7), minute=20),
        row(111, product("Bancha", id=SENCHA), minute=21),
        row(112, product("Assam", "Elm"), minute=22),
        row(113, product("Sencha"), minute=23),
        row(114, None, FIG, minute=24),
        row(115, None, FIG, minute=25),
        row(116, product("Rooibos", "Alder", "Jam", status="CREATED"), minute=26),
        row(117, product("Plum", "Oak", "Jam"), minute=-40),
    ],
    "wire_records": [
        kafka_record("in-products", 0, minute=5),
        *[kafka_record("in-products", 1, minute=1)] * 2,
        kafka_record("in-products", 4, minute=9),
        kafka_record("in-brands", 7, minute=5),
        kafka_record("other", 0),
    ],
    **table(
        "product_feed",
        [
            (1, "Sencha", "Alder", "Tea", None, 5),
            *[(2, "Chai", "Alder", "Tea", "", None)] * 2,
            (3, "Chai", "Alder", "Jam", "", 6),
            (4, "Fig", "Birch", "Jam", "", 7),
            (9, None, "Alder", None, None, 8),
        ],
    ),
    **table(
        "retired_keys",
        [
            ("product", "x"),
            ("product", "x"),
            ("brand", "y"),
            ("Brand", "z"),
            ("category", None),
        ],
    ),
    **table(
        "part",
        [(2, "Bolt", "Ash", "Iron"), (1, "Bolt", "Ash", "Tin"), (3, None, None, None)],
    ),
}

# Per job: the columns to compare, followed by all expected rows.
EXPECTED = {
    "brand_scorecard": (
        "*",
        ("Alder", 4, 2, 1, 0, 0, 1, 0.5, 2),
        ("Elm", 1, 0, 0, 0, 1, 0, 0.0, 0),
        ("Oak", 1, 0, 0, 0, 1, 0, 0.0, 0),
    ),
    "bulk_load_parts": (
        "product_id p_partkey category_name status duplicates",
        (product_id("Bolt", "Ash"), 1, "Tin", "CREATED", 1),
        ("853ae90f-0351-324b-973e-a615e6487517", 3, "", "CREATED", 0),
    ),
    "catalog_diff": (
        "record_key change old_seq new_seq old_category_key new_price_cents",
        (SENCHA, "changed", 13, 23, "Tea:", 120),
        ("gone", "removed", 12, None, "Nuts:", None),
        ("new", "added", None, 25, None, None),
    ),
    "catalog_facet_counts": (
        "*",
        ("brand_category", "Alder", "Jam:", 1, 1, 1),
        ("brand_category", "Birch", "Jam:", 1, 0, 1),
        ("brand_category", "Birch", "Oil:", 1, 0, 1),
        ("brand", "Alder", "*", 1, 1, 1),
        ("brand", "Birch", "*", 2, 0, 2),
        ("category", "*", "Jam:", 2, 1, 2),
        ("category", "*", "Oil:", 1, 0, 1),
        ("total", "*", "*", 3, 1, 3),
    ),
    "catalog_size_daily": (
        "*",
        ("brand", FEB, 2, 0, 0, 2),
        ("brand", MAR, 0, 1, 1, 1),
        ("category", FEB, 2, 0, 0, 2),
        ("product", FEB, 3, 1, 0, 3),
        ("product", MAR, 1, 1, 1, 3),
    ),
    "catalog_table_upsert": (
        "record_key merge_action name brand_picture status price_cents",
        (SENCHA, "replaced", "Bancha", "a2.png", "UPDATED", None),
        (BANCHA, "inserted", "Bancha", "a2.png", "CREATED", None),
        ("new", "kept", "Olive", "b.png", "CREATED", None),
    ),
    "category_moves": ("*", ("Tea:", "Jam:", 1, 1, 23, 0)),
    "changelog_json_export": (
        "seq is_tombstone has_brand price_cents description",
        (10, False, True, 100, None),
        (11, False, True, None, 'a "b"\n'),
        (12, False, True, None, None),
        (13, False, True, 100, None),
        (23, False, True, 120, None),
        (24, True, False, None, None),
        (25, False, True, None, ""),
    ),
    "command_lateness": (
        "*",
        ("brand", FEB, 4, 1, 1, 0, 7 * 60_000_000),
        ("category", FEB, 1, 0, 0, 0, 0),
        ("category", MAR, 1, 0, 0, 0, 0),
        ("product", FEB, 8, 1, 1, 1, 66 * 60_000_000),
    ),
    "commands_from_table": (
        "*",
        (1, "product", None, False, "Sencha", "Alder", "Tea", "", "PENDING", 5),
        (2, "product", None, False, "Chai", "Alder", "Tea", "", "PENDING", None),
        (3, "product", None, False, "Chai", "Alder", "Jam", "", "PENDING", 6),
        (4, "product", None, False, "Fig", "Birch", "Jam", "", "PENDING", 7),
        (5, "product", None, False, "", "Alder", "", "", "PENDING", 8),
        (6, "brand", "y", True, *[None] * 6),
        (7, "product", "x", True, *[None] * 6),
    ),
    "delete_impact": (
        "*",
        ("brand", 20, "Birch", 2, 1),
        ("category", 22, "Oil:", 0, 0),
    ),
    "entity_deletes": (
        "entity seq record_key existed name brand_picture",
        ("brand", 120, "Birch", False, None, None),
        ("product", 114, FIG, True, "Fig", "b.png"),
        ("product", 115, FIG, False, None, None),
    ),
    "entity_lifespans": (
        "record_key life_no start_seq end_seq writes",
        ("Alder", 1, 1, None, 2),
        ("Birch", 1, 2, 20, 1),
        ("Tea:", 1, 3, None, 1),
        ("Jam:", 1, 4, None, 1),
        (SENCHA, 1, 10, None, 3),
        (FIG, 1, 11, None, 1),
        ("gone", 1, 12, 24, 1),
        ("new", 1, 25, None, 1),
    ),
    "event_time_replay_diff": (
        "*",
        (product_id("Assam", "Elm"), "only_event_time", None, 112),
    ),
    "feed_precheck": (
        "row_id category_key product_id verdict",
        (1, "Tea:", SENCHA, "exists"),
        (2, "Tea:", CHAI, "new"),
        (3, "Jam:", CHAI, "repeated"),
        (4, "Jam:", FIG, "unknown_brand"),
        (9, ":", product_id("", "Alder"), "unknown_category"),
    ),
    "historic_reference_check": (
        "seq reference_key finding reference_seq",
        (12, "Nuts:", "not_yet_stored", None),
        (23, "Alder", "copy_differs", 21),
        (25, "Birch", "deleted", 20),
        (25, "Oil:", "deleted", 22),
    ),
    "ignored_brand_edits": ("*", (103, "Alder", 100, "c.png", "d.png")),
    "missing_references": (
        "*",
        ("brand", "Elm", 1, 1, 112, 112, True),
        ("brand", "Oak", 1, 1, 117, 117, False),
        ("category", "Jam:", 1, 1, 117, 117, False),
    ),
    "offset_coverage": (
        "*",
        ("in-brands", 0, 7, 7, 0, None),
        ("in-products", 0, 0, 1, 1, 2),
        ("in-products", 0, 4, 4, 0, None),
        ("other", 0, 0, 0, 0, None),
    ),
    "order_wire_commands": ("command_no log_offset", (1, 7), (2, 0), (3, 1), (4, 4)),
    "orphan_products": (
        "record_key brand_state category_state",
        (FIG, "deleted", "live"),
        ("new", "deleted", "deleted"),
    ),
    "outcome_counts_daily": (
        "*",
        (FEB, "brand", "created", 2, 2, 0.5),
        (FEB, "brand", "duplicate", 1, 0, 0.25),
        (FEB, "brand", "deleted_absent", 1, 1, 0.25),
        (FEB, "category", "created", 1, 1, 1.0),
        (MAR, "category", "empty", 1, 0, 1.0),
        (FEB, "product", "created", 1, 1, 0.125),
        (FEB, "product", "updated_and_created", 1, 2, 0.125),
        (FEB, "product", "duplicate", 1, 0, 0.125),
        (FEB, "product", "unknown_brand", 2, 0, 0.25),
        (FEB, "product", "unknown_category", 1, 0, 0.125),
        (FEB, "product", "deleted_absent", 2, 2, 0.25),
    ),
    "product_field_changes": (
        "*",
        (23, "category_name", SENCHA, 13, "Tea", "Jam"),
        (23, "price_cents", SENCHA, 13, "100", "120"),
    ),
    "product_lineage": (
        "*",
        (SENCHA, min(SENCHA, BANCHA), 2, 110, True),
        (BANCHA, min(SENCHA, BANCHA), 2, 111, True),
    ),
    "product_versions": (
        "record_key version_no valid_from_seq valid_to_seq ended_by",
        (SENCHA, 1, 10, 23, "replaced"),
        (SENCHA, 2, 23, None, None),
        (FIG, 1, 11, None, None),
        ("gone", 1, 12, 24, "deleted"),
        ("new", 1, 25, None, None),
    ),
    "rebuild_reconciliation": (
        "*",
        (SENCHA, "picture", "Bancha", "Bancha"),
        (BANCHA, "picture", "Bancha", "Bancha"),
        ("new", "only_resumed", "Olive", None),
    ),
    "refresh_embedded_copies": (
        "record_key brand_refreshed category_refreshed brand_picture",
        (SENCHA, True, False, "a2.png"),
        (FIG, False, False, "b.png"),
        ("new", False, False, "b.png"),
    ),
    "rejected_attempts": (
        "*",
        (110, "update", "", "Sencha", "Alder", "REJECTED", None),
        (113, "update", "", "Sencha", "Alder", "REJECTED", None),
        (113, "create", SENCHA, "Sencha", "Alder", "REJECTED", 111),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since a small job leaves most cores idle."""
    source = write_tables(tmp_path_factory.mktemp("example"), **TABLES)

    def run_job(job: str) -> list[tuple]:
        return collect_tuples(JOBS[job](spark, source), *EXPECTED[job][0].split())

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=7) as pool:
        yield {
            job: pool.submit(run_job, job)
            for job in (t.callspec.params["job"] for t in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(job, results):
    assert sorted(results[job].result(), key=repr) == sorted(
        EXPECTED[job][1:], key=repr
    )
