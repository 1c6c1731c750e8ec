"""Test persisted output: reruns, resumed runs, interrupted writes and job output tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, expr

from shelflog import BRAND, ENTITIES, PRODUCT, live_rows
from shelflog.model import schemas_of
from shelflog.plans import hierarchy, history, integrity, service, service_sql
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import (
    SchemaMismatch,
    read_changelogs,
    read_commands,
    read_table,
)
from tests.builders import add_file, brand, row, write_tables
from tests.model import CatalogModel, get_entity_logs
from tests.support import assert_same_rows, collect_rows, run_sql, collect_tuples


@pytest.fixture
def early_source(messy_tables, tmp_path) -> str:
    """Write a snapshot of ``messy_tables`` in which only the earliest commands have arrived."""
    early_commands = {
        f"{entity}_commands": [command for command in rows if command["seq"] < 400]
        for entity, rows in get_entity_logs(messy_tables, "commands").items()
    }
    return write_tables(tmp_path / "early", **messy_tables | early_commands)


def test_replay_overwrites_previous_output(
    spark, early_source, messy_source, messy_tables, output
):
    service.catalog_replay(spark, early_source, output)
    service.catalog_replay(spark, messy_source, output)
    expected = CatalogModel().apply(get_entity_logs(messy_tables, "commands"))
    for entity, changelog_df in read_changelogs(spark, output).items():
        assert_same_rows(changelog_df.drop("batch_no", "command_seq"), expected[entity])
    assert integrity.changelog_validation(spark, output).isEmpty()


def test_resume_appends_each_change_exactly_once(
    spark, early_source, messy_source, messy_tables, output
):
    for source in (early_source, messy_source, messy_source):
        appended_df = service.catalog_resume(spark, source, output)
    assert_same_rows(appended_df, run_sql(service_sql.CATALOG_RESUME, messy_source))

    stored_changelogs = get_entity_logs(messy_tables, "changelog")
    model = CatalogModel(stored_changelogs)
    changes = model.apply(get_entity_logs(messy_tables, "commands"))
    for entity, changelog_df in read_changelogs(spark, output).items():
        original_seq_df = changelog_df.withColumn("seq", coalesce("command_seq", "seq"))
        assert_same_rows(
            original_seq_df.drop("batch_no", "command_seq"),
            stored_changelogs[entity] + changes[entity],
        )
        live_state = {
            row["record_key"]: row["payload"]
            for row in collect_rows(live_rows(changelog_df))
        }
        assert live_state == model.live[entity]
    assert list(OutputFolder(spark, output).table("product_changelog").batches()) == [
        0,
        1,
        2,
    ]
    with pytest.raises(FileExistsError):
        service.catalog_replay(spark, messy_source, output)


@pytest.mark.parametrize("running", [False, True])
def test_retired_keys_are_deleted_when_delete_seq_restarts_at_one(
    spark, messy_source, tmp_path, output, running
):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    deletes_dir = str(tmp_path / "deletes")
    retired_keys = hierarchy.cascade_retirement(session, messy_source, deletes_dir)
    retired_keys = collect_tuples(retired_keys, "entity", "record_key")
    initial_count = (
        service.catalog_resume(session, messy_source, output).count() if running else 0
    )
    for entity in ENTITIES:
        name = f"{entity}_changelog.parquet"
        Path(deletes_dir, name).symlink_to(Path(messy_source, name))

    for _ in range(2):
        assert service.catalog_resume(
            session, deletes_dir, output
        ).count() == initial_count + len(retired_keys)
    live_keys = collect_tuples(
        service.restore_state(session, output), "entity", "record_key"
    )
    assert retired_keys and live_keys and not set(live_keys) & set(retired_keys)
    assert not list(Path(output).rglob("_SUCCESS"))


def test_late_commands_are_sequenced_last_after_an_empty_batch(spark, tmp_path, output):
    for name in [
        f"{entity}_{log_type}"
        for entity in ENTITIES
        for log_type in ("commands", "changelog")
    ]:
        add_file(tmp_path, name, [])
    for command in (row(50, brand("Elm")), row(60), row(50, key="Elm")):
        add_file(tmp_path, "brand_commands", [command])
        service.catalog_resume(spark, str(tmp_path), output)
    changelog_df = read_table(spark, output, "brand_changelog")
    assert collect_tuples(changelog_df, "seq", "command_seq", "payload.name") == [
        (50, 50, "Elm"),
        (51, 50, None),
    ]


def test_failed_write_leaves_previous_table_readable(spark, output):
    folder = OutputFolder(spark, output)
    folder.publish("numbers", spark.range(2))
    with pytest.raises(Exception, match="interrupted"):
        failing_expr = expr("if(id < 50, id, raise_error('interrupted')) AS id")
        folder.publish("numbers", spark.range(100).select(failing_expr))
    assert collect_tuples(folder.table("numbers").read()) == [(0,), (1,)]
    folder.publish("numbers", spark.range(1))
    assert collect_tuples(folder.table("numbers").read()) == [(0,)]


def test_table_read_filters_by_batch_range(spark, output):
    table = OutputFolder(spark, output).table("numbers", spark.range(0).schema)
    assert table.read().isEmpty()
    for batch in (0, 1, 10):
        table.write(spark.range(batch, batch + 1), batch)
    assert collect_tuples(table.read(since=1)) == [(1,), (10,)]
    assert collect_tuples(table.read(before=10)) == [(0,), (1,)]


def test_compacted_changelogs_restore_the_same_state(spark, messy_source, output):
    history.changelog_compaction(spark, messy_source, output)
    expected = run_sql(service_sql.RESTORE_STATE, messy_source)
    assert_same_rows(service.restore_state(spark, output), expected)
    assert schemas_of(read_changelogs(spark, output)) == {
        e: e.log_schema for e in ENTITIES
    }


@pytest.mark.parametrize(
    "column, value, complaint",
    [
        ("seq", "string(seq)", "seq is string, not bigint"),
        (
            "payload",
            "struct(payload.name, payload.status)",
            "payload.picture is missing",
        ),
    ],
)
def test_schema_mismatch_raises_error(
    spark, messy_source, output, column, value, complaint
):
    commands_df = read_commands(spark, messy_source, [BRAND])[BRAND]
    commands_df.withColumn(column, expr(value)).write.parquet(
        f"{output}/brand_commands.parquet"
    )
    with pytest.raises(SchemaMismatch, match=complaint):
        service.brand_changes(spark, output)


def test_missing_table_error_includes_table_name(spark, output):
    with pytest.raises(FileNotFoundError, match="product_commands"):
        read_table(spark, output, f"{PRODUCT}_commands")
