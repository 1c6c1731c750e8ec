"""Test the write and shuffle volume of jobs that run the full service."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from shelflog.plans import recovery, service
from shelflog.settings import SMALL_INPUT_BYTES
from tests.support import (
    PLAN_CONFIGS,
    executed_plans,
    create_session,
    get_shuffle_schemas,
)


def get_compression_codecs(directory: Path) -> set[str]:
    footers = [pq.read_metadata(file) for file in directory.rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_resume_does_not_join_changes_back_to_commands(spark, messy_source):
    session = create_session(spark, PLAN_CONFIGS["shuffled"])
    with executed_plans(session) as plans:
        service.catalog_resume(session, messy_source)
    assert plans and not any(re.search(r"SortMergeJoin \[seq", plan) for plan in plans)


def test_reconciliation_shuffles_each_log_once_without_timestamps(spark, messy_source):
    session = create_session(spark, {SMALL_INPUT_BYTES: -1})
    schemas = get_shuffle_schemas(
        recovery.rebuild_reconciliation(session, messy_source)
    )
    # One shuffle for the stored products, plus one for the commands on each side of the comparison.
    assert sum("description" in schema for schema in schemas) == 3
    assert not any("TIMESTAMP" in schema for schema in schemas)


def test_event_time_replay_diff_does_not_materialize_ts_column(spark, messy_source):
    session = create_session(spark, PLAN_CONFIGS["shuffled"])
    files = recovery.event_time_replay_diff(session, messy_source).inputFiles()
    assert files and not any("ts" in pq.read_schema(file).names for file in files)
