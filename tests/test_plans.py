"""Tests for physical plan properties and for the location and cleanup of scratch data."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelflog import PRODUCT, apply_commands
from shelflog.plans import history, reports, service, steps
from shelflog.runtime import (
    IterationScratch,
    repartition_for_parallelism,
    materialize,
    scratch_folder,
    scratch_scope,
)
from shelflog.settings import SMALL_INPUT_BYTES
from shelflog.sources.filesystem import release_temporary_folder
from shelflog.sources.tables import read_commands
from tests.support import (
    PLAN_CONFIGS,
    assert_same_rows,
    executed_plans,
    get_physical_plan,
    create_session,
    get_shuffle_schemas,
)


def test_service_plan_has_no_python_udf_cross_join_or_single_partition(
    any_plan, messy_source
):
    plan = get_physical_plan(
        apply_commands(read_commands(any_plan, messy_source))[PRODUCT]
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_products_are_shuffled_once_with_broadcast_references(spark, sample_source):
    session = create_session(spark, {SMALL_INPUT_BYTES: -1})
    plan = get_physical_plan(
        apply_commands(read_commands(session, sample_source))[PRODUCT]
    )
    assert len(re.findall(r"\) Exchange\n", plan)) == 1


def test_descriptions_are_shuffled_once_without_broadcasts(spark, messy_source):
    session = create_session(spark, PLAN_CONFIGS["shuffled"])
    with executed_plans(session) as plans:
        service.catalog_replay(session, messy_source)
    assert (
        1
        <= sum(len(re.findall("FileScan.*product_commands", plan)) for plan in plans)
        <= 3
    )

    changes_df = apply_commands(read_commands(session, messy_source))[PRODUCT]
    assert (
        sum("description" in schema for schema in get_shuffle_schemas(changes_df)) == 1
    )


def test_product_attempts_plan_has_no_window(spark, sample_source):
    session = create_session(spark, {SMALL_INPUT_BYTES: -1})
    assert "Window" not in get_physical_plan(
        steps.product_attempts(session, sample_source)
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.outcome_counts_daily,
        reports.brand_scorecard,
        reports.catalog_facet_counts,
        reports.approx_hot_keys,
        history.entity_lifespans,
        history.catalog_size_daily,
        history.category_moves,
    ],
)
def test_reports_do_not_read_descriptions(spark, sample_source, job):
    read_schemas = re.findall(
        "ReadSchema: .*", get_physical_plan(job(spark, sample_source))
    )
    assert read_schemas and not any("description" in schema for schema in read_schemas)


@pytest.mark.parametrize("job", [reports.command_lateness, history.catalog_as_of])
def test_results_do_not_depend_on_the_session_time_zone(spark, sample_source, job):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    assert_same_rows(job(non_utc_session, sample_source), job(spark, sample_source))


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


@pytest.mark.parametrize("files, is_shuffled", [(1, True), (8, False)])
def test_repartitions_only_when_input_has_too_few_files(spark, files, is_shuffled):
    df = materialize(spark.range(0, 400_000, 1, files).selectExpr("xxhash64(id) AS id"))
    assert (
        "Exchange" in get_physical_plan(repartition_for_parallelism(df, "id"))
    ) == is_shuffled


def test_iteration_scratch_retains_only_last_iteration(spark):
    scratch = IterationScratch(spark)
    df = spark.range(1)
    files = []
    for _ in range(3):
        with scratch.next():
            df = materialize(df)
        files.append(Path(urlparse(df.inputFiles()[0]).path))
    assert [file.exists() for file in files] == [False, False, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cleanup_skips_folders_not_created_by_the_run(spark, tmp_path):
    release_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()
