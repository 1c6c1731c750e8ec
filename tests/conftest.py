"""Shared fixtures for Spark sessions and source directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelflog import build_session
from tests.builders import RandomTableGenerator, write_tables
from tests.support import PLAN_CONFIGS, create_session

# With tiny inputs, runtime is dominated by code that runs once, so use only the C1 JIT compiler.
_JAVA_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(_JAVA_OPTIONS),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=PLAN_CONFIGS)
def any_plan(request, spark) -> SparkSession:
    """Provide a session for each execution plan that jobs can select based on input size."""
    return create_session(spark, PLAN_CONFIGS[request.param])


@pytest.fixture(scope="session")
def sample_source() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[dict]]:
    return RandomTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def messy_source(messy_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
