"""Helpers to force each query plan on small inputs and compare results to DuckDB or Python rows."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelflog.settings import (
    MAX_BROADCAST_BYTES,
    MIN_HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    Setting,
)

# Settings that force each plan on a small input: the small-input plan, the large-input plan
# with broadcast lookup tables, and the large-input plan with shuffled lookup tables.
PLAN_CONFIGS = {
    "plain": {},
    "broadcast": {SMALL_INPUT_BYTES: -1, MIN_HOT_KEY_ROWS: 8},
    "shuffled": {SMALL_INPUT_BYTES: -1, MIN_HOT_KEY_ROWS: 8, MAX_BROADCAST_BYTES: -1},
}


def create_session(spark: SparkSession, settings: dict[Setting, int]) -> SparkSession:
    session = spark.newSession()
    for setting, value in settings.items():
        session.conf.set(setting.name, str(value))
    return session


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including node details."""
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=df
    ).first()[0]


def get_shuffle_schemas(df: DataFrame) -> list[str]:
    """Return the DDL schema of each shuffle exchange in the physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    schemas = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().toDDL())
    return schemas


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan text of each query run in the block."""

    def get_execution_ids() -> list[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(n).executionId() for n in range(executions.size())]

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    previous_ids = set(get_execution_ids())
    yield plans
    for execution_id in set(get_execution_ids()) - previous_ids:
        nodes = status_store.planGraph(execution_id).allNodes()
        plans.append("\n".join(nodes.apply(n).desc() for n in range(nodes.size())))


def run_sql(sql: str, source: str) -> pa.Table:
    """Run DuckDB SQL with a view for each Parquet table in ``source``."""
    with duckdb.connect() as connection:
        for table in Path(source).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = df.select(*columns or "*").collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that rows, column names and duplicate counts match, ignoring order."""
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, collect_rows(side))) for side in (actual, expected)
    )
    extra = sorted((actual_counts - expected_counts).elements(), key=repr)
    missing = sorted((expected_counts - actual_counts).elements(), key=repr)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in sorted(value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 12) if isinstance(value, float) else value
