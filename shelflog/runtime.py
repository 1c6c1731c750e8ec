"""Shared scratch space for intermediate tables, and concurrent execution of Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from shelflog.settings import MAX_BROADCAST_BYTES
from shelflog.sizes import input_bytes, is_small, memory_bytes, needs_shuffle
from shelflog.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# Intermediate tables are fully scanned soon after writing, so dictionary encoding and column
# statistics are not worth their cost.
FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
# For log-sized tables. Names and keys have high cardinality in a large catalog, so a small
# dictionary page makes the writer fall back from dictionary encoding early.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(64 * 1024),
}

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024**2
_MIN_TASK_BYTES = 256 * 1024
_MAX_CONCURRENT_ACTIONS = 12

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, the cluster's shared scratch space.

    It lasts until the enclosing `scratch_scope` ends, or else until the application does. Only
    a single-machine session may leave the setting out.
    """
    name = f"shelflog-{uuid.uuid4().hex}"
    if scope_dir := _scope.get():
        return f"{scope_dir}/{name}"
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = tempfile.gettempdir()
    folder = f"{base_dir.rstrip('/')}/{name}"
    filesystem.make_temporary_folder(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch space on exit. Required for long-running streams."""
    folder = scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.release_temporary_folder(spark, folder)


class IterationScratch:
    """Scratch space for a loop in which each iteration needs only the previous one's tables."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: str | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration in the block, then delete the previous iteration's scratch folder."""
        folder = scratch_folder(self._spark)
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)
        if self._previous:
            filesystem.remove_own_folder(self._spark, self._previous)
        self._previous = folder


def materialize(
    rows: DataFrame, options: dict[str, str] = FAST_PARQUET_OPTIONS
) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    The copy survives executor loss, truncates the lineage, lets each reader prune columns and
    gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute aggregates over all of them in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize rows and count them, or those matching ``condition``, in the same pass."""
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df, metrics = materialize_with_metrics(rows, matches=count_expr)
    return materialized_df, metrics["matches"]


def materialize_if_expensive(rows: DataFrame) -> DataFrame:
    """Materialize rows for reuse if each consumer would otherwise recompute a large shuffle."""
    return materialize(rows) if not is_small(rows) and needs_shuffle(rows) else rows


class SizeCheck(NamedTuple):
    """A DataFrame that is cheap to re-read, whether it can be broadcast and, if so, its metrics."""

    rows: DataFrame
    fits_broadcast: bool
    metrics: dict[str, Any]


def check_size(rows: DataFrame, **metrics: Column) -> SizeCheck:
    """Check in-memory size against the broadcast limit, as compressed file sizes understate it."""
    limit = MAX_BROADCAST_BYTES.of(rows.sparkSession)
    metrics["bytes"] = memory_bytes(rows.schema)
    if needs_shuffle(rows):
        rows, metric_values = materialize_with_metrics(rows, **metrics)
    elif input_bytes(rows) <= limit:
        metric_values = dict(zip(metrics, rows.agg(*metrics.values()).first()))
    else:
        return SizeCheck(rows, False, {})
    return SizeCheck(rows, metric_values["bytes"] <= limit, metric_values)


def repartition_for_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a table by a unique ``key`` if it may have too few row groups to use all cores.

    Useful before expensive per-row work such as parsing. A table whose files already provide
    a task for most cores is returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    should_repartition = (
        num_tasks > 1
        and size_bytes < _ROW_GROUP_BYTES
        and 2 * len(rows.inputFiles()) <= num_tasks
    )
    return rows.repartition(num_tasks, key) if should_repartition else rows


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    on_interrupt: Callable[[], None] = lambda: None,
) -> dict[Item, Result]:
    """Run an independent Spark action per item concurrently, in the caller's job group.

    Blocks until all actions finish, so non-terminating ones need an ``on_interrupt`` to stop them.
    """
    items = list(items)
    if len(items) < 2:
        return {item: action(item) for item in items}
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            return {item: future.result() for item, future in zip(items, futures)}
        except KeyboardInterrupt:
            on_interrupt()
            raise


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
