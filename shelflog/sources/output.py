"""Parquet output with atomic, idempotent batch writes."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflog.model import Logs
from shelflog.runtime import COMPACT_PARQUET_OPTIONS, map_concurrently, scratch_folder
from shelflog.sources import filesystem

# Hadoop's own success marker is optional, so a table must not depend on it.
_COMMIT_MARKER = "_FINISHED"
_FINISHED_ATTEMPT = re.compile(rf"(.*/batch-(\d+)/attempt-(\d+))/{_COMMIT_MARKER}")


class Table:
    """A table written in numbered batches, each to ``batch-N/attempt-M`` under its path.

    Every write goes to a new directory and is committed by a marker file, which can hold a small
    metadata dict (the batch's note). Readers see only the latest committed attempt of each batch,
    so writing a new batch appends and rewriting a batch replaces it atomically. Files are never
    overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, rows: DataFrame, batch_id: int = 0, **metadata) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        with self.attempt(batch_id, **metadata) as attempt_dir:
            rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(attempt_dir)
        return self.spark.read.schema(rows.schema).parquet(attempt_dir)

    def start_with(self, files: list[str]) -> None:
        """Register external Parquet files as batch 0 without copying them."""
        self.write_note(0, files=files)

    def write_note(self, batch_id: int, **metadata) -> None:
        """Commit a metadata-only batch."""
        with self.attempt(batch_id, **metadata) as attempt_dir:
            filesystem.make_folder(self.spark, attempt_dir)

    @contextmanager
    def attempt(self, batch_id: int = 0, **metadata) -> Iterator[str]:
        """Yield an unused attempt path for a batch and commit it if the block succeeds."""
        prefix = f"{self.path}/batch-{batch_id}/attempt-"
        existing_ids = [
            int(path.rpartition("-")[2])
            for path in filesystem.glob(self.spark, prefix + "*")
        ]
        attempt_id = max(existing_ids, default=-1) + 1
        yield f"{prefix}{attempt_id}"
        filesystem.write_bytes(
            self.spark,
            f"{prefix}{attempt_id}/{_COMMIT_MARKER}",
            json.dumps(metadata).encode(),
        )
        if (
            not self.batches(batch_id, batch_id + 1)
            .get(batch_id, "")
            .endswith(f"-{attempt_id}")
        ):
            raise OSError(
                f"{prefix}{attempt_id} was written, but readers cannot find it"
            )

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the committed batches in ``[since, before)``, by default all of them."""
        paths = self.paths(since, before)
        if self.schema is None and not paths:
            raise FileNotFoundError(f"no finished batch in {self.path}")
        schema = self.schema or self.spark.read.parquet(paths[-1]).schema
        rows = self.spark.read.schema(schema).parquet(*paths)
        return rows if paths else rows.limit(0)

    def paths(self, since: int = 0, before: int | None = None) -> list[str]:
        """Return the data files and directories for the batches in the range."""
        batch_dirs = self.batches(since, before)
        initial_dir = batch_dirs.pop(0, None)
        initial_paths = (
            self._note(initial_dir).get("files", [initial_dir]) if initial_dir else []
        )
        return [*initial_paths, *batch_dirs.values()]

    def notes(self, since: int = 0, before: int | None = None) -> dict[int, dict]:
        """Return the metadata of each committed batch in the range."""
        return {
            batch_id: self._note(path)
            for batch_id, path in self.batches(since, before).items()
        }

    def batches(self, since: int = 0, before: int | None = None) -> dict[int, str]:
        """Return the directory of each committed batch in the range, in ascending ID order."""
        if before is not None and before <= since:
            return {}
        batch_glob = (
            "*"
            if before is None
            else "{" + ",".join(map(str, range(since, before))) + "}"
        )
        markers = filesystem.glob(
            self.spark, f"{self.path}/batch-{batch_glob}/attempt-*/{_COMMIT_MARKER}"
        )
        matches = [_FINISHED_ATTEMPT.fullmatch(marker) for marker in markers]
        attempts = sorted((int(match[2]), int(match[3]), match[1]) for match in matches)
        return {
            batch_id: attempt_dir
            for batch_id, _, attempt_dir in attempts
            if batch_id >= since
        }

    def _note(self, attempt_dir: str) -> dict:
        return json.loads(
            filesystem.read_bytes(self.spark, f"{attempt_dir}/{_COMMIT_MARKER}")
        )


class OutputFolder:
    """The root directory for one job's tables and streaming checkpoints."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or scratch_folder(spark)).rstrip("/")

    def table(self, name: str, schema: StructType | None = None) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema)

    def checkpoint(self, name: str) -> str:
        return f"{self.path}/checkpoints/{name}"

    def has_checkpoints(self) -> bool:
        """Return whether a stream has been started in this directory."""
        return filesystem.exists(self.spark, self.checkpoint(""))

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table ``name`` and return a DataFrame backed by the written files."""
        return self.table(name).write(rows)

    def publish_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.publish(name, tables[name]), tables
        )

    def publish_per_entity(self, suffix: str, entity_dfs: Logs) -> Logs:
        """Concurrently publish one ``<entity>_<suffix>`` table per entity."""
        return map_concurrently(
            self.spark,
            lambda entity: self.publish(f"{entity.name}_{suffix}", entity_dfs[entity]),
            entity_dfs,
        )
