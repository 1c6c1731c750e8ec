"""Input progress tracking for exactly-once processing, regardless of arrival order."""

from collections.abc import Container, Hashable
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from shelflog.model import union_all
from shelflog.runtime import map_concurrently, materialize
from shelflog.sources.filesystem import FileVersion
from shelflog.sources.output import Table
from shelflog.sources.tables import InputTable


class Backlog(NamedTuple):
    """The unprocessed rows of each table and their source files."""

    rows: dict[Hashable, DataFrame]
    files: list[FileVersion]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        tables: dict[Hashable, InputTable],
        processed_files: Container[FileVersion] = (),
    ) -> Self:
        """Build a backlog from the tables' files, excluding ``processed_files``."""
        # A job that writes several logs commits them in order, so the last table's committed
        # batches are the upper bound for reading the others.
        before = list(tables.values())[-1].next_batch()
        new_files = {
            name: [file for file in table.files(before) if file not in processed_files]
            for name, table in reversed(tables.items())
        }
        dfs = map_concurrently(
            spark, lambda name: tables[name].read_files(new_files[name]), tables
        )
        return cls(dfs, [file for files in new_files.values() for file in files])


class Progress:
    """Tracks a job's processed files and stores each row's deduplication key in ``receipts``.

    A high-water mark is not enough, since rows can arrive late and producers can reset their
    offsets. Tracking files alone is not enough either, since a rewritten file or a retried
    upstream batch redelivers old rows. Keys are compared only where offset ranges overlap.
    """

    def __init__(self, receipts: Table, from_start: bool = False):
        self._spark = receipts.spark
        self._receipts = receipts
        metadata_by_batch = {} if from_start else receipts.notes()
        self._read = {
            FileVersion(*file)
            for metadata in metadata_by_batch.values()
            for file in metadata["read"]
        }
        self.last_batch = max(metadata_by_batch, default=0)
        self.last_note = metadata_by_batch.get(self.last_batch)

    def backlog(self, tables: dict[Hashable, InputTable]) -> Backlog | None:
        """Return unprocessed input, or ``None`` if no files have arrived since a prior `record`."""
        pending = Backlog.of(self._spark, tables, self._read)
        if not self.last_note:
            return pending
        if not pending.files:
            return None
        unprocessed_dfs = map_concurrently(
            self._spark, lambda n: self._without_receipt(n, pending.rows[n]), tables
        )
        return pending._replace(rows=unprocessed_dfs)

    def record(self, backlog: Backlog, **metadata) -> None:
        """Atomically mark a backlog as processed by committing its receipts as the next batch."""
        receipt_dfs = []
        for name, df in backlog.rows.items():
            columns = {"log": lit(str(name)), **_receipt_columns(df)}
            receipt_dfs.append(df.withColumns(columns).select(*columns))
        metadata["read"] = backlog.files
        self._receipts.write(union_all(*receipt_dfs), self.last_batch + 1, **metadata)
        self._read.update(backlog.files)
        self.last_batch, self.last_note = self.last_batch + 1, metadata

    def _without_receipt(self, name: Hashable, df: DataFrame) -> DataFrame:
        key_cols = _receipt_columns(df)
        offset_col = next(iter(key_cols))
        min_offset, max_offset = df.agg(F.min(offset_col), F.max(offset_col)).first()
        receipts_df = self._receipts.read().where(col("log") == str(name))
        overlapping_df = receipts_df.where(
            col(offset_col).between(min_offset, max_offset)
        )
        if overlapping_df.isEmpty():
            return df
        unprocessed_df = df.withColumns(key_cols).join(
            overlapping_df, list(key_cols), "left_anti"
        )
        return materialize(unprocessed_df.select(df.columns))


def _receipt_columns(df: DataFrame) -> dict[str, Column]:
    """Return the deduplication key columns for a wire record or log row, offset column first."""
    if "seq" not in df.columns:
        return {name: col(name) for name in ("log_offset", "topic", "partition_no")}
    return {"seq": col("seq"), "row_digest": xxhash64("ts", "record_key", "payload")}
