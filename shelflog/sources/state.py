"""State persisted across runs: incrementally updated keyed tables and append-only logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from shelflog.functions.time import DAY_US, time_bucket
from shelflog.operators.changelog import RECORD_KEY, last_changes, live_rows
from shelflog.settings import BATCHES_PER_SNAPSHOT
from shelflog.sources import filesystem
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import InputTable

BATCH = "batch_no"


class KeyedTable:
    """A merge-on-read table of keys and payloads, stored as a changelog with periodic snapshots.

    Each batch writes only its own changes, and reads merge the latest snapshot with subsequent
    batches. A read for a given batch sees only earlier batches, so a retry never sees the output
    of its previous attempt.

    The row with the highest ``order`` value is kept for each key, by default the most recent.
    Snapshots drop tombstones unless ``late`` is set, meaning that a batch may contain rows older
    than those in earlier batches.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: StructType,
        keys: Sequence[str] = RECORD_KEY,
        order: str = BATCH,
        late: bool = False,
    ):
        fields = [field for field in schema if field.name != BATCH]
        storage_schema = StructType([*fields, StructField(BATCH, LongType())])
        self._changes = output.table(name, storage_schema)
        self._snapshots = output.table(f"{name}_snapshots", storage_schema)
        self._keys = keys
        self.order = order
        self._late = late
        self._interval = BATCHES_PER_SNAPSHOT.of(output.spark)

    def start_from(self, table: InputTable) -> None:
        """Initialise batch 0 from an input table, by reference if it is unpartitioned Parquet."""
        df, files = table.read(), table.files()
        if table.is_json or not files or any(file.is_in_partition for file in files):
            self.apply(df, 0)
        else:
            self._changes.start_with([file.path for file in files])

    def apply(self, changes_df: DataFrame, batch_id: int, **metadata) -> DataFrame:
        """Write one batch of upserts and tombstones, and return them read back from storage."""
        if batch_id and batch_id % self._interval == 0:
            self._save_snapshot(batch_id)
        batch_df = changes_df.withColumn(BATCH, lit(batch_id).cast("long"))
        return self._changes.write(batch_df, batch_id, **metadata).drop(BATCH)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current live rows, or those that were live prior to batch ``before``."""
        return live_rows(self.recent_history(before), self._keys, self.order).drop(
            BATCH
        )

    def history(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Return the full changelog, optionally limited to a range of batches."""
        return self._changes.read(since, before)

    def recent_history(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, if any, plus subsequent changes prior to batch ``before``."""
        snapshot_ids = [
            n for n in self._snapshots.batches() if before is None or n <= before
        ]
        if not snapshot_ids:
            return self._changes.read(0, before)
        latest_id = max(snapshot_ids)
        return self._snapshots.read(latest_id, latest_id + 1).union(
            self._changes.read(latest_id, before)
        )

    def batches(self) -> list[int]:
        return list(self._changes.batches())

    def has_batch(self, batch_id: int) -> bool:
        return bool(self._changes.batches(batch_id, batch_id + 1))

    def note(self, batch_id: int) -> dict:
        return self._changes.notes(batch_id, batch_id + 1)[batch_id]

    def _save_snapshot(self, before: int) -> None:
        """Snapshot the state prior to batch ``before``, unless an earlier attempt already did."""
        if self._snapshots.batches(before, before + 1):
            return
        compact = last_changes if self._late else live_rows
        snapshot_df = compact(
            self.recent_history(before), keys=self._keys, order=self.order
        )
        # Sorted files let a reader skip the row groups and pages outside a range of keys.
        self._snapshots.write(snapshot_df.sortWithinPartitions(*self._keys), before)


class DailyLog:
    """An append-only log of immutable rows, partitioned by the day of ``ts``.

    A batch reads only the partitions it needs, so its cost does not grow with the log's age.
    """

    def __init__(self, output: OutputFolder, name: str, schema: StructType):
        self._spark = output.spark
        self._table = output.table(
            name, StructType([*schema, StructField(BATCH, LongType())])
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch with its ID in ``batch_no``, and return it read back from storage."""
        batch_df = df.withColumns(
            {BATCH: lit(batch_id).cast("long"), "day": time_bucket("ts", DAY_US)}
        )
        with self._table.attempt(batch_id) as attempt_dir:
            batch_df.hint("rebalance", "day").write.partitionBy("day").parquet(
                attempt_dir
            )
        return self._read([attempt_dir])

    def around(self, df: DataFrame, before: int, margin_us: int = 0) -> DataFrame:
        """Return rows from earlier batches within ``margin_us`` of any timestamp in ``df``.

        Whole day partitions are read, so the result may include rows outside the margin.
        """
        if not (batch_dirs := self._table.batches(0, before).values()):
            return self._read([])
        margin_days = -(-margin_us // DAY_US)
        days = df.select(time_bucket("ts", DAY_US)).distinct().collect()
        target_days = {
            str(day + n * DAY_US)
            for (day,) in days
            for n in range(-margin_days, margin_days + 1)
        }
        partition_dirs = [
            day_dir
            for path in batch_dirs
            for day_dir in filesystem.glob(self._spark, f"{path}/day=*")
        ]
        return self._read(
            [path for path in partition_dirs if path.rpartition("=")[2] in target_days]
        )

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._table.schema)
        df = reader.parquet(*paths, recursiveFileLookup=True)
        return df if paths else df.limit(0)
