"""Streaming jobs that monitor the logs: listeners, command rates, sessions and delete races."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelflog.functions.json import LOSSLESS_JSON_OPTIONS
from shelflog.functions.keys import brand_key, derive_product_id
from shelflog.functions.records import (
    has_payload,
    is_empty_record,
    is_pending,
    is_tombstone,
)
from shelflog.functions.time import MINUTE_US, time_bucket, to_micros
from shelflog.model import Logs, stack, union_all
from shelflog.operators.changelog import select_payload_fields
from shelflog.operators.joins import lookup_join, prefilter_by_keys
from shelflog.settings import session_setting
from shelflog.sources.output import OutputFolder
from shelflog.sources.state import BATCH, DailyLog, KeyedTable
from shelflog.streaming.base import StreamJob, per_batch


class Listener(StreamJob):
    """An independent consumer that logs each row's selected fields and its full payload as JSON.

    Appends to Spark's Parquet sink, whose metadata log guarantees exactly-once output.
    """

    def __init__(
        self, log: DataFrame, folder: OutputFolder, name: str, fields: Sequence[str]
    ):
        super().__init__(folder, name)
        self._path = f"{folder.path}/{name}"
        self._reports = log.select(
            "seq",
            "record_key",
            has_payload().alias("has_payload"),
            *[f"payload.{field}" for field in fields],
            to_json("payload", LOSSLESS_JSON_OPTIONS).alias("payload_text"),
        )

    def writer(self) -> DataStreamWriter:
        return self._reports.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        return self.folder.spark.read.schema(self._reports.schema).parquet(self._path)


class CommandRates(StreamJob):
    """Counts commands in sliding windows. Each batch upserts only the windows it changed.

    There is no watermark, so windows are never evicted. The state is only a few counters per
    window, so it uses a small partition count regardless of the session's shuffle setting.
    """

    _STATE_PARTITIONS = "4"

    def __init__(self, commands: Logs, folder: OutputFolder, length: str, slide: str):
        super().__init__(folder, "command_rates")
        counts = struct(
            count("*").alias("commands"),
            count_if(is_pending()).alias("pending"),
            count_if(is_tombstone()).alias("tombstones"),
            count_if(is_empty_record()).alias("empty_records"),
        )
        self._windows = (
            stack(
                {entity: select_payload_fields(log) for entity, log in commands.items()}
            )
            .groupBy("entity", window("ts", length, slide))
            .agg(counts.alias("payload"))
            .selectExpr("entity", "window.start AS window_start", "payload")
        )
        keys = ["entity", "window_start"]
        self._table = KeyedTable(folder, self.name, self._windows.schema, keys)

    def writer(self) -> DataStreamWriter:
        return self._windows.writeStream.outputMode("update").foreachBatch(self.handle)

    def start(self, interval: str | None = None) -> StreamingQuery:
        spark = self.folder.spark
        with session_setting(
            spark, "spark.sql.shuffle.partitions", self._STATE_PARTITIONS
        ):
            return super().start(interval)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read().select("entity", "window_start", "payload.*")


class DeleteRaces(StreamJob):
    """Joins each product delete to the writes to that product sent shortly before it.

    Either side can arrive arbitrarily late, so a stream-stream join would have unbounded state.
    Events are stored in files instead, and each batch reads only those near its own timestamps.
    The join key includes a time bucket, so a delete is compared only with writes in the same or
    previous bucket, even for a hot product key.
    """

    def __init__(
        self, commands_df: DataFrame, folder: OutputFolder, max_gap_minutes: float
    ):
        super().__init__(folder, "delete_races")
        self._within_us = round(max_gap_minutes * MINUTE_US)
        product_ids = expr(
            "if(kind = 'delete', array(record_key), array(payload.id, derived))"
        )
        self._events = (
            commands_df.where(is_pending() | is_tombstone())
            .withColumn("kind", expr("if(payload IS NULL, 'delete', 'write')"))
            .withColumn("derived", derive_product_id())
            .withColumn("product_id", explode(array_distinct(product_ids)))
            .where(isnotnull("product_id"))
            .select("ts", "seq", "product_id", "kind")
        )
        self._seen = DailyLog(folder, "product_events", self._events.schema)
        empty_df = self._seen.around(self._events, before=0)
        self._races = folder.table(self.name, self._pairs(empty_df, 0).schema)

    def writer(self) -> DataStreamWriter:
        return per_batch(self._events, self.handle, cache=False)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self._seen.around(
            self._seen.append(batch_df, batch_id), batch_id + 1, self._within_us
        )
        self._races.write(self._pairs(candidates_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self._races.read()

    def _pairs(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the write/delete pairs whose last-arriving event is in this batch."""
        bucket = time_bucket("ts", self._within_us)

        def select_events(kind: str) -> DataFrame:
            event = struct("seq", BATCH, to_micros("ts").alias("us")).alias(kind)
            return events_df.where(col("kind") == kind).select(
                "product_id", "ts", "seq", event
            )

        writes_df = select_events("write").withColumn("slot", bucket)
        candidate_buckets = explode(array(bucket - self._within_us, bucket))
        deletes_df = (
            select_events("delete")
            .withColumn("slot", candidate_buckets)
            .drop("ts", "seq")
        )
        return (
            lookup_join(writes_df, deletes_df, ["product_id", "slot"], "seq")
            .where(greatest(f"write.{BATCH}", f"delete.{BATCH}") == batch_id)
            .selectExpr(
                "delete.seq AS tombstone_seq",
                "write.seq AS command_seq",
                "product_id",
                "delete.us - write.us AS gap_us",
            )
            .where(col("gap_us").between(0, self._within_us))
        )


class UploadSessions(StreamJob):
    """Groups each brand's product commands into sessions, split on gaps over ``gap_minutes``.

    Commands are pre-aggregated into time buckets as wide as the session gap, since those in one
    bucket always share a session. This leaves at most one row per brand and bucket, regardless
    of volume. These rows are merged with the brand's stored sessions, so a late command can
    extend a session or merge two.
    """

    _KEYS = ["brand_key", "first_ts"]

    def __init__(
        self, commands_df: DataFrame, folder: OutputFolder, gap_minutes: float
    ):
        super().__init__(folder, "upload_sessions")
        self._pause_us = round(gap_minutes * MINUTE_US)
        self._commands = commands_df.where(has_payload()).select(
            brand_key("payload.brand").alias("brand_key"),
            "ts",
            expr("payload.id <> '' AS has_id"),
        )
        schema = self._pieces(self._commands).drop("slot").schema
        self._table = KeyedTable(folder, self.name, schema, self._KEYS)

    def writer(self) -> DataStreamWriter:
        return per_batch(self._commands, self.handle, cache=False)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = prefilter_by_keys(
            self._table.read(batch_id), batch_df.select("brand_key")
        )
        partial_sessions_df = self._numbered(
            union_all(self._pieces(batch_df), stored_df)
        )

        session_window = Window.partitionBy("brand_key", "session")
        totals = struct(
            F.max("payload.last_ts").over(session_window).alias("last_ts"),
            F.sum("payload.commands").over(session_window).alias("commands"),
            F.sum("payload.with_id").over(session_window).alias("with_id"),
        )
        merged_df = partial_sessions_df.withColumns(
            {
                "payload": when(col("opens"), totals),
                "start": F.min("first_ts").over(session_window),
                "new_pieces": count("slot").over(session_window),
            }
        )
        # Upsert each changed session by start time and tombstone the sessions merged into it.
        changes_df = merged_df.where(
            "new_pieces > 0 AND (opens OR slot IS NULL AND first_ts > start)"
        )
        self._table.apply(changes_df.select(*self._KEYS, "payload"), batch_id)

    def result(self) -> DataFrame:
        return self._table.read().select(*self._KEYS, "payload.*")

    def _pieces(self, commands_df: DataFrame) -> DataFrame:
        """Aggregate commands into one partial session per brand and time bucket (``slot``)."""
        totals = struct(
            F.max("ts").alias("last_ts"),
            count("*").alias("commands"),
            count_if("has_id").alias("with_id"),
        )
        by_bucket = commands_df.groupBy(
            "brand_key", time_bucket("ts", self._pause_us).alias("slot")
        )
        return by_bucket.agg(F.min("ts").alias("first_ts"), totals.alias("payload"))

    def _numbered(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Assign ``session`` numbers and flag the first row of each session with ``opens``."""
        brand_window = Window.partitionBy("brand_key").orderBy("first_ts", "slot")
        preceding_window = brand_window.rowsBetween(Window.unboundedPreceding, -1)
        gap_us = to_micros("first_ts") - F.max(to_micros("payload.last_ts")).over(
            preceding_window
        )
        flagged_df = partial_sessions_df.withColumn(
            "opens", coalesce(gap_us > self._pause_us, lit(True))
        )
        return flagged_df.withColumn("session", count_if("opens").over(brand_window))
