"""Serialised topic records: decoding, encoding, ordering and offset checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_validate_utf8,
    when,
)

from shelflog.functions.protobuf import decode_value, encode_value
from shelflog.functions.records import evaluate_once, is_distinct_from
from shelflog.functions.time import to_micros
from shelflog.functions.wire_schema import STANDARD_SCHEMA, WireSchema
from shelflog.model import ENTITIES, Entity, Logs
from shelflog.operators.ordered import greatest, look_ahead, look_back, nearest, total

Topics = dict[str, Entity]

COMMAND_TOPICS = {entity.command_topic: entity for entity in ENTITIES}
CHANGELOG_TOPICS = {entity.changelog_topic: entity for entity in ENTITIES}

PARTITION = ("topic", "partition_no")
RECORD_ID = (*PARTITION, "log_offset")


class UndecodableRecord(ValueError):
    """Raised when a record cannot be decoded and quarantining is disabled."""


def decode(
    records: DataFrame,
    topics: Topics = COMMAND_TOPICS,
    payloads: bool = True,
    schema: WireSchema = STANDARD_SCHEMA,
    whole: bool = False,
) -> DataFrame:
    """Decode each record with its topic's message schema.

    Adds ``record_key``, ``message`` (see `split_by_entity`) and ``reason``, the decode error if
    any. Raw bytes are retained only for failed records. If ``payloads`` is false, messages are
    validated but not converted. If ``whole`` is true, payloads preserve unknown fields.
    """
    map_args = ", ".join(
        f"'{topic}', '{entity.name}'" for topic, entity in topics.items()
    )
    message_type = expr(f"try_element_at(map({map_args}), topic)")
    payload_entities = [
        entity for entity in ENTITIES if payloads and entity in topics.values()
    ]
    message = decode_value(message_type, "value_bytes", payload_entities, schema, whole)
    key = col("key_bytes").cast("string")
    reason = (
        when(message_type.isNull(), "unknown_topic")
        .when(~is_valid_utf8(key), "bad_key")
        .otherwise(col("message.fault"))
    )
    decoded = records.withColumn("message", evaluate_once(message)).withColumns(
        {"record_key": try_validate_utf8(key), "reason": reason}
    )
    return decoded.withColumns(
        {
            name: when(isnotnull("reason"), col(name))
            for name in ("key_bytes", "value_bytes")
        }
    )


def split_by_entity(decoded: DataFrame, topics: Topics = COMMAND_TOPICS) -> Logs:
    """Split the valid records by entity. ``payload`` is null only where the value was null."""
    return {
        entity: decoded.where(isnull("reason") & (col("topic") == topic))
        .withColumn("payload", col(f"message.{entity.name}"))
        .drop("key_bytes", "value_bytes", "message", "reason")
        for topic, entity in topics.items()
    }


def decode_topic(
    records: DataFrame, topic: str, entity: Entity, **options
) -> DataFrame:
    """Decode one topic's valid records into log rows, passing ``options`` to `decode`."""
    decoded = decode(records.where(col("topic") == topic), {topic: entity}, **options)
    return split_by_entity(decoded, {topic: entity})[entity]


def get_undecodable_records(decoded: DataFrame) -> DataFrame:
    """Return the records that failed to decode, with their raw bytes and the failure reason."""
    return decoded.where(isnotnull("reason")).select(
        *RECORD_ID, "ts", "key_bytes", "value_bytes", "reason"
    )


def raise_on_decode_errors(decoded: DataFrame) -> None:
    """Raise `UndecodableRecord` if any record could not be decoded."""
    if (
        bad_record := get_undecodable_records(decoded)
        .select(*RECORD_ID, "reason")
        .first()
    ):
        raise UndecodableRecord(
            f"{bad_record.reason} at offset {bad_record.log_offset}"
            f" of partition {bad_record.partition_no} of topic {bad_record.topic}"
        )


def encode(
    entity: Entity,
    changes: DataFrame,
    *passthrough_columns: str,
    schema: WireSchema = STANDARD_SCHEMA,
    whole: bool = False,
) -> DataFrame:
    """Encode a changelog as records for the entity's topic. Tombstones get a null value."""
    topic = lit(entity.changelog_topic).alias("topic")
    return changes.select(
        topic, "seq", "ts", *passthrough_columns, *record_bytes(entity, schema, whole)
    )


def record_bytes(entity: Entity, schema: WireSchema, whole: bool) -> list[Column]:
    """Return the serialised ``key_bytes`` and ``value_bytes`` columns for a log row."""
    key = col("record_key").cast("binary").alias("key_bytes")
    return [key, encode_value(entity, schema, whole).alias("value_bytes")]


def with_effective_ts(records: DataFrame) -> DataFrame:
    """Deduplicate records by offset and add ``effective_ts``, using a single shuffle.

    ``effective_ts`` is the running maximum of the producer timestamp in each topic partition.
    """
    aggregates = {"seen": greatest(col("ts")), "previous": nearest(col("log_offset"))}
    windowed = look_back(records, PARTITION, ["log_offset"], **aggregates)
    deduplicated = windowed.where(is_distinct_from("log_offset", "previous"))
    return deduplicated.withColumn("effective_ts", F.greatest("ts", "seen")).drop(
        *aggregates
    )


def arrival_order() -> list[Column]:
    """Return sort keys that totally order commands, preserving each partition's offset order."""
    return [
        to_micros("effective_ts").alias("effective_us"),
        array_position(lit(list(COMMAND_TOPICS)), col("topic")).alias("topic_no"),
        col("partition_no"),
        col("log_offset"),
    ]


def with_arrival_seq(records: DataFrame) -> DataFrame:
    """Deduplicate command records and add their `arrival_order` as ``seq``."""
    timestamped = with_effective_ts(records)
    return timestamped.withColumn("seq", struct(*arrival_order())).drop("effective_ts")


def applied_offsets(records: DataFrame, previous_offsets: DataFrame) -> DataFrame:
    """Merge each partition's ``last_offset`` and ``records`` count with a previous result."""
    new_offsets = records.selectExpr(
        *PARTITION, "log_offset AS last_offset", "1L AS records"
    )
    grouped = new_offsets.unionByName(previous_offsets).groupBy(*PARTITION)
    return grouped.agg(
        F.max("last_offset").alias("last_offset"), F.sum("records").alias("records")
    )


def find_offset_ranges(records: DataFrame) -> DataFrame:
    """Find contiguous offset ranges per partition, with duplicate counts and the gap after each."""
    offsets = records.groupBy(*RECORD_ID).agg((count("*") - 1).alias("repeats"))
    offset = col("log_offset")
    windowed = look_ahead(
        offsets,
        PARTITION,
        ["log_offset"],
        later=total(lit(1)),
        following=nearest(offset),
    )
    # Gaps and islands: the offset plus the count of later offsets is constant within a range.
    range_id = (offset + coalesce("later", lit(0))).alias("run")
    return (
        windowed.groupBy(*PARTITION, range_id)
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.sum("repeats").alias("repeated_rows"),
            max_by(col("following") - offset - 1, offset).alias("missing_after"),
        )
        .drop("run")
    )
