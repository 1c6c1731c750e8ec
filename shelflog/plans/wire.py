"""Jobs on serialised records: decode, quarantine, order, check, apply, migrate and export.

A capture may contain duplicates. All of these jobs treat rows with the same topic, partition and
offset as one record. The ``schema`` argument overrides the standard message numbering;
see `load_wire_schema`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    raise_error,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from shelflog.catalog import Catalog
from shelflog.functions.protobuf import full_payload_schema
from shelflog.functions.records import field_paths, flat_fields, has_payload
from shelflog.functions.wire_schema import ROTATED_SCHEMA, WireSchema
from shelflog.model import (
    ENTITIES,
    PRODUCT,
    REFERENCES,
    Entity,
    Logs,
    stack,
    struct_of,
    union_all,
)
from shelflog.operators import wire
from shelflog.operators.ordered import number_rows
from shelflog.operators.service import apply_commands, build_initial_state
from shelflog.plans.layout import flatten, tombstone_flag
from shelflog.runtime import map_concurrently, materialize
from shelflog.sources.json_lines import read_json_lines, write_json_lines
from shelflog.sources.output import OutputFolder
from shelflog.sources.schema_files import load_wire_schema
from shelflog.sources.tables import (
    WIRE_RECORDS,
    InputTable,
    read_changelogs,
    read_table,
    read_wire_records,
)

Schema = WireSchema | str | None

_ORIGIN = ("partition_no", "log_offset")
_APPLIED_OFFSETS = struct_of(
    topic=StringType(),
    partition_no=LongType(),
    last_offset=LongType(),
    records=LongType(),
)


def decode_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    schema: Schema = None,
) -> DataFrame:
    """Decode captured records into one typed command table per topic, keeping tombstones.

    Writes the three ``<entity>_records`` tables and returns their union. Undecodable records are
    skipped, never treated as deletes; if ``strict``, they fail the job before anything is written.
    """
    records_df, schema = read_wire_records(spark, source), load_wire_schema(
        spark, schema
    )
    if strict:
        wire.raise_on_decode_errors(
            wire.decode(records_df, payloads=False, schema=schema)
        )
    records_df = records_df.distinct()
    commands = {
        e: wire.decode_topic(records_df, e.command_topic, e, schema=schema)
        for e in ENTITIES
    }
    return flatten(
        OutputFolder(spark, output).publish_per_entity("records", commands),
        *wire.RECORD_ID,
        "ts",
        "record_key",
        has_payload().alias("has_payload"),
        fields=("picture", "parent", *field_paths(PRODUCT.payload)),
    ).drop("entity")


def undecodable_records(
    spark: SparkSession, source: str, output: str | None = None, schema: Schema = None
) -> DataFrame:
    """Quarantine captured records that cannot be decoded, with their raw bytes and the reason.

    The reason is ``unknown_topic``, ``bad_key``, ``bad_header`` or ``bad_message``, whichever
    applies first. Writes ``quarantine`` and returns one row per quarantined record.
    """
    records_df = read_wire_records(spark, source)
    schema = load_wire_schema(spark, schema)
    # Decode errors are rare, so deduplicating after decoding shuffles very little data.
    invalid_df = wire.get_undecodable_records(
        wire.decode(records_df, payloads=False, schema=schema)
    ).distinct()
    quarantine_df = OutputFolder(spark, output).publish("quarantine", invalid_df)
    return quarantine_df.select(
        *wire.RECORD_ID, length("value_bytes").alias("value_length"), "reason"
    )


def encode_records(
    spark: SparkSession, source: str, output: str | None = None, schema: Schema = None
) -> DataFrame:
    """Serialise the three changelogs as key-value records ready for publishing.

    Writes binary records to ``<entity>_topic`` and returns them hex-encoded. Tombstones have
    a null value, and equal payloads serialise to identical bytes.
    """
    changelogs, schema = read_changelogs(spark, source), load_wire_schema(spark, schema)
    records = {e: wire.encode(e, log, schema=schema) for e, log in changelogs.items()}
    published = OutputFolder(spark, output).publish_per_entity("topic", records)
    return union_all(*published.values()).selectExpr(
        "topic",
        "seq",
        "lower(hex(key_bytes)) AS key_hex",
        "lower(hex(value_bytes)) AS value_hex",
    )


def order_wire_commands(spark: SparkSession, source: str) -> DataFrame:
    """Number the records of the three command topics globally, preserving offset order.

    There is no ordering across topics, and producer timestamps alone would reorder a partition.
    Records are merged by ``effective_ts``, the running maximum timestamp in their partition.
    """
    records_df = read_wire_records(spark, source).select(*wire.RECORD_ID, "ts")
    commands_df = records_df.where(col("topic").isin(*wire.COMMAND_TOPICS))
    timestamped_df = wire.with_effective_ts(commands_df).drop("ts")
    return number_rows(timestamped_df, "command_no", wire.arrival_order())


def offset_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return each partition's contiguous offset ranges, to detect lost and redelivered records.

    A complete capture has one range per partition. ``missing_after`` counts the missing offsets
    before the next range, and ``repeated_rows`` counts the duplicates within this one.
    """
    return wire.find_offset_ranges(read_wire_records(spark, source))


def catalog_wire_service(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    schema: Schema = None,
) -> DataFrame:
    """Run the service on serialised commands, write serialised changes and return them decoded.

    Commands are applied in the order defined by `order_wire_commands`. Writes ``<entity>_topic``.
    Undecodable records go to ``quarantine``; if ``strict``, they fail the job instead.
    """
    records_df = read_wire_records(spark, source)
    schema = load_wire_schema(spark, schema)
    decoded_df = materialize(
        wire.decode(wire.with_arrival_seq(records_df), schema=schema)
    )
    if strict:
        wire.raise_on_decode_errors(decoded_df)
    changes = apply_commands(wire.split_by_entity(decoded_df))
    return _publish_records(OutputFolder(spark, output), changes, decoded_df, schema)


def catalog_shared_topics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    schema: Schema = None,
) -> DataFrame:
    """Apply serialised commands to a stored catalog whose topics also have external producers.

    ``outside_records`` is a capture of the external writes. Both captures are merged as in
    `order_wire_commands`, with external records first on a tie. An external record upserts or
    deletes its key without validation, and later commands are validated against the result.
    Writes and returns the service's own changes as `catalog_wire_service` does; ``quarantine``
    and ``strict`` cover both captures.
    """
    schema = load_wire_schema(spark, schema)
    topics_by_capture = {
        "wire_records": wire.COMMAND_TOPICS,
        "outside_records": wire.CHANGELOG_TOPICS,
    }

    def decode_capture(capture: str) -> DataFrame:
        records_df = wire.with_arrival_seq(read_wire_records(spark, source, capture))
        return materialize(
            wire.decode(records_df, topics_by_capture[capture], schema=schema)
        )

    commands_df, external_df = map_concurrently(
        spark, decode_capture, topics_by_capture
    ).values()
    decoded_df = union_all(commands_df, external_df)
    if strict:
        wire.raise_on_decode_errors(decoded_df)
    changes = apply_commands(
        wire.split_by_entity(commands_df),
        build_initial_state(read_changelogs(spark, source)),
        outside=wire.split_by_entity(external_df, wire.CHANGELOG_TOPICS),
    )
    return _publish_records(OutputFolder(spark, output), changes, decoded_df, schema)


def catalog_wire_resume(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    schema: Schema = None,
) -> DataFrame:
    """Incrementally apply serialised commands to the stored catalog, preserving unknown fields.

    As in `catalog_resume`, the first run bootstraps from the source's changelogs, and ``progress``
    ensures each record is applied once. A run appends to ``<entity>_changelog``, ``<entity>_topic``
    and ``quarantine``; if ``strict``, an undecodable record fails the run instead. Each batch of
    ``applied_offsets`` holds the last consumed offset per partition, quarantined records included.
    Returns all records written so far, decoded, with their unknown fields hex-encoded.
    """
    folder = OutputFolder(spark, output)
    codec_options = {"schema": load_wire_schema(spark, schema), "whole": True}
    schemas = {entity: _full_log_schema(entity) for entity in ENTITIES}
    catalog = Catalog(folder, schemas)
    topic_tables = {entity: folder.table(f"{entity}_topic") for entity in ENTITIES}
    offsets_table = folder.table("applied_offsets", _APPLIED_OFFSETS)

    def process_batch(inputs: dict[str, DataFrame], batch_id: int) -> None:
        timestamped_df = wire.with_effective_ts(
            inputs["records"].select(*WIRE_RECORDS.names)
        )
        decoded_df = materialize(
            wire.decode(
                number_rows(timestamped_df, "seq", wire.arrival_order()),
                **codec_options,
            )
        )
        if strict:
            wire.raise_on_decode_errors(decoded_df)
        commands = {
            e: log.select(schemas[e].names)
            for e, log in wire.split_by_entity(decoded_df).items()
        }
        catalog.adopt(source)
        writes = {
            topic_tables[entity]: wire.encode(
                entity, changes_df, *_ORIGIN, **codec_options
            )
            for entity, changes_df in catalog.apply(commands, batch_id).items()
        }
        writes[folder.table("quarantine")] = wire.get_undecodable_records(decoded_df)
        writes[offsets_table] = wire.applied_offsets(
            decoded_df, offsets_table.read(batch_id - 1, batch_id)
        )
        batch_col = lit(batch_id).cast("long").alias("batch_no")
        map_concurrently(
            spark,
            lambda table: table.write(writes[table].select("*", batch_col), batch_id),
            writes,
        )

    def read_published_changes(entity: Entity) -> DataFrame:
        df = wire.decode_topic(
            topic_tables[entity].read(), entity.changelog_topic, entity, **codec_options
        )
        reference_prefixes = [f"{e}." for e in REFERENCES if entity is PRODUCT]
        unknown_hex_cols = [
            lower(F.hex(f"payload.{prefix}unknown")).alias(
                f"{prefix.replace('.', '_')}unknown_hex"
            )
            for prefix in ["", *reference_prefixes]
        ]
        return df.select(
            *metadata_cols, tombstone_flag(), *flat_fields(entity), *unknown_hex_cols
        )

    catalog.catch_up(
        {"records": InputTable(spark, source, "wire_records")}, process_batch
    )
    metadata_cols = "topic", *_ORIGIN, "record_key"
    payload_cols = dict.fromkeys(
        ["id", "name", "picture", "parent", *field_paths(PRODUCT.payload)]
    )
    unknown_hex_cols = "unknown_hex", "brand_unknown_hex", "category_unknown_hex"
    changes_df = stack({entity: read_published_changes(entity) for entity in ENTITIES})
    return changes_df.select(
        *metadata_cols, "is_tombstone", *payload_cols, *unknown_hex_cols
    )


def migrate_record_schema(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    strict: bool = False,
    schema: Schema = None,
    target_schema: Schema = None,
) -> DataFrame:
    """Re-encode captured records with different field numbers, status numbers and schema ids.

    Fields and statuses are matched by name, and unknown ones pass through unchanged. The default
    ``target_schema`` is `ROTATED_SCHEMA`. Writes ``<entity>_topic``. Undecodable records go to
    ``quarantine``; if ``strict``, they fail the job instead. Returns the written records
    hex-encoded, and fails if any of them cannot be decoded with the target schema.
    """
    records_df = read_wire_records(spark, source)
    schema = load_wire_schema(spark, schema)
    target = load_wire_schema(spark, target_schema or ROTATED_SCHEMA)
    decoded_df = materialize(
        wire.decode(records_df.distinct(), schema=schema, whole=True)
    )
    if strict:
        wire.raise_on_decode_errors(decoded_df)
    tables = {
        f"{e}_topic": log.select(
            *wire.RECORD_ID, "ts", *wire.record_bytes(e, target, whole=True)
        )
        for e, log in wire.split_by_entity(decoded_df).items()
    }
    published = OutputFolder(spark, output).publish_all(
        tables | {"quarantine": wire.get_undecodable_records(decoded_df)}
    )

    migrated_df = union_all(*map(published.get, tables)).withColumn(
        "value", col("value_bytes")
    )
    decode_error = raise_error(concat_ws(" ", lit("cannot read back"), *wire.RECORD_ID))
    value_hex = when(isnull("reason"), lower(F.hex("value"))).otherwise(decode_error)
    round_trip_df = wire.decode(migrated_df, payloads=False, schema=target)
    return round_trip_df.select(
        *wire.RECORD_ID, "record_key", value_hex.alias("value_hex")
    )


def changelog_json_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the product changelog as JSON Lines and return the rows read back from the export.

    Writes ``product_changelog_json``. Nulls are explicit, so tombstones, empty strings and null
    structs are all preserved, and a malformed line fails the read rather than deleting a product.
    """
    changelog_df = read_table(spark, source, "product_changelog")
    with OutputFolder(spark, output).table(
        "product_changelog_json"
    ).attempt() as folder:
        write_json_lines(changelog_df, folder)
    return read_json_lines(spark, folder, changelog_df.schema).select(
        "seq",
        "ts",
        "record_key",
        tombstone_flag(),
        isnotnull("payload.brand").alias("has_brand"),
        isnotnull("payload.category").alias("has_category"),
        *flat_fields(PRODUCT),
    )


def _publish_records(
    folder: OutputFolder, changes: Logs, decoded_df: DataFrame, schema: WireSchema
) -> DataFrame:
    """Write serialised changes, quarantine undecodable records and return the changes read back."""
    tables = {
        f"{e}_topic": wire.encode(e, df, schema=schema) for e, df in changes.items()
    }
    published = folder.publish_all(
        tables | {"quarantine": wire.get_undecodable_records(decoded_df)}
    )
    logs = {
        entity: wire.decode_topic(df, entity.changelog_topic, entity, schema=schema)
        for entity, df in zip(changes, published.values())
    }
    metadata_cols = "topic", "seq.partition_no", "seq.log_offset"
    return flatten(logs, *metadata_cols, "record_key", tombstone_flag()).drop("entity")


def _full_log_schema(entity: Entity) -> StructType:
    """Return the log schema extended with unknown fields and the source partition and offset."""
    columns = {field.name: field.dataType for field in entity.log_schema}
    columns |= {
        "payload": full_payload_schema(entity.payload),
        **dict.fromkeys(_ORIGIN, LongType()),
    }
    return struct_of(**columns)
