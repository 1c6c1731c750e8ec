"""Build commands in bulk from flat tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType

from shelflog.functions.time import from_micros
from shelflog.model import ENTITIES, Entity, Logs


def entity_rank(send_order: Sequence[Entity]) -> Column:
    """Return the 1-based position of a row's ``entity`` in the command send order."""
    return array_position(lit([entity.name for entity in send_order]), col("entity"))


def nested_payload(
    entity: Entity, columns: list[str], extra_fields: Sequence[str] = ()
) -> Column:
    """Build the entity's payload struct from flat ``columns``. Missing fields are null."""

    def build_field(field: StructField, prefix: str) -> Column:
        name = prefix + field.name
        if isinstance(field.dataType, StructType):
            column = struct(
                *[build_field(child, f"{name}_") for child in field.dataType]
            )
        else:
            column = col(name) if name in columns else lit(None).cast(field.dataType)
        return column.alias(field.name)

    return struct(*[build_field(field, "") for field in entity.payload], *extra_fields)


def as_command_log(
    entity: Entity, df: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Convert flat rows with a ``seq`` into commands with the current timestamp.

    A row with a ``record_key`` becomes a tombstone. Any other row becomes a keyless command
    whose payload contains the entity's flat fields and the ``extra_fields``.
    """
    key = col("record_key") if "record_key" in df.columns else lit(None).cast("string")
    return df.select(
        "seq",
        from_micros(unix_micros(current_timestamp())).alias("ts"),
        key.alias("record_key"),
        when(key.isNull(), nested_payload(entity, df.columns, extra_fields)).alias(
            "payload"
        ),
    )


def as_command_logs(df: DataFrame) -> Logs:
    """Split flat rows by ``entity`` and convert each group with `as_command_log`."""
    return {e: as_command_log(e, df.where(col("entity") == e.name)) for e in ENTITIES}
