"""Load a custom wire schema from a file."""

import json
import posixpath

from pyspark.sql import SparkSession

from shelflog.functions.wire_schema import STANDARD_SCHEMA, WireSchema
from shelflog.sources import filesystem


def load_wire_schema(
    spark: SparkSession, schema: WireSchema | str | None
) -> WireSchema:
    """Resolve a schema from an instance, a JSON file path, or ``None`` for the standard schema.

    The file must contain ``schema_ids`` and either ``fields`` and ``statuses`` as in `WireSchema`,
    or the path of a Protobuf ``descriptor_set`` relative to the file.
    """
    if not isinstance(schema, str):
        return schema or STANDARD_SCHEMA
    config = json.loads(filesystem.read_bytes(spark, schema))
    if "descriptor_set" not in config:
        return WireSchema(**config)
    descriptor_path = posixpath.join(
        posixpath.dirname(schema), config["descriptor_set"]
    )
    return WireSchema.from_descriptor_set(
        filesystem.read_bytes(spark, descriptor_path), config["schema_ids"]
    )
