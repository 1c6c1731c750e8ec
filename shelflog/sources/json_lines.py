"""Read and write logs as JSON Lines, preserving tombstones, nulls and microsecond precision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    concat,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shelflog.functions.json import (
    LOSSLESS_JSON_OPTIONS,
    CHECKSUM_FIELD,
    STRICT_JSON_OPTIONS,
    json_checksum,
    wrap_with_checksum,
)
from shelflog.functions.records import evaluate_once


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields so that tombstones are explicit."""
    df.write.options(**LOSSLESS_JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with strict validation; see `parse_json_lines`."""
    return parse_json_lines(spark.read.text(path), schema)


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string column ``value`` of a batch or streaming DataFrame, skipping blank lines.

    A permissive reader turns a malformed line into nulls, and a null payload is a delete. The job
    therefore fails unless each line is one JSON object with every column present and well-typed.
    """
    array_type = ArrayType(
        StructType([*schema, StructField(CHECKSUM_FIELD, LongType())])
    )
    options = {"mode": "FAILFAST", **STRICT_JSON_OPTIONS, **LOSSLESS_JSON_OPTIONS}
    parsed_df = lines_df.where(trim("value") != "").withColumn(
        "elements",
        evaluate_once(from_json(wrap_with_checksum("value"), array_type, options)),
    )
    row = get("elements", 0)
    checksum_matches = get("elements", 1)[CHECKSUM_FIELD] == json_checksum("value")
    # Re-parse only lines that produced a null, to distinguish explicit nulls from missing fields.
    has_nulls = array_contains(
        array(*[row[name].isNull() for name in schema.names]), True
    )
    missing_fields = array_except(lit(schema.names), json_object_keys("value"))
    validated_row = when(
        checksum_matches & (~has_nulls | (array_size(missing_fields) == 0)), row
    ).otherwise(raise_error(concat(lit("unreadable JSON line: "), "value")))
    return parsed_df.select(inline(array(validated_row))).drop(CHECKSUM_FIELD)
