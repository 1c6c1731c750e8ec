"""Strict JSON parsing on top of Spark's lenient parsers.

Spark stops parsing after the first value and ignores trailing content. To detect this, the input
is wrapped in a two-element array whose second element is a checksum of the input. If the parsed
second element matches the checksum, the input is exactly one complete JSON value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    variant_get,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

CHECKSUM_FIELD = "_seal"


def json_checksum(json_col: str) -> Column:
    """Return the checksum that `wrap_with_checksum` appends to the JSON in ``json_col``."""
    return xxhash64(json_col)


def wrap_with_checksum(json_col: str) -> Column:
    """Wrap the JSON in ``json_col`` as ``[json, {"_seal": checksum}]``."""
    checksum = json_checksum(json_col).cast("string")
    return concat(
        lit("["), json_col, lit(f',{{"{CHECKSUM_FIELD}":'), checksum, lit("}]")
    )


def has_json_field(variant_col: str, path: str) -> Column:
    """Check whether ``path`` exists in the variant column. A JSON null counts as present."""
    return variant_get(variant_col, path, "variant").isNotNull()


def get_typed_field(variant_col: str, path: str, data_type: str) -> Column:
    """Extract ``path`` from the variant column, or return null if its type is not ``data_type``.

    Unlike a cast, this accepts neither ``"7"`` nor ``7.0`` as a ``bigint``.
    """
    value = variant_get(variant_col, path, "variant")
    return when(
        schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )
