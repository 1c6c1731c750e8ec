"""DataFrame size and cost estimates, used to choose between equivalent plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from shelflog.settings import SMALL_INPUT_BYTES

# Per-value overhead in a row, in bytes: an offset or slot, plus padding.
_VALUE_OVERHEAD = 12


def input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the largest table ``df`` reads, without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether every table that ``df`` reads is known to be within `SMALL_INPUT_BYTES`."""
    return input_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a shuffle exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "- Exchange " in plan


def memory_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the uncompressed size of rows held in a broadcast."""
    return expr(f"coalesce(sum({_struct_bytes('', schema)}), 0)")


def has_fixed_width(data_type: DataType) -> bool:
    """Return whether every value of a type takes the same number of bytes."""
    if isinstance(data_type, StructType):
        return all(has_fixed_width(field.dataType) for field in data_type)
    return _value_bytes("", data_type) is None


def _struct_bytes(prefix: str, schema: StructType) -> str:
    size_exprs = [
        _value_bytes(f"{prefix}`{field.name}`", field.dataType) for field in schema
    ]
    return " + ".join([f"{_VALUE_OVERHEAD * len(schema)}L", *filter(None, size_exprs)])


def _value_bytes(path: str, data_type: DataType) -> str | None:
    if isinstance(data_type, StructType):
        return _struct_bytes(f"{path}.", data_type)
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({path}), 0)"
    if isinstance(data_type, ArrayType | MapType | VariantType):
        # Scale by 4: an element takes at least two bytes as JSON but may take eight in a row.
        return f"4L * coalesce(octet_length(to_json({path})), 0)"
    return None
