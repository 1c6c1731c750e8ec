"""Predicates on log records and helpers for flattening their nested payloads."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    equal_null,
    explode_outer,
    expr,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from shelflog.model import PENDING, Entity

# Flattened payload field names; for example, ``brand_name`` maps to ``brand.name``.
PRODUCT_FIELDS = (
    "name",
    "brand_name",
    "brand_picture",
    "category_name",
    "category_parent",
    "status",
    "price_cents",
    "description",
)
ANY_ENTITY_FIELDS = ("id", "name", "picture", "parent", *PRODUCT_FIELDS[1:])

# The second condition is redundant, but referencing one field enables nested column pruning.
_NO_PAYLOAD = f"payload IS NULL AND NOT payload.status <=> '{PENDING}'"


def has_payload() -> Column:
    """Check whether the payload is non-null. A struct of all-null fields counts as a payload."""
    return isnotnull("payload")


def is_tombstone() -> Column:
    return expr(f"{_NO_PAYLOAD} AND record_key IS NOT NULL")


def is_empty_record() -> Column:
    return expr(f"{_NO_PAYLOAD} AND record_key IS NULL")


def is_pending(payload: str = "payload") -> Column:
    """Check whether the payload is a pending change. Null-safe: a null status returns false."""
    return equal_null(f"{payload}.status", lit(PENDING))


def with_status(payload: Column, status: Column | str) -> Column:
    """Set the payload's status, leaving other fields unchanged. A null payload stays null."""
    # The condition keeps the field nullable so that change and command schemas match.
    return payload.withField("status", when(isnotnull(payload), status))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test null-safe inequality, equivalent to SQL ``IS DISTINCT FROM``."""
    return ~equal_null(left, right)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark won't inline it into later filters."""
    return explode_outer(array(value))


def field_paths(schema: StructType) -> dict[str, str]:
    """Map each leaf field's flattened name to its dotted path."""
    paths = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            for name, path in field_paths(field.dataType).items():
                paths[f"{field.name}_{name}"] = f"{field.name}.{path}"
        else:
            paths[field.name] = field.name
    return paths


def flat_fields(
    entity: Entity, names: Iterable[str] | None = None, payload: str = "payload"
) -> list[Column]:
    """Flatten the given fields (default: all) into columns, skipping any the entity lacks."""
    paths = field_paths(entity.payload)
    selected_names = [name for name in names or paths if name in paths]
    return [expr(f"{payload}.{paths[name]} AS {name}") for name in selected_names]


def content(entity: Entity, payload: str, names: Iterable[str] | None = None) -> Column:
    """Pack the given fields into a flat struct for comparison. Null structs yield null fields."""
    paths = field_paths(entity.payload)
    struct_args = ", ".join(
        f"'{name}', {payload}.{paths[name]}" for name in names or paths
    )
    return expr(f"named_struct({struct_args})")
