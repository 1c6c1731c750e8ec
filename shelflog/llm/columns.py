"""Column expressions and passthrough column handling shared by the operators."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

_FRACTION_BITS = 52


class PassthroughColumns:
    """Temporarily renames columns an operator does not use, to avoid name collisions.

    In ``rows``, ``used_cols`` keep their names and all other columns get positional aliases.
    """

    def __init__(self, rows: DataFrame, *used_cols: str):
        used_names = {name.lower() for name in used_cols}
        self._names = {
            name if name.lower() in used_names else f"_carried_{index}": name
            for index, name in enumerate(rows.columns)
        }
        self.rows = rows.toDF(*self._names)

    def restore(self, rows: DataFrame, /, **results: Column) -> DataFrame:
        """Restore the input columns and add ``results``, replacing columns of the same name."""
        pending = {name.lower(): value.alias(name) for name, value in results.items()}
        result_names, columns = set(pending), []
        for internal_name, name in self._names.items():
            if name.lower() not in result_names:
                columns.append(col(internal_name).alias(name))
            elif name.lower() in pending:
                columns.append(pending.pop(name.lower()))
        return rows.select(*columns, *pending.values())

    def with_fields(self, result: Column) -> DataFrame:
        """Return the input columns plus the fields of a struct that is evaluated once per row."""
        rows = self.rows.withColumn("_result", result)
        field_names = rows.schema["_result"].dataType.names
        return self.restore(
            rows, **{name: col("_result")[name] for name in field_names}
        )


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def document_key(*content_cols: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of the content columns."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(*content_cols).alias("content")
    )


def join_decisions(
    docs: DataFrame, join_key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Sort-merge join decisions on ``document``. They scale with the corpus, so never broadcast."""
    return docs.withColumn("document", join_key).join(
        decisions.hint("merge"), "document", how
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"\S+")).cast("long")


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a hash-based uniform value in the open interval (0, 1), stable across retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(1 << _FRACTION_BITS)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` does not lose precision for large values."""
    return call_function("div", dividend, lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, schema: str) -> Column:
    """Convert nested lists and dicts to an expression that is constant-folded to one literal."""
    return from_json(lit(json.dumps(value)), schema)
