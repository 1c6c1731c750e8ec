"""Flat output schemas for jobs that combine rows from multiple entities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from shelflog.functions.records import ANY_ENTITY_FIELDS, flat_fields
from shelflog.model import Logs, stack


def tombstone_flag() -> Column:
    return isnull("payload").alias("is_tombstone")


def flatten(
    entity_dfs: Logs,
    *leading_cols: Column | str,
    fields: Sequence[str] = ANY_ENTITY_FIELDS
) -> DataFrame:
    """Union the DataFrames into ``entity``, ``leading_cols`` and flattened payload fields.

    Fields missing from an entity's schema are null.
    """
    union_df = stack(
        {
            e: df.select(*leading_cols, *flat_fields(e, fields))
            for e, df in entity_dfs.items()
        }
    )
    return union_df.select(*union_df.columns[: len(leading_cols) + 1], *fields)


def flatten_changes(changes: Logs) -> DataFrame:
    return flatten(changes, "seq", "record_key", tombstone_flag())
