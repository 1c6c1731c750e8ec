"""Read a changelog as a table, keeping the latest row per key and treating tombstones as deletes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, first, isnull, max_by, struct, when

from shelflog.functions.records import has_payload
from shelflog.model import union_all
from shelflog.operators.ordered import adjacent_row, look_back

RECORD_KEY = ("record_key",)


def last_changes(
    changelog: DataFrame,
    *aggregates: Column,
    keys: Sequence[str] = RECORD_KEY,
    order: Column | str = "seq",
) -> DataFrame:
    """Return the latest row per key, including tombstones, plus any per-key ``aggregates``.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [column for column in changelog.columns if column not in keys]
    latest = max_by(struct(*value_cols), order).alias("_last")
    grouped = changelog.groupBy(*keys).agg(latest, *aggregates)
    columns = [
        column if column in keys else f"_last.{column}" for column in changelog.columns
    ]
    return grouped.select(*columns, *grouped.columns[len(keys) + 1 :])


def live_rows(
    changelog: DataFrame, keys: Sequence[str] = RECORD_KEY, order: Column | str = "seq"
) -> DataFrame:
    """Return the latest row per key, dropping keys whose latest row is a tombstone."""
    return last_changes(changelog, keys=keys, order=order).where(has_payload())


def select_payload_fields(changelog: DataFrame, **fields: Column) -> DataFrame:
    """Prune payloads to ``fields`` (by default, the status) to reduce scan and shuffle size."""
    field_cols = [column.alias(name) for name, column in fields.items()] or [
        "payload.status"
    ]
    return changelog.withColumn("payload", when(has_payload(), struct(*field_cols)))


def live_values(changelog: DataFrame, **fields: Column) -> DataFrame:
    """Return ``record_key``, ``seq`` and the given expressions for each live row."""
    live = live_rows(
        select_payload_fields(
            changelog.select("record_key", "seq", "payload"), **fields
        )
    )
    return live.select("record_key", "seq", *[f"payload.{name}" for name in fields])


def key_states(changelog: DataFrame, order: Column | str = "seq") -> DataFrame:
    """Return each distinct ``record_key`` in the changelog with an ``is_live`` flag."""
    is_live = max_by(has_payload(), order).alias("is_live")
    return select_payload_fields(changelog).groupBy("record_key").agg(is_live)


def live_keys(
    changelog: DataFrame, output_col: str = "record_key", order: Column | str = "seq"
) -> DataFrame:
    """Return the live keys in a single column named by ``output_col``."""
    return (
        key_states(changelog, order)
        .where("is_live")
        .selectExpr(f"record_key AS {output_col}")
    )


def prepend_snapshot(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Union a snapshot with a changelog. Snapshot rows get a null ``seq``, so they sort first."""
    return union_all(changes, snapshot.select("record_key", "payload"))


def with_previous(changelog: DataFrame) -> DataFrame:
    """Add ``previous``: the ``(seq, payload)`` of the key's preceding row, or null."""
    return look_back(
        changelog, RECORD_KEY, ["seq"], previous=adjacent_row("seq", "payload")
    )


def merge_into(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a changelog to a table with ``record_key`` and ``payload`` columns.

    ``merge_action`` indicates whether each remaining row was kept, replaced or inserted.
    """
    latest = last_changes(changes.select("record_key", "seq", "payload"))
    # Unlike a full outer join, this keeps the rows partitioned by key for the next step.
    combined = union_all(
        target.selectExpr("record_key", "payload AS stored").repartition("record_key"),
        latest.selectExpr("record_key", "struct(seq, payload) AS own"),
    )
    key_window = Window.partitionBy("record_key")
    is_target_row = isnull("own")
    matched = combined.withColumns(
        {
            "change": first("own", ignorenulls=True).over(key_window),
            "in_table": bool_or(is_target_row).over(key_window),
        }
    )
    joined = matched.where(is_target_row | ~col("in_table")).select(
        "record_key", "stored", "change.*"
    )
    is_unchanged = isnull("seq")
    action = (
        when(is_unchanged, "kept")
        .when(isnull("stored"), "inserted")
        .otherwise("replaced")
    )
    payload = when(is_unchanged, col("stored")).otherwise(col("payload"))
    merged = joined.select(
        "record_key", action.alias("merge_action"), payload.alias("payload")
    )
    return merged.where(has_payload())
