"""Derive history from a changelog: versions, lifespans, diffs and growth."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from shelflog.functions.keys import category_key
from shelflog.functions.records import (
    PRODUCT_FIELDS,
    content,
    is_distinct_from,
    field_paths,
    has_payload,
)
from shelflog.functions.time import to_micros
from shelflog.model import PRODUCT, Logs, stack
from shelflog.operators.changelog import (
    RECORD_KEY,
    last_changes,
    select_payload_fields,
    with_previous,
)
from shelflog.operators.ordered import Timeline, adjacent_row, look_back, nearest, total

ENTITY_KEY = ("entity", "record_key")


def sent_before(cutoff: datetime) -> Column:
    """Check whether a row's ``ts`` is strictly before a naive UTC time."""
    return col("ts") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def build_presence_log(changelogs: Logs) -> DataFrame:
    """Union the changelogs, keyed by `ENTITY_KEY`, with payloads reduced to their status."""
    projected = {
        e: select_payload_fields(log.select(*e.log_schema.names))
        for e, log in changelogs.items()
    }
    return stack(projected)


def compact(changelog: DataFrame, retention: timedelta) -> DataFrame:
    """Keep each key's latest row with ``rows_removed``; drop tombstones past ``retention``."""
    max_ts = changelog.agg(F.max("ts")).scalar()
    latest = last_changes(changelog, (count("*") - 1).alias("rows_removed"))
    return latest.where(has_payload() | (max_ts - col("ts") <= lit(retention)))


def product_versions(changelog: DataFrame) -> DataFrame:
    """Return one row per distinct product version, with the ``seq`` range it was valid in."""

    def get_content(payload_col: str) -> Column:
        return when(isnotnull(payload_col), content(PRODUCT, payload_col))

    end_event = struct(
        "seq", when(has_payload(), "replaced").otherwise("deleted").alias("cause")
    )
    versions = (
        Timeline.of(changelog, RECORD_KEY, ["seq"])
        .look_back(previous=adjacent_row("payload"))
        .where(
            is_distinct_from(get_content("payload"), get_content("previous.payload"))
        )
        .look_back(earlier=total(has_payload()))
        .look_ahead(ending=nearest(end_event))
        .rows()
    )
    return versions.where(has_payload()).selectExpr(
        "record_key",
        "coalesce(earlier, 0) + 1 AS version_no",
        "seq AS valid_from_seq",
        "ending.seq AS valid_to_seq",
        "ending.cause AS ended_by",
        "payload",
    )


def lifespans(changelogs: Logs) -> DataFrame:
    """Return one row per period in which a key existed; the end is null for an open period."""
    existed = coalesce("existed", lit(False))
    is_start = has_payload() & ~existed
    events = (
        Timeline.of(build_presence_log(changelogs), ENTITY_KEY, ["seq"])
        .look_back(existed=nearest(has_payload()))
        .where(has_payload() | existed)
        .look_back(earlier=total(is_start))
        .rows()
    )
    life_no = coalesce("earlier", lit(0)) + is_start.cast("long")

    def max_when(condition: Column, column: str) -> Column:
        return F.max(when(condition, col(column)))

    return events.groupBy(*ENTITY_KEY, life_no.alias("life_no")).agg(
        max_when(is_start, "seq").alias("start_seq"),
        max_when(is_start, "ts").alias("start_ts"),
        max_when(~has_payload(), "seq").alias("end_seq"),
        max_when(~has_payload(), "ts").alias("end_ts"),
        count("payload").alias("writes"),
    )


def net_changes(changelog: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the products added, removed or changed since the cutoff, ignoring status changes."""
    compared_fields = [
        name for name in field_paths(PRODUCT.payload) if name != "status"
    ]
    state = when(
        has_payload(),
        struct(
            "seq",
            "payload.name",
            category_key("payload.category").alias("category_key"),
            "payload.price_cents",
            content(PRODUCT, "payload", compared_fields).alias("content"),
        ),
    )
    states = changelog.groupBy("record_key").agg(
        max_by(state, when(sent_before(cutoff), col("seq"))).alias("old"),
        max_by(state, "seq").alias("new"),
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    output_cols = [
        expr(f"{side}.{name} AS {side}_{name}")
        for name in ("seq", "name", "category_key", "price_cents")
        for side in ("old", "new")
    ]
    changed = states.where(is_distinct_from("old.content", "new.content"))
    return changed.select("record_key", change.alias("change"), *output_cols)


def field_changes(changelog: DataFrame) -> DataFrame:
    """Return one row per field changed by a product update, excluding the status."""
    paths = field_paths(PRODUCT.payload)
    comparisons = [
        expr(
            f"struct('{name}' AS field_name,"
            f" string(previous.payload.{paths[name]}) AS old_value,"
            f" string(payload.{paths[name]}) AS new_value)"
        )
        for name in PRODUCT_FIELDS
        if name != "status"
    ]
    fields = _replacements(changelog).select(
        "seq",
        "record_key",
        col("previous.seq").alias("previous_seq"),
        inline(array(*comparisons)),
    )
    return fields.where(is_distinct_from("old_value", "new_value")).select(
        "seq", "field_name", "record_key", "previous_seq", "old_value", "new_value"
    )


def category_moves(changelog: DataFrame) -> DataFrame:
    """Count product moves from one category to another, and moves in the reverse direction."""
    category_log = select_payload_fields(
        changelog, category=category_key("payload.category")
    )
    moves = _replacements(category_log).selectExpr(
        "seq",
        "record_key",
        "previous.payload.category AS from_key",
        "payload.category AS to_key",
    )
    move_counts = (
        moves.where("from_key <> to_key")
        .groupBy("from_key", "to_key")
        .agg(
            count("*").alias("moves"),
            count_distinct("record_key").alias("products"),
            F.max("seq").alias("last_seq"),
        )
    )
    by_pair = Window.partitionBy(
        least("from_key", "to_key"), greatest("from_key", "to_key")
    )
    return move_counts.withColumn(
        "reverse_moves", F.sum("moves").over(by_pair) - col("moves")
    )


def daily_sizes(changelogs: Logs) -> DataFrame:
    """Count the keys added, rewritten and removed per entity and date, with a running total."""
    log = look_back(
        build_presence_log(changelogs),
        ENTITY_KEY,
        ["seq"],
        existed=nearest(has_payload()),
    )
    existed = coalesce("existed", lit(False))
    daily_counts = log.groupBy("entity", to_date("ts").alias("change_date")).agg(
        count_if(has_payload() & ~existed).alias("added"),
        count_if(has_payload() & existed).alias("rewritten"),
        count_if(~has_payload() & existed).alias("removed"),
    )
    by_date = Window.partitionBy("entity").orderBy("change_date")
    return daily_counts.withColumn(
        "live_total", F.sum(expr("added - removed")).over(by_date)
    )


def change_gaps(changelogs: Logs) -> DataFrame:
    """Return ``entity`` and ``gap_us``, the time since the key's previous change, floored at 0."""
    log = build_presence_log(changelogs).select(
        *ENTITY_KEY, "seq", to_micros("ts").alias("at")
    )
    lagged = look_back(log, ENTITY_KEY, ["seq"], before=nearest(col("at")))
    subsequent_changes = lagged.where(isnotnull("before"))
    return subsequent_changes.selectExpr("entity", "greatest(at - before, 0) AS gap_us")


def _replacements(changelog: DataFrame) -> DataFrame:
    return with_previous(changelog).where(has_payload() & isnotnull("previous.payload"))
