"""Brand and category command processing: create if absent, never update, and forward deletes.

The rules depend on their own earlier output but need no iteration. A key always exists after a
pending command, whether or not that command created it, and never exists after a tombstone.
Existence can therefore be computed from the commands alone, in one ordered scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from shelflog.functions.records import (
    has_payload,
    is_empty_record,
    is_pending,
    with_status,
)
from shelflog.model import CREATED, Entity, union_all
from shelflog.operators.changelog import RECORD_KEY, prepend_snapshot
from shelflog.operators.ordered import ScanAggregate, Timeline, look_back, nearest


def with_target_key(entity: Entity, commands: DataFrame) -> DataFrame:
    """Set ``record_key`` to each command's target key; drop those with neither key nor payload.

    If a command has a payload, the key derived from it overrides the supplied ``record_key``.
    """
    target_key = when(has_payload(), entity.key_of("payload")).otherwise(
        col("record_key")
    )
    return commands.where(~is_empty_record()).withColumn("record_key", target_key)


def evaluate_reference_commands(
    entity: Entity,
    commands: DataFrame,
    stored: DataFrame | None = None,
    outside: DataFrame | None = None,
) -> DataFrame:
    """Return the commands with their target key and ``outcome``.

    ``stored`` holds the live rows that precede all commands, and ``outside`` holds interleaved
    changes from external writers. Either may leave a row pending. If the next command for that
    key has a payload, regardless of status, it creates the stored payload instead of its own.
    """
    keyed = with_target_key(entity, commands)
    if stored is None and outside is None:
        scanned = look_back(keyed, RECORD_KEY, ["seq"], existed=_existence_aggregate())
        return scanned.select(*commands.columns, _outcome().alias("outcome"))

    keyed = keyed.withColumn("_is_command", lit(True))
    is_persisted = isnull("_is_command")
    if outside is not None:
        keyed = union_all(keyed, outside)
    pending_payload = when(is_persisted & is_pending(), col("payload"))
    scanned = look_back(
        keyed if stored is None else prepend_snapshot(stored, keyed),
        RECORD_KEY,
        ["seq"],
        existed=_existence_aggregate(is_persisted),
        before=nearest(struct(pending_payload.alias("pending"))),
    )
    confirms_pending = has_payload() & isnotnull("before.pending")
    evaluated = scanned.where(~is_persisted).withColumns(
        {
            "outcome": when(confirms_pending, "created").otherwise(_outcome()),
            "payload": when(confirms_pending, col("before.pending")).otherwise(
                col("payload")
            ),
        }
    )
    return evaluated.select(*commands.columns, "outcome")


def reference_changes(
    entity: Entity,
    commands: DataFrame,
    stored: DataFrame | None = None,
    outside: DataFrame | None = None,
) -> DataFrame:
    """Return the changelog rows for brand or category commands, with the columns of ``commands``."""
    evaluated = evaluate_reference_commands(entity, commands, stored, outside)
    changes = evaluated.where("payload IS NULL OR outcome = 'created'").drop("outcome")
    return changes.withColumn("payload", with_status(col("payload"), CREATED))


def with_stored_version(entity: Entity, commands: DataFrame) -> DataFrame:
    """Evaluate commands like `evaluate_reference_commands` from empty state, adding ``stored``.

    ``stored`` is the key's ``(seq, payload)`` just before the command, or null if it was absent.
    """
    version = struct("seq", with_status(col("payload"), CREATED).alias("payload"))
    return (
        Timeline.of(with_target_key(entity, commands), RECORD_KEY, ["seq"])
        .look_back(existed=_existence_aggregate())
        .with_columns(outcome=_outcome())
        .look_back(stored=nearest(when(col("outcome") == "created", version)))
        .with_columns(stored=when(col("existed"), col("stored")))
        .rows()
        .drop("existed")
    )


def _existence_aggregate(is_persisted: Column | bool = False) -> ScanAggregate:
    """Track key existence: true after a persisted row or pending command, false after a tombstone."""
    return nearest(when(is_pending() | ~has_payload() | is_persisted, has_payload()))


def _outcome() -> Column:
    existed = col("existed")
    return (
        when(~has_payload(), when(existed, "deleted").otherwise("deleted_absent"))
        .when(~is_pending(), "not_pending")
        .when(existed, "duplicate")
        .otherwise("created")
    )
