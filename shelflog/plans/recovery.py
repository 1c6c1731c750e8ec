"""Jobs that recover data discarded by the service and compare alternative replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflog.functions.records import PRODUCT_FIELDS, flat_fields, has_payload
from shelflog.model import PRODUCT, REFERENCES, Logs, stack
from shelflog.operators import audit, losses, reports
from shelflog.operators.changelog import live_rows, merge_into
from shelflog.operators.service import (
    apply_commands,
    apply_reference_commands,
    build_initial_state,
)
from shelflog.plans.layout import flatten
from shelflog.runtime import map_concurrently, materialize, run_concurrently
from shelflog.sources.output import OutputFolder
from shelflog.sources.tables import read_changelogs, read_commands, read_table


def rejected_attempts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write rejected product updates and creates to a dead-letter table.

    An update fails if its id is absent, and a create fails if its id exists; ``last_change_seq``
    identifies the change that caused that state. Writes ``rejected_attempts`` with full payloads.
    """
    commands = read_commands(spark, source)
    attempts = audit.verdicts(commands[PRODUCT], apply_reference_commands(commands))
    rejected = attempts.where("NOT accepted").drop("accepted")
    published = OutputFolder(spark, output).publish("rejected_attempts", rejected)
    return published.select(
        "seq",
        "attempt",
        col("record_key").alias("product_id"),
        *flat_fields(PRODUCT, ("name", "brand_name", "status")),
        "last_change_seq",
    )


def entity_deletes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive the records that delete commands remove from the catalog, so they can be restored.

    Tombstones do not retain the deleted payload. Writes the payloads to ``<entity>_archive`` and
    returns them; ``existed`` is false when a delete matched no record.
    """
    deleted_payloads = losses.get_deleted_payloads(
        read_commands(spark, source), read_changelogs(spark, source)
    )
    archive = OutputFolder(spark, output).publish_per_entity(
        "archive", deleted_payloads
    )
    return flatten(archive, "seq", "record_key", has_payload().alias("existed"))


def redrive_dropped_products(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find products dropped for an unknown reference and queue eligible ones for resubmission.

    ``ready_seq`` is the first later ``seq`` at which both the brand and category exist, and
    ``superseded`` indicates whether the product has changed since it was dropped. Commands that
    became ready and are not superseded are written to ``product_resubmissions`` but not applied.
    """
    commands = read_commands(spark, source)
    references = apply_reference_commands(commands)
    dropped = materialize(losses.find_dropped_products(commands[PRODUCT], references))
    retryable = dropped.where("ready_seq IS NOT NULL AND NOT superseded")
    OutputFolder(spark, output).publish(
        "product_resubmissions",
        retryable.select(*commands[PRODUCT].columns, "ready_seq"),
    )
    return dropped.select(
        "seq", "reason", "brand_key", "category_key", "ready_seq", "superseded"
    )


def missing_references(spark: SparkSession, source: str) -> DataFrame:
    """Count the product commands blocked by each unknown brand or category.

    ``ever_created`` distinguishes late-arriving or deleted keys from keys that were never created.
    """
    commands = read_commands(spark, source)
    changes = apply_reference_commands(commands)
    missing_keys = map_concurrently(
        spark,
        lambda e: losses.find_missing_reference_keys(e, commands[PRODUCT], changes[e]),
        REFERENCES,
    )
    return stack(missing_keys)


def ignored_brand_edits(spark: SparkSession, source: str) -> DataFrame:
    """Return brand picture edits that were ignored because stored brands are never updated.

    Each row has the submitted and stored pictures. Null and empty pictures are treated as equal.
    """
    return losses.find_ignored_picture_edits(
        read_table(spark, source, "brand_commands")
    )


def event_time_replay_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return products whose final state differs between arrival-order and event-time replays.

    This measures the impact of late-arriving commands. A product is either live in just one
    replay (``only_arrival`` or ``only_event_time``) or differs in its ``payload``.
    """
    commands = read_commands(spark, source)
    replay_inputs = {
        "arrival": commands,
        "event_time": reports.with_event_time_order(commands),
    }
    replay_inputs = {
        order: _drop_metadata(logs) for order, logs in replay_inputs.items()
    }
    catalogs = map_concurrently(
        spark,
        lambda order: live_rows(apply_commands(replay_inputs[order])[PRODUCT]),
        replay_inputs,
    )
    return reports.compare_catalogs(catalogs, {"payload": None}).selectExpr(
        "product_id",
        "difference",
        "arrival.seq AS arrival_seq",
        "event_time.seq.arrival AS event_time_seq",
    )


def rebuild_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare the resumed catalog with one rebuilt from the commands alone.

    Run this before resetting the service. A product is either live in just one catalog
    (``only_resumed`` or ``only_rebuilt``), or differs in its ``content`` or only in its brand's
    ``picture``. Status is ignored.
    """
    commands = _drop_metadata(read_commands(spark, source))
    changelogs = _drop_metadata(read_changelogs(spark, source))
    resumed, rebuilt = run_concurrently(
        spark,
        lambda: apply_commands(commands, build_initial_state(changelogs))[PRODUCT],
        lambda: apply_commands(commands)[PRODUCT],
    )
    catalogs = {
        "resumed": merge_into(live_rows(changelogs[PRODUCT]), resumed),
        "rebuilt": live_rows(rebuilt),
    }
    field_groups = {
        "content": [
            name for name in PRODUCT_FIELDS if name not in ("brand_picture", "status")
        ],
        "picture": ["brand_picture"],
    }
    return reports.compare_catalogs(catalogs, field_groups).selectExpr(
        "product_id",
        "difference",
        "resumed.payload.name AS resumed_name",
        "rebuilt.payload.name AS rebuilt_name",
    )


def _drop_metadata(logs: Logs) -> Logs:
    """Select only the columns that determine catalog state, as the service propagates all columns."""
    return {
        entity: log.select("seq", "record_key", "payload")
        for entity, log in logs.items()
    }
