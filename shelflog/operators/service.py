"""The catalog service as a transformation from command logs to changelogs.

The result is equivalent to applying commands sequentially in ``seq`` order, with ties broken by
entity: brands, then categories, then products. ``seq`` may be a number or a struct of numbers.
Columns and payload fields that no rule sets are passed through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from shelflog.functions.keys import reference_keys
from shelflog.model import BRAND, PRODUCT, REFERENCES, Entity, Logs, union_all
from shelflog.operators import products
from shelflog.operators.changelog import live_keys, live_rows, prepend_snapshot
from shelflog.operators.joins import prefilter_by_keys
from shelflog.operators.references import with_target_key, reference_changes
from shelflog.runtime import map_concurrently, materialize_if_expensive

Sink = Callable[[Entity, DataFrame], DataFrame]


def apply_commands(
    commands: Logs,
    stored: Logs | None = None,
    sink: Sink | None = None,
    outside: Logs | None = None,
) -> Logs:
    """Apply the commands and return the resulting changes for each entity.

    ``stored`` is the initial state: the live rows that precede every command. ``sink`` writes
    one entity's changes and reads them back, so that products are validated against the
    persisted brands and categories without recomputing them.

    ``outside`` holds rows that external writers added directly to the changelogs, each with its
    own ``seq``. They are visible to later commands but are neither validated nor emitted.
    Rows with a null key are ignored.
    """
    outside = outside and {
        entity: _keyed_changes(log) for entity, log in outside.items()
    }
    initial_references = stored and _prefilter_references(commands, stored)
    changes = apply_reference_commands(commands, initial_references, sink, outside)
    combined_changes = (
        {e: union_all(changes[e], outside[e]) for e in REFERENCES}
        if outside
        else changes
    )
    product_changes = products.product_changes(
        commands[PRODUCT],
        reference_history(initial_references, combined_changes),
        stored and stored[PRODUCT].select("record_key"),
        outside and outside[PRODUCT],
    )
    return {
        **changes,
        PRODUCT: sink(PRODUCT, product_changes) if sink else product_changes,
    }


def apply_reference_commands(
    commands: Logs,
    stored: Logs | None = None,
    sink: Sink | None = None,
    outside: Logs | None = None,
) -> Logs:
    """Apply only the brand and category commands; see `apply_commands`."""

    def compute_changes(entity: Entity) -> DataFrame:
        changes = reference_changes(
            entity,
            commands[entity],
            stored and stored[entity],
            outside and outside[entity],
        )
        return sink(entity, changes) if sink else materialize_if_expensive(changes)

    return map_concurrently(commands[BRAND].sparkSession, compute_changes, REFERENCES)


def reference_history(stored: Logs | None, changes: Logs) -> Logs:
    """Prepend stored brands and categories to their changes, for use in product validation."""
    return {
        e: prepend_snapshot(stored[e], changes[e]) if stored else changes[e]
        for e in REFERENCES
    }


def build_initial_state(changelogs: Logs, order_by: Column | str = "seq") -> Logs:
    """Build the initial state for `apply_commands`: live reference rows and live product ids."""
    references = {
        entity: live_rows(changelogs[entity], order=order_by) for entity in REFERENCES
    }
    return {**references, PRODUCT: live_keys(changelogs[PRODUCT], order=order_by)}


def _keyed_changes(changelog: DataFrame) -> DataFrame:
    return changelog.where("record_key IS NOT NULL").select(
        "seq", "record_key", "payload"
    )


def _prefilter_references(commands: Logs, stored: Logs) -> Logs:
    """Prefilter stored brands and categories to those the commands may target or reference."""
    product_commands = commands[PRODUCT].withColumns(reference_keys())

    def prefilter_entity(entity: Entity) -> DataFrame:
        target_keys = with_target_key(entity, commands[entity]).select("record_key")
        keys = target_keys.union(product_commands.select(f"{entity.name}_key"))
        return materialize_if_expensive(prefilter_by_keys(stored[entity], keys))

    return map_concurrently(product_commands.sparkSession, prefilter_entity, REFERENCES)
