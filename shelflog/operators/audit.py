"""Audit the outcome of each command.

The service only retains accepted commands. These operators replay the same rules from empty
state and also retain rejected commands and attempts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, inline, isnull, struct, when

from shelflog.functions.records import (
    has_payload,
    is_empty_record,
    is_pending,
    with_status,
)
from shelflog.model import (
    ENTITIES,
    PRODUCT,
    REFERENCES,
    REJECTED,
    Entity,
    Logs,
    stack,
    union_all,
)
from shelflog.operators import products
from shelflog.operators.changelog import select_payload_fields
from shelflog.operators.enrichment import unknown_reference, with_references
from shelflog.operators.ordered import Timeline, nearest
from shelflog.operators.products import UPDATE, UPSERT
from shelflog.operators.references import evaluate_reference_commands
from shelflog.operators.service import apply_reference_commands

_CHANGING_OUTCOMES = ("created", "updated", "deleted", "deleted_absent")


def audit_commands(commands: Logs) -> DataFrame:
    """Return the outcome of each command when replayed from empty state.

    One row per command: ``entity``, ``seq``, ``ts``, ``outcome`` and ``changes``, the number of
    changelog rows it emits. The outcomes are:

    - ``created``, ``updated`` or ``updated_and_created`` for an accepted payload;
    - ``unknown_brand``, ``unknown_category``, ``not_pending`` or ``duplicate``, whichever applies
      first, for a rejected payload;
    - ``deleted`` or ``deleted_absent`` for a tombstone, which is forwarded either way;
    - ``empty`` for a record with neither key nor payload.
    """
    evaluated = {
        entity: evaluate_reference_commands(entity, commands[entity])
        for entity in REFERENCES
    }
    evaluated[PRODUCT] = product_outcomes(
        evaluate_product_commands(commands).rows(), "ts"
    )

    def with_empty_records(entity: Entity) -> DataFrame:
        empty_records = select_payload_fields(commands[entity]).where(is_empty_record())
        return union_all(
            evaluated[entity].select("seq", "ts", "outcome"),
            empty_records.selectExpr("seq", "ts", "'empty' AS outcome"),
        )

    outcome = col("outcome")
    change_count = when(outcome == "updated_and_created", 2).when(
        outcome.isin(*_CHANGING_OUTCOMES), 1
    )
    audit = stack({entity: with_empty_records(entity) for entity in ENTITIES})
    return audit.withColumn("changes", change_count.otherwise(0))


def evaluate_product_commands(commands: Logs) -> Timeline:
    """Run `evaluate_all_commands` on only the rule fields, for reports that need no payloads."""
    references = apply_reference_commands(commands)
    return evaluate_all_commands(
        products.select_rule_fields(commands[PRODUCT]), references
    )


def evaluate_all_commands(commands: DataFrame, references: Logs) -> Timeline:
    """Run `products.judge_attempts` from empty state, retaining invalid commands.

    Rows also include both reference keys and ``refusal``, the rejection reason. An invalid command
    produces one row, keyed by its derived id, with the original command in ``refused``.
    """
    return products.judge_attempts(commands, references, screen=_with_rejection_reasons)


def product_outcomes(
    attempts: DataFrame, label_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate the attempts from `evaluate_all_commands` to one row per command.

    Returns ``seq``, the label column, ``outcome`` and any ``aggregates``, which are computed over
    the command's attempts.
    """
    delete_outcome = when(col("existed"), "deleted").otherwise("deleted_absent")
    known_outcome = (
        when(products.is_delete(), delete_outcome)
        .otherwise(col("refusal"))
        .alias("settled")
    )
    commands = attempts.groupBy("seq", label_col, known_outcome).agg(
        bool_or(products.is_update()).alias("updated"),
        bool_or(products.is_creation()).alias("created"),
        *aggregates,
    )
    outcome = expr("""CASE WHEN updated AND created THEN 'updated_and_created'
                WHEN updated THEN 'updated'
                WHEN created THEN 'created'
                ELSE coalesce(settled, 'duplicate') END""")
    return commands.withColumn("outcome", outcome).drop("settled", "updated", "created")


def verdicts(commands: DataFrame, references: Logs) -> DataFrame:
    """Replay from empty state and return two rows per valid command, one for each attempt.

    ``attempt`` is ``update`` or ``create``. Attempts that are not ``accepted`` get the status
    ``REJECTED``. ``last_change_seq`` identifies the most recent prior change to the target id.
    """
    blank_id = products.may_change_blank_id(
        commands, products.delete_attempts(commands)
    )
    evaluated = (
        products.judge_attempts(commands, references, blank_id=blank_id)
        .look_back(last_change_seq=nearest(when(products.is_change(), col("seq"))))
        .rows()
    )
    update = (
        "struct('update' AS attempt, record_key, existed AS accepted, last_change_seq)"
    )
    create = "struct('create' AS attempt, record_key, NOT existed AS accepted, last_change_seq)"
    skipped_update = "struct('update' AS attempt, '' AS record_key, false AS accepted, NULL AS last_change_seq)"
    attempts = expr(f"""CASE WHEN attempt = {UPSERT} THEN array({update}, {create})
                 WHEN attempt = {UPDATE} THEN array({update})
                 WHEN {blank_id} OR payload.id <> '' THEN array({create})
                 ELSE array({skipped_update}, {create}) END""")
    passthrough_cols = [column for column in commands.columns if column != "record_key"]
    exploded = evaluated.where(~products.is_delete()).select(
        *passthrough_cols, inline(attempts)
    )
    payload = col("payload")
    final_payload = when(col("accepted"), payload).otherwise(
        with_status(payload, REJECTED)
    )
    return exploded.withColumn("payload", final_payload)


def _with_rejection_reasons(commands: DataFrame, references: Logs) -> DataFrame:
    pruned_references = {
        entity: select_payload_fields(changes) for entity, changes in references.items()
    }
    is_valid = isnull("refusal")
    # When replaying from empty state, a stored brand's name equals its key, so ids can be derived
    # without embedding the stored references.
    id_fields = struct(
        when(is_valid, col("payload.id")).alias("id"),
        "payload.name",
        struct("payload.brand.name").alias("brand"),
    )
    return (
        with_references(commands.where(has_payload()), pruned_references)
        .withColumn("refusal", unknown_reference().when(~is_pending(), "not_pending"))
        .withColumn("refused", when(~is_valid, struct(*commands.columns)))
        .withColumn("payload", id_fields)
        .drop("stored_brand", "stored_category")
    )
