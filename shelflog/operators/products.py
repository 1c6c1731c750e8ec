"""Product command processing: validate and embed references, then attempt an update and a create.

A pending command updates its supplied id if that id exists, and creates the id derived from its
name and brand if that id does not exist. The two attempts are independent, so a rename under an
existing id does both. As with brands, existence depends only on the attempts: an id exists if
the latest of its create attempts and deletes was a create attempt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from shelflog.functions.keys import (
    composite_key,
    derive_product_id,
    name_uuid,
    product_id_for,
    product_key,
    reference_keys,
)
from shelflog.functions.records import (
    evaluate_once,
    has_payload,
    is_pending,
    is_tombstone,
    with_status,
)
from shelflog.model import BRAND, CREATED, REFERENCES, UPDATED, Logs, union_all
from shelflog.operators.changelog import RECORD_KEY, select_payload_fields
from shelflog.operators.enrichment import (
    lookup_stored_references,
    valid_products,
    with_stored_brand_name,
)
from shelflog.operators.joins import check_versions_size, prefilter_by_keys
from shelflog.operators.ordered import Timeline, nearest
from shelflog.operators.skew import Slices, find_slices
from shelflog.runtime import (
    COMPACT_PARQUET_OPTIONS,
    map_concurrently,
    materialize,
    materialize_if_expensive,
    run_concurrently,
)
from shelflog.sizes import is_small

# Values of the ``attempt`` column. Most commands supply their own derived id, so their update and
# create attempts are combined into one upsert, which halves the shuffle size.
UPDATE, CREATE, UPSERT, DELETE = range(4)
# Changes from external writers affect whether an id exists but produce no output.
OUTSIDE_WRITE, OUTSIDE_DELETE = range(4, 6)

# Routing key: a short hash of the id, used only for partitioning. Ids with the same hash are
# still evaluated separately.
_ROUTE = "_route"


def product_changes(
    commands: DataFrame,
    references: Logs,
    stored_ids: DataFrame | None = None,
    outside: DataFrame | None = None,
) -> DataFrame:
    """Return the changelog rows emitted by product commands, with the columns of ``commands``.

    Payloads are shuffled once, by id. References small enough to broadcast are embedded before
    that shuffle, and larger ones after it; see `_evaluate_routed_attempts`.
    """
    evaluate = judge_attempts
    if not is_small(commands):
        spark = commands.sparkSession
        sizes = map_concurrently(
            spark, lambda entity: check_versions_size(references[entity]), references
        )
        references = {entity: size.rows for entity, size in sizes.items()}
        if not all(size.fits_broadcast for size in sizes.values()):
            evaluate = _evaluate_routed_attempts
    evaluated = evaluate(commands, references, stored_ids, outside=outside).rows()
    changes = evaluated.where(isnotnull("seq") & is_change())
    return changes.withColumn("payload", stored_payload()).select(*commands.columns)


def select_rule_fields(commands: DataFrame) -> DataFrame:
    """Prune command payloads to the fields used by the product rules."""
    return select_payload_fields(
        commands,
        id=col("payload.id"),
        name=col("payload.name"),
        brand=struct("payload.brand.name"),
        category=struct("payload.category.name", "payload.category.parent"),
        status=col("payload.status"),
    )


def explode_attempts(products: DataFrame, blank_id: bool) -> DataFrame:
    """Explode each product into one row per target id (``record_key``) with its ``attempt`` type.

    Every product sent without an id attempts to update the empty id, which the service never
    creates. Those attempts are omitted unless ``blank_id`` is set; see `may_change_blank_id`.
    """
    only_derived = "_sent = _derived" if blank_id else "_sent IN (_derived, '')"
    target_ids = expr(f"if({only_derived}, array(_derived), array(_sent, _derived))")
    attempt_type = expr(
        f"if(_sent = _derived, {UPSERT}, if(record_key = _sent, {UPDATE}, {CREATE}))"
    )
    return (
        products.withColumns(
            {"_sent": product_key("payload"), "_derived": derive_product_id()}
        )
        .withColumn("record_key", explode_outer(target_ids))
        .withColumn("attempt", attempt_type)
        .drop("_sent", "_derived")
    )


def delete_attempts(commands: DataFrame) -> DataFrame:
    """Return a delete attempt for each tombstone in ``commands``."""
    return (
        commands.where(is_tombstone())
        .drop("payload")
        .withColumn("attempt", lit(DELETE))
    )


def may_change_blank_id(commands: DataFrame, changes: DataFrame | None) -> bool:
    """Return whether ``changes`` may contain a row for the empty id.

    If ``commands`` is small, assume it does, since checking is not worth the scan.
    """
    if changes is None:
        return False
    return is_small(commands) or not changes.where("record_key = ''").isEmpty()


def judge_attempts(
    commands: DataFrame,
    references: Logs,
    stored: DataFrame | None = None,
    blank_id: bool = False,
    screen: Callable[[DataFrame, Logs], DataFrame] = valid_products,
    outside: DataFrame | None = None,
) -> Timeline:
    """Return each id's attempts in order, with ``existed`` set if the id was live just before.

    Commands that pass the ``screen`` validation are expanded by `explode_attempts`, and each
    tombstone adds a delete. Instead of dropping a command, ``screen`` may set its ``refusal``;
    its ``attempt`` is then null and has no effect. Rows in ``stored`` form the initial state, as
    creates with a null ``seq``. Rows in ``outside``, the changelog of external writers, take
    effect at their own ``seq``.
    """
    blank_id = blank_id or any(
        may_change_blank_id(commands, df) for df in (stored, outside)
    )
    products, slices = run_concurrently(
        commands.sparkSession,
        lambda: screen(commands, references),
        lambda: _find_hot_id_slices(commands, blank_id, outside),
    )
    attempts = explode_attempts(
        materialize_if_expensive(products) if slices else products, blank_id
    )
    if "refusal" in products.columns:
        attempts = attempts.withColumn(
            "attempt", expr("if(refusal IS NULL, attempt, NULL)")
        )
    attempts = union_all(attempts, delete_attempts(commands))
    if stored is not None:
        relevant_stored = prefilter_by_keys(stored, attempts.select("record_key"))
        attempts = union_all(
            attempts, relevant_stored.withColumn("attempt", lit(CREATE))
        )
    if outside is not None:
        attempts = union_all(attempts, _external_attempts(outside))
    return _with_existence(Timeline.cut(attempts, RECORD_KEY, ["seq"], slices))


def is_update() -> Column:
    """Return whether an evaluated attempt updates a live product."""
    return expr(f"(attempt IN ({UPDATE}, {UPSERT}) AND existed) IS TRUE")


def is_creation() -> Column:
    """Return whether an evaluated attempt creates its id."""
    return expr(f"(attempt IN ({CREATE}, {UPSERT}) AND NOT existed) IS TRUE")


def is_delete() -> Column:
    return expr(f"attempt <=> {DELETE}")


def is_change() -> Column:
    """Return whether an evaluated attempt emits a change. Deletes do even if the id is absent."""
    return is_update() | is_creation() | is_delete()


def stored_payload() -> Column:
    """Return the payload a successful attempt stores, with its status and, on create, its new id."""
    payload_with_id = col("payload").withField(
        "id", expr("if(existed, payload.id, record_key)")
    )
    return with_status(payload_with_id, expr(f"if(existed, '{UPDATED}', '{CREATED}')"))


def _external_attempts(outside: DataFrame) -> DataFrame:
    attempt_type = when(has_payload(), OUTSIDE_WRITE).otherwise(OUTSIDE_DELETE)
    return outside.select("seq", "record_key", attempt_type.alias("attempt"))


def _with_existence(attempts: Timeline) -> Timeline:
    is_any_delete = col("attempt").isin(DELETE, OUTSIDE_DELETE)
    exists_after = when(col("attempt") != UPDATE, ~is_any_delete)
    scanned = attempts.look_back(existed=nearest(exists_after))
    return scanned.with_columns(existed=expr("existed IS TRUE"))


def _evaluate_routed_attempts(
    commands: DataFrame,
    references: Logs,
    stored_ids: DataFrame | None,
    outside: DataFrame | None,
) -> Timeline:
    """Evaluate attempts like `judge_attempts` when references are too large to broadcast.

    Each lookup then requires a shuffle, so lookups use only an attempt's reference keys, ``seq``
    and routing key. The matched references are partitioned by that routing key, which co-locates
    them with the payload in the shuffle by id.
    """
    blank_id = any(may_change_blank_id(commands, df) for df in (stored_ids, outside))
    keys = reference_keys()
    pending = commands.where(is_pending()).withColumns(keys)
    attempts = explode_attempts(
        with_stored_brand_name(pending, references[BRAND]), blank_id
    )
    routed = union_all(
        _pack_attempts(_with_route(attempts)), _with_route(delete_attempts(commands))
    )
    routed = materialize(routed, COMPACT_PARQUET_OPTIONS)

    # The digest distinguishes commands from different producers that have the same ``seq``.
    digest = xxhash64(*keys).alias("_digest")
    combined = routed.select("*", digest).drop(*keys)
    if outside is not None:
        combined = union_all(combined, _with_route(_external_attempts(outside)))
    matched_references, slices = run_concurrently(
        commands.sparkSession,
        lambda: lookup_stored_references(
            routed.where(~is_delete()).select("seq", _ROUTE, *keys), references
        ),
        lambda: find_slices(combined, [_ROUTE], col("seq")),
    )
    combined = union_all(
        combined, matched_references.select("seq", _ROUTE, digest, "_copies")
    )
    if stored_ids is not None:
        relevant_stored = prefilter_by_keys(
            _with_route(stored_ids.select("record_key")), routed.select(_ROUTE)
        )
        combined = union_all(
            combined, relevant_stored.withColumn("attempt", lit(CREATE))
        )

    valid_attempts = (
        Timeline.cut(combined, [_ROUTE], ["seq"], slices)
        .share_among_ties("_copies", "_digest")
        .where(
            expr("attempt IS NOT NULL AND (_is_packed IS NULL OR _copies IS NOT NULL)")
        )
    )
    return _with_existence(_unpack_attempts(valid_attempts).split_by(*RECORD_KEY))


def _with_route(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn(_ROUTE, F.hash("record_key"))


def _pack_attempts(attempts: DataFrame) -> DataFrame:
    """Null out references, which are replaced later, and ids that can be recomputed.

    The name moves to a top-level column so that hot ids can be aggregated without reading the
    rest of the payload.
    """
    payload = col("payload").withField("id", expr("if(payload.id = '', '', NULL)"))
    for field in ("name", *[entity.name for entity in REFERENCES]):
        payload = payload.withField(field, lit(None).cast("string"))
    return attempts.withColumns(
        {
            "record_key": expr(f"if(attempt = {UPDATE}, record_key, NULL)"),
            "payload": payload,
            "_name": col("payload.name"),
            "_is_packed": lit(True),
        }
    )


def _unpack_attempts(attempts: Timeline) -> Timeline:
    """Restore the fields cleared by `_pack_attempts`, taking references from ``_copies``."""
    payload = col("payload").withField("name", col("_name"))
    payload = payload.withField(
        "id", expr("if(record_key = '', payload.id, record_key)")
    )
    for entity in REFERENCES:
        payload = payload.withField(entity.name, col(f"_copies.{entity.name}"))
    return (
        attempts.with_columns(
            _derived=evaluate_once(product_id_for("_name", "_copies.brand.name"))
        )
        .with_columns(record_key=coalesce("record_key", "_derived"))
        .with_columns(payload=payload)
    )


def _find_hot_id_slices(
    commands: DataFrame, blank_id: bool, outside: DataFrame | None
) -> Slices | None:
    """Detect and slice hot ids from the raw commands, which requires no reference lookup."""
    supplied_id = when(has_payload(), product_key("payload")).otherwise(
        col("record_key")
    )
    natural_key = when(
        has_payload(), composite_key("payload.name", "payload.brand.name")
    )
    key_rows = commands.select(
        "seq", supplied_id.alias("carried"), natural_key.alias("identity")
    )
    if outside is not None:
        key_rows = union_all(
            key_rows, outside.selectExpr("seq", "record_key AS carried")
        )

    def explode_target_ids(sample: DataFrame) -> DataFrame:
        target_ids = array_distinct(array("carried", name_uuid("identity")))
        exploded = sample.withColumn("record_key", explode(target_ids))
        return exploded.where(
            "record_key IS NOT NULL" if blank_id else "record_key <> ''"
        )

    return find_slices(key_rows, RECORD_KEY, col("seq"), explode_target_ids)
