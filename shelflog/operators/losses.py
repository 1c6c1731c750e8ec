"""Data that the service silently discards: deleted payloads, dropped products and ignored edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    when,
)

from shelflog.functions.keys import null_to_empty, product_id_for
from shelflog.functions.records import has_payload, is_pending
from shelflog.model import BRAND, PRODUCT, REFERENCES, Entity, Logs, union_all
from shelflog.operators import audit, products
from shelflog.operators.changelog import (
    RECORD_KEY,
    live_rows,
    select_payload_fields,
    with_previous,
)
from shelflog.operators.history import ENTITY_KEY, lifespans
from shelflog.operators.joins import Lookup, as_of_join, lookup_join
from shelflog.operators.ordered import least, look_ahead, nearest
from shelflog.operators.references import with_stored_version
from shelflog.operators.service import apply_reference_commands, reference_history
from shelflog.runtime import materialize, run_concurrently

_REFERENCE_KEYS = ("brand_key", "category_key")


def get_deleted_payloads(commands: Logs, changelogs: Logs) -> Logs:
    """Return each tombstone command with the payload it deleted, or null if there was none.

    ``changelogs`` precede the commands. Only the stored products being deleted are shuffled.
    """
    delete_keys = (
        products.delete_attempts(commands[PRODUCT]).select("record_key").distinct()
    )
    affected_changes = lookup_join(
        changelogs[PRODUCT], delete_keys, RECORD_KEY, "seq", "left_semi"
    )
    stored = {
        e: live_rows(log)
        for e, log in (changelogs | {PRODUCT: affected_changes}).items()
    }
    references = reference_history(stored, apply_reference_commands(commands, stored))
    columns = "seq", "ts", "record_key"
    deleted_payloads = {
        entity: with_previous(log)
        .where(~has_payload())
        .select(*columns, "previous.payload")
        for entity, log in references.items()
    }

    initial_state = stored[PRODUCT].select("record_key", "payload")
    written_payload = when(isnull("seq"), col("payload")).when(
        products.is_change(), products.stored_payload()
    )
    deleted_payloads[PRODUCT] = (
        products.judge_attempts(commands[PRODUCT], references, initial_state)
        .look_back(last_written=nearest(written_payload))
        .where(products.is_delete())
        .rows()
        .selectExpr(*columns, "if(existed, last_written, NULL) AS payload")
    )
    return deleted_payloads


def find_ignored_picture_edits(commands: DataFrame) -> DataFrame:
    """Find pending brand commands ignored as duplicates despite having a different picture."""
    duplicates = with_stored_version(BRAND, commands).where("outcome = 'duplicate'")
    is_edit = null_to_empty("payload.picture") != null_to_empty(
        "stored.payload.picture"
    )
    return duplicates.where(is_edit).selectExpr(
        "seq",
        "record_key AS brand_key",
        "stored.seq AS stored_seq",
        "stored.payload.picture AS stored_picture",
        "payload.picture AS sent_picture",
    )


def find_missing_reference_keys(
    entity: Entity, commands: DataFrame, changes: DataFrame
) -> DataFrame:
    """Find brand or category keys that were missing when a pending product command used them."""
    requested_refs = commands.where(is_pending()).select(
        "seq",
        entity.key_of(f"payload.{entity.name}").alias("missing_key"),
        "payload.name",
        col("payload.brand.name").alias("brand_name"),
    )
    missing_keys = (
        as_of_join(
            requested_refs, stored=Lookup("missing_key", select_payload_fields(changes))
        )
        .where(isnull("stored.payload"))
        .groupBy("missing_key")
        .agg(
            count("*").alias("commands"),
            count_distinct(product_id_for("name", "brand_name")).alias("products"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    created_keys = changes.where(has_payload()).selectExpr(
        "record_key AS missing_key", "true AS ever_created"
    )
    return missing_keys.join(created_keys.distinct(), "missing_key", "left").fillna(
        {"ever_created": False}
    )


def find_dropped_products(commands: DataFrame, references: Logs) -> DataFrame:
    """Find pending product commands dropped for a missing reference, with their retry eligibility.

    Adds ``reason``, both reference keys, ``ready_seq`` (the first seq at which both exist) and
    ``superseded`` (whether a later change was written under the product's derived id).
    """

    def get_rejected_commands() -> DataFrame:
        evaluated = audit.evaluate_all_commands(commands, references)
        scanned = evaluated.look_ahead(
            changed=nearest(when(products.is_change(), True))
        ).rows()
        return scanned.where(is_pending("refused.payload")).selectExpr(
            "refused.*",
            "refusal AS reason",
            *_REFERENCE_KEYS,
            "changed IS TRUE AS superseded",
        )

    dropped, reference_lifespans = run_concurrently(
        commands.sparkSession,
        lambda: materialize(get_rejected_commands()),
        lambda: materialize(lifespans(references)),
    )
    return dropped.join(
        _find_ready_seq(dropped.select("seq", *_REFERENCE_KEYS), reference_lifespans),
        "seq",
    )


def _find_ready_seq(dropped: DataFrame, reference_lifespans: DataFrame) -> DataFrame:
    """Return each command's ``seq`` and ``ready_seq``, when its brand and category first coexist.

    A probe at a given seq looks up each key's current or next lifespan and succeeds if the two
    overlap. It is enough to probe at the command itself and at every creation of one of the two
    keys; the first successful probe determines ``ready_seq``.
    """
    probes = union_all(
        dropped, _find_later_creations(dropped, reference_lifespans)
    ).withColumnRenamed("seq", "moment")

    # Negate seq so that the backward as-of join matches the next lifespan to end.
    def build_lifespan_lookup(entity: Entity) -> Lookup:
        lifespans_by_end = reference_lifespans.where(
            col("entity") == entity.name
        ).selectExpr(
            "record_key", "-end_seq AS seq", "struct(start_seq, end_seq) AS payload"
        )
        return Lookup(f"{entity.name}_key", lifespans_by_end)

    joined = as_of_join(
        probes.withColumn("seq", -1 - col("moment")),
        **{entity.name: build_lifespan_lookup(entity) for entity in REFERENCES},
    )
    start = greatest("brand.payload.start_seq", "category.payload.start_seq")
    end = F.least("brand.payload.end_seq", "category.payload.end_seq")
    overlaps = (
        isnotnull("brand") & isnotnull("category") & (end.isNull() | (start < end))
    )
    probe_results = joined.select(
        "moment", *_REFERENCE_KEYS, "is_creation", when(overlaps, start).alias("found")
    )
    scanned = look_ahead(
        probe_results,
        _REFERENCE_KEYS,
        ["moment", "is_creation"],
        later=least(col("found")),
    )
    return scanned.where(isnull("is_creation")).selectExpr(
        "moment AS seq", "coalesce(found, later) AS ready_seq"
    )


def _find_later_creations(
    dropped: DataFrame, reference_lifespans: DataFrame
) -> DataFrame:
    """For each pair of reference keys in ``dropped``, find the later creations of one of the two.

    Each pair uses the key with fewer lifespans, so a key that is repeatedly deleted and recreated
    does not fan out the join across all keys it is paired with.
    """
    pairs = dropped.groupBy(*_REFERENCE_KEYS).agg(F.min("seq").alias("since"))
    for entity, key in zip(REFERENCES, _REFERENCE_KEYS):
        by_key = reference_lifespans.where(col("entity") == entity.name).groupBy(
            col("record_key").alias(key)
        )
        counts = by_key.agg(count("*").alias(f"{entity.name}_lives"))
        pairs = lookup_join(pairs, counts, [key], "since")
    selected_keys = pairs.selectExpr(
        *_REFERENCE_KEYS,
        "since",
        "if(brand_lives <= category_lives, 'brand', 'category') AS entity",
        "if(brand_lives <= category_lives, brand_key, category_key) AS record_key",
    )
    creations = lookup_join(
        selected_keys, reference_lifespans, ENTITY_KEY, "since"
    ).where("start_seq > since")
    return creations.selectExpr(
        "start_seq AS seq", *_REFERENCE_KEYS, "true AS is_creation"
    )
