"""Data integrity checks and repairs for races, orphaned records, duplicates and key collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from shelflog.functions.keys import (
    composite_key,
    derive_product_id,
    null_to_empty,
    product_id_for,
    reference_keys,
)
from shelflog.functions.records import (
    content,
    is_distinct_from,
    has_payload,
    is_tombstone,
)
from shelflog.model import (
    CATEGORY,
    CREATED,
    PRODUCT,
    REFERENCES,
    UPDATED,
    Entity,
    Logs,
    stack,
    union_all,
)
from shelflog.operators.changelog import (
    RECORD_KEY,
    key_states,
    live_rows,
    live_values,
    select_payload_fields,
)
from shelflog.operators.history import ENTITY_KEY
from shelflog.operators.joins import Lookup, as_of_join, lookup_join
from shelflog.operators.ordered import (
    Timeline,
    adjacent_row,
    greatest,
    look_back,
    nearest,
    total,
)
from shelflog.runtime import materialize_if_expensive


def find_rule_violations(entity: Entity, changelog: DataFrame) -> DataFrame:
    """Validate a changelog against the service's rules, with a row per change and ``violation``."""
    key = col("record_key")
    status = col("payload.status")
    flags = {
        "present": has_payload(),
        "fits_key": key == entity.key_of("payload"),
        "created": status.eqNullSafe(CREATED),
        "updated": status.eqNullSafe(UPDATED) if entity is PRODUCT else lit(False),
        "fits_id": key == derive_product_id() if entity is PRODUCT else lit(True),
    }
    rows = changelog.select(
        "seq", "record_key", *[flag.alias(n) for n, flag in flags.items()]
    )
    rows = look_back(rows, RECORD_KEY, ["seq"], existed=nearest(col("present")))
    rules = {
        "key_mismatch": "NOT fits_key",
        "bad_status": "NOT created AND NOT updated",
        "double_create": "created AND existed",
        "update_of_absent": "updated AND existed IS NOT TRUE",
        "wrong_id": "created AND NOT fits_id",
    }
    failed_rules = array(
        *[when(expr(condition), rule) for rule, condition in rules.items()]
    )
    violations = rows.where("present").select(
        "seq", explode(failed_rules).alias("violation"), "record_key"
    )
    return violations.where(isnotnull("violation"))


def find_stale_references(
    entity: Entity, products: DataFrame, changelog: DataFrame
) -> DataFrame:
    """Find product changes whose embedded brand or category differs from its as-of version."""
    embedded_path = f"payload.{entity.name}"
    embedded_refs = products.where(has_payload()).select(
        "seq",
        "record_key",
        entity.key_of(embedded_path).alias("reference_key"),
        content(entity, embedded_path).alias("copy"),
    )
    finding = (
        when(isnull("stored"), "not_yet_stored")
        .when(isnull("stored.payload"), "deleted")
        .when(
            is_distinct_from("copy", content(entity, "stored.payload")), "copy_differs"
        )
    )
    checked = as_of_join(
        embedded_refs, stored=Lookup("reference_key", changelog)
    ).withColumns({"finding": finding, "reference_seq": col("stored.seq")})
    return checked.where(isnotnull("finding")).drop("copy", "stored")


def find_orphaned_products(changelogs: Logs) -> DataFrame:
    """Find live products whose brand or category is ``deleted`` or was ``never_stored``."""
    rows = live_values(
        changelogs[PRODUCT], name=col("payload.name"), **reference_keys()
    )
    for entity in REFERENCES:
        key_col = f"{entity.name}_key"
        state_col = f"{entity.name}_state"
        states = key_states(changelogs[entity]).selectExpr(
            f"record_key AS {key_col}", f"if(is_live, 'live', 'deleted') AS {state_col}"
        )
        rows = lookup_join(rows, states, [key_col], "record_key", "left")
        rows = rows.fillna({state_col: "never_stored"})
    return rows.where("brand_state <> 'live' OR category_state <> 'live'").select(
        "record_key",
        "name",
        "brand_key",
        "category_key",
        "brand_state",
        "category_state",
    )


def refresh_embedded_references(changelogs: Logs) -> DataFrame:
    """Embed the current brand and category in each live product, and flag which ones changed."""
    rows = live_rows(changelogs[PRODUCT]).withColumns(reference_keys())
    for entity in REFERENCES:
        key_col = f"{entity.name}_key"
        embedded_path = f"payload.{entity.name}"
        current = live_rows(changelogs[entity]).selectExpr(
            f"record_key AS {key_col}", "payload AS live"
        )
        has_changed = is_distinct_from(
            content(entity, "live"), content(entity, embedded_path)
        )
        rows = lookup_join(rows, current, [key_col], "record_key", "left").withColumns(
            {
                f"{entity.name}_refreshed": isnotnull("live") & has_changed,
                "payload": col("payload").withField(
                    entity.name, coalesce("live", embedded_path)
                ),
            }
        )
        rows = rows.drop(key_col, "live")
    return rows


def reference_count_deltas(
    changes: DataFrame, entities: tuple[Entity, ...] = REFERENCES
) -> DataFrame:
    """Compute the brand and category reference count deltas caused by product changes.

    ``changes`` has payloads projected to the reference keys, and each product's ``previous``
    change. A change yields one row per reference that it adds or removes, with ``entity``,
    ``reference_key`` and a ``shift`` of 1 or -1.
    """

    def build_delta(
        entity: Entity, payload_path: str, other_path: str, delta: int
    ) -> Column:
        key, other_key = (
            f"{path}.{entity.name}_key" for path in (payload_path, other_path)
        )
        return expr(
            f"struct('{entity.name}' AS entity, nullif({key}, {other_key}) AS reference_key,"
            f" {delta} AS shift)"
        )

    increments = [
        build_delta(entity, "payload", "previous.payload", 1) for entity in entities
    ]
    decrements = [
        build_delta(entity, "previous.payload", "payload", -1) for entity in entities
    ]
    deltas = changes.select("*", inline(array(*increments, *decrements)))
    return deltas.where(isnotnull("reference_key"))


def count_orphans_per_delete(changelogs: Logs) -> DataFrame:
    """Count the products referencing a brand or category at each delete, and how many still do.

    Running sums of `reference_count_deltas` give both counts without joining deletes to products.
    """
    product_refs = select_payload_fields(changelogs[PRODUCT], **reference_keys())
    changes = (
        Timeline.of(product_refs, RECORD_KEY, ["seq"])
        .look_back(previous=adjacent_row("payload"))
        .look_ahead(last=greatest(struct("seq", "payload")))
        .with_columns(final=expr("if(last IS NULL, payload, last.payload)"))
        .rows()
    )
    final_key = "if(entity = 'brand', final.brand_key, final.category_key)"
    deltas = reference_count_deltas(changes).selectExpr(
        "entity",
        "seq",
        "reference_key AS record_key",
        "shift",
        f"if(reference_key = {final_key}, shift, 0) AS lasting",
    )
    tombstones = stack(
        {
            e: changelogs[e].where(is_tombstone()).select("seq", "record_key")
            for e in REFERENCES
        }
    )
    deleted_keys = tombstones.select(*ENTITY_KEY).distinct()
    # A tombstone has a null shift, so it sorts before a product change with the same seq.
    running_counts = look_back(
        union_all(
            tombstones,
            lookup_join(deltas, deleted_keys, ENTITY_KEY, "seq", "left_semi"),
        ),
        ENTITY_KEY,
        ["seq", "shift"],
        products_then=total(col("shift")),
        products_still=total(col("lasting")),
    )
    return running_counts.where(isnull("shift")).drop("shift", "lasting").fillna(0)


def find_rename_duplicates(changelog: DataFrame) -> DataFrame:
    """Find live products with the same name and brand, and pick a survivor for each group.

    The survivor is the product stored under the derived id, falling back to the latest one.
    """
    names = live_values(
        changelog, name=col("payload.name"), brand=col("payload.brand.name")
    )
    derived_id = product_id_for("name", "brand").alias("derived_id")
    products = materialize_if_expensive(names.select("record_key", "seq", derived_id))
    priority = struct(col("record_key") == col("derived_id"), "seq")
    groups = products.groupBy("derived_id").agg(
        count("*").alias("group_size"),
        max_by("record_key", priority).alias("survivor_key"),
    )
    duplicates = lookup_join(
        products, groups.where("group_size > 1"), ["derived_id"], "record_key"
    )
    return duplicates.select(
        "record_key", "derived_id", "group_size", "survivor_key"
    ).withColumn("is_survivor", col("record_key") == col("survivor_key"))


def key_collisions(commands: Logs) -> DataFrame:
    """Find distinct pairs of key parts that produce the same category key or product id."""

    def select_key_parts(entity: Entity, second_col: str) -> DataFrame:
        parts = null_to_empty("payload.name").alias("first_text"), null_to_empty(
            second_col
        ).alias("second_text")
        return commands[entity].where(has_payload()).select("seq", *parts)

    key_parts = stack(
        {
            CATEGORY: select_key_parts(CATEGORY, "payload.parent"),
            PRODUCT: select_key_parts(PRODUCT, "payload.brand.name"),
        }
    )
    # A key has one possible split per colon, which also bounds the window partition size below.
    pair_counts = (
        key_parts.where("contains(first_text, ':') OR contains(second_text, ':')")
        .withColumn("joined_key", composite_key("first_text", "second_text"))
        .groupBy("entity", "first_text", "second_text", "joined_key")
        .agg(count("*").alias("commands"), F.min("seq").alias("first_seq"))
    )
    pairs_per_key = count("*").over(Window.partitionBy("entity", "joined_key"))
    return (
        pair_counts.withColumn("readings", pairs_per_key)
        .where("readings > 1")
        .drop("readings")
    )
