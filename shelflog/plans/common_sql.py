"""DuckDB SQL fragments shared by the ``*_sql`` modules, including the service's business rules."""

from collections.abc import Callable, Iterable

from shelflog.functions.records import ANY_ENTITY_FIELDS, field_paths
from shelflog.model import BRAND, CATEGORY, ENTITIES, PRODUCT, REFERENCES, Entity

TOMBSTONE = "(payload IS NULL AND record_key IS NOT NULL)"
BY_KEY = "(PARTITION BY record_key ORDER BY seq)"


def concat_key(first: str, second: str) -> str:
    return f"(coalesce({first}, '') || ':' || coalesce({second}, ''))"


def key_of(entity: Entity, struct: str = "payload") -> str:
    if entity is CATEGORY:
        return concat_key(f"{struct}.name", f"{struct}.parent")
    return f"coalesce({struct}.{'name' if entity is BRAND else 'id'}, '')"


def reference_key(entity: Entity, product: str = "payload") -> str:
    return key_of(entity, f"{product}.{entity.name}")


def uuid_of(name: str = "payload.name", brand: str = "payload.brand.name") -> str:
    digest = f"md5({concat_key(name, brand)})"
    variant = f"printf('%x', 8 + ('0x' || {digest}[17])::INT % 4)"
    pattern = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})'"
    return rf"regexp_replace({digest}, {pattern}, '\1-\2-3\3-' || {variant} || '\4-\5')"


def latest_per_key(table: str) -> str:
    rank = "row_number() OVER (PARTITION BY record_key ORDER BY seq DESC)"
    return f"(SELECT * FROM {table} QUALIFY {rank} = 1)"


def live(table: str) -> str:
    return f"(SELECT * FROM {latest_per_key(table)} WHERE payload IS NOT NULL)"


def flat_columns(
    entity: Entity, names: Iterable[str] | None = None, struct: str = "payload"
) -> str:
    paths = field_paths(entity.payload)
    exprs = {
        n: f"{struct}.{paths[n]}" if n in paths else "NULL" for n in names or paths
    }
    return ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())


def any_differs(
    entity: Entity, left: str, right: str, names: Iterable[str] | None = None
) -> str:
    paths = field_paths(entity.payload)
    predicates = [
        f"{left}.{paths[n]} IS DISTINCT FROM {right}.{paths[n]}" for n in names or paths
    ]
    return f"({' OR '.join(predicates)})"


def union_per_entity(
    build_query: Callable[[Entity], str], entities: Iterable[Entity] = ENTITIES
) -> str:
    """Union one query per entity, adding a leading ``entity`` column."""
    return "\nUNION ALL\n".join(
        f"SELECT '{e}' AS entity, * FROM ({build_query(e)})" for e in entities
    )


LIVE_PRODUCTS = f"""(
    SELECT *, {reference_key(BRAND)} AS brand_key, {reference_key(CATEGORY)} AS category_key
    FROM {live("product_changelog")})"""


def service_ctes(resumed: bool = False, order: str = "seq, rank") -> str:
    """Build a WITH clause that applies all commands in ``order``, from stored state if ``resumed``.

    For each entity it defines ``*_sent`` (commands with their position ``pos``), ``*_changes``
    and ``*_log`` (stored rows at position 0, followed by the changes). ``checked`` joins each
    submitted product to its references as of that position, and ``attempts`` holds an update
    attempt and a create attempt for each valid product.
    """
    ranked = " UNION ALL ".join(
        f"SELECT {rank} AS rank, seq, ts FROM {e}_commands"
        for rank, e in enumerate(ENTITIES)
    )
    position = f"row_number() OVER (ORDER BY {order})"
    input_ctes = [f"positions AS (SELECT *, {position} AS pos FROM ({ranked}))"]
    for rank, entity in enumerate(ENTITIES):
        initial_state = (
            live(f"{entity}_changelog") if resumed else f"{entity}_commands WHERE false"
        )
        input_ctes.append(f"""
        {entity}_stored AS (SELECT 0 AS pos, seq, record_key, payload FROM {initial_state}),
        {entity}_sent AS (
            SELECT p.pos, c.* FROM {entity}_commands c
            JOIN positions p ON p.rank = {rank} AND p.seq = c.seq)""")
    rule_ctes = [*map(_reference_ctes, REFERENCES), _PRODUCT_CTES]
    return "WITH RECURSIVE " + ",".join(input_ctes + rule_ctes)


def _first_since_delete(entity: Entity, requests: str) -> str:
    """Build a query for the requests that are the first event for a key since its last delete."""
    return f"""
        SELECT pos, seq, record_key, payload FROM (
            SELECT *, count(*) FILTER (payload IS NULL)
                      OVER (PARTITION BY record_key ORDER BY pos) AS deletes
            FROM ({requests}
                  UNION ALL FROM {entity}_stored
                  UNION ALL FROM {entity}_deletes))
        WHERE payload IS NOT NULL
        QUALIFY pos = min(pos) OVER (PARTITION BY record_key, deletes) AND pos > 0"""


def _reference_ctes(e: Entity) -> str:
    return f"""
    {e}_deletes AS (SELECT pos, seq, record_key, payload FROM {e}_sent WHERE {TOMBSTONE}),
    {e}_keyed AS (
        SELECT pos, seq, {key_of(e)} AS record_key, payload
        FROM {e}_sent WHERE payload IS NOT NULL),
    {e}_created AS (
        {_first_since_delete(e, f"FROM {e}_keyed WHERE payload.status = 'PENDING'")}
        UNION ALL
        SELECT c.pos, c.seq, record_key, s.payload
        FROM (FROM (FROM {e}_keyed UNION ALL FROM {e}_deletes)
              QUALIFY pos = min(pos) OVER (PARTITION BY record_key)) c
        JOIN {e}_stored s USING (record_key)
        WHERE s.payload.status = 'PENDING' AND c.payload IS NOT NULL),
    {e}_changes AS (
        SELECT * REPLACE (struct_update(payload, status := 'CREATED') AS payload) FROM {e}_created
        UNION ALL FROM {e}_deletes),
    {e}_log AS (FROM {e}_stored UNION ALL FROM {e}_changes)"""


_CREATE_ATTEMPTS = "SELECT * EXCLUDE attempt FROM attempts WHERE attempt = 'create'"
_PRODUCT_CTES = f"""
    product_deletes AS (SELECT pos, seq, record_key, payload FROM product_sent WHERE {TOMBSTONE}),
    checked AS (
        SELECT p.*, b.seq AS brand_seq, b.payload AS brand, c.seq AS category_seq,
               c.payload AS category
        FROM (SELECT *, {reference_key(BRAND)} AS brand_key,
                     {reference_key(CATEGORY)} AS category_key
              FROM product_sent WHERE payload IS NOT NULL) p
        ASOF LEFT JOIN brand_log b ON b.record_key = p.brand_key AND p.pos > b.pos
        ASOF LEFT JOIN category_log c ON c.record_key = p.category_key AND p.pos > c.pos),
    enriched AS (
        SELECT * REPLACE (struct_update(payload, brand := brand, category := category) AS payload)
        FROM checked WHERE brand IS NOT NULL AND category IS NOT NULL),
    attempts AS (
        SELECT pos, seq, unnest([{key_of(PRODUCT)}, {uuid_of()}]) AS record_key, payload,
               unnest(['update', 'create']) AS attempt
        FROM enriched WHERE payload.status = 'PENDING'),
    product_created AS (
        SELECT * REPLACE (struct_update(payload, id := record_key, status := 'CREATED') AS payload)
        FROM ({_first_since_delete(PRODUCT, _CREATE_ATTEMPTS)})),
    product_updated AS (
        SELECT a.pos, a.seq, a.record_key, struct_update(a.payload, status := 'UPDATED') AS payload
        FROM attempts a
        ASOF JOIN (FROM product_stored UNION ALL FROM product_created
                   UNION ALL FROM product_deletes) s
            ON s.record_key = a.record_key AND a.pos > s.pos
        WHERE attempt = 'update' AND s.payload IS NOT NULL),
    product_changes AS (
        FROM product_created UNION ALL FROM product_updated UNION ALL FROM product_deletes),
    product_log AS (FROM product_stored UNION ALL FROM product_changes),
    product_table AS (
        FROM product_log
        QUALIFY pos = max(pos) OVER (PARTITION BY record_key) AND payload IS NOT NULL)"""


def _outcomes(e: Entity) -> str:
    reference_checks = (
        ""
        if e in REFERENCES
        else """
        WHEN c.seq IN (SELECT seq FROM checked WHERE brand IS NULL) THEN 'unknown_brand'
        WHEN c.seq IN (SELECT seq FROM checked WHERE category IS NULL) THEN 'unknown_category'"""
    )
    return f"""
    SELECT c.seq, c.ts, coalesce(changes, 0)::INT AS changes, CASE
        WHEN c.payload IS NULL AND c.record_key IS NULL THEN 'empty'
        WHEN c.payload IS NULL THEN if(before.payload IS NULL, 'deleted_absent', 'deleted')
        {reference_checks}
        WHEN c.payload.status IS DISTINCT FROM 'PENDING' THEN 'not_pending'
        WHEN changes = 2 THEN 'updated_and_created'
        ELSE coalesce(lower(emitted), 'duplicate') END AS outcome
    FROM {e}_sent c
    ASOF LEFT JOIN {e}_log before ON before.record_key = c.record_key AND c.pos > before.pos
    LEFT JOIN (SELECT seq, count(*) AS changes, min(payload.status) AS emitted
               FROM {e}_changes GROUP BY seq) made ON made.seq = c.seq"""


# Queries to append to the WITH clause returned by `service_ctes`.
ALL_OUTCOMES = union_per_entity(_outcomes)
ALL_CHANGES = union_per_entity(
    lambda e: f"""SELECT seq, record_key, payload IS NULL AS is_tombstone,
                         {flat_columns(e, ANY_ENTITY_FIELDS)} FROM {e}_changes"""
)
