"""Validate a product's brand and category as of its arrival, and embed their stored payloads.

Joining to the final tables would be wrong: a key may have been created later, or deleted since.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from shelflog.functions.keys import brand_key, reference_keys
from shelflog.functions.records import has_payload, is_pending
from shelflog.model import BRAND, CATEGORY, REFERENCES, Entity, Logs
from shelflog.operators.changelog import select_payload_fields
from shelflog.operators.joins import Lookup, as_of_join
from shelflog.runtime import materialize


def with_references(products: DataFrame, references: Logs) -> DataFrame:
    """Look up each product's brand and category in their changelogs, as of its ``seq``.

    Adds ``brand_key`` and ``category_key``, and ``stored_brand`` and ``stored_category``: the
    ``(seq, payload)`` of the change in effect at that point. A key exists if that payload is
    not null.
    """
    return _join_references_as_of(products.withColumns(reference_keys()), references)


def unknown_reference() -> Column:
    """Return ``unknown_brand`` or ``unknown_category``, in that order, or null if both exist."""
    return when(isnull("stored_brand.payload"), "unknown_brand").when(
        isnull("stored_category.payload"), "unknown_category"
    )


def embedded_payload(entities: Iterable[Entity] = REFERENCES) -> Column:
    """Return the payload with its brand and category replaced by the stored versions."""
    payload = col("payload")
    for entity in entities:
        payload = payload.withField(entity.name, col(f"stored_{entity.name}.payload"))
    return payload


def enrich(commands: DataFrame, references: Logs) -> DataFrame:
    """Keep commands whose brand and category exist on arrival, and embed the stored versions."""
    joined = with_references(commands.where(has_payload()), references)
    return joined.where(isnull(unknown_reference())).withColumn(
        "payload", embedded_payload()
    )


def valid_products(commands: DataFrame, references: Logs) -> DataFrame:
    """Return the pending commands that pass `enrich`. Only these produce attempts."""
    return enrich(commands.where(is_pending()), references).select(*commands.columns)


def lookup_stored_references(keys: DataFrame, references: Logs) -> DataFrame:
    """Like `enrich`, for rows that have ``brand_key`` and ``category_key`` instead of a payload.

    Adds ``_copies``, a struct of the stored ``brand`` and ``category``.
    """
    # Join brands last so that their pictures go through one less shuffle.
    joined = _join_references_as_of(
        keys, {entity: references[entity] for entity in (CATEGORY, BRAND)}
    )
    payloads = [
        col(f"stored_{entity.name}.payload").alias(entity.name) for entity in REFERENCES
    ]
    return joined.where(isnull(unknown_reference())).withColumn(
        "_copies", struct(*payloads)
    )


def with_stored_brand_name(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Set the brand name that `enrich` would embed on products that have a ``brand_key``.

    The name equals the key unless another writer stored the brand under a different key. Only
    mismatched keys are looked up, so products are shuffled only if that subset is too large to
    broadcast.
    """
    brand_names = select_payload_fields(brands, name=brand_key("payload"))
    mismatched_keys = brand_names.where("payload.name <> record_key").select(
        "record_key"
    )
    if mismatched_keys.isEmpty():
        return products
    history = materialize(
        brand_names.join(mismatched_keys.distinct(), "record_key", "left_semi")
    )
    joined = as_of_join(products, _stored=Lookup("brand_key", history))
    brand = struct(coalesce("_stored.payload.name", "brand_key").alias("name"))
    return joined.withColumn("payload", col("payload").withField("brand", brand)).drop(
        "_stored"
    )


def _join_references_as_of(keys: DataFrame, references: Logs) -> DataFrame:
    lookups = {
        f"stored_{e.name}": Lookup(f"{e.name}_key", log)
        for e, log in references.items()
    }
    return as_of_join(keys, **lookups)
