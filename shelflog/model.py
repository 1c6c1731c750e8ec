"""The three catalog entities, their statuses and their log schemas.

Command logs and changelogs share a schema. ``seq`` defines the order and ``ts`` is the producer's
timestamp. A row with a ``record_key`` and a null ``payload`` is a tombstone that deletes the key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelflog.functions.keys import brand_key, category_key, product_key

PENDING = "PENDING"
CREATED = "CREATED"
UPDATED = "UPDATED"
REJECTED = "REJECTED"


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """A catalog record type. ``key_of`` builds the record key from a payload column name."""

    name: str
    payload: StructType
    key_of: Callable[[str], Column]
    command_topic: str
    changelog_topic: str
    schema_id: int

    @property
    def log_schema(self) -> StructType:
        return struct_of(
            seq=LongType(),
            ts=TimestampNTZType(),
            record_key=StringType(),
            payload=self.payload,
        )

    def __repr__(self) -> str:
        return self.name


BRAND = Entity(
    name="brand",
    payload=struct_of(name=StringType(), picture=StringType(), status=StringType()),
    key_of=brand_key,
    command_topic="in-brands",
    changelog_topic="brands",
    schema_id=11,
)
CATEGORY = Entity(
    name="category",
    payload=struct_of(name=StringType(), parent=StringType(), status=StringType()),
    key_of=category_key,
    command_topic="in-categories",
    changelog_topic="categories",
    schema_id=12,
)
PRODUCT = Entity(
    name="product",
    payload=struct_of(
        id=StringType(),
        name=StringType(),
        brand=BRAND.payload,
        category=CATEGORY.payload,
        status=StringType(),
        price_cents=LongType(),
        description=StringType(),
    ),
    key_of=product_key,
    command_topic="in-products",
    changelog_topic="products",
    schema_id=13,
)

# Entities that a product references and embeds, in validation order.
REFERENCES = (BRAND, CATEGORY)
# Commands with the same ``seq`` are applied in this order.
ENTITIES = (BRAND, CATEGORY, PRODUCT)

Logs = dict[Entity, DataFrame]


def schemas_of(logs: Logs) -> dict[Entity, StructType]:
    return {entity: df.schema for entity, df in logs.items()}


def stack(dfs: Logs) -> DataFrame:
    """Union per-entity DataFrames with a leading ``entity`` column. Missing columns are null."""
    tagged = [df.select(lit(e.name).alias("entity"), "*") for e, df in dfs.items()]
    return union_all(*tagged)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
