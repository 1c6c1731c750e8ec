"""Builders for small test input tables. All names and text are synthetic."""

import hashlib
import json
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflog.functions.protobuf import message_classes
from shelflog.model import BRAND, CATEGORY, ENTITIES, PENDING, PRODUCT, Entity
from shelflog.sources.tables import SCHEMAS

START = datetime(2025, 2, 28, 22, 0)
MESSAGE_CLASSES = message_classes()

_SCHEMAS = SCHEMAS | {
    "part": StructType([*SCHEMAS["part"]])
    .add("p_size", "integer")
    .add("p_retailprice", "double")
}


def product_id(name: str | None, brand_name: str | None) -> str:
    digest = hashlib.md5(f"{name or ''}:{brand_name or ''}".encode()).digest()
    return str(uuid.UUID(bytes=digest, version=3))


def brand(name, picture=None, status=PENDING) -> dict:
    return {"name": name, "picture": picture, "status": status}


def category(name, parent="", status=PENDING) -> dict:
    return {"name": name, "parent": parent, "status": status}


def product(name, brand_name="Alder", category_name="Tea", parent="", **fields) -> dict:
    return {
        "id": None,
        "name": name,
        "brand": brand(brand_name, status=None),
        "category": category(category_name, parent, status=None),
        "status": PENDING,
        "price_cents": None,
        "description": None,
        **fields,
    }


def row(
    seq: int, payload: dict | None = None, key: str | None = None, minute: float = 0
) -> dict:
    """Build a command or changelog row."""
    timestamp = START + timedelta(minutes=minute)
    return {"seq": seq, "ts": timestamp, "record_key": key, "payload": payload}


def build_changelog(entity: Entity, payloads: list[dict]) -> list[dict]:
    """Build one keyed changelog row per payload, deriving any missing product IDs."""
    if entity is PRODUCT:
        ids = [p["id"] or product_id(p["name"], p["brand"]["name"]) for p in payloads]
        payloads = [payload | {"id": key} for payload, key in zip(payloads, ids)]
    return [
        row(seq, p, get_record_key(entity, p))
        for seq, p in enumerate(payloads, start=1)
    ]


def encode_payload(entity: Entity, payload: dict | None) -> bytes | None:
    """Serialize a payload to a Kafka record value using the Protobuf library."""
    if payload is None:
        return None

    def drop_unknown_statuses(fields: dict) -> dict:
        return {
            name: drop_unknown_statuses(value) if isinstance(value, dict) else value
            for name, value in fields.items()
            if name != "status"
            or value in ("PENDING", "CREATED", "UPDATED", "REJECTED")
        }

    message = MESSAGE_CLASSES[entity.name](**drop_unknown_statuses(payload))
    return bytes([0, 0, 0, 0, entity.schema_id, 0]) + message.SerializeToString()


def kafka_record(
    topic: str, offset: int, value=None, key=None, partition=0, minute: float = 0
) -> dict:
    return {
        "log_offset": offset,
        "topic": topic,
        "partition_no": partition,
        "ts": START + timedelta(minutes=minute),
        "key_bytes": key,
        "value_bytes": value,
    }


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(_SCHEMAS[name]))


def create_log_df(spark: SparkSession, entity: Entity, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(f"{entity}_commands", rows), entity.log_schema
    )


def add_file(source_dir: Path, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table directory, simulating a producer."""
    table_dir = source_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / "_unfinished"
    pq.write_table(arrow_table(name, rows), temp_file)
    temp_file.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to a directory. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in _SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


class RandomTableGenerator:
    """Generate random tables from low-cardinality values to force key collisions.

    The data includes ties in ``seq`` and ``ts``, nulls at every nesting level, hot keys, retries,
    pending changelog rows, keys that do not match their payload, and category cycles.
    """

    BRANDS = ["Alder"] * 5 + [
        "alder",
        "Aldér",
        "Aldér",
        " Alder",
        "Birch",
        "b:c",
        "c",
        "",
        None,
    ]
    CATEGORIES = ["Tea"] * 4 + ["Jam", "Oil", "a:b", "a", "", None]
    PARENTS = [""] * 4 + ["Tea", "Jam", "Oil", "b:c", "c", None]
    NAMES = ["Green Tea 20 Bags"] * 4 + ["bags green  TEA 20", "Green Tea 20 Bags XL"]
    NAMES += ["a:b", "a", "", None]
    STATUSES = [PENDING] * 12 + ["CREATED", "UPDATED", "pending", None]
    STORED_STATUSES = ["CREATED"] * 3 + [PENDING, PENDING, "UPDATED", None]
    TEXTS = [None, "", "one.png", 'a "quoted"\ttext\\\n茶🍵']
    PRICES = [None, 0, 250, 250, -1, 2**63 - 1]
    DAMAGED_OFFSET = 900

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def all(self) -> dict[str, list[dict]]:
        sizes = {BRAND: 150, CATEGORY: 350, PRODUCT: 700}
        return {
            **{
                f"{entity}_commands": self.commands(entity, size)
                for entity, size in sizes.items()
            },
            **{
                f"{e}_changelog": self.changelog(e, size // 3)
                for e, size in sizes.items()
            },
            "wire_records": self.wire_records(),
            "catalog_lines": self._lines(),
            "product_feed": self._with_repeats([self._feed_row(n) for n in range(60)]),
            "retired_keys": self._with_repeats(self._retired()),
            "part": [self._part(n) for n in self._positions(60)],
        }

    def payload(self, entity: Entity, statuses: list) -> dict:
        pick = self._pick
        if entity is BRAND:
            return brand(pick(self.BRANDS), pick(self.TEXTS), pick(statuses))
        if entity is CATEGORY:
            return category(pick(self.CATEGORIES), pick(self.PARENTS), pick(statuses))
        return {
            "id": pick([None, self._key(PRODUCT), self._key(PRODUCT)]),
            "name": pick(self.NAMES),
            "brand": None if self._chance(0.05) else self.payload(BRAND, statuses),
            "category": (
                None if self._chance(0.05) else self.payload(CATEGORY, statuses)
            ),
            "status": pick(statuses),
            "price_cents": pick(self.PRICES),
            "description": pick(self.TEXTS),
        }

    def commands(self, entity: Entity, size: int) -> list[dict]:
        rows = []
        for seq in self._positions(size):
            payload = (
                None if self._chance(0.25) else self.payload(entity, self.STATUSES)
            )
            key = None if self._chance(0.5 if payload else 0.1) else self._key(entity)
            new_row = row(seq, payload, key, self._minute(seq))
            rows.append(
                {**self._pick(rows), "seq": seq}
                if rows and self._chance(0.1)
                else new_row
            )
        return self._random.sample(rows, len(rows))

    def changelog(self, entity: Entity, size: int) -> list[dict]:
        rows = []
        for seq in self._positions(size):
            payload, key = None, self._key(entity)
            if self._chance(0.75):
                payload = self.payload(entity, self.STORED_STATUSES)
                key = key if self._chance(0.2) else get_record_key(entity, payload)
            new_row = row(seq, payload, key, self._minute(seq))
            rows.append(
                {**rows[-1], "seq": seq} if rows and self._chance(0.15) else new_row
            )
        return self._random.sample(rows, len(rows))

    def wire_records(self) -> list[dict]:
        records = []
        for entity in ENTITIES:
            for command in self.commands(entity, 500):
                key = command["record_key"]
                records.append(
                    kafka_record(
                        entity.command_topic,
                        offset=command["seq"] // 2 + 50,
                        value=encode_payload(entity, command["payload"]),
                        key=None if key is None else key.encode(),
                        partition=command["seq"] % 2,
                        minute=self._minute(command["seq"]),
                    )
                )
        # Deliberately malformed records.
        records.append(kafka_record("in-coupons", 1))
        records.append(kafka_record("in-brands", self.DAMAGED_OFFSET, key=b"\xff"))
        records.append(
            kafka_record("in-products", self.DAMAGED_OFFSET, value=b"", key=b"a")
        )
        return self._with_repeats(records)

    def _key(self, entity: Entity) -> str:
        if entity is not PRODUCT:
            return get_record_key(entity, self.payload(entity, self.STATUSES))
        derived_id = product_id(self._pick(self.NAMES), self._pick(self.BRANDS))
        return self._pick(["", "foreign-id"]) if self._chance(0.1) else derived_id

    def _lines(self) -> list[dict]:
        def make_line() -> str | None:
            ref_id = self._pick([-1, None, "3", *range(10)])
            entity_fields = self._pick(
                [
                    {"picture": self._pick(self.TEXTS)},
                    {"parent": ref_id},
                    {
                        "brand": {"id": ref_id},
                        "category": {"id": self._random.randrange(10)},
                    },
                    {"brand": None},
                    {},
                ]
            )
            base_fields = {
                "id": self._pick([None, "7", *range(8)]),
                "name": self._pick(self.NAMES),
            }
            text = json.dumps(base_fields | entity_fields)
            return self._pick([None, "", "  ", text[:-3], f"[{text}]", *[text] * 20])

        return [
            {"line_no": line_no, "line_text": make_line()}
            for line_no in self._positions(150)
        ]

    def _feed_row(self, row_id: int) -> dict:
        return {
            "row_id": row_id,
            "product_name": self._pick([*self.NAMES, "Fig Jam", "Fig Jam"]),
            "brand_name": self._pick(
                [name for name in self.BRANDS if name != "Birch"] + ["Elm"]
            ),
            "category_name": self._pick(self.CATEGORIES),
            "category_parent": self._pick(self.PARENTS),
            "price_cents": self._pick(self.PRICES),
        }

    def _retired(self) -> list[dict]:
        keys = [{"entity": e.name, "record_key": self._key(e)} for e in ENTITIES * 3]
        edge_cases = [(None, "Alder"), ("brand", None), ("Brand", "Birch")]
        return keys + [
            {"entity": entity, "record_key": key} for entity, key in edge_cases
        ]

    def _part(self, key: int) -> dict:
        return {
            "p_partkey": key,
            "p_name": self._pick(self.NAMES),
            "p_brand": self._pick(self.BRANDS),
            "p_type": self._pick(self.CATEGORIES),
            "p_size": self._pick([None, 1, 7]),
            "p_retailprice": self._pick([None, 0.5, 901.25]),
        }

    def _positions(self, count: int) -> list[int]:
        return sorted(self._random.sample(range(-100, 900), count))

    def _minute(self, seq: int) -> int:
        return seq // 10 * 5 - self._pick([0] * 12 + [1, 30, 60, 61, 12_000])

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self._random.choices(rows, k=len(rows) // 4)
        return self._random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def get_record_key(entity: Entity, payload: dict | None) -> str:
    """Return the record key for a payload, treating a null payload as having empty fields."""
    key_fields = {BRAND: ["name"], CATEGORY: ["name", "parent"], PRODUCT: ["id"]}[
        entity
    ]
    return ":".join((payload or {}).get(field) or "" for field in key_fields)
