"""Tests for the wire format against the Protobuf library, and for jobs on serialised records."""

import json
from collections import Counter

import pytest
from google.protobuf.descriptor_pb2 import FileDescriptorSet

from shelflog import BRAND, CATEGORY, ENTITIES, PRODUCT
from shelflog.functions.protobuf import message_classes
from shelflog.functions.wire_schema import MESSAGES, WireSchema
from shelflog.model import union_all
from shelflog.operators.wire import UndecodableRecord
from shelflog.plans import wire
from shelflog.sources.output import OutputFolder
from tests.builders import (
    brand,
    category,
    product,
    product_id,
    kafka_record,
    row,
    build_changelog,
    encode_payload,
    write_tables,
)
from tests.model import (
    CatalogModel,
    decode_record,
    decode_commands,
    flatten_row,
    get_entity_logs,
)
from tests.support import assert_same_rows, collect_tuples

HEADER = bytes([0, 0, 0, 0, 99, 0])
ENCODED_NAME_FIELD = b"\x0a\x03Elm"

# Synthetic malformed brand values, as (value, expected quarantine reason).
MALFORMED_CASES = [
    (b"", "bad_header"),
    (b'{"name": "Elm"}', "bad_header"),
    (HEADER[:5], "bad_header"),
    (HEADER[:5] + b"\x01" + ENCODED_NAME_FIELD, "bad_header"),
    (HEADER[:5] + b"\x04\x02", "bad_header"),
    (HEADER[:5] + b"\x02\x80", "bad_header"),
    (HEADER[:5] + b"\xff" * 2**20 + b"\x00", "bad_header"),
    (HEADER + ENCODED_NAME_FIELD[:-1], "bad_message"),
    (HEADER + b"\x0a\x01\xff", "bad_message"),
    (HEADER + b"\x18", "bad_message"),
]
# Unusual but valid brand values, as (value, expected name, expected status).
VALID_EDGE_CASES = [
    (HEADER, "", None),
    (HEADER[:5] + b"\x04\x02\x80\x01" + ENCODED_NAME_FIELD, "Elm", None),
    (HEADER + ENCODED_NAME_FIELD + b"\x18\x63", "Elm", None),
    (HEADER + b"\x78\x05" + ENCODED_NAME_FIELD + b"\x18\x01", "Elm", "PENDING"),
    (HEADER + b"\x0a\x01A" + ENCODED_NAME_FIELD, "Elm", None),
]


@pytest.fixture
def odd_capture(tmp_path) -> str:
    values = [value for value, *_ in VALID_EDGE_CASES + MALFORMED_CASES]
    records = [
        kafka_record("in-brands", offset, value, b"key")
        for offset, value in enumerate(values)
    ]
    records += [
        kafka_record("in-brands", 100, key=b"\xc3"),
        kafka_record("In-Brands", 101, key=b"\xc3"),
    ]
    records += [
        kafka_record("in-brands", 200, key="Ulmé".encode()),
        kafka_record("in-brands", 201),
    ]
    return write_tables(tmp_path / "capture", wire_records=records * 2)


def test_malformed_records_are_quarantined_with_raw_bytes(spark, odd_capture, output):
    undecodable_df = wire.undecodable_records(spark, odd_capture, output)
    expected = [(len(value), reason) for value, reason in MALFORMED_CASES]
    expected += [(None, "bad_key"), (None, "unknown_topic")]
    assert Counter(collect_tuples(undecodable_df, "value_length", "reason")) == Counter(
        expected
    )
    quarantine_df = (
        OutputFolder(spark, output).table("quarantine").read().where("log_offset < 100")
    )
    assert collect_tuples(quarantine_df, "value_bytes", "reason") == sorted(
        MALFORMED_CASES
    )


def test_only_null_values_decode_to_null_payloads(spark, odd_capture):
    decoded_df = wire.decode_records(spark, odd_capture)
    expected = [
        (offset, "key", True, name, status)
        for offset, (_, name, status) in enumerate(VALID_EDGE_CASES)
    ]
    expected += [(200, "Ulmé", False, None, None), (201, None, False, None, None)]
    columns = "log_offset", "record_key", "has_payload", "name", "status"
    assert collect_tuples(decoded_df, *columns) == expected


@pytest.mark.parametrize(
    "job",
    [
        wire.decode_records,
        wire.catalog_wire_service,
        wire.catalog_wire_resume,
        wire.migrate_record_schema,
    ],
)
def test_strict_mode_fails_before_writing(spark, odd_capture, tmp_path, job):
    with pytest.raises(UndecodableRecord):
        job(spark, odd_capture, str(tmp_path / "output"), strict=True)
    assert not (tmp_path / "output").exists()
    valid_records = [kafka_record("in-brands", 0, encode_payload(BRAND, brand("Elm")))]
    assert (
        job(
            spark, write_tables(tmp_path, wire_records=valid_records), strict=True
        ).count()
        == 1
    )


def test_encoding_matches_protobuf_library(spark, messy_tables, tmp_path):
    lengths = [1, 127, 128, 16_383, 16_384, 2**21]
    prices = [
        -(2**63),
        *[2**bits + delta for bits in range(0, 63, 7) for delta in (-1, 0)],
    ]
    payloads = [product("é" * n, "x" * n, description="y" * n) for n in lengths]
    payloads += [
        product("", price_cents=price, status="UNHEARD_OF") for price in prices
    ]
    payloads.append(dict.fromkeys(PRODUCT.payload.names))
    edge_case_rows = [
        row(seq, payload, "ключ") for seq, payload in enumerate(payloads, start=1000)
    ]
    tables = messy_tables | {
        "product_changelog": messy_tables["product_changelog"] + edge_case_rows
    }
    expected = [
        {
            "topic": entity.changelog_topic,
            "seq": change["seq"],
            "key_hex": change["record_key"].encode().hex(),
            "value_hex": change["payload"]
            and encode_payload(entity, change["payload"]).hex(),
        }
        for entity in ENTITIES
        for change in tables[f"{entity}_changelog"]
    ]
    assert_same_rows(
        wire.encode_records(spark, write_tables(tmp_path, **tables)), expected
    )


def test_decoding_matches_protobuf_library(spark, messy_source, messy_tables):
    decoded_df = wire.decode_records(spark, messy_source)
    expected = [
        flatten_row(
            command | {"has_payload": command["payload"] is not None},
            decoded_df.columns,
        )
        for commands in decode_commands(messy_tables["wire_records"]).values()
        for command in commands
    ]
    assert_same_rows(decoded_df, expected)


def test_wire_service_matches_reference_model(any_plan, messy_source, messy_tables):
    actual_df = wire.catalog_wire_service(any_plan, messy_source)
    changes_by_entity = CatalogModel().apply(
        decode_commands(messy_tables["wire_records"])
    )
    expected = [
        change
        | {"topic": entity.changelog_topic, "is_tombstone": change["payload"] is None}
        for entity, changes in changes_by_entity.items()
        for change in changes
    ]
    assert_same_rows(
        actual_df, [flatten_row(change, actual_df.columns) for change in expected]
    )


@pytest.mark.parametrize(
    "job",
    [
        wire.decode_records,
        wire.undecodable_records,
        wire.encode_records,
        wire.catalog_wire_service,
        wire.catalog_wire_resume,
        wire.catalog_shared_topics,
        wire.migrate_record_schema,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()


def test_wire_resume_matches_reference_model_and_is_idempotent(
    spark, messy_source, messy_tables, output
):
    model = CatalogModel(get_entity_logs(messy_tables, "changelog"))
    changes_by_entity = model.apply(decode_commands(messy_tables["wire_records"]))
    expected = []
    for entity, changes in changes_by_entity.items():
        for change in changes:
            value = encode_payload(entity, change["payload"])
            payload = decode_record(entity, {"key_bytes": None, "value_bytes": value})[
                "payload"
            ]
            metadata = {"topic": entity.changelog_topic, "is_tombstone": value is None}
            expected.append(change | metadata | {"payload": payload})
    wire.catalog_wire_resume(spark, messy_source, output)
    actual_df = wire.catalog_wire_resume(spark, messy_source, output)
    actual_df = actual_df.select(
        [name for name in actual_df.columns if "unknown" not in name]
    )
    assert_same_rows(
        actual_df, [flatten_row(change, actual_df.columns) for change in expected]
    )


def test_unknown_fields_are_preserved_across_storage_embedding_and_resume(
    spark, tmp_path, output
):
    # Unknown fields 15 and 16; field 15 uses a non-minimal varint encoding.
    field_15 = b"\x78\x85\x00"
    field_16 = b"\x82\x01\x02hi"
    encoded_product = encode_payload(
        PRODUCT, product("Sencha", id=product_id("Sencha", "Alder"))
    )
    initial_records = [
        kafka_record(
            "in-brands", 0, HEADER + field_16 + b"\x0a\x05Alder\x18\x01" + field_15
        ),
        kafka_record("in-products", 5, encoded_product + field_15),
    ]
    late_records = [
        kafka_record("in-products", 3, encoded_product),
        kafka_record("in-products", 4, key=b"gone"),
    ]
    for run_index, records in enumerate(
        [initial_records, initial_records + late_records]
    ):
        category_changelog = build_changelog(CATEGORY, [category("Tea")])
        source = write_tables(
            tmp_path / str(run_index),
            wire_records=records,
            category_changelog=category_changelog,
        )
        changes_df = wire.catalog_wire_resume(spark, source, output)
    unknown_field_columns = "unknown_hex", "brand_unknown_hex", "category_unknown_hex"
    assert collect_tuples(
        changes_df, "log_offset", "status", *unknown_field_columns
    ) == [
        (0, "CREATED", (field_16 + field_15).hex(), None, None),
        (3, "UPDATED", "", (field_16 + field_15).hex(), ""),
        (4, None, None, None, None),
        (5, "CREATED", field_15.hex(), (field_16 + field_15).hex(), ""),
    ]
    offsets_df = OutputFolder(spark, output).table("applied_offsets").read()
    assert collect_tuples(
        offsets_df, "batch_no", "topic", "partition_no", "last_offset", "records"
    ) == [
        (1, "in-brands", 0, 0, 1),
        (1, "in-products", 0, 5, 1),
        (2, "in-brands", 0, 0, 1),
        (2, "in-products", 0, 5, 3),
    ]


def test_migration_renumbers_known_fields_and_preserves_unknown_fields(spark, tmp_path):
    source_to_target_hex = {
        "": "",
        "7805 120141 2801 3000": "1a0141 3004 3800 7805",
        "1a07 7805 0a0142 1802 2200": "2207 0803 120142 7805 2a00",
        "28ffffffffffffffffff01 3a0143": "0a0143 30ffffffffffffffffff01",
    }
    values = [HEADER + bytes.fromhex(message) for message in source_to_target_hex]
    records = [
        kafka_record("in-products", offset, value)
        for offset, value in enumerate([*values, None, b""])
    ]
    migrated_df = wire.migrate_record_schema(
        spark, write_tables(tmp_path, wire_records=records * 2)
    )
    expected = [
        "000000002b00" + message.replace(" ", "")
        for message in source_to_target_hex.values()
    ]
    assert collect_tuples(migrated_df, "log_offset", "value_hex") == list(
        enumerate([*expected, None])
    )


def test_records_round_trip_with_custom_descriptor(
    spark, messy_source, tmp_path, output
):
    field_numbers = {
        m: {f: 900 - 20 * n for n, f in enumerate(MESSAGES[m])} for m in MESSAGES
    }
    status_numbers = {"PENDING": 300, "CREATED": 7, "UPDATED": 1, "REJECTED": 2}
    schema_ids = {"brand": 70_000, "category": 2, "product": 3}
    descriptors = FileDescriptorSet()
    product_class = message_classes(
        WireSchema(field_numbers, status_numbers, schema_ids)
    )["product"]
    product_class.DESCRIPTOR.file.CopyToProto(descriptors.file.add())
    (tmp_path / "own.desc").write_bytes(descriptors.SerializeToString())
    schema_path = tmp_path / "own.json"
    schema_path.write_text(
        json.dumps({"descriptor_set": "own.desc", "schema_ids": schema_ids})
    )

    wire.migrate_record_schema(
        spark, messy_source, output, target_schema=str(schema_path)
    )
    output_folder = OutputFolder(spark, output)
    migrated_df = union_all(
        *[output_folder.table(f"{entity}_topic").read() for entity in ENTITIES]
    )
    migrated_df.write.parquet(f"{tmp_path}/wire_records.parquet")
    for (value,) in collect_tuples(
        migrated_df.where("topic = 'in-products'"), "value_bytes"
    ):
        canonical_bytes = (
            value and product_class.FromString(value[6:]).SerializeToString()
        )
        assert value is None or value == bytes([0, 0, 0, 0, 3, 0]) + canonical_bytes
    round_trip_df = wire.decode_records(spark, str(tmp_path), schema=str(schema_path))
    assert_same_rows(round_trip_df, wire.decode_records(spark, messy_source))
