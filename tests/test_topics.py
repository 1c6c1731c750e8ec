"""Tests for the topic-to-topic micro-batch service and Kafka row formats. No broker is required."""

from datetime import UTC

import pytest

from shelflog import PRODUCT
from shelflog.sources.topics import KafkaBroker, from_kafka, to_kafka
from tests.builders import (
    START,
    brand,
    kafka_record,
)
from tests.model import decode_record
from tests.support import collect_rows


def products(records: list[dict]) -> list[tuple]:
    payloads = [
        decode_record(PRODUCT, r)["payload"]
        for r in records
        if r["topic"] == "products"
    ]
    return [(payload["status"], payload["brand"]["picture"]) for payload in payloads]


def test_from_kafka_converts_rows_to_records(spark):
    kafka_df = spark.createDataFrame(
        [(b"k", None, "brands", 3, 7, START.replace(tzinfo=UTC))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert collect_rows(from_kafka(kafka_df)) == [
        kafka_record("brands", 7, key=b"k", partition=3)
    ]


def test_to_kafka_keeps_each_key_in_one_partition_ordered_by_seq(spark):
    changes_df = spark.range(60, numPartitions=5).selectExpr(
        "-id AS seq",
        "binary(string(id % 3)) AS key_bytes",
        "binary(string(id)) AS value_bytes",
    )
    kafka_df = to_kafka(changes_df).selectExpr(
        "key", "int(string(value))", "spark_partition_id()"
    )
    _, values, partition_ids = zip(
        *[row for row in kafka_df.collect() if row.key == b"0"]
    )
    assert list(values) == list(range(57, -1, -3)) and len(set(partition_ids)) == 1


def test_kafka_options_include_bootstrap_servers_and_session_config(spark, output):
    session = spark.newSession()
    session.conf.set("spark.shelflog.kafka.security.protocol", "SSL")
    assert KafkaBroker(session, "kafka://broker.invalid:9092").options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    with pytest.raises(ValueError, match="kafka://"):
        KafkaBroker(spark, output)
