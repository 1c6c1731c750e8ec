"""Kafka source and sink for serialised records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from shelflog.functions.time import from_micros

_KAFKA_SCHEME = "kafka://"
_KAFKA_CONF_PREFIX = "spark.shelflog.kafka."


class KafkaBroker:
    """Reads and writes topics at ``kafka://host:port``. Requires ``spark-sql-kafka-0-10``.

    Session settings under ``spark.shelflog.kafka.*``, such as ``security.protocol``, are passed
    to the Kafka client.
    """

    def __init__(self, spark: SparkSession, address: str):
        if not address.startswith(_KAFKA_SCHEME):
            raise ValueError(f"expected {_KAFKA_SCHEME}host:port, not {address}")
        self._spark = spark
        self.options = {
            "kafka.bootstrap.servers": address.removeprefix(_KAFKA_SCHEME)
        } | {
            f"kafka.{name.removeprefix(_KAFKA_CONF_PREFIX)}": value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_KAFKA_CONF_PREFIX)
        }

    def subscribe(self, topics: Iterable[str]) -> DataFrame:
        """Stream records from the earliest offsets. Each batch reads up to the latest offsets."""
        reader = self._spark.readStream.format("kafka").options(**self.options)
        return from_kafka(
            reader.load(subscribe=",".join(topics), startingOffsets="earliest")
        )

    def publish(self, topic: str, df: DataFrame) -> None:
        """Publish ``key_bytes`` and ``value_bytes`` to a topic, in ``seq`` order per key."""
        to_kafka(df).write.format("kafka").options(**self.options).save(topic=topic)


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the `WIRE_RECORDS` schema."""
    return df.select(
        col("offset").alias("log_offset"),
        "topic",
        col("partition").cast("long").alias("partition_no"),
        from_micros(unix_micros("timestamp")).alias("ts"),
        col("key").alias("key_bytes"),
        col("value").alias("value_bytes"),
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Prepare records for Spark's Kafka sink.

    Kafka preserves order only per producer, so all records for a key are sent by the same task.
    """
    sorted_df = df.repartition("key_bytes").sortWithinPartitions("seq")
    return sorted_df.selectExpr("key_bytes AS key", "value_bytes AS value")
