"""Spark session setup and the ``spark.shelflog.*`` tuning settings.

These settings affect only the execution plan, never the results.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import SparkSession

_MIB = 1024**2


@dataclass(frozen=True)
class Setting:
    """An integer session setting. Its default is capped at ``heap_share`` of the JVM heap."""

    name: str
    default: int
    heap_share: float | None = None

    def of(self, spark: SparkSession) -> int:
        default = self.default
        if self.heap_share:
            max_heap_bytes = (
                getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
            )
            default = min(default, int(self.heap_share * max_heap_bytes))
        return int(spark.conf.get(self.name, str(default)))


# Inputs up to this on-disk size skip hot key detection: they are too small for skew to matter.
SMALL_INPUT_BYTES = Setting("spark.shelflog.smallInputBytes", 8 * _MIB)
# A table is broadcast only if its measured, uncompressed size is within this limit. Building
# the broadcast takes several times as much memory, and a query may hold multiple broadcasts.
MAX_BROADCAST_BYTES = Setting(
    "spark.shelflog.maxBroadcastBytes", 128 * _MIB, heap_share=1 / 128
)
# Minimum row count for a key to be treated as a hot key.
MIN_HOT_KEY_ROWS = Setting("spark.shelflog.minHotKeyRows", 50_000)
# Approximate limit on the on-disk bytes that a stream ingests per micro-batch.
MAX_BATCH_BYTES = Setting("spark.shelflog.maxBatchBytes", 64 * 1024 * _MIB)
# Stream state is compacted into a snapshot after this many batches.
BATCHES_PER_SNAPSHOT = Setting("spark.shelflog.batchesPerSnapshot", 16)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each service micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM round trips per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results are the same on any other session."""
    builder = SparkSession.builder.appName("shelflog")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A lock allows only one thread to do so at a time."""
    with _settings_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
