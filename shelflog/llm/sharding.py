"""Stratified sharding that preserves the corpus's source mix by proportional interleaving.

Each source's rows are ranked in a seeded random order, and rank ``r`` of ``n`` maps to the
fraction ``(r + phase) / n``. Sorting all rows by that fraction spreads every source evenly, so
any contiguous range, such as a shard or a shard prefix, has the same source mix as the corpus.

Each source has its own seeded phase between 0 and 1. With a shared phase, small sources would
all map to the same fractions, skewing a single shard and task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from shelflog.llm.columns import PassthroughColumns, integer_divide, seeded_uniform
from shelflog.llm.ranking import with_exclusive_prefix_sum
from shelflog.operators.joins import lookup_join
from shelflog.runtime import materialize_with_metrics


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, key: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Shard sizes differ by at most one row. ``key`` lists the columns that identify a row within a
    ``source``. Together with ``seed`` they determine the result, regardless of input partitioning.

    A null source forms its own stratum, and nulls in the key are treated like any other value.
    Duplicate rows each get a slot. Ties between fractions are broken by source. With fewer rows
    than shards, some shards are empty. Empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    passthrough = PassthroughColumns(docs, "source", *key)
    df = passthrough.rows.withColumns(
        {"_stratum": struct("source"), "_draw": seeded_uniform(seed, *key)}
    )
    stratum_counts, metrics = materialize_with_metrics(
        df.groupBy("_stratum").agg(count("*").alias("_rows")), size=F.sum("_rows")
    )
    total_rows = metrics["size"] or 1

    with_counts = lookup_join(df, stratum_counts, ["_stratum"], "_draw")
    ranked = with_exclusive_prefix_sum(
        with_counts, "_rank", lit(1), ["_stratum"], ["_draw", *key]
    )
    phase = seeded_uniform(seed, "source")
    normalized = ranked.withColumn("_fraction", (col("_rank") + phase) / col("_rows"))
    interleaved = with_exclusive_prefix_sum(
        normalized, "_position", lit(1), [], ["_fraction", "_stratum"]
    )

    shard = integer_divide(col("_position") * shards, total_rows)
    shard_start = integer_divide(shard * total_rows + shards - 1, shards)
    slot = col("_position") - shard_start
    return passthrough.restore(interleaved, shard=shard.cast("int"), slot=slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with slots sorted in file name order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
