"""Count the shingles unique to each text, which bounds its similarity to any other text."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflog.llm.minhash import MinHashSimilarity
from shelflog.llm.text_arrays import SLICE_BYTES, slice_bounds
from shelflog.settings import shuffle_partitions

_SHINGLES_PER_PARTITION = 1_000_000
_PARTITION_SCHEMA = "part long, shingles array<long>, owners array<long>"


def count_private_shingles(
    texts: DataFrame, similarity: MinHashSimilarity, total_shingles: int
) -> DataFrame:
    """Count the shingles unique to each ``node`` as ``private``, omitting nodes that have none.

    Shingles are deduplicated per slice of texts and tagged with their owner if they have only one.
    They are shuffled as arrays, one row per hash range partition. ``total_shingles`` is the
    approximate number of shingles in the input, used to bound the partition size.
    """
    n_partitions = max(
        math.ceil(total_shingles / _SHINGLES_PER_PARTITION),
        shuffle_partitions(texts.sparkSession),
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_bounds(batch["text"], SLICE_BYTES):
                hashes, offsets = similarity.shingle_sets(batch["text"][row_slice])
                nodes = np.repeat(batch["node"][row_slice].to_numpy(), np.diff(offsets))
                hashes, owners = _find_unique_owners(hashes, pa.array(nodes))
                partition_ids, starts = np.unique(
                    (hashes >> 32) * n_partitions >> 32, return_index=True
                )
                bounds = np.append(starts, len(hashes)).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(bounds, v)
                    for v in (hashes.view("i8"), owners)
                ]
                yield pa.record_batch(
                    [partition_ids.view("i8"), *lists], ["part", "shingles", "owners"]
                )

    def count_in_partition(partition: pa.Table) -> pa.Table:
        hashes, owners = (
            partition[name].combine_chunks().flatten()
            for name in ("shingles", "owners")
        )
        counts = (
            _find_unique_owners(hashes.to_numpy(), owners)[1].drop_null().value_counts()
        )
        return pa.table(counts.flatten(), ["node", "private"])

    by_partition = texts.mapInArrow(partition_shingles, _PARTITION_SCHEMA).groupBy(
        "part"
    )
    partial_counts = by_partition.applyInArrow(
        count_in_partition, "node long, private long"
    )
    return partial_counts.groupBy("node").agg(F.sum("private").alias("private"))


def _find_unique_owners(
    hashes: np.ndarray, owners: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return the sorted distinct hashes and their owners, with a null owner for duplicated hashes."""
    distinct_hashes, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return distinct_hashes, owners.take(pa.array(first_indices, mask=counts > 1))
