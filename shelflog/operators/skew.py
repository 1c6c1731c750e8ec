"""Data skew handling: detect hot keys and split them into slices for parallel processing.

A single brand or a producer stuck in a loop can account for a third of a log. Aggregations
tolerate this because Spark partially aggregates before the shuffle, but windows and joins send
all rows for a key to one task. A bounded sample is used only to detect hot keys and choose slice
boundaries: every row is still processed, and results do not depend on the boundaries.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelflog.functions.ranges import array_literal
from shelflog.settings import MIN_HOT_KEY_ROWS, shuffle_partitions
from shelflog.sizes import is_small

SLICE = "_slice"

# A slice holds 1/8 of the average rows per task. A key is hot if it fills at least four slices.
_SLICES_PER_TASK = 8
_MIN_SLICES_PER_KEY = 4
_SAMPLES_PER_SLICE = 16
_MAX_TASK_ROWS = 4_000_000
# Caps the size of the sample, the boundary list and anything else with one row per slice.
MAX_SLICES = 65_536


@dataclass(frozen=True)
class Slices:
    """The slices of all hot keys, numbered from 1 and in position order within each key.

    ``first`` and ``last`` give the slice range for a row's key, and are 0 unless ``is_hot``.
    ``cuts`` is the array of slice boundaries: the ``position`` at which each slice starts.
    """

    is_hot: Column
    first: Column
    last: Column
    position: Column
    cuts: Column
    most_per_key: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column: the key's last slice that starts at or before the row."""
        last_slice = col("_last_slice")

        def advance(current: Column, step: Column) -> Column:
            starts_at_or_before = get(self.cuts, current + step - 1) <= self.position
            return when(
                (current + step <= last_slice) & starts_at_or_before, current + step
            ).otherwise(current)

        # Binary search, written as a fold so the expression stays small for any number of slices.
        steps = [1 << bit for bit in reversed(range(self.most_per_key.bit_length()))]
        matched_slice = when(
            last_slice > 0, aggregate(array_literal(steps, "int"), SLICE, advance)
        )
        with_bounds = df.withColumns({SLICE: self.first, "_last_slice": self.last})
        return with_bounds.withColumn(
            SLICE, coalesce(matched_slice, SLICE, lit(0))
        ).drop("_last_slice")

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `SLICE` of its key."""
        return df.withColumn(SLICE, explode(sequence(self.first, self.last)))


def find_slices(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    derive_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> Slices | None:
    """Split each hot key into ranges of ``position``, or return ``None`` if no key is hot.

    ``position`` may be a number, a string or a struct of these. If the keys are expensive to
    compute, pass ``derive_keys`` to compute them on the sample only.
    """
    key_hash = xxhash64(*keys)
    sample = _sample(df, position if derive_keys else key_hash)
    if sample is None:
        return None
    keyed_sample = derive_keys(sample) if derive_keys else sample
    sample_points = keyed_sample.select(
        key_hash.alias("key"), position.alias("position")
    )
    boundaries_json, boundary_keys = _choose_slice_boundaries(sample_points)
    if not boundary_keys:
        return None

    # Put the hottest keys first so that the linear key lookup exits early for their rows.
    slice_counts = dict(Counter(boundary_keys).most_common())
    last_slice_by_key = {
        hot_key: slice_id for slice_id, hot_key in enumerate(boundary_keys, start=1)
    }
    is_hot = expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{k}L' for k in slice_counts)})"
    )
    key_index = when(
        is_hot, array_position(array_literal(slice_counts, "bigint"), key_hash)
    ).otherwise(0)

    def lookup_by_key(slice_ids: Iterable[int]) -> Column:
        return get(array_literal([0, *slice_ids], "int"), key_index.cast("int"))

    return Slices(
        is_hot=is_hot,
        first=lookup_by_key(
            last_slice_by_key[hot_key] - count + 1
            for hot_key, count in slice_counts.items()
        ),
        last=lookup_by_key(last_slice_by_key[hot_key] for hot_key in slice_counts),
        position=position,
        cuts=from_json(
            lit(boundaries_json), ArrayType(sample_points.schema["position"].dataType)
        ),
        most_per_key=max(slice_counts.values()),
    )


def _sample(df: DataFrame, required_column: Column) -> DataFrame | None:
    """Sample about `_SAMPLES_PER_SLICE` rows per slice.

    Return ``None`` if the input is too small to contain a hot key.
    """
    if is_small(df):
        return None
    spark = df.sparkSession
    # Referencing a column enables nested schema pruning. A plain count reads every field of each
    # struct used in a filter.
    row_count, _ = df.agg(F.count("*"), F.max(required_column)).first()
    min_hot_rows = MIN_HOT_KEY_ROWS.of(spark)
    if row_count <= min_hot_rows:
        return None
    num_slices = min(_SLICES_PER_TASK * _useful_tasks(spark, row_count), MAX_SLICES)
    fraction = _SAMPLES_PER_SLICE / max(
        row_count / num_slices, min_hot_rows / _MIN_SLICES_PER_KEY
    )
    return df.sample(withReplacement=fraction > 1, fraction=fraction, seed=0)


def _useful_tasks(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and keeps tasks short, capped by shuffle partitions."""
    target_tasks = max(
        spark.sparkContext.defaultParallelism, row_count // _MAX_TASK_ROWS
    )
    return min(target_tasks, shuffle_partitions(spark))


def _choose_slice_boundaries(sample_points: DataFrame) -> tuple[str, list[int]]:
    """Return the hot keys' slice start positions as a JSON array, and the key of each slice."""
    key_window = Window.partitionBy("key")
    ranked = sample_points.withColumns(
        {
            "rank": row_number().over(key_window.orderBy("position")) - 1,
            "samples": F.count("*").over(key_window),
        }
    )
    boundary_points = ranked.where(
        f"samples >= {_MIN_SLICES_PER_KEY * _SAMPLES_PER_SLICE} AND rank % {_SAMPLES_PER_SLICE} = 0"
    )
    boundaries = sort_array(collect_list(struct("key", "position")))
    return boundary_points.agg(
        to_json(boundaries["position"]), boundaries["key"]
    ).first()
