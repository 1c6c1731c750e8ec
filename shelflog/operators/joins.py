"""Skew-resistant joins for inputs with hot keys on the larger side.

Each join broadcasts the lookup side if its measured size allows, to avoid shuffling the larger
side. Otherwise it shuffles both sides and splits hot keys into slices.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lead,
    lit,
    row_number,
    xxhash64,
)

from shelflog.model import union_all
from shelflog.operators.ordered import Timeline, nearest
from shelflog.operators.skew import SLICE, Slices, find_slices
from shelflog.runtime import (
    SizeCheck,
    check_size,
    map_concurrently,
    materialize,
    materialize_if_expensive,
)
from shelflog.settings import MAX_BROADCAST_BYTES
from shelflog.sizes import input_bytes, is_small

_Join = Callable[[DataFrame], DataFrame]

_IS_PROBE = "_is_probe"
# The range join searches successively shorter runs of versions, at about 16 comparisons per level.
_RUN_LENGTHS = (16**4, 16**3, 16**2, 16, 1)
# Minimum ratio of table size to key source size for prefiltering to be worthwhile.
_MIN_PREFILTER_GAIN = 4
# Broadcast size of one 64-bit bitmap word and its index.
_WORD_BYTES = 24


class Lookup(NamedTuple):
    """A changelog to join against, and the probe column that matches its ``record_key``."""

    key: str
    changes: DataFrame


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``table`` if its measured size allows, falling back to `salted_join`."""
    keys = list(keys)
    if is_small(facts):
        return facts.join(table, keys, how)
    table, fits_broadcast, _ = check_size(table)
    if fits_broadcast:
        return facts.join(broadcast(table), keys, how)
    return salted_join(facts, table, keys, salt_by, how)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join on ``keys``, salting any that are hot in ``facts``.

    The salt comes from ``salt_by``, a column that varies within a hot key. Only the hot keys'
    rows of ``table`` are replicated per salt. ``how`` is inner, left, left_semi or left_anti.
    """
    # The hint prevents Spark from broadcasting the table based on its compressed size.
    facts = materialize_if_expensive(facts)
    table = table.hint("merge")
    slices = find_slices(facts, keys, xxhash64(salt_by))
    if slices is None:
        return facts.join(table, list(keys), how)
    return (
        slices.assign(facts).join(slices.repeat(table), [*keys, SLICE], how).drop(SLICE)
    )


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``table`` on all columns of ``keys`` if worthwhile, or else return it unfiltered.

    This lets a small batch use large state: the keys are broadcast to the scan, so the rest of
    the state is never shuffled.
    """
    if is_small(table) or input_bytes(table) < _MIN_PREFILTER_GAIN * input_bytes(keys):
        return table
    distinct_keys, fits_broadcast, _ = check_size(keys.distinct())
    if not fits_broadcast:
        return table
    return table.join(broadcast(distinct_keys), keys.columns, "left_semi").select(
        table.columns
    )


def split_possible_duplicates(
    rows: DataFrame, seen_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definitely unique rows and possible duplicates.

    The key is the columns of ``seen_keys``, and uniqueness is checked across both inputs. Only
    key hashes are shuffled, and the repeated ones are broadcast as a bitmap of bounded size. The
    false positive rate rises as the bitmap fills up.
    """
    num_words = max(MAX_BROADCAST_BYTES.of(rows.sparkSession) // _WORD_BYTES, 1)
    key_hash = xxhash64(*seen_keys.columns).alias("_hash")
    word_index = expr(f"pmod(_hash, {num_words})")
    bit_mask = expr("shiftleft(1L, int(_hash >>> 58))")
    counts = (
        rows.select(key_hash).union(seen_keys.select(key_hash)).groupBy("_hash").count()
    )
    bitmap = (
        counts.where("count > 1")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_set"))
    )
    bitmap = broadcast(materialize(bitmap))
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_set")) != 0)

    def join_bitmap(how: str) -> DataFrame:
        return rows.select("*", key_hash).join(bitmap, is_bit_set, how).drop("_hash")

    return join_bitmap("left_anti"), join_bitmap("left_semi")


def check_versions_size(changes: DataFrame) -> SizeCheck:
    """Select the changelog columns `as_of_join` needs and check whether they can be broadcast."""
    columns = "record_key", "seq", "payload"
    end_exprs = [f"seq AS end_{length}" for length in _RUN_LENGTHS]
    size_check = check_size(changes.selectExpr(*columns, "0 AS version_no", *end_exprs))
    return size_check._replace(rows=size_check.rows.select(*columns))


def as_of_join(probes: DataFrame, **lookups: Lookup) -> DataFrame:
    """Add a column per lookup with the ``(seq, payload)`` in effect as of each probe, or null.

    The match is the key's latest change whose ``seq`` is at most the probe's; a null ``seq`` sorts
    first. The cost stays near linear however many versions and probes one key has.
    """
    probes = materialize_if_expensive(probes)

    def plan_join(name: str) -> _Join:
        key = lookups[name].key
        changes = materialize_if_expensive(lookups[name].changes)
        broadcast_limit = MAX_BROADCAST_BYTES.of(probes.sparkSession)
        if not is_small(probes) and input_bytes(changes) <= broadcast_limit:
            versions = check_size(_number_versions(changes), last=F.max("version_no"))
            if versions.fits_broadcast:
                return lambda rows: _broadcast_range_join(rows, key, versions, name)
        positions = probes.select(key, "seq").union(changes.select("record_key", "seq"))
        slices = find_slices(positions, [key], col("seq"))
        return lambda rows: _as_of_join_by_union(rows, key, changes, name, slices)

    joins = map_concurrently(probes.sparkSession, plan_join, lookups)
    return reduce(lambda rows, join: join(rows), joins.values(), probes)


def _as_of_join_by_union(
    probes: DataFrame, key: str, changes: DataFrame, name: str, slices: Slices | None
) -> DataFrame:
    """Union both sides and forward-fill changes, which sort before probes with the same ``seq``."""
    versions = changes.selectExpr(
        f"record_key AS {key}", "seq", f"struct(seq, payload) AS {name}"
    )
    combined = union_all(probes.withColumn(_IS_PROBE, lit(True)), versions)
    timeline = Timeline.cut(combined, [key], ["seq", _IS_PROBE], slices)
    filled = timeline.look_back(**{name: nearest(col(name))}).rows()
    return filled.where(_IS_PROBE).drop(_IS_PROBE)


def _number_versions(changes: DataFrame) -> DataFrame:
    """Number each key's changes from 0 and add the exclusive end ``seq`` for each run length."""
    window = Window.partitionBy("record_key").orderBy("seq")
    return changes.select(
        "record_key",
        "seq",
        "payload",
        (row_number().over(window) - 1).alias("version_no"),
        *[
            lead("seq", length).over(window).alias(f"end_{length}")
            for length in _RUN_LENGTHS
        ],
    )


def _broadcast_range_join(
    probes: DataFrame, key: str, versions: SizeCheck, name: str
) -> DataFrame:
    """Join each probe to the broadcast version whose ``seq`` range contains it.

    A single join compares a probe with every version of its key. If any key has a long history,
    the search is therefore narrowed first to a long run of versions, then to a shorter run within
    it. A probe defaults to the first run, so only the later runs need to be looked up.
    """
    join_condition = expr(
        f"{key} = _key AND _run = _within"
        " AND (_since IS NULL OR _since <= seq) AND (_until IS NULL OR seq < _until)"
    )

    def join_runs(
        rows: DataFrame,
        runs: DataFrame,
        length: int,
        parent_length: int,
        result_expr: str,
    ) -> DataFrame:
        ranges = runs.selectExpr(
            "record_key AS _key",
            f"version_no - version_no % {parent_length} AS _within",
            "seq AS _since",
            f"end_{length} AS _until",
            f"{result_expr} AS _found",
        )
        return rows.join(broadcast(ranges), join_condition, "left")

    rows, parent_length = (
        probes.withColumn("_run", lit(0)),
        (versions.metrics["last"] or 0) + 1,
    )
    for length in _RUN_LENGTHS[:-1]:
        if 2 * length < parent_length:
            later_runs = versions.rows.where(
                f"version_no % {length} = 0 AND version_no % {parent_length} > 0"
            )
            joined = join_runs(rows, later_runs, length, parent_length, "version_no")
            rows = joined.select(
                *probes.columns, coalesce("_found", "_run").alias("_run")
            )
            parent_length = length
    joined = join_runs(rows, versions.rows, 1, parent_length, "struct(seq, payload)")
    return joined.select(*probes.columns, col("_found").alias(name))
