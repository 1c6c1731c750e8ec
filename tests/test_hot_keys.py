"""Window scans, joins and row numbering stay exact when hot keys are split across tasks."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    lag,
    last,
    lit,
    struct,
    when,
)

from shelflog.operators.joins import (
    Lookup,
    as_of_join,
    check_size,
    lookup_join,
    prefilter_by_keys,
)
from shelflog.operators.ordered import (
    Timeline,
    adjacent_row,
    greatest,
    least,
    nearest,
    number_rows,
    total,
)
from shelflog.operators.skew import SLICE, find_slices
from shelflog.runtime import materialize
from shelflog.settings import MAX_BROADCAST_BYTES
from shelflog.sizes import input_bytes
from tests.support import (
    PLAN_CONFIGS,
    assert_same_rows,
    get_physical_plan,
    create_session,
    collect_tuples,
)

NUM_ROWS = 6000


@pytest.fixture
def shuffled(spark):
    return create_session(spark, PLAN_CONFIGS["shuffled"])


def skewed_df(spark):
    """Build a DataFrame with two hot keys (a third of the rows each), uneven seq gaps and mostly null values."""
    return materialize(
        spark.range(NUM_ROWS).selectExpr(
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN '' ELSE string(id % 200) END AS key",
            "id * id * id - 1000000 AS seq",
            "if(id % 997 < 3 OR id % 30 = 2, hash(id) % 100, NULL) AS value",
        )
    )


def test_hot_keys_are_split_into_small_ordered_slices(shuffled):
    df = skewed_df(shuffled)
    grouped = find_slices(df, ["key"], col("seq")).assign(df).groupBy("key", SLICE)
    stats_df = grouped.agg(count("*"), F.min("seq"), F.max("seq")).where(col(SLICE) > 0)
    stats = collect_tuples(stats_df)
    assert sum(size for _, _, size, _, _ in stats) == 2 * NUM_ROWS // 3
    assert max(size for _, _, size, _, _ in stats) < NUM_ROWS / 12
    for (key, _, _, _, max_seq), (next_key, _, _, next_min_seq, _) in zip(
        stats, stats[1:]
    ):
        assert key != next_key or max_seq < next_min_seq


def test_slicing_scales_to_large_task_counts(shuffled, monkeypatch):
    monkeypatch.setattr("shelflog.operators.skew._useful_tasks", lambda *_: 20_000)
    df = shuffled.range(50_000).selectExpr("'hot' AS key", "id AS seq")
    slices = find_slices(df, ["key"], col("seq"))
    timeline = Timeline.cut(df, ["key"], ["seq"], slices).look_back(
        earlier=total(lit(1))
    )
    assert slices.most_per_key > 20_000
    assert timeline.rows().where("coalesce(earlier, 0) = seq").count() == 50_000


def test_uniform_keys_are_not_sliced(shuffled):
    assert find_slices(skewed_df(shuffled), ["seq"], col("seq")) is None


@pytest.mark.parametrize("ahead", [False, True])
def test_sliced_scans_match_window_functions(shuffled, ahead):
    df, value = skewed_df(shuffled), col("value")
    timeline = Timeline.of(df, ["key"], ["seq"])
    scan = Timeline.look_ahead if ahead else Timeline.look_back
    aggregates = {"near": nearest, "sum": total, "max": greatest, "min": least}
    timeline = scan(
        timeline, **{name: agg_fn(value) for name, agg_fn in aggregates.items()}
    )
    actual = scan(timeline, next=adjacent_row("value", "sum")).rows()

    window = Window.partitionBy("key").orderBy(desc("seq") if ahead else "seq")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        last(value, ignorenulls=True).over(preceding).alias("near"),
        *[
            expr(f"{name}(value)").over(preceding).alias(name)
            for name in ("sum", "max", "min")
        ],
    ).withColumn("next", lag(struct("value", "sum")).over(window))
    assert SLICE in get_physical_plan(actual)
    assert_same_rows(actual, expected)


def test_row_with_null_seq_is_visible_to_every_slice(shuffled):
    df = shuffled.range(NUM_ROWS).selectExpr("'hot' AS key", "nullif(id, 0) AS seq")
    nearest_stored = nearest(when(isnull("seq"), "stored"))
    result_df = (
        Timeline.of(df, ["key"], ["seq"]).look_back(before=nearest_stored).rows()
    )
    assert result_df.where("before = 'stored'").count() == NUM_ROWS - 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_plan, how):
    facts_df = skewed_df(any_plan)
    labels = [("hot", 1), ("hot", 2), ("5", 3), ("absent", 4), (None, 5)]
    lookup_df = materialize(any_plan.createDataFrame(labels, "key string, label int"))
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], "seq", how),
        facts_df.join(lookup_df, "key", how),
    )


def test_lookup_join_is_salted_above_broadcast_limit(shuffled):
    facts_df = skewed_df(shuffled)
    plan = get_physical_plan(
        lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"], "seq")
    )
    assert "Broadcast" not in plan and SLICE in plan


def test_broadcast_limit_applies_to_uncompressed_size(spark, output):
    session = create_session(spark, {MAX_BROADCAST_BYTES: 100_000})
    session.range(1000).selectExpr(
        "id", "struct(repeat('x', 1000) AS text)"
    ).write.parquet(output)
    df = session.read.parquet(output)
    assert input_bytes(df) < 100_000
    assert not check_size(df).fits_broadcast
    assert check_size(df.select("id")).fits_broadcast


def test_small_key_set_prefilters_large_table(spark):
    session = create_session(spark, PLAN_CONFIGS["broadcast"])
    keys_df = materialize(
        session.createDataFrame([("5",), ("5",)], "key string").coalesce(1)
    )
    df = skewed_df(session)
    assert_same_rows(prefilter_by_keys(df, keys_df), df.where("key = '5'"))


@pytest.mark.parametrize("versions", [32, 9000])
def test_as_of_join_returns_latest_change_at_or_before_seq(any_plan, versions):
    rng = random.Random(versions)
    seqs_by_key = {
        "hot": sorted(rng.sample(range(10, 20_000), versions)),
        "late": [15_000],
    }
    changes = [
        (key, seq, seq % 3 or None) for key, seqs in seqs_by_key.items() for seq in seqs
    ]
    changes.append(("stored", None, 7))
    keys = ["hot"] * 5 + ["late", "stored", "absent"]
    probes = [
        (rng.choice(keys), seq)
        for seq in [*range(0, 21_000, 7), *seqs_by_key["hot"][:100]]
    ]

    def get_change_as_of(key: str, seq: int) -> dict | None:
        if key == "stored":
            return {"seq": None, "payload": 7}
        prior_seqs = seqs_by_key.get(key, [])[
            : bisect_right(seqs_by_key.get(key, []), seq)
        ]
        return (
            {"seq": prior_seqs[-1], "payload": prior_seqs[-1] % 3 or None}
            if prior_seqs
            else None
        )

    log_df = materialize(
        any_plan.createDataFrame(changes, "record_key string, seq long, payload int")
    )
    probes_df = materialize(any_plan.createDataFrame(probes, "key string, seq long"))
    assert_same_rows(
        as_of_join(probes_df, found=Lookup("key", log_df)),
        [
            {"key": key, "seq": seq, "found": get_change_as_of(key, seq)}
            for key, seq in probes
        ],
    )


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000, numPartitions=7)
    ordered_df = number_rows(df, "number", [desc("id")], start=5)
    assert collect_tuples(ordered_df) == [(n, 1004 - n) for n in range(1000)]
    unordered_df = number_rows(df.where("id NOT BETWEEN 100 AND 599"), "number")
    assert collect_tuples(unordered_df, "number") == [(n,) for n in range(1, 501)]
