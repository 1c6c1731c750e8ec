"""Tests for source mixing targets, sampling and sharding, and the splitting tree's distribution."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from shelflog.llm.mixing import mix_sources
from shelflog.llm.splitting_tree import allocate_quotas, sample_hypergeometric
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_native_plan,
    documents,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import PLAN_CONFIGS, collect_rows, create_session


def test_hypergeometric_samples_match_exact_distribution(spark):
    params = [lit(value).cast("long") for value in (30, 12, 10)]
    histogram_df = (
        spark.range(20_000).groupBy(sample_hypergeometric(*params, col("id"))).count()
    )
    counts = dict(histogram_df.collect())
    for successes in range(11):
        probability = (
            math.comb(12, successes) * math.comb(18, 10 - successes) / math.comb(30, 10)
        )
        assert counts.get(successes, 0) / 20_000 == pytest.approx(probability, abs=0.01)


@pytest.mark.parametrize(
    "shards, per_tree", [(1, 5), (7, 5), (70, 5), (13, 2), (13, 1)]
)
def test_allocates_each_block_once_across_balanced_shards(spark, shards, per_tree):
    quotas = [7000, 0, 1, 350, 2649]
    sources_df = spark.createDataFrame(enumerate(quotas), "source_no long, quota long")
    allocations_df = allocate_quotas(
        sources_df, shards, seed=3, sources_per_tree=per_tree
    )
    block_ids = defaultdict(list)
    shard_sizes = Counter()
    for source_no, quota, shard, first_block, num_blocks in allocations_df.collect():
        assert quota == quotas[source_no]
        block_ids[source_no] += range(first_block, first_block + num_blocks)
        shard_sizes[shard] += num_blocks
        assert source_no or num_blocks == pytest.approx(7000 / shards, rel=0.25)
    assert [sorted(block_ids[n]) for n in range(5)] == [
        list(range(quota)) for quota in quotas
    ]
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_allocates_many_sources_evenly(spark):
    sources_df = spark.range(100_002).selectExpr("id AS source_no", "id % 3 AS quota")
    blocks_per_source = Counter()
    low_id_blocks_per_shard = Counter()
    shard_sizes = Counter()
    for source_no, _, shard, _, num_blocks in allocate_quotas(
        sources_df, 4, seed=3
    ).collect():
        blocks_per_source[source_no] += num_blocks
        shard_sizes[shard] += num_blocks
        low_id_blocks_per_shard[shard] += num_blocks * (source_no < 6000)
    assert blocks_per_source == {n: n % 3 for n in range(100_002) if n % 3}
    assert sorted(shard_sizes.values()) == [25_000, 25_000, 25_001, 25_001]
    assert list(low_id_blocks_per_shard.values()) == pytest.approx([1500] * 4, rel=0.1)


def test_sources_reach_capped_targets_regardless_of_plan(spark):
    doc_counts = {"B": 10, "a": 300, "é": 40, None: 50}
    doc_sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, prose(n, 10), source) for n, source in enumerate(doc_sources)]

    def build_mix(plan: str, num_partitions: int):
        docs_df = documents(
            create_session(spark, PLAN_CONFIGS[plan]), rows
        ).repartition(num_partitions)
        return mix_sources(docs_df, (3, 1, 2), volume=1.5, shards=5, block_words=20)

    mix = build_mix("plain", 1)
    targets = {"B": 200, "a": 4000, "é": 800, None: 1000}
    assert dict(mix.documents.select("source", "target").collect()) == pytest.approx(
        targets
    )
    result = collect_rows(mix.rows())
    assert Counter(row["source"] for row in result) == {
        s: t / 10 for s, t in targets.items()
    }
    assert set(Counter(row["doc_id"] for row in result).values()) == {1, 2}
    assert Counter(row["shard"] for row in result) == dict.fromkeys(range(5), 120)
    assert len({row["source"] for row in result[:40]}) >= 3
    assert collect_rows(build_mix("shuffled", 3).rows()) == result
    assert_native_plan(mix.rows())


def test_weights_by_source_name_with_edge_case_rows(spark):
    rows = [
        (n, text, "odd") for n, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 100_000)])
    ]
    rows += [
        (20, "twice", None),
        (20, "twice", None),
        (None, "no id", None),
        (21, "x", "unwanted"),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "document", "size", "shard")
    result = collect_rows(
        mix_sources(docs_df, {"odd": 1, None: 0.5}, volume=9, max_epochs=3).rows()
    )
    eligible_texts = [
        text for _, text, source in rows if split_words(text) and source != "unwanted"
    ]
    assert Counter(row["text"] for row in result) == Counter(eligible_texts * 3)
    assert_extra_columns_preserved(result, "document", "size")


def test_empty_input(spark):
    assert mix_sources(documents(spark), [1]).rows().isEmpty()
