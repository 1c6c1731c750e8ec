"""Test shard assignment against a Python reference that sorts by fractional rank."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelflog.llm.columns import seeded_uniform
from shelflog.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import PLAN_CONFIGS, collect_rows, create_session, collect_tuples

DOC_COUNTS_BY_SOURCE = {None: 81, "books": 81, "code": 3, "web": 838}


@pytest.mark.parametrize("plan", ["plain", "shuffled"])
def test_shards_are_stratified_by_source(spark, plan):
    sources = [
        source for source, size in DOC_COUNTS_BY_SOURCE.items() for _ in range(size)
    ]
    docs_df = documents(
        create_session(spark, PLAN_CONFIGS[plan]),
        [(n, "x", s) for n, s in enumerate(sources)],
    )
    sharded_df = assign_shards(docs_df, shards=8, seed=5)
    assignments = collect_tuples(sharded_df, "shard", "slot", "doc_id")

    rank_offsets = dict(docs_df.select("source", seeded_uniform(5, "source")).collect())
    ranks, sort_keys = Counter(), []
    for _, doc_id in collect_tuples(
        docs_df.select(seeded_uniform(5, "doc_id", "text"), "doc_id")
    ):
        source = sources[doc_id]
        sort_keys.append(
            (
                (ranks[source] + rank_offsets[source]) / DOC_COUNTS_BY_SOURCE[source],
                source or "",
                doc_id,
            )
        )
        ranks[source] += 1
    assert [doc_id for *_, doc_id in assignments] == [
        doc_id for *_, doc_id in sorted(sort_keys)
    ]
    for shard in range(8):
        slots, doc_ids = zip(*[row[1:] for row in assignments if row[0] == shard])
        assert slots in (tuple(range(125)), tuple(range(126)))
        source_counts = Counter(sources[doc_id] for doc_id in doc_ids)
        assert all(
            abs(source_counts[source] - size / 8) < 2
            for source, size in DOC_COUNTS_BY_SOURCE.items()
        )


def test_small_sources_are_distributed_evenly_across_shards(spark):
    rows = [(n, "x", "web" if n % 3 else f"site{n}") for n in range(6000)]
    sharded_df = assign_shards(documents(spark, rows), shards=8)
    small_source_counts = Counter(
        shard
        for shard, source in collect_tuples(sharded_df, "shard", "source")
        if source < "w"
    )
    assert [small_source_counts[shard] for shard in range(8)] == pytest.approx(
        [250] * 8, rel=0.2
    )


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, output):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 100_000)]),
        (None, None, None),
        *[(9, "again")] * 4,
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "_rank", "_stripe", "_draw", "Shard"
    )
    sharded_df = assign_shards(docs_df, shards=3)
    assert_extra_columns_preserved(
        collect_rows(sharded_df), "_rank", "_stripe", "_draw"
    )
    write_shards(sharded_df, output)
    for shard in range(3):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == [0, 1, 2, 3]


def test_fewer_rows_than_shards(spark):
    assert assign_shards(documents(spark), shards=8).isEmpty()
    sharded_df = assign_shards(documents(spark, enumerate("ab")), shards=8)
    assert collect_tuples(sharded_df, "shard", "slot") == [(0, 0), (4, 0)]
