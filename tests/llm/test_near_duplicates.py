"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelflog.llm.minhash import MinHashSimilarity
from shelflog.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from shelflog.llm.private_shingles import count_private_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import PLAN_CONFIGS, assert_same_rows, collect_rows, create_session

SIMILARITY = MinHashSimilarity(shingle_words=3, threshold=0.85)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[n : n + 3]) for n in range(max(len(words) - 2, min(len(words), 1)))
    }


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def brute_force_near_duplicates(rows: list[tuple]) -> list[dict]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets.keys() - {None}, 2):
        if jaccard(shingle_sets[left], shingle_sets[right]) >= Fraction(85, 100):
            low, high = sorted([components[left], components[right]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": components[n],
            "kept": components[n] == n,
        }
        for n, _ in rows
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def signature_table(texts: list[str]) -> pa.Table:
    signatures = pa.concat_arrays(list(SIMILARITY.signatures(iter([pa.array(texts)]))))
    columns = {
        "text": texts,
        "component": range(len(texts)),
        "sketch": signatures.field("sketch"),
    }
    return pa.table(columns)


def test_odd_sketches_estimate_high_similarities():
    texts = [
        apply_random_edits(prose(0, 400), num_edits, num_edits)
        for num_edits in range(16)
    ]
    sketches = [
        int.from_bytes(sketch)
        for sketch in signature_table(texts)["sketch"].to_pylist()
    ]
    for text, sketch in zip(texts, sketches):
        estimate = 1 + np.log(1 - 2 * (sketch ^ sketches[0]).bit_count() / 512) / 2
        assert estimate == pytest.approx(
            jaccard(shingles(text), shingles(texts[0])), abs=0.08
        )


def test_tile_filters_dissimilar_documents_and_emits_fewer_edges_than_rows():
    tile = signature_table(
        [
            *(apply_random_edits(prose(0, 200), 1, seed) for seed in range(300)),
            prose(1),
            prose(2),
        ]
    )
    assert len(SIMILARITY.screen(tile)) == 300
    assert SIMILARITY.confirm(tile).to_pydict() == {
        "source": [*range(1, 300)],
        "target": [0] * 299,
    }


@pytest.mark.parametrize("plan, block_rows", [("plain", 12), ("shuffled", 512)])
def test_near_duplicates_match_brute_force(spark, plan, block_rows):
    texts = [
        apply_random_edits(prose(0, 120), 1 + seed % 4, seed) for seed in range(120)
    ]
    texts += [numbered_words("chain", 6 * step, 6 * step + 100) for step in range(8)]
    texts += [numbered_words("at", 0, 102), numbered_words("at", 0, 87)]
    texts += [numbered_words("below", 0, 102), numbered_words("below", 0, 86)]
    texts += [
        prose(1, 40_000),
        apply_random_edits(prose(1, 40_000), 50, 0),
        prose(1, 20_000),
    ]
    texts += (
        [prose(2)] * 40
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "a b", "A\tB", "b a", "É", "é", "x x x x"]
    )
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, start=-20), (-20, texts[0]), (None, prose(2))]

    docs_df = with_extra_columns(
        documents(create_session(spark, PLAN_CONFIGS[plan]), rows), "component", "kept"
    )
    result = collect_rows(find_near_duplicates(docs_df, SIMILARITY, block_rows))
    expected = brute_force_near_duplicates(rows)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in result], expected
    )
    assert_extra_columns_preserved(result, "component")


def test_private_shingles_are_counted_across_partitions(spark):
    texts = [f"{prose(0)} {prose(n // 2 if n < 8 else n, n)}" for n in range(30)] + [
        None
    ]
    docs_df = (
        documents(spark, enumerate(texts))
        .selectExpr("doc_id AS node", "text")
        .coalesce(3)
    )
    doc_freqs = Counter(shingle for text in texts for shingle in shingles(text))
    private_counts = {
        n: sum(doc_freqs[s] == 1 for s in shingles(text))
        for n, text in enumerate(texts)
    }
    actual = dict(
        count_private_shingles(docs_df, SIMILARITY, doc_freqs.total()).collect()
    )
    assert actual == {node: count for node, count in private_counts.items() if count}


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (5, prose(0, 200)),
        (3, apply_random_edits(prose(0, 200), 2, 0)),
        (7, None),
        (8, None),
    ]
    rows += [(9, prose(1)), (9, prose(1)), (None, prose(1)), *[rows[0]] * 2000]
    result = collect_rows(
        drop_near_duplicates(with_extra_columns(documents(spark, rows), "kept", "rows"))
    )
    assert sorted(row["doc_id"] or 0 for row in result) == [0, 3, 7, 8, 9]
    assert_extra_columns_preserved(result, "kept", "rows")


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark)).isEmpty()
