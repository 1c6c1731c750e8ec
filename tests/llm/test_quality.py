"""Test text statistics against a Python reference, and boosted trees on held-out data."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflog.llm.boosting import fit_forest
from shelflog.llm.jobs import read_documents, read_labels
from shelflog.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_rows

TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "b ",
    "a b a b ",
    "\n",
    "\r",
    "#<",
    "é茶",
    " ",
    "longer-than-sixteen-bytes",
]


def brute_force(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def create_labels_df(spark, rows):
    columns = {"doc_id": [row[0] for row in rows], "quality": [row[1] for row in rows]}
    return spark.createDataFrame(
        pa.table(columns, pa.schema({"doc_id": "i8", "quality": "i4"}))
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=20).map("".join),
        min_size=1,
    )
)
def test_text_statistics_match_brute_force(texts):
    counts = compute_text_statistics(pa.array(texts, "string"))
    for index, expected in enumerate(map(brute_force, texts)):
        assert {name: counts[name][index] for name in expected} == expected


def test_monotonic_constraints_hold_on_non_monotonic_data():
    features = np.random.default_rng(0).random((3000, 3))
    signal = np.sin(9 * features[:, 0]) + 2 * features[:, 0] - features[:, 1] ** 2
    labels = (signal + np.cos(9 * features[:, 1]) * features[:, 2] > 0.8).astype(float)

    def get_probability_deltas(forest, feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:50], 40, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(forest.probability(grid).reshape(50, 40))

    unconstrained, constrained = (
        fit_forest(features[500:], labels[500:], d) for d in ([0] * 3, [1, -1, 0])
    )
    assert (
        np.mean((unconstrained.probability(features[:500]) > 0.5) == labels[:500])
        > 0.93
    )
    assert get_probability_deltas(unconstrained, 0).min() < -0.1
    assert (
        get_probability_deltas(constrained, 0).min() >= -1e-12
        and get_probability_deltas(constrained, 0).max() > 0.1
    )
    assert get_probability_deltas(constrained, 1).max() <= 1e-12


def test_model_predicts_held_out_labels(spark, sample_source):
    docs_df = read_documents(spark, sample_source)
    labels_df = read_labels(spark, sample_source)
    model = fit_quality_model(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=180
    )
    scored_df = score_quality(docs_df, model)
    held_out_df = scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").where(
        "n_words >= 20"
    )
    counts = Counter(map(tuple, held_out_df.select("quality", "kept").collect()))
    assert (
        counts[1, True] > 50 * counts[1, False]
        and counts[0, False] > 10 * counts[0, True]
    )
    assert get_physical_plan(scored_df.where("kept")).count(") ArrowEvalPython") == 1


def test_handles_edge_case_rows_and_labels(spark):
    # Deliberately corrupted text that still passes the base rules.
    corrupted = [
        " ".join(word + "#$%"[n % 3] for word in prose(n).split()) for n in range(21)
    ]
    clean = [prose(n) for n in range(20)] + [prose(1, 20), prose(2, 200_000)]
    rows = [
        *enumerate(
            [*corrupted, *clean, prose(3, 19), prose(4, 12) * 5, *EDGE_CASE_TEXTS]
        )
    ]
    rows += [rows[30], (None, prose(5))]
    labels = [(n, int(n > 20)) for n in range(1, 40)] + [
        (1, 1),
        (None, 0),
        (41, None),
        (999, 0),
    ]
    docs_df = with_extra_columns(documents(spark, rows), "good", "features", "kept")
    result = collect_rows(
        score_quality(
            docs_df, fit_quality_model(docs_df, create_labels_df(spark, labels))
        )
    )
    assert [row["kept"] for row in result] == [text in clean for _, text in rows]
    for row in result:
        assert brute_force(row["text"]).items() <= row.items()
        assert row["base_failed"] == (row["text"] not in corrupted + clean)
    assert_extra_columns_preserved(result, "good", "features")


def test_only_base_rules_apply_without_training_data(spark):
    model = fit_quality_model(documents(spark), create_labels_df(spark, []))
    assert score_quality(documents(spark), model).collect() == []
    scored_df = score_quality(documents(spark, enumerate([prose(0), "short"])), model)
    assert [row.kept for row in scored_df.collect()] == [True, False]
