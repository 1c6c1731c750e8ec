"""Tests for window network probabilities and language model scoring of held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelflog.llm.language_model import score_documents, train_language_model
from shelflog.llm.window_network import VOCAB_SIZE, NetworkRunner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    assert_extra_columns_preserved,
    documents,
    with_extra_columns,
    split_words,
)
from tests.support import PLAN_CONFIGS, collect_rows, create_session

TRAINING_SEEDS = range(300)


def generate_word_pairs(seed: int, num_pairs: int = 150) -> str:
    """Generate text from fixed word pairs, so each word is predictable from one neighbour."""
    indices = random.Random(seed).choices(range(30), k=num_pairs)
    return " ".join(f"{WORDS[index]} {WORDS[100 + index]}" for index in indices)


def training_text(seed: int) -> str:
    """Generate text ending in an out-of-vocabulary word. The first 20 seeds share that word."""
    return f"{generate_word_pairs(seed)} rare{max(seed, 19):03}"


TRAINING_WORD_COUNTS = Counter(
    word for seed in TRAINING_SEEDS for word in training_text(seed).split()
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *[(seed, training_text(seed)) for seed in TRAINING_SEEDS],
        (None, None),
        (None, ""),
    ]
    return train_language_model(
        with_extra_columns(documents(spark, rows), "key").coalesce(3), 60
    )


def test_vocabulary_counts_every_word(model):
    tokens, positions, *_ = model.vocabulary.tokenize(
        pa.array([f"{WORDS[0].upper()} rare007"])
    )
    assert model.vocabulary.counts[tokens[positions]].tolist() == [
        TRAINING_WORD_COUNTS[WORDS[0]],
        len(TRAINING_SEEDS),
    ]
    assert model.vocabulary.counts.sum() == TRAINING_WORD_COUNTS.total()
    assert sorted(row["count"] for row in collect_rows(model.word_counts)) == sorted(
        TRAINING_WORD_COUNTS.values()
    )


def test_masked_token_probabilities_sum_to_one(model):
    windows = np.tile([40, 50, 0, 60, 70], (VOCAB_SIZE, 1))
    windows[:, 2] = np.arange(VOCAB_SIZE)
    log_probs = NetworkRunner(model.network).log_probabilities(
        windows.ravel(), np.arange(VOCAB_SIZE) * 5 + 2
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_predicts_held_out_words_from_left_and_right_context(model):
    tokens, positions, *_ = model.vocabulary.tokenize(
        pa.array([generate_word_pairs(-1, 500)])
    )
    log_probs = NetworkRunner(model.network).log_probabilities(tokens, positions)
    right_context_prob, left_context_prob = np.exp(
        log_probs.reshape(-1, 2).mean(axis=0)
    )
    assert min(right_context_prob, left_context_prob) > 0.5


def test_scores_sum_over_all_tokens_and_penalize_shuffled_text(spark, model):
    shuffled_text = " ".join(
        random.Random(0).sample(generate_word_pairs(-2).split(), 300)
    )
    texts = [
        generate_word_pairs(-2),
        shuffled_text,
        generate_word_pairs(-3, 100_000),
        training_text(0),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, "one"), (None, "rare019 rare019 rare020")] * 2
    docs_df = with_extra_columns(
        documents(spark, rows), "n_tokens", "row", "document"
    ).coalesce(2)
    result = collect_rows(score_documents(docs_df, model))
    runner = NetworkRunner(model.network)
    assert len(result) == len(rows)
    perplexity = {row["doc_id"]: row["pseudo_perplexity"] for row in result}
    assert 20 * perplexity[0] < perplexity[1]
    for row in result:
        tokens, positions, *_ = model.vocabulary.tokenize(
            pa.array([row["text"]], "string")
        )
        oov_words = [
            word
            for word in split_words(row["text"])
            if word not in TRAINING_WORD_COUNTS or "rare" in word
        ]
        # Every out-of-vocabulary word in the training data is seven bytes long.
        oov_probs = [
            max(TRAINING_WORD_COUNTS[word], 1) / len(TRAINING_SEEDS)
            for word in oov_words
            if len(word.encode()) == 7
        ]
        log_likelihood = (
            runner.log_probabilities(tokens, positions).sum() + np.log(oov_probs).sum()
        )
        assert row["n_tokens"] == len(split_words(row["text"]))
        assert row["pseudo_log_likelihood"] == pytest.approx(log_likelihood, rel=1e-4)
        if len(positions):
            assert math.log(row["pseudo_perplexity"]) == pytest.approx(
                -log_likelihood / len(positions), 1e-4
            )
        else:
            assert row["pseudo_perplexity"] is None
    assert_extra_columns_preserved(result, "row", "document")


@pytest.mark.parametrize("plan", ["plain", "shuffled"])
def test_oov_word_probability_is_proportional_to_frequency(spark, plan):
    session = create_session(spark, PLAN_CONFIGS[plan])
    counts = {"hot": 600, "mid": 7, "two": 2, "one": 1}
    texts = [*Counter(counts).elements()]
    model = train_language_model(
        documents(session, enumerate(texts)).coalesce(1), max_words=0
    )
    scored = collect_rows(
        score_documents(documents(session, enumerate([*texts, "new"])), model)
    )
    assert len(scored) == len(texts) + 1
    singleton_score = next(
        row["pseudo_log_likelihood"] for row in scored if row["text"] == "one"
    )
    for row in scored:
        likelihood_ratio = math.exp(row["pseudo_log_likelihood"] - singleton_score)
        assert likelihood_ratio == pytest.approx(counts.get(row["text"], 1), rel=1e-4)


def test_empty_input(spark):
    untrained_model = train_language_model(documents(spark))
    assert score_documents(documents(spark), untrained_model).collect() == []
    scored = score_documents(
        documents(spark, [(1, "any words")]), untrained_model
    ).first()
    assert scored.pseudo_perplexity == pytest.approx(VOCAB_SIZE)
