"""Score documents by masked pseudo-likelihood, using a network trained on the corpus itself.

Each word is predicted from its left and right context, and a document's score is the sum of
these log probabilities (Salazar et al., 2020). Spark counts the vocabulary over all documents.
Training also reads every word once per epoch: each task trains a replica of the network on its
partition, and Spark averages the replicas' parameters.

The network has one token per frequent word and one per length bucket for rare words. A rare word's
probability is its bucket's probability scaled by its share of the bucket's count, as in a
class-based model (Brown et al., 1992), so the model covers every word in the corpus. Word counts
stay distributed and are joined in; only the frequent words and the network, both of fixed size,
are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    zeroifnull,
)

from shelflog.llm.columns import (
    PassthroughColumns,
    document_key,
    join_decisions,
    seeded_uniform,
)
from shelflog.llm.text_arrays import Spans, TextBuffer, iter_slices
from shelflog.llm.window_network import (
    CONTEXT_RADIUS,
    VOCAB_SIZE,
    EMBEDDING_DIM,
    NetworkRunner,
    WindowNetwork,
)
from shelflog.operators.joins import salted_join
from shelflog.runtime import materialize

# Out-of-vocabulary words share one token per byte length, encoded in the low bits of the word key.
_LENGTH_BUCKETS = 32
_FIRST_WORD_TOKEN_ID = 1 + _LENGTH_BUCKETS
MAX_WORDS = VOCAB_SIZE - _FIRST_WORD_TOKEN_ID

_COUNT_SLICE_BYTES = 4 * 1024 * 1024
# Cumulative corpus fractions at which the replicas are averaged. The short first round aligns the
# hidden units; without it, averaging long independent runs would mix unrelated features.
_TRAINING_ROUND_BOUNDS = (0, 1 / 64, 1 / 8, 1)
# Each task starts with small mini-batches so that it still learns from a small partition.
_MIN_STEP_WORDS, _MAX_STEP_WORDS = 256, 4096
_PREDICTION_SCHEMA = "n_tokens long, log_likelihood double, rare_words array<long>"


class TokenizedBatch(NamedTuple):
    """Token IDs with padding around each text, word positions, and each text's rare-word keys."""

    tokens: np.ndarray
    places: np.ndarray
    words: Spans
    rare_words: pa.Array


@dataclass(frozen=True)
class Vocabulary:
    """The ``keys`` of the most frequent words and the ``counts`` of all tokens."""

    keys: pd.Index
    counts: np.ndarray

    def tokenize(self, batch: pa.Array) -> TokenizedBatch:
        keys, words = _word_keys(batch)
        ranks = self.keys.get_indexer(keys)
        positions = np.arange(len(keys)) + CONTEXT_RADIUS * (words.text_numbers + 1)
        tokens = np.zeros(len(keys) + CONTEXT_RADIUS * (len(batch) + 1), np.intp)
        tokens[positions] = np.where(
            ranks < 0, 1 + keys % _LENGTH_BUCKETS, _FIRST_WORD_TOKEN_ID + ranks
        )
        rare_indices = np.flatnonzero(ranks < 0)
        offsets = rare_indices.searchsorted(words.offsets).astype(np.int32)
        return TokenizedBatch(
            tokens,
            positions,
            words,
            pa.ListArray.from_arrays(offsets, keys[rare_indices]),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` holds the ``key`` and ``count`` of every training word."""

    vocabulary: Vocabulary
    network: WindowNetwork
    word_counts: DataFrame


def train_language_model(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    epochs: int = 1,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Train on all words in ``text``, giving the ``max_words`` most frequent their own tokens.

    Text is split on ASCII whitespace and ASCII-lowercased. Frequency ties are broken by word
    hash. Null and empty texts are ignored, duplicate rows each count, and empty input yields a
    uniform distribution over tokens. Training is deterministic for a given partitioning and
    ``seed``; a different partitioning produces a slightly different model.
    """
    if not 0 <= max_words <= MAX_WORDS:
        raise ValueError(f"max_words must be from 0 to {MAX_WORDS}")
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "key long, count long")
    word_counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(word_counts, max_words)
    network = WindowNetwork.untrained(vocabulary.counts, seed)
    for epoch in range(epochs):
        split_value = seeded_uniform(seed + epoch, "text")
        for start, end in pairwise(_TRAINING_ROUND_BOUNDS):
            round_texts = texts.where((split_value >= start) & (split_value < end))
            network = _train_and_average(
                round_texts, vocabulary, network, learning_rate, seed + epoch
            )
    return LanguageModel(vocabulary, network, word_counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` and per-token ``pseudo_perplexity`` columns.

    Unseen words are scored as if seen once. Texts are not truncated. Null, empty or blank text
    has zero tokens, a log likelihood of 0 and a null perplexity. Scores are independent of other
    columns and rows: a null ``doc_id`` is treated like any other ID, duplicate rows are preserved
    with identical scores, and empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    join_key = document_key("text")
    # Each rare word is shuffled with its row ID, which is only stable once materialized.
    predictions = passthrough.rows.select(
        join_key.alias("document"),
        monotonically_increasing_id().alias("row"),
        _predict_likelihood(model.vocabulary, model.network).alias("prediction"),
    )
    flat_predictions = materialize(
        predictions.select("document", "row", "prediction.*")
    )
    scores = (
        flat_predictions.drop("rare_words")
        .join(
            _rare_word_corrections(flat_predictions, model.word_counts).hint("merge"),
            "row",
            "left",
        )
        .groupBy("document", "n_tokens")
        .agg(F.min(col("log_likelihood") + zeroifnull("log_counts")).alias("total"))
    )
    return passthrough.restore(
        join_decisions(passthrough.rows, join_key, scores, "inner"),
        n_tokens=col("n_tokens"),
        pseudo_log_likelihood=col("total"),
        pseudo_perplexity=exp(-try_divide("total", "n_tokens")),
    )


def _predict_likelihood(vocabulary: Vocabulary, network: WindowNetwork) -> Column:
    """Return a `_PREDICTION_SCHEMA` struct per text, scoring every rare word as if seen once."""
    log_counts = np.log(np.maximum(vocabulary.counts, 1)) * (
        np.arange(VOCAB_SIZE) < _FIRST_WORD_TOKEN_ID
    )

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        runner = NetworkRunner(network)
        for batch in iter_slices(batches):
            tokens, positions, words, rare_words = vocabulary.tokenize(batch)
            log_probs = (
                runner.log_probabilities(tokens, positions)
                - log_counts[tokens[positions]]
            )
            log_likelihoods = np.bincount(
                words.text_numbers, log_probs, len(batch)
            ).astype(np.float64)
            yield pa.StructArray.from_arrays(
                [words.counts, log_likelihoods, rare_words],
                ["n_tokens", "log_likelihood", "rare_words"],
            )

    return arrow_udf(predict, _PREDICTION_SCHEMA)("text")


def _rare_word_corrections(predictions: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Compute the log-likelihood correction per ``row`` for rare words seen more than once."""
    occurrences = predictions.select("row", explode("rare_words").alias("key"))
    with_counts = salted_join(
        occurrences, word_counts.where("count > 1"), ["key"], "row"
    )
    return with_counts.groupBy("row").agg(F.sum(log("count")).alias("log_counts"))


def _word_keys(batch: pa.Array) -> tuple[np.ndarray, Spans]:
    texts = TextBuffer(batch, lower=True)
    words = texts.words()
    length_buckets = np.minimum(words.ends - words.starts, _LENGTH_BUCKETS) - 1
    return texts.hashes(words).view(np.int64) & -_LENGTH_BUCKETS | length_buckets, words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_slices((batch["text"] for batch in batches), _COUNT_SLICE_BYTES):
        keys = np.concatenate([_word_keys(texts)[0] for texts in iter_slices([chunk])])
        yield pa.record_batch(
            list(np.unique(keys, return_counts=True)), ["key", "count"]
        )


def _build_vocabulary(word_counts: DataFrame, max_words: int) -> Vocabulary:
    top_words = word_counts.orderBy(desc("count"), "key").limit(max_words).toArrow()
    bucket_counts = word_counts.groupBy(pmod("key", lit(_LENGTH_BUCKETS))).agg(
        F.sum("count")
    )

    counts = np.zeros(VOCAB_SIZE, np.int64)
    for bucket, count in bucket_counts.collect():
        counts[1 + bucket] = count
    keys = top_words["key"].to_numpy()
    top_counts = top_words["count"].to_numpy()
    counts[_FIRST_WORD_TOKEN_ID : _FIRST_WORD_TOKEN_ID + len(keys)] = top_counts
    np.subtract.at(counts, 1 + keys % _LENGTH_BUCKETS, top_counts)
    return Vocabulary(pd.Index(keys), counts)


def _train_and_average(
    texts: DataFrame,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    learning_rate: float,
    seed: int,
) -> WindowNetwork:
    """Train one replica per partition and average their parameters, weighted by word count."""
    columns = [f"value_{i}" for i in range(EMBEDDING_DIM)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runner = NetworkRunner(network)
        rng = np.random.default_rng(seed)
        words_seen = 0
        for chunk in iter_slices(batch["text"] for batch in batches):
            tokens, positions, *_ = vocabulary.tokenize(chunk)
            rng.shuffle(positions)
            while len(positions):
                batch_size = min(
                    max(_MIN_STEP_WORDS, words_seen // 64),
                    _MAX_STEP_WORDS,
                    len(positions),
                )
                runner.learn(tokens, positions[:batch_size], learning_rate)
                positions = positions[batch_size:]
                words_seen = words_seen + batch_size
        if words_seen:
            row_indices = np.arange(len(runner.parameters))
            weighted_params = (
                runner.parameters.T.astype(np.float64, order="C") * words_seen
            )
            values = [
                row_indices,
                np.full_like(row_indices, words_seen),
                *weighted_params,
            ]
            yield pa.record_batch(values, ["row", "words", *columns])

    schema = ", ".join(
        ["row long", "words long", *[f"{name} double" for name in columns]]
    )
    means = [
        (F.sum(name) / F.sum("words")).cast("float").alias(name) for name in columns
    ]
    averaged = (
        texts.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(*means)
        .toArrow()
        .sort_by("row")
    )
    if not len(averaged):
        return network
    parameters = np.column_stack([averaged[name].to_numpy() for name in columns])
    return replace(network, parameters=parameters)
