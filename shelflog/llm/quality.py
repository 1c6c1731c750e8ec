"""Text quality filtering: two heuristic rules, then boosted trees over per-text statistics."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from shelflog.llm.boosting import Forest, fit_forest
from shelflog.llm.columns import PassthroughColumns
from shelflog.llm.text_arrays import (
    Spans,
    TextBuffer,
    iter_slices,
    segment_sums,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Each feature is a ratio: (numerator, denominator, monotonic constraint). With -1 a higher value
# can only lower the score, with 1 it can only raise it, and 0 is unconstrained.
FEATURES = (
    ("n_words", "n_texts", 0),
    ("n_words", "n_lines", 0),
    ("word_chars", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 1),
    ("n_letters", "word_chars", 1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_symbols", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
)

_OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_SCHEMA = "base_failed boolean, quality_score double, kept boolean"
_SHORT_WORD_BYTES = 3


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> Forest:
    """Train a quality classifier from ``labels`` with a ``doc_id`` and a ``quality`` of 0 or 1.

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds the broadcast
    and the collect; features are computed on the executors. Documents that fail the base rules
    are excluded, so the model trains only on the cases it has to decide.

    Labels with a null id, a null quality or no matching document are ignored. Duplicate ids count
    once, with their minimum label. With no training examples, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    training_data = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("features", arrow_udf(_extract_features, "array<double>")("text"))
        .groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
    )
    table = training_data.toArrow().drop_null().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    monotonic_constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(
        features, table["good"].to_numpy().astype(float), monotonic_constraints
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add each ``text``'s statistics, ``base_failed``, the model's ``quality_score`` and ``kept``.

    Texts are tokenized on ASCII whitespace. The statistics are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (characters in `SYMBOLS`), ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one) and ``n_repeat_words`` (words covered by a repeated 8-gram).
    A text with fewer than 20 words or over 30% repeated words fails the base rules and scores 0.
    Any other text is kept if its score is at least ``min_score``.

    Null and empty texts have zero counts and fail. Each row is scored independently on its full
    text, so duplicate rows get identical results and other columns have no effect. Empty input
    gives an empty result.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            stats = compute_text_statistics(texts)
            failed = _fails_base_rules(stats)
            score = model.probability(_features(stats))
            is_kept = ~failed & (score >= min_score)
            fields = {name: stats[name] for name in _OUTPUT_STATISTICS}
            fields.update(
                base_failed=failed, quality_score=score * ~failed, kept=is_kept
            )
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = ", ".join(
        [*[f"{name} long" for name in _OUTPUT_STATISTICS], _VERDICT_SCHEMA]
    )
    # Mark as nondeterministic to block filter pushdown, which would score every text twice.
    score_udf = arrow_udf(score_batches, schema).asNondeterministic()
    return PassthroughColumns(docs, "text").with_fields(score_udf("text"))


def compute_text_statistics(batch: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the base rules and `FEATURES`."""
    texts = TextBuffer(batch)
    words, lines = texts.words(), texts.lines()
    word_keys = _keys(texts, words)
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    is_continuation = texts.data & 0xC0 == 0x80
    is_upper = texts.between("A", "Z")
    is_symbol = np.logical_or.reduce([texts.data == ord(symbol) for symbol in SYMBOLS])
    is_short = words.ends - words.starts <= _SHORT_WORD_BYTES
    repeats_previous = np.diff(word_keys, prepend=np.uint64(0)) == 0
    return {
        "n_texts": np.ones(len(batch), np.int64),
        "n_words": words.counts,
        "n_lines": segment_sums(has_word, lines.offsets),
        "word_chars": texts.count(texts.in_word() & ~is_continuation),
        "n_letters": texts.count(
            is_upper | texts.between("a", "z") | (texts.data >= 0xC0)
        ),
        "n_capitals": texts.count(is_upper),
        "n_digits": texts.count(texts.between("0", "9")),
        "n_symbols": texts.count(is_symbol),
        "n_short_words": segment_sums(is_short, words.offsets),
        "n_distinct_words": segment_sums(
            ~pd.Index(word_keys).duplicated(), words.offsets
        ),
        "n_doubled_words": segment_sums(repeats_previous, words.offsets),
        "n_repeat_words": segment_sums(
            _in_repeated_window(word_keys, words), words.offsets
        ),
        "n_dup_lines": segment_sums(
            has_word & pd.Index(_keys(texts, lines)).duplicated(), lines.offsets
        ),
    }


def _keys(texts: TextBuffer, spans: Spans) -> np.ndarray:
    """Hash each span so that keys match only for identical spans within the same text."""
    return texts.hashes(spans) + spans.text_numbers.astype(np.uint64)


def _in_repeated_window(word_keys: np.ndarray, words: Spans) -> np.ndarray:
    text_ends = np.repeat(words.offsets[1:], words.counts)
    in_bounds = np.arange(len(word_keys)) + REPEAT_WINDOW <= text_ends
    is_start = in_bounds & pd.Index(window_hashes(word_keys, REPEAT_WINDOW)).duplicated(
        keep=False
    )
    covered = is_start.copy()
    for shift in range(1, REPEAT_WINDOW):
        covered[shift:] |= is_start[:-shift]
    return covered


def _fails_base_rules(stats: dict[str, np.ndarray]) -> np.ndarray:
    n_words = stats["n_words"]
    n_repeat_words = stats["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _features(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [stats[num] / np.maximum(stats[den], 1) for num, den, _ in FEATURES]
    )


def _extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in iter_slices(batches):
        stats = compute_text_statistics(texts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        null_mask = pa.array(_fails_base_rules(stats))
        yield pa.ListArray.from_arrays(
            offsets, _features(stats).ravel(), mask=null_mask
        )
