"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelflog.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_lattice,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import collect_rows, collect_tuples

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<s> <unk><0x41>",
    " " * 50 + "x  ",
    "a" * 3000,
    prose(1, 300_000),
    prose(2),
]


@pytest.fixture(scope="module")
def lattice():
    return load_lattice()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def sample(lattice, texts: list) -> pa.Array:
    return lattice.sample(pa.array(texts, "string"), np.arange(len(texts)) * 7919 + 1)


@pytest.mark.parametrize("text", ["there", "a  été", "it 𓀀s"])
def test_segmentations_are_sampled_in_proportion_to_weight(lattice, library, text):
    def enumerate_segmentations(suffix: str) -> list[tuple]:
        prefixes = [
            (end, library.piece_to_id(suffix[:end]))
            for end in range(1, len(suffix) + 1)
        ]
        vocab_matches = [
            (end, (piece_id,))
            for end, piece_id in prefixes
            if not library.is_unknown(piece_id)
        ]
        byte_fallback = tuple(
            library.piece_to_id(f"<0x{byte:02X}>") for byte in suffix[:1].encode()
        )
        choices = vocab_matches or [(1, byte_fallback)]
        return (
            [a + b for end, a in choices for b in enumerate_segmentations(suffix[end:])]
            if suffix
            else [()]
        )

    paths = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    weights = {path: math.exp(lattice.log_weights[list(path)].sum()) for path in paths}
    sample_counts = Counter(map(tuple, sample(lattice, [text] * 40_000).to_pylist()))
    assert len(sample_counts) > 2 and sample_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(sample_counts[path] - expected) <= 5 * math.sqrt(expected) + 2


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text() | st.text(" ▁at\n"), min_size=1))
def test_arbitrary_text_round_trips(lattice, texts):
    piece_ids = sample(lattice, texts)
    assert lattice.decode(piece_ids).cast("string").to_pylist() == texts
    assert lattice.decode(piece_ids[1:]).cast("string").to_pylist() == texts[1:]


def test_individual_and_batched_fragment_sampling_match(lattice):
    runs = [unit * 700 for unit in ("a", " ", "=", "ab", "é", "the")]
    texts = pa.array(
        [*EDGE_CASE_TEXTS, *runs, " x ".join(runs * 2), prose(3, 500)], "string"
    )
    seeds = np.arange(len(texts)) - 3
    individual, mixed, batched = (
        lattice.sample(texts, seeds, limit) for limit in (0, 512, 10**6)
    )
    assert individual == mixed == batched


def test_long_single_character_run_is_not_truncated(lattice):
    texts = ["a" * 300_000, f"x{' ' * 100_000}y"]
    assert lattice.decode(sample(lattice, texts)).cast("string").to_pylist() == texts


def test_large_alpha_matches_default_sentencepiece_segmentation(library):
    text = "The quick brown dog is here."
    assert sample(load_lattice(alpha=100), [text]).to_pylist() == [library.encode(text)]


def test_edge_case_rows_round_trip_and_decode_with_sentencepiece(
    spark, lattice, library
):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    encoded_df = encode_pieces(
        with_extra_columns(documents(spark, rows), "_ids", "piece_ids"), lattice
    )
    result = collect_rows(decode_pieces(encoded_df, lattice, "decoded"))
    assert [row["decoded"] for row in result] == [text for _, text in rows]
    assert [row["piece_ids"] for row in result[:2]] == [None, []]
    for row in result:
        assert library.decode(row["piece_ids"] or []) == (row["text"] or "")
        assert row["n_pieces"] == len(row["piece_ids"] or [])
    assert_extra_columns_preserved(result, "_ids")


def test_sampling_depends_only_on_key_seed_and_text(spark, lattice):
    docs_df = documents(spark, [(n, prose(0)) for n in range(12)])

    def sample_piece_ids(df, seed: int) -> list[tuple]:
        return collect_tuples(encode_pieces(df, lattice, seed), "doc_id", "piece_ids")

    baseline = sample_piece_ids(docs_df.coalesce(1), seed=1)
    assert (
        baseline
        == sample_piece_ids(docs_df.repartition(3), seed=1)
        != sample_piece_ids(docs_df.coalesce(1), seed=2)
    )
    assert len({tuple(piece_ids) for _, piece_ids in baseline}) == 12


def test_empty_input(spark, lattice):
    assert (
        decode_pieces(encode_pieces(documents(spark), lattice), lattice).collect() == []
    )
