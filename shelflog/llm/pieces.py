"""SentencePiece tokenization with subword sampling and lossless decoding."""

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, coalesce, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from shelflog.llm.columns import PassthroughColumns
from shelflog.llm.piece_lattice import PieceLattice
from shelflog.llm.text_arrays import slice_bounds

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
# Larger slices let more repeated words share a single forward pass.
_SLICE_BYTES = 1024 * 1024


def load_lattice(path: str | None = None, alpha: float = 0.5) -> PieceLattice:
    """Load a SentencePiece model, defaulting to `DEFAULT_MODEL` in ``$TOKENIZER_DIR``.

    A segmentation is sampled in proportion to the product of its piece probabilities raised to
    ``alpha``: 0 samples uniformly, and large values give the most likely one. Unigram models
    store these probabilities. BPE models store only ranks, which are converted using Zipf's law.

    To keep decoding lossless, the model must have byte fallback and its normalizer is not applied.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(model.is_byte(byte_ids)):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")
    ids = list(range(model.get_piece_size()))
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = np.flatnonzero(
        ~np.any([check(ids) for check in special_checks], axis=0)
    ).tolist()

    scores = np.array(model.get_score(normal_ids))
    if np.array_equal(scores, scores.round()):
        zipf = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf / zipf.sum())
    log_probabilities = np.full(len(ids), scores.min())
    log_probabilities[normal_ids] = scores
    surfaces = [
        piece.replace(_SPACE_MARKER, " ").encode()
        for piece in model.id_to_piece(normal_ids)
    ]
    prefix = (
        b" " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER) else b""
    )
    vocab = dict(zip(surfaces, normal_ids))
    return PieceLattice.of(vocab, byte_ids, alpha * log_probabilities, prefix)


def encode_pieces(
    docs: DataFrame,
    lattice: PieceLattice,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize the full ``text``, adding the sampled ``piece_ids`` and their count, ``n_pieces``.

    Sampling depends only on the text, the ``key`` columns and ``seed``, so task retries are
    deterministic. Duplicate rows get identical pieces unless the key includes a column that
    distinguishes them, such as the epoch. Null keys are treated like any other value.

    A null text gives null ids and an empty text an empty list; both count as 0 pieces. Control
    symbols in a text are encoded as ordinary characters. Empty input gives an empty result.
    """

    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            for row_slice in slice_bounds(texts, _SLICE_BYTES):
                yield lattice.sample(texts[row_slice], seeds[row_slice].to_numpy())

    passthrough = PassthroughColumns(docs, "text", *key)
    sampled_ids = arrow_udf(encode_batches, "array<int>")(
        "text", xxhash64(lit(seed), *key)
    )
    piece_count = coalesce(array_size("_ids"), lit(0)).cast("long")
    encoded = passthrough.rows.withColumn("_ids", sampled_ids)
    return passthrough.restore(encoded, piece_ids=col("_ids"), n_pieces=piece_count)


def decode_pieces(
    encoded: DataFrame, lattice: PieceLattice, output_col: str = "text"
) -> DataFrame:
    """Decode each row's ``piece_ids`` into ``output_col``, recovering the exact original text.

    A null id list gives a null text. Null and control pieces are skipped. An out-of-vocabulary
    id fails the job.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for piece_ids in batches:
            yield from map(lattice.decode, _slice_batch(piece_ids))

    passthrough = PassthroughColumns(encoded, "piece_ids")
    decoded = arrow_udf(decode_batches, "binary")("piece_ids").cast("string")
    return passthrough.restore(passthrough.rows, **{output_col: decoded})


def _slice_batch(batch: pa.Array, max_rows: int = 256) -> Iterator[pa.Array]:
    return (batch[start : start + max_rows] for start in range(0, len(batch), max_rows))
