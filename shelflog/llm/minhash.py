"""Build shingle sets, MinHash LSH bands and odd sketches, and compare documents within a tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from shelflog.llm.text_arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    iter_slices,
    mix64,
    counts_to_offsets,
    expand_ranges,
    segment_sums,
    window_hashes,
)

SIGNATURE_SCHEMA = (
    "n_shingles long, set_sum long, set_check long, bands array<long>, sketch binary"
)

_SKETCH_BITS = 512
# Prune a pair only if its sketch estimate is this many standard errors below the threshold.
_SKETCH_ERRORS = 6


@dataclass(frozen=True)
class MinHashSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words. The ``samples`` MinHash values are split into
    the longest LSH bands for which a pair exactly at the threshold has a probability of at most
    ``max_miss`` of sharing no band (a false negative).
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    max_miss: float = 1e-5

    def __post_init__(self):
        if min(self.shingle_words, self.samples) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and samples must be positive, and threshold in (0, 1]"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    @property
    def band_length(self) -> int:
        def miss_rate(length: int) -> float:
            return (1 - self.threshold**length) ** (self.samples // length)

        return max(
            (n for n in range(1, self.samples + 1) if miss_rate(n) <= self.max_miss),
            default=1,
        )

    @property
    def max_sketch_distance(self) -> float:
        """The maximum plausible Hamming distance between sketches of a pair at the threshold."""
        mean_diff = self.samples * (1 - self.threshold)
        max_diff = mean_diff + _SKETCH_ERRORS * (
            math.sqrt(mean_diff * self.threshold) + 0.5
        )
        return _SKETCH_BITS * (1 - math.exp(-4 * max_diff / _SKETCH_BITS)) / 2

    def shingle_sets(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array, with per-text offsets.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        texts = TextBuffer(batch, lower=True)
        words = texts.words()
        padding = self.shingle_words - 1
        text_starts = words.offsets[:-1] + padding * np.arange(len(batch))
        padded = np.zeros(len(words.starts) + padding * len(batch), np.uint64)
        padded[expand_ranges(text_starts, words.counts)] = texts.hashes(words)
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        shingles = window_hashes(padded, self.shingle_words)[
            expand_ranges(text_starts, counts)
        ]

        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_distinct = np.diff(shingles, prepend=np.uint64(0)) != 0
        is_distinct[offsets[:-1][counts > 0]] = True
        return shingles[is_distinct], counts_to_offsets(
            segment_sums(is_distinct, offsets)
        )

    def signatures(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield arrays with one `SIGNATURE_SCHEMA` struct per text.

        Each struct holds the shingle count, two checksums that identify the shingle set, the LSH
        band hashes and the odd sketch.
        """
        band_length = self.band_length
        for batch in iter_slices(batches):
            shingles, offsets = self.shingle_sets(batch)
            minhashes = _compute_minhashes(shingles, offsets, self.samples)
            fields = {
                "n_shingles": np.diff(offsets),
                "set_sum": segment_sums(shingles, offsets).view(np.int64),
                "set_check": segment_sums(mix64(shingles), offsets).view(np.int64),
                "bands": _hash_bands(minhashes, band_length),
                "sketch": _build_odd_sketches(minhashes),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the rows whose ``sketch`` is close to that of a row in another ``component``."""
        return tile.filter(self._plausible_pairs(tile).any(axis=1))

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return edges between a tile's components, verified by exact Jaccard on ``text`` shingles.

        Pairs that are already connected are skipped, and each merged component gets a single edge
        to the smallest component ID in its new group, so there are fewer edges than rows.
        """
        is_candidate = self._plausible_pairs(tile)
        shingles, offsets = self.shingle_sets(tile["text"].combine_chunks())
        sizes = np.diff(offsets)
        bitsets = _build_bitsets(shingles, offsets)
        threshold = self.exact_threshold
        component_ids, groups = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        initial_groups = groups.copy()
        for row in range(len(groups) - 1):
            candidates = (
                np.flatnonzero(is_candidate[row, row:] & (groups[row:] != groups[row]))
                + row
            )
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[candidates] + sizes[row] - intersection
            matches = candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ]
            if len(matches):
                is_merged = np.zeros(len(component_ids), bool)
                is_merged[groups[[row, *matches]]] = True
                groups[is_merged[groups]] = is_merged.argmax()
        roots = np.empty(len(component_ids), np.intp)
        roots[initial_groups] = groups
        changed = roots != np.arange(len(component_ids))
        return pa.table(
            {"source": component_ids[changed], "target": component_ids[roots[changed]]}
        )

    def _plausible_pairs(self, tile: pa.Table) -> np.ndarray:
        sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64)
        distances = np.zeros((len(tile), len(tile)), np.uint16)
        for bits in sketches.reshape(len(tile), -1).T.copy():
            distances += np.bitwise_count(bits[:, None] ^ bits)
        components = tile["component"].to_numpy()
        return (distances <= self.max_sketch_distance) & (
            components[:, None] != components
        )


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return rehashed MinHash values, with one row per text and one column per permutation."""
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    salts = mix64(np.arange(1, n_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    min_values = np.empty((n_samples, len(starts)), np.uint32)
    for sample, multiplier in enumerate(salts.astype(np.uint32) | np.uint32(1)):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=min_values[sample])
    minhashes = np.zeros((len(has_shingles), n_samples), np.uint64)
    minhashes[has_shingles] = min_values.T
    return mix64(minhashes + salts)


def _hash_bands(minhashes: np.ndarray, band_length: int) -> pa.Array:
    n_texts = len(minhashes)
    n_bands = minhashes.shape[1] // band_length
    keys = (
        minhashes[:, : n_bands * band_length]
        .reshape(n_texts * n_bands, band_length)
        .sum(axis=1)
    )
    offsets = np.arange(n_texts + 1, dtype=np.int32) * n_bands
    return pa.ListArray.from_arrays(offsets, keys.view(np.int64))


def _build_odd_sketches(minhashes: np.ndarray) -> pa.Array:
    """Build an odd sketch for each text from its MinHash values.

    Each sample flips one bit, so shared samples cancel when two sketches are XORed. With ``k``
    samples and ``z`` of ``n`` bits set after the XOR, the similarity is approximately
    ``1 + n / 4k * ln(1 - 2z / n)`` (Mitzenmacher, Pagh and Pham, 2014).
    """
    n_texts = len(minhashes)
    bits = (minhashes % np.uint64(_SKETCH_BITS)).astype(np.intp)
    bits += _SKETCH_BITS * np.arange(n_texts)[:, None]
    parities = np.packbits(
        np.bincount(bits.ravel(), minlength=n_texts * _SKETCH_BITS) & 1
    )
    sketches = pa.Array.from_buffers(
        pa.binary(_SKETCH_BITS // 8), n_texts, [None, pa.py_buffer(parities)]
    )
    return sketches.cast(pa.binary())


def _build_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitset per text, with a bit for each shingle that occurs in multiple texts."""
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[is_shared[codes]]
    bits = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bits % 64).astype(np.uint64)
    np.add.at(bitsets.reshape(-1), rows * bitsets.shape[1] + bits // 64, masks)
    return bitsets
