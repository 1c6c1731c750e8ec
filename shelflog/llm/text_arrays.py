"""Vectorized word and line splitting and hashing, using flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per input byte and should fit in the CPU cache.
SLICE_BYTES = 512 * 1024

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``max_bytes``. Texts are never split, so a long one may exceed it."""
    for batch in batches:
        for bounds in slice_bounds(batch, max_bytes):
            yield batch[bounds]


def slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes at each position, zero-padded at the end."""
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows[:-shift] += hashes[shift:]
    return mix64(windows)


class Spans(NamedTuple):
    """Byte ranges in text order. The spans of text ``n`` are at ``offsets[n]:offsets[n + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


class TextBuffer:
    """A contiguous UTF-8 buffer of newline-terminated texts. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(as_bytes(texts), empty, newline)
        data, self.offsets = buffers(terminated)
        self._padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data = self._padded[: len(data)]
        if lower:
            self.data += self.between("A", "Z").view(np.uint8) << 5

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive ASCII range."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.uint32).astype(
            np.int64
        )

    def in_word(self) -> np.ndarray:
        return ~(self.between("\t", "\r") | (self.data == ord(" ")))

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        boundaries = np.flatnonzero(np.diff(self.in_word(), prepend=False))
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each full span, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        lengths = spans.ends - spans.starts
        hashes = mix64(
            uint64_view[spans.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )

        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) >> 3
        byte_offsets = 8 * expand_ranges(np.ones_like(extra_chunks), extra_chunks)
        sizes = np.minimum(
            np.repeat(lengths[long_spans], extra_chunks) - byte_offsets, 8
        )
        chunks = (
            uint64_view[
                np.repeat(spans.starts[long_spans], extra_chunks) + byte_offsets
            ]
            & _BYTE_PREFIX_MASKS[sizes]
        )
        chunk_hashes = mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_spans] += segment_sums(
            chunk_hashes, counts_to_offsets(extra_chunks)
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))
