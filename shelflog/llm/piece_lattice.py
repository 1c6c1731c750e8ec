"""Vectorized sampling of segmentations from a SentencePiece lattice.

Forward filtering sums the weights of all paths to each position. Backward sampling then picks
the last piece in proportion to its weight times the forward weight at its start, and repeats
from there (Kudo, 2018). Texts are first split at boundaries that no piece can span. Fragments
are independent, so the forward pass runs once per distinct fragment and all are sampled in one
batch. Only very long fragments, such as a run of one character, use a scalar fallback.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelflog.llm.text_arrays import GOLDEN_RATIO_64, as_bytes, buffers, mix64

# Vectorization only helps while many fragments reach a position, and few are longer than this.
LONG_FRAGMENT_BYTES = 512

_NONE = -1


@dataclass(frozen=True)
class PieceLattice:
    """Array representation of a SentencePiece vocabulary.

    ``surfaces`` (the piece's bytes), ``lengths``, ``log_weights`` and ``shorter`` (the longest
    piece that is a proper suffix) are indexed by piece id. ``edges`` and ``edge_pieces`` form a
    trie of the reversed pieces. ``joinable`` marks the byte pairs that occur within a piece.
    """

    surfaces: pa.Array
    lengths: np.ndarray
    log_weights: np.ndarray
    shorter: np.ndarray
    single_bytes: np.ndarray
    edges: pd.Index
    edge_pieces: np.ndarray
    joinable: np.ndarray
    prefix: bytes

    @classmethod
    def of(
        cls,
        vocab: dict[bytes, int],
        byte_ids: list[int],
        log_weights: np.ndarray,
        prefix: bytes,
    ) -> Self:
        """Build a lattice that uses ``byte_ids`` as byte fallback and prepends ``prefix`` to texts."""
        surfaces = [b""] * len(log_weights)
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        suffix_links = np.full(len(surfaces), _NONE)
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        # Nodes 0 to 255 are the single bytes; edge n leads to node 256 + n.
        nodes = {bytes([byte]): byte for byte in range(256)}
        for surface, piece_id in vocab.items():
            surfaces[piece_id] = surface
            for start in reversed(range(len(surface) - 1)):
                joinable[surface[start], surface[start + 1]] = True
                nodes.setdefault(surface[start:], len(nodes))
                suffix_links[piece_id] = vocab.get(
                    surface[start + 1 :], suffix_links[piece_id]
                )
        suffixes = list(nodes)[256:]
        return cls(
            surfaces=pa.array(surfaces, pa.large_binary()),
            lengths=np.array([len(surface) for surface in surfaces]),
            log_weights=log_weights,
            shorter=suffix_links,
            single_bytes=np.array(
                [vocab.get(bytes([n]), byte_ids[n]) for n in range(256)]
            ),
            edges=pd.Index(
                [nodes[suffix[1:]] << 8 | suffix[0] for suffix in suffixes], np.int64
            ),
            edge_pieces=np.array(
                [vocab.get(suffix, _NONE) for suffix in suffixes], np.int64
            ),
            joinable=joinable.ravel(),
            prefix=prefix,
        )

    def sample(
        self,
        texts: pa.Array,
        seeds: np.ndarray,
        max_vectorized_bytes: int = LONG_FRAGMENT_BYTES,
    ) -> pa.Array:
        """Sample a list of piece ids per text, determined only by the text and its seed."""
        content = as_bytes(texts)
        prefix, empty = pa.array([self.prefix, b""], pa.large_binary())
        prefixes = pc.if_else(pc.equal(content, empty), empty, prefix)
        data, offsets = buffers(pc.binary_join_element_wise(prefixes, content, empty))

        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        fragments = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        ).dictionary_encode()

        # The lattice has a start node for each distinct fragment and a node after each byte.
        distinct_data, bounds = buffers(fragments.dictionary)
        start_nodes = bounds[:-1] + np.arange(len(bounds) - 1)
        sizes = np.diff(bounds)
        longest = self._longest_pieces(
            np.insert(distinct_data, bounds[:-1], 0), start_nodes
        )
        is_short = sizes <= max_vectorized_bytes
        forward = self._filter_forward(longest, start_nodes[is_short], sizes[is_short])

        # The random draw at each byte depends on the text's seed and the offset within that text.
        streams = seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * GOLDEN_RATIO_64
        streams = np.repeat(streams, np.diff(splits.searchsorted(offsets)))
        fragment_ids = fragments.indices.to_numpy()
        end_nodes = (start_nodes + sizes)[fragment_ids]
        short = is_short[fragment_ids]
        positions = splits[1:][short]
        sampled = np.full(len(data) + 1, _NONE, np.int32)
        self._sample_backward(
            longest, forward, end_nodes[short], positions, streams[short], sampled
        )
        for i in np.flatnonzero(~short):
            start, end = splits[i], splits[i + 1] + 1
            fragment_pieces = longest[start_nodes[fragment_ids[i]] : end_nodes[i] + 1]
            draws = _uniform_at(streams[i], np.arange(start, end))
            self._sample_alone(fragment_pieces.tolist(), draws, sampled[start:end])

        piece_ends = np.flatnonzero(sampled != _NONE)
        list_offsets = piece_ends.searchsorted(offsets, side="right").astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, sampled[piece_ends], mask=texts.is_null()
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes, skipping ids that have no surface form."""
        lists = pa.concat_arrays([piece_ids])
        parts = type(lists).from_arrays(
            lists.offsets,
            self.surfaces.take(lists.values).fill_null(b""),
            mask=lists.is_null(),
        )
        joined = pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
        stripped = pc.binary_replace_slice(joined, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(joined, self.prefix), stripped, joined).cast(
            pa.binary()
        )

    def _longest_pieces(
        self, node_bytes: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Find the longest piece ending at each node; `shorter` links to the other matches.

        Nodes with no match get the byte fallback piece. Inside a known character that piece is
        unreachable, since only the character's pieces lead back from the node after it.
        """
        longest = self.single_bytes.take(node_bytes)
        longest[start_nodes] = _NONE
        is_start = longest == _NONE
        end_nodes = np.flatnonzero(~is_start)
        states = node_bytes[end_nodes].astype(np.int64)
        depth = 1
        while len(end_nodes):
            prev_nodes = end_nodes - depth
            edges = self.edges.get_indexer(states << 8 | node_bytes[prev_nodes])
            active = np.flatnonzero((edges != _NONE) & ~is_start[prev_nodes])
            end_nodes = end_nodes[active]
            edges = edges[active]
            pieces = self.edge_pieces[edges]
            matched = np.flatnonzero(pieces != _NONE)
            longest[end_nodes[matched]] = pieces[matched]
            states, depth = edges + 256, depth + 1
        return longest

    def _filter_forward(
        self, longest: np.ndarray, start_nodes: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute the log of the total weight of all paths from the fragment start to each node."""
        forward = np.zeros(len(longest))
        for position in range(1, sizes.max(initial=0) + 1):
            active = sizes >= position
            start_nodes = start_nodes[active]
            sizes = sizes[active]
            nodes = start_nodes + position
            pieces = longest[nodes]
            forward[nodes] = self._through(forward, nodes, pieces)
            while len(
                with_suffix := np.flatnonzero((pieces := self.shorter[pieces]) != _NONE)
            ):
                nodes = nodes[with_suffix]
                pieces = pieces[with_suffix]
                forward[nodes] = np.logaddexp(
                    forward[nodes], self._through(forward, nodes, pieces)
                )
        return forward

    def _sample_backward(
        self,
        longest: np.ndarray,
        forward: np.ndarray,
        nodes: np.ndarray,
        positions: np.ndarray,
        streams: np.ndarray,
        sampled: np.ndarray,
    ) -> None:
        """Sample each fragment backward, writing each piece to ``sampled`` at its end position."""
        pieces = longest[nodes]
        while len(nodes):
            pending = np.flatnonzero(self.shorter[pieces] != _NONE)
            draws = _uniform_at(streams[pending], positions[pending])
            while len(pending):
                end_nodes = nodes[pending]
                candidates = pieces[pending]
                draws -= np.exp(
                    self._through(forward, end_nodes, candidates) - forward[end_nodes]
                )
                rejected = np.flatnonzero(draws >= 0)
                pending = pending[rejected]
                draws = draws[rejected]
                pieces[pending] = next_candidates = self.shorter[candidates[rejected]]
                with_suffix = np.flatnonzero(self.shorter[next_candidates] != _NONE)
                pending = pending[with_suffix]
                draws = draws[with_suffix]
            sampled[positions] = pieces
            lengths = self.lengths[pieces]
            nodes, positions = nodes - lengths, positions - lengths
            pieces = longest[nodes]
            active = np.flatnonzero(pieces != _NONE)
            nodes, positions, pieces, streams = (
                a[active] for a in (nodes, positions, pieces, streams)
            )

    def _sample_alone(
        self, longest: list[int], draws: np.ndarray, sampled: np.ndarray
    ) -> None:
        """Filter and sample one fragment node by node, with the same draws as the vectorized path."""
        candidates = {piece: self._ending_with(piece) for piece in set(longest)}
        forward = [0.0]
        for piece in longest[1:]:
            scores = [
                forward[-length] + log_weight
                for _, length, log_weight in candidates[piece]
            ]
            max_score = max(scores)
            forward.append(
                max_score + math.log(sum([math.exp(s - max_score) for s in scores]))
            )
        node = len(forward) - 1
        while node:
            remaining = float(draws[node])
            for piece, length, log_weight in candidates[longest[node]]:
                remaining -= math.exp(
                    forward[node - length] + log_weight - forward[node]
                )
                if remaining < 0:
                    break
            sampled[node] = piece
            node -= length

    def _ending_with(self, piece: int) -> list[tuple[int, int, float]]:
        """Return (id, length, log weight) for a piece and every piece that is a suffix of it."""
        if piece == _NONE:
            return []
        entry = piece, int(self.lengths[piece]), float(self.log_weights[piece])
        return [entry, *self._ending_with(int(self.shorter[piece]))]

    def _through(
        self, forward: np.ndarray, nodes: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return the log weight of all paths that reach each node via the given piece."""
        return forward[nodes - self.lengths[pieces]] + self.log_weights[pieces]


def _uniform_at(streams: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform draw in [0, 1) for each position in a random stream."""
    return (
        mix64(streams + positions.view(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(11)
    ) * 2.0**-53
