"""Subword segmentation lattices and the forward-backward algorithm for batches of words."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

# Longer words are split into segments of this many bytes. Pieces never cross a segment boundary.
SEGMENT_BYTES = 1_024


@dataclass(frozen=True)
class PieceTrie:
    """Byte trie of pieces. ``edges[n]`` encodes ``parent * 256 + byte`` and leads to node n + 1."""

    size: int
    edges: pd.Index
    piece_at: np.ndarray

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> "PieceTrie":
        """Build a trie, assigning piece IDs in sorted order.

        Every single byte is added as a piece, so any word can be segmented.
        """
        pieces = sorted({*vocabulary, *(bytes([byte]) for byte in range(256))} - {b""})
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(children) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(len(pieces), pd.Index(list(children)), piece_at)

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and piece ID of each match up to ``max_lengths[start]`` long."""
        matches = []
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        length = 0
        while len(start):
            node = self.edges.get_indexer(node * 256 + data[start + length]) + 1
            piece_ids = self.piece_at[node]
            length = length + 1
            match_idx = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    start[match_idx],
                    np.full(len(match_idx), length),
                    piece_ids[match_idx],
                )
            )
            can_extend = (node > 0) & (length < max_lengths[start])
            start, node = start[can_extend], node[can_extend]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lattice:
    """Lattice over non-empty words, with a state per byte boundary and an arc per matching piece.

    ``piece`` and ``word`` hold each arc's piece ID and word index. Weights are log-probabilities,
    with one row per arc and one column per model.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        encoded = words.cast(pa.large_binary()).to_pylist()
        word_lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        word_idx = np.repeat(np.arange(len(encoded)), word_lengths)
        word_offset = (
            np.arange(len(data)) - (np.cumsum(word_lengths) - word_lengths)[word_idx]
        )
        segment_offset = word_offset % SEGMENT_BYTES
        remaining_bytes = np.minimum(
            word_lengths[word_idx] - word_offset, SEGMENT_BYTES - segment_offset
        )
        is_segment_start = segment_offset == 0
        segment_idx = np.cumsum(is_segment_start) - 1

        start, length, self.piece = trie.occurrences(data, remaining_bytes)
        self.word = word_idx[start]
        self._stretch = segment_idx[start]
        self._source = start + self._stretch
        self._target = self._source + length
        self._begin = segment_offset[start].astype(np.int16)
        self._end = self._begin + length.astype(np.int16)
        self._initial = np.flatnonzero(is_segment_start) + segment_idx[is_segment_start]
        self._final = self._initial + remaining_bytes[is_segment_start]
        self._first_stretches = segment_idx[word_offset == 0]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood over all segmentations with the forward algorithm."""
        forward = self._sweep(
            weights, self._initial, self._source, self._target, self._begin
        )
        return np.add.reduceat(forward[self._final], self._first_stretches)

    def arc_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute each arc's posterior probability with the forward-backward algorithm."""
        forward = self._sweep(
            weights, self._initial, self._source, self._target, self._begin
        )
        backward = self._sweep(
            weights, self._final, self._target, self._source, -self._end
        )
        log_normalizer = forward[self._final][self._stretch]
        return np.exp(
            forward[self._source] + weights + backward[self._target] - log_normalizer
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Sum path probabilities from ``start_states`` to every state, in log space.

        Arcs in the same step have distinct targets, so each step is a single vectorized update.
        """
        log_sums = np.full((self._final[-1] + 1, *weights.shape[1:]), -np.inf)
        log_sums[start_states] = 0
        order = np.argsort(steps, kind="stable")
        for arcs in np.split(order, np.flatnonzero(np.diff(steps[order])) + 1):
            next_states = targets[arcs]
            path_scores = log_sums.take(sources[arcs], axis=0) + weights.take(
                arcs, axis=0
            )
            log_sums[next_states] = np.logaddexp(
                log_sums.take(next_states, axis=0), path_scores
            )
        return log_sums
