"""Vectorised dynamic programming over all segmentations of a batch of words.

The words are stored in a trie, and an arc connects two nodes if the bytes between them form a vocabulary piece.
Forward scores are stored per node, so each is computed once for all words that share that prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airside.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    to_ragged_bytes,
)


class Trie:
    """Byte trie with nodes numbered breadth-first from root 0. ``terminals`` holds each word's final node."""

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        data, offsets = to_ragged_bytes(words.take(order))
        lengths, n_words = np.diff(offsets), len(words)
        word_idx = row_indices(lengths)
        depth = concat_ranges(0, lengths)
        # In sorted order, a word only needs new nodes after its common prefix with the previous word.
        prev_length = np.r_[0, lengths][word_idx]
        mismatch_counts = lengths_to_offsets(
            (depth >= prev_length) | (data != data[np.arange(len(data)) - prev_length])
        )
        suffix_idx = np.flatnonzero(
            mismatch_counts[1:] > mismatch_counts[offsets[word_idx]]
        )
        node_keys = np.sort(depth[suffix_idx] * n_words + word_idx[suffix_idx])
        node_depth, node_word = np.divmod(node_keys, max(n_words, 1))

        self.byte = np.r_[0, data[offsets[node_word] + node_depth]]
        self.parent = np.r_[0, np.searchsorted(node_keys, node_keys - n_words, "right")]
        self.level_bounds = 1 + lengths_to_offsets(np.bincount(node_depth))
        self.terminals = np.empty(n_words, np.int64)
        self.terminals[order] = np.searchsorted(
            node_keys, (lengths - 1) * n_words + np.arange(n_words), "right"
        )

    def __len__(self) -> int:
        return len(self.parent)


class PieceVocabulary:
    """Subword vocabulary stored as a reversed trie for suffix matching. It must include every single byte."""

    def __init__(self, pieces: Iterable[bytes]):
        reversed_trie = Trie(pa.array([piece[::-1] for piece in pieces], pa.binary()))
        self.size = len(reversed_trie.terminals)
        self._steps = (reversed_trie.parent * 256 + reversed_trie.byte)[1:]
        self._piece_at = np.full(len(reversed_trie), -1, np.int32)
        self._piece_at[reversed_trie.terminals] = np.arange(self.size)

    def arcs(self, trie: Trie) -> np.ndarray:
        """Return all arcs in ``trie`` as three rows (end node, start node, piece id), sorted by end node."""
        end = cursor = np.arange(1, len(trie))
        state = np.zeros_like(end)
        matches = [np.empty((3, 0), np.int32)]
        while len(end):
            transition = state * 256 + trie.byte[cursor]
            state = np.searchsorted(self._steps, transition, "right")
            active = np.flatnonzero(
                (self._steps[state - 1] == transition) & (cursor > 0)
            )
            end = end[active]
            cursor = trie.parent[cursor[active]]
            state = state[active]
            piece_id = self._piece_at[state]
            matches.append(
                np.array([end, cursor, piece_id], np.int32).compress(
                    piece_id >= 0, axis=1
                )
            )
        arcs = np.concatenate(matches, axis=1)
        return arcs.take(np.argsort(arcs[0], kind="stable"), axis=1)


class SegmentationLattice:
    """Lattice of all segmentations of a batch of words into vocabulary pieces."""

    def __init__(self, words: pa.Array, pieces: PieceVocabulary):
        self._trie = Trie(words)
        self._end, self._start, self._piece = pieces.arcs(self._trie)
        self._arc_bounds = lengths_to_offsets(
            np.bincount(self._end, minlength=len(self._trie))
        )

    def best(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and piece count of each word's Viterbi segmentation, breaking ties by fewest pieces."""
        forward = np.zeros(len(self._trie), scores.dtype)
        counts = np.zeros(len(self._trie), np.int64)
        for nodes, arcs, offsets in self._levels():
            path_scores = forward[self._start[arcs]] + scores[self._piece[arcs]]
            forward[nodes] = np.maximum.reduceat(path_scores, offsets)
            lengths = np.where(
                path_scores == forward[self._end[arcs]],
                counts[self._start[arcs]] + 1,
                len(self._trie),
            )
            counts[nodes] = np.minimum.reduceat(lengths, offsets)
        return forward[self._trie.terminals], counts[self._trie.terminals]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return self._forward(log_probabilities)[self._trie.terminals]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting every segmentation by its posterior probability."""
        forward = self._forward(log_probabilities)
        arc_counts = np.exp(
            forward[self._start] + log_probabilities[self._piece] - forward[self._end]
        )
        node_counts = np.bincount(self._trie.terminals, word_counts, len(self._trie))
        for _, arcs, _ in self._levels(direction=-1):
            arc_counts[arcs] *= node_counts[self._end[arcs]]
            np.add.at(node_counts, self._start[arcs], arc_counts[arcs])
        return np.bincount(self._piece, arc_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(len(self._trie))
        weights = log_probabilities[self._piece]
        for nodes, arcs, offsets in self._levels():
            forward[nodes] = np.logaddexp.reduceat(
                forward[self._start[arcs]] + weights[arcs], offsets
            )
        return forward

    def _levels(self, direction: int = 1) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each level's nodes, their incoming arcs, and each node's start offset within those arcs."""
        node_offsets = self._trie.level_bounds.tolist()
        arc_offsets = self._arc_bounds[node_offsets].tolist()
        for depth in range(len(node_offsets) - 1)[::direction]:
            level = slice(node_offsets[depth], node_offsets[depth + 1])
            yield level, slice(
                arc_offsets[depth], arc_offsets[depth + 1]
            ), self._arc_bounds[level] - arc_offsets[depth]
