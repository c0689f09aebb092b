"""Weighted word shingle sets, weighted Jaccard similarity, and DartMinHash signatures (Christiani, 2020).

For each element, points ("darts") are sampled in a height-by-time plane from a Poisson process seeded by the element's
hash. A dart hits a set if its height is below the element's weight in that set. Each dart maps to one signature
coordinate, which stores its earliest hit. The probability that two sets match on a coordinate equals their weighted
Jaccard similarity. The cost scales with the sum of the element and coordinate counts rather than their product.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airside.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    hash_ngrams,
    row_indices,
    concat_ranges,
    row_sums,
    uniform,
)
from airside.llm.words import split_words

# CDF of Poisson(1), the number of darts in a cell of unit area.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
_REGIONS_PER_ELEMENT = 64


class WeightedSets(NamedTuple):
    """Non-empty sets stored as a ragged array of sorted element hashes and their positive weights."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        return row_sums(self.weights, self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set, as two 64-bit columns."""
        hashes = [
            combine_hashes(combine_hashes(self.elements, salt), self.weights)
            for salt in (1, 2)
        ]
        return np.column_stack(
            [row_sums(salted_hashes, self.bounds) for salted_hashes in hashes]
        )

    def units(self) -> np.ndarray:
        """Return one hash per unit of integer weight, giving unweighted sets with the same Jaccard similarity."""
        return combine_hashes(
            np.repeat(self.elements, self.weights), concat_ranges(0, self.weights)
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build frequency-weighted shingle sets. A text shorter than a shingle, even if empty, is padded to one shingle."""
    words = split_words(texts)
    n_shingles = np.maximum(words.counts - shingle_words + 1, 1)
    padded_offsets = lengths_to_offsets(n_shingles + shingle_words - 1)
    offsets = lengths_to_offsets(n_shingles)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    shingles = hash_ngrams(padded, shingle_words)[
        concat_ranges(padded_offsets[:-1], n_shingles)
    ]
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = np.r_[True, shingles[1:] != shingles[:-1], True]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return WeightedSets(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute row-wise weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
    intersection = np.zeros(len(left.bounds) - 1)
    for row in range(len(intersection)):
        left_slice, right_slice = (
            slice(*side.bounds[row : row + 2]) for side in (left, right)
        )
        right_idx = right_slice.start + np.searchsorted(
            right.elements[right_slice][:-1], left.elements[left_slice]
        )
        matches = right.elements[right_idx] == left.elements[left_slice]
        intersection[row] = (
            np.minimum(left.weights[left_slice], right.weights[right_idx]) @ matches
        )
    return intersection / (left.totals + right.totals - intersection)


def compute_minhash_signatures(
    sets: WeightedSets, n_coordinates: int, seed: int = 0
) -> np.ndarray:
    """Return one signature per set. Each coordinate holds the time of its earliest hit, which identifies the dart.

    The initial time limit fills every coordinate for most sets. Incomplete sets are retried with the limit doubled.
    """
    signatures = np.full((len(sets.bounds) - 1, n_coordinates), np.inf)
    time_limit = n_coordinates * (math.log(n_coordinates) + 2) / sets.totals
    # Region r of an element spans heights 2**r - 1 to 2**(r + 1) - 1, so even large weights need few regions.
    n_regions = np.ceil(np.log2(sets.weights + 1)).astype(np.int64)
    element_idx = row_indices(n_regions)
    level = concat_ranges(0, n_regions)
    row = row_indices(np.diff(sets.bounds))[element_idx]
    region_hash = combine_hashes(
        sets.elements[element_idx], seed * _REGIONS_PER_ELEMENT + level
    )
    height = 2.0**level
    fill_ratio = (sets.weights[element_idx] + 1 - height) / height
    while len(row):
        hit_region, time, coordinate = _throw_darts(
            region_hash, height, fill_ratio, time_limit[row], n_coordinates
        )
        np.minimum.at(
            signatures.reshape(-1), row[hit_region] * n_coordinates + coordinate, time
        )
        pending = np.isinf(signatures).any(axis=1)[row]
        time_limit = time_limit * 2
        row = row[pending]
        region_hash = region_hash[pending]
        height = height[pending]
        fill_ratio = fill_ratio[pending]
    return signatures


def _throw_darts(
    region_hash: np.ndarray,
    height: np.ndarray,
    fill_ratio: np.ndarray,
    time_limit: np.ndarray,
    n_coordinates: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the region index, time and coordinate of darts within their region's ``fill_ratio`` and ``time_limit``."""
    n_cells = np.ceil(time_limit * height).astype(np.int64)
    cell_region = row_indices(n_cells)
    cell_idx = concat_ranges(0, n_cells)
    cell_hash = combine_hashes(region_hash[cell_region], cell_idx)
    n_darts = np.searchsorted(_POISSON_CDF, uniform(cell_hash))
    dart_cell = row_indices(n_darts)
    dart_hash = combine_hashes(cell_hash[dart_cell], concat_ranges(0, n_darts))
    dart_region = cell_region[dart_cell]
    time = (cell_idx[dart_cell] + uniform(dart_hash)) / height[dart_region]
    position_hash = combine_hashes(dart_hash, 1)
    hits = np.flatnonzero(
        (time <= time_limit[dart_region])
        & (uniform(position_hash) < fill_ratio[dart_region])
    )
    return (
        dart_region[hits],
        time[hits],
        (position_hash[hits] % n_coordinates).view(np.int64),
    )
