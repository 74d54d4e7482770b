"""DartMinHash signatures over count-weighted word shingles (Christiani, 2020).

Each shingle maps to a region of the plane whose width is its weight and which is unbounded along
the rank axis. Darts are points of a unit-rate Poisson process on that plane, generated by hashing
so that they are identical for all texts. Each dart is assigned to one signature coordinate, and
each coordinate stores the minimum-rank dart in any of the text's regions. Two texts collide on a
coordinate with probability equal to their weighted Jaccard similarity. Darts are generated in rank
order only until every coordinate is filled, so `k` coordinates cost about `k log k` darts plus one
per shingle, rather than `k` per shingle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tillhouse.llm.ragged import RaggedArray, concat_ranges, run_start_mask
from tillhouse.llm.words import GOLDEN_RATIO_64, Words, mix64, derive_hashes

NO_DART = np.iinfo(np.uint64).max

# The dart count of a unit cell is Poisson with mean 1, sampled by inverse CDF: a cell has more
# than n darts if its hash is at least the threshold at index n.
_POISSON_PMF = [1 / math.e / math.factorial(n) for n in range(14)]
_POISSON_CDF_THRESHOLDS = [np.uint64(cdf * 2.0**64) for cdf in accumulate(_POISSON_PMF)]


@dataclass(frozen=True)
class LshBanding:
    """LSH banding of `bands * rows` coordinates; texts that collide in any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> LshBanding:
        """Choose banding parameters for a similarity threshold and false negative rate.

        A pair at the threshold collides in each band with probability about 1/3, and enough bands
        are used to meet `miss_rate`.
        """
        threshold = min(threshold, 0.95)
        rows = max(round(math.log(1 / 3, threshold)), 1)
        return cls(math.ceil(math.log(miss_rate, 1 - threshold**rows)), rows)

    def keys(self, occurrences: RaggedArray) -> RaggedArray:
        """Return one bucket key per band for each text."""
        signatures = compute_signatures(occurrences, self.bands * self.rows).reshape(
            -1, self.bands, self.rows
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys * GOLDEN_RATIO_64 + signatures[:, :, row])
        return RaggedArray(
            keys.view(np.int64).ravel(), self.bands * np.arange(len(occurrences) + 1)
        )


def hash_shingle_occurrences(texts: pa.Array, width: int) -> RaggedArray:
    """Return a distinct hash for each shingle occurrence (one unit of weight) in each text.

    The Jaccard similarity of these sets equals the weighted Jaccard similarity of the shingle
    counts. A text of fewer than `width` words is one shingle, and a text without words has none.
    """
    words = Words.of(RaggedArray.of_bytes(texts)).hashes()
    padded_starts = words.starts + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * len(words), np.uint64)
    padded[concat_ranges(padded_starts, words.lengths)] = words.values
    rolling_hashes = padded.copy()
    for offset in range(1, width):
        rolling_hashes = (rolling_hashes ^ rolling_hashes >> 32)[
            :-1
        ] * GOLDEN_RATIO_64 + padded[offset:]

    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    shingles = RaggedArray.of_lengths(
        rolling_hashes[concat_ranges(padded_starts, counts)], counts
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_run_start = np.append(run_start_mask(shingles.values), True)
    is_run_start[shingles.starts] = True
    weights = np.diff(np.flatnonzero(is_run_start))
    return RaggedArray(
        derive_hashes(shingles.values, concat_ranges(0, weights)), shingles.offsets
    )


def compute_signatures(occurrences: RaggedArray, length: int) -> np.ndarray:
    """Return the minimum dart rank per text and coordinate; the rank also identifies the dart.

    Weights are integers, so unit cells tile a region exactly: one column per shingle occurrence
    and one row per integer rank. A text without shingles has `NO_DART` in every coordinate.
    """
    signatures = np.full((len(occurrences), length), NO_DART, np.uint64)
    weights = occurrences.lengths
    next_ranks = np.zeros(len(occurrences), np.int64)
    unfilled = np.flatnonzero(weights)
    n_darts = math.ceil(length * math.log(length + 1))
    while len(unfilled):
        n_ranks = -(-n_darts // weights[unfilled])
        rows = np.repeat(unfilled, n_ranks)
        cell_ranks = np.repeat(
            concat_ranges(next_ranks[unfilled], n_ranks).astype(np.uint64),
            weights[rows],
        )
        cells = derive_hashes(occurrences.take(rows).values, cell_ranks)
        _throw_darts(
            cells, cell_ranks, np.repeat(rows * length, weights[rows]), signatures
        )
        next_ranks[unfilled] += n_ranks
        unfilled = unfilled[(signatures[unfilled] == NO_DART).any(axis=1)]
        n_darts = 2 * length
    return signatures


def _throw_darts(
    cells: np.ndarray,
    ranks: np.ndarray,
    row_offsets: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Generate each cell's darts and update the minimum ranks in `signatures` in place.

    A dart's upper 40 bits are its rank within the cell, and the lower 24 select its coordinate.
    """
    for threshold in _POISSON_CDF_THRESHOLDS:
        active = np.flatnonzero(cells >= threshold)
        if not len(active):
            return
        cells = cells.take(active)
        ranks = ranks.take(active)
        row_offsets = row_offsets.take(active)
        darts = mix64(cells ^ threshold)
        coordinates = ((darts & 0xFFFFFF) * signatures.shape[1] >> 24).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1), row_offsets + coordinates, ranks << 40 | darts >> 24
        )
