"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10
# How many standard deviations a node's best leaf is assumed to score above the mean of its leaves.
_SPREAD_WEIGHT = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree whose root is node 0; the children of node `n` are `children[n]`.

    `spreads` holds the per-dimension RMS distance from each node's centre to its leaf centres.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_rows: int) -> KMeansTree:
        """Split clusters until each has at most `2 * leaf_rows` samples or one distinct point."""
        rng = np.random.default_rng(0)
        members, children = [np.arange(len(sample))], []
        while len(children) < len(members):
            rows = members[len(children)]
            n_clusters = min(branching, math.ceil(len(rows) / leaf_rows))
            clusters = _k_means(sample[rows], n_clusters, rng) if n_clusters > 2 else []
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(members), len(members) + len(clusters)))
            members += (rows[cluster] for cluster in clusters)

        centres = np.array([sample[rows].mean(axis=0) for rows in members])
        leaf_centres = np.empty_like(sample)
        for node in (node for node, child_ids in enumerate(children) if not child_ids):
            leaf_centres[members[node]] = centres[node]
        spreads = [math.sqrt(leaf_centres[rows].var(axis=0).mean()) for rows in members]
        return cls(centres, np.array(spreads), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at each level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if (child_ids := self.children[node]) and len(rows):
                nearest = _assign_to_nearest_centre(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack += (
                    (child, rows[nearest == n]) for n, child in enumerate(child_ids)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best bin first, prioritized by estimated inner product with `query`."""
        margin = _SPREAD_WEIGHT * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + margin * self.spreads[child_slice]
                )
                for entry in zip((-scores).tolist(), child_ids):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Run Lloyd's algorithm with random initialization, dropping empty clusters."""
    clusters = rng.choice(len(points), (k, 1), replace=False)
    for _ in range(_ITERATIONS):
        nearest = _assign_to_nearest_centre(
            points, np.array([points[rows].mean(axis=0) for rows in clusters])
        )
        clusters = [np.flatnonzero(nearest == n) for n in np.unique(nearest)]
    return clusters


def _assign_to_nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) / 2 - points @ centres.T).argmin(axis=1)
