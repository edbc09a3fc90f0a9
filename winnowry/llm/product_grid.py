"""The grid of an inverted multi-index: one codebook per vector half, and one cell per pair of centroids.

See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
_DISTANCES_PER_BATCH = 2**22


@dataclass(frozen=True)
class ProductGrid:
    """Two codebooks of equal size. Cell ``i * side + j`` pairs left centroid ``i`` with right centroid ``j``."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, side: int, seed: int = 0) -> ProductGrid:
        """Fit a k-means codebook to each half of the vectors independently."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_kmeans(half, min(side, len(vectors)), rng)
                for half in np.array_split(vectors, 2, axis=1)
            )
        )

    @property
    def side(self) -> int:
        return len(self.left)

    @property
    def dimensions(self) -> int:
        return self.left.shape[1] + self.right.shape[1]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of one cell id per vector, visiting all cells from nearest to farthest.

        This is the multi-sequence algorithm. With both codebooks sorted by distance, the next cell is the
        nearest on the frontier, which holds the first unvisited column of each row reached so far.
        """
        halves = np.array_split(vectors, 2, axis=1)
        left_dists = _partial_squared_distances(halves[0], self.left)
        right_dists = _partial_squared_distances(halves[1], self.right)
        left_order = np.argsort(left_dists, axis=1, kind="stable")
        right_order = np.argsort(right_dists, axis=1, kind="stable")
        left_dists = np.take_along_axis(left_dists, left_order, axis=1)
        right_dists = np.pad(
            np.take_along_axis(right_dists, right_order, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )
        vector_indices = np.arange(len(vectors))
        frontier = np.zeros(left_dists.shape, np.intp)
        for step in range(1, self.side**2 + 1):
            best_row = (
                left_dists[:, :step]
                + np.take_along_axis(right_dists, frontier[:, :step], axis=1)
            ).argmin(axis=1)
            yield left_order[vector_indices, best_row] * self.side + right_order[
                vector_indices, frontier[vector_indices, best_row]
            ]
            frontier[vector_indices, best_row] += 1

    def home_cells(self, vectors: np.ndarray) -> np.ndarray:
        return next(self.traverse(vectors))


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances, omitting each point's squared norm because it does not affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    batches = np.array_split(
        points, len(points) * num_clusters // _DISTANCES_PER_BATCH + 1
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _partial_squared_distances(batch, centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        cluster_sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        np.add.at(cluster_sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, cluster_sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
