"""Inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector has its own codebook. A cell is a pair of centroids, so K centroids per half
form a grid of K * K cells, and the squared distance to a cell is the sum over the two halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_KMEANS_STEPS = 10
_ROUNDING_TOLERANCE = 1e-9
_DISTANCES_PER_BLOCK = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """Two equal-sized codebooks of centroids, one for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Run k-means on each half of the vectors in `sample`, which needs at least `n_centroids` rows."""
        subvectors = np.array_split(sample, 2, axis=1)
        return cls(*(_kmeans(half, n_centroids, rng) for half in subvectors))

    def home_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the nearest cell for each vector."""
        first_codes, second_codes = map(
            _nearest_centroids,
            np.array_split(vectors, 2, axis=1),
            (self.first, self.second),
        )
        return first_codes * len(self.second) + second_codes

    def detours(
        self, left: np.ndarray, right: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return, per pair, the margin the vector with the lower cell ID needs to probe the other's cell.

        `pairs` has two rows: indices into `left` and indices into `right`. The probe margin is a
        vector's squared distance to a cell minus its squared distance to its nearest cell.
        """
        cell_ids = np.zeros(pairs.shape, np.int64)
        margins = np.zeros(pairs.shape)
        unique_indices, inverse_indices = np.unique(
            pairs + [[0], [len(left)]], return_inverse=True
        )
        subvectors = np.array_split(np.vstack([left, right])[unique_indices], 2, axis=1)
        for distances in map(_distances, subvectors, (self.first, self.second)):
            codes = distances.argmin(axis=1)[inverse_indices]
            cell_ids = cell_ids * len(self.second) + codes
            margins += (
                distances[inverse_indices, codes[::-1]]
                - distances[inverse_indices, codes]
            )
        return np.where(cell_ids[0] < cell_ids[1], *margins)

    def cells_within(
        self, vectors: np.ndarray, probe_margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all `traverse` probes as (vector indices, cell IDs), sorted by vector, then probe order."""
        probes = [
            (block[vector_indices], cell_ids)
            for block in _split_into_blocks(np.arange(len(vectors)), len(self.first))
            for vector_indices, cell_ids in self.traverse(vectors[block], probe_margin)
        ]
        vector_indices, cell_ids = np.hstack(probes)
        sort_order = np.argsort(vector_indices, kind="stable")
        return vector_indices[sort_order], cell_ids[sort_order]

    def traverse(
        self, vectors: np.ndarray, probe_margin: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm on a batch of vectors.

        Each step yields the indices of the vectors with an unvisited cell within `probe_margin`,
        and the nearest such cell for each. Vectors far from any cell boundary therefore probe few
        cells, while those near a boundary probe many.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row
        and column. The frontier holds the first unvisited cell for each rank of the first codebook.
        """
        subvectors = np.array_split(vectors, 2, axis=1)
        first_distances, second_distances = map(
            _distances, subvectors, (self.first, self.second)
        )
        first_order = first_distances.argsort(axis=1)
        second_order = second_distances.argsort(axis=1)
        first_distances = np.sort(first_distances, axis=1)
        second_distances = np.pad(
            np.sort(second_distances, axis=1), [(0, 0), (0, 1)], constant_values=np.inf
        )

        visited_counts = np.zeros(first_distances.shape, np.int64)
        active = np.arange(len(vectors))
        frontier = first_distances + second_distances[:, :1]
        max_distances = frontier[:, 0] + probe_margin + _ROUNDING_TOLERANCE
        for step in count(1):
            row = frontier[active, :step].argmin(axis=1)
            within_margin = frontier[active, row] <= max_distances[active]
            if not within_margin.any():
                return
            active = active[within_margin]
            row = row[within_margin]
            column = visited_counts[active, row]
            yield active, first_order[active, row] * len(self.second) + second_order[
                active, column
            ]
            visited_counts[active, row] += 1
            frontier[active, row] = (
                first_distances[active, row] + second_distances[active, column + 1]
            )


def _kmeans(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    for _ in range(_KMEANS_STEPS):
        assignments = _nearest_centroids(points, centroids)
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        centroids = np.where(
            cluster_sizes > 0, cluster_sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = _split_into_blocks(points, len(centroids))
    return np.hstack([_distances(block, centroids).argmin(axis=1) for block in blocks])


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_into_blocks(rows: np.ndarray, n_centroids: int) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) * n_centroids // _DISTANCES_PER_BLOCK + 1)
