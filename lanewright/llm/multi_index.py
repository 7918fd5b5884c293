"""Inverted multi-index (Babenko and Lempitsky, 2012): the Cartesian product of two codebooks, one per vector half."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np

from lanewright.llm.arrays import sum_by_key
from lanewright.llm.vectors import normalize_rows

_BATCH_ROWS = 1_024
_KMEANS_ITERATIONS = 10
_TRIAL_PAIRS = 4_096


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances, omitting each point's squared norm since it does not affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))


def _fit_codebook(
    points: np.ndarray, max_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``max_centroids`` with k-means. k-means++ seeding avoids splitting clusters of near-duplicates."""
    seeds = []
    min_sq_distances = np.full(len(points), 4.0)
    while len(seeds) < max_centroids and min_sq_distances.any():
        seeds.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - seeds[-1]) ** 2).sum(axis=1)
        )
    centroids = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _distances(batch, centroids).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        cluster_ids, sums = sum_by_key(assignments, points)
        centroids[cluster_ids] = sums / np.bincount(assignments)[cluster_ids, None]
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the two vector halves. Centroids ``i`` and ``j`` map to cell id ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, seed: int = 0) -> Self:
        """Fit the two codebooks independently on a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _fit_codebook(half.copy(), centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell per vector at each step, nearest first, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row. The frontier holds
        the first unvisited cell of each row, and the nearest of those is visited next.
        """
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        ]
        first_order, second_order = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        first_dists, second_dists = (np.sort(half, axis=1) for half in distances)
        second_dists = np.pad(second_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        indices = np.arange(len(vectors))
        n_visited = np.zeros(first_dists.shape, np.int64)
        frontier = first_dists + second_dists[:, :1]
        for step in range(len(self.first) * len(self.second)):
            row = frontier[:, : step + 1].argmin(axis=1)
            yield first_order[indices, row] * len(self.second) + second_order[
                indices, n_visited[indices, row]
            ]
            n_visited[indices, row] += 1
            frontier[indices, row] = (
                first_dists[indices, row]
                + second_dists[indices, n_visited[indices, row]]
            )

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return the ``n_cells`` nearest cells for each vector, ordered by distance."""
        return np.vstack(
            [
                np.column_stack(list(islice(self.traverse(batch), n_cells)))
                for batch in _split_into_batches(vectors)
            ]
        )

    def cells_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float, seed: int = 0
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` for neighbours at the ``cosine`` similarity threshold.

        Synthetic neighbours are generated by rotating sampled vectors along directions in which the sample varies.
        Real matches are at least as similar, so their recall is higher.
        """
        rng = np.random.default_rng(seed)
        vectors, origins, endpoints = sample[
            rng.integers(len(sample), size=(3, _TRIAL_PAIRS))
        ]
        directions = endpoints - origins + 1e-6 * rng.standard_normal(vectors.shape)
        directions = normalize_rows(
            directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
        )
        neighbour_cells = next(
            self.traverse(cosine * vectors + np.sqrt(1 - cosine**2) * directions)
        )
        found, n_probes = np.zeros(_TRIAL_PAIRS, bool), 0
        for cells in self.traverse(vectors):
            found = found | (cells == neighbour_cells)
            n_probes = n_probes + 1
            if found.mean() >= recall:
                break
        return n_probes
