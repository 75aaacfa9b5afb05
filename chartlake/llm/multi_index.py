"""The inverted multi-index of Babenko and Lempitsky (2012).

Each half of a vector is quantised with a separate codebook. A cell is a pair of centroids, so K
centroids per half give a grid of K * K cells, and the squared distance from a vector to a cell is
the sum of two lookups in small distance tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from chartlake.llm.vectors import nearest, squared_distances

_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class MultiIndex:
    """Equal-sized codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> MultiIndex:
        """Fit a k-means codebook to each half of ``sample``, whose rows must be in random order."""
        return cls(*(_k_means(half, n_centroids) for half in _split_halves(sample)))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        first_codes, second_codes = map(
            nearest, _split_halves(vectors), (self.first, self.second)
        )
        return first_codes * len(self.second) + second_codes

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the next-nearest cell for every vector until all cells have been visited.

        This is the multi-sequence algorithm. With both distance tables sorted, the visited cells
        form a prefix of each grid row, and the next cell is the nearest one on the frontier.
        """
        n_centroids = len(self.first)
        rows = np.arange(len(vectors))
        tables = list(
            map(squared_distances, _split_halves(vectors), (self.first, self.second))
        )
        first_order, second_order = (
            np.argsort(t, axis=1, kind="stable") for t in tables
        )
        first_dists, second_dists = (np.sort(table, axis=1) for table in tables)
        second_dists = np.pad(second_dists, [(0, 0), (0, 1)], constant_values=np.inf)

        frontier = first_dists + second_dists[:, :1]
        visited = np.zeros(first_dists.shape, np.int64)
        for step in range(n_centroids * n_centroids):
            i = frontier[:, : step + 1].argmin(axis=1)
            j = visited[rows, i]
            yield first_order[rows, i] * n_centroids + second_order[rows, j]
            visited[rows, i] = j + 1
            frontier[rows, i] = first_dists[rows, i] + second_dists[rows, j + 1]

    def visits_for_recall(
        self, vectors: np.ndarray, target_cells: np.ndarray, recall: float
    ) -> int:
        """Count the probes needed for a ``recall`` fraction of vectors to reach their target cell."""
        found = np.zeros(len(vectors), bool)
        n_probes = 0
        for n_probes, cells in enumerate(self.traverse(vectors), 1):
            found |= cells == target_cells
            if found.sum() >= recall * len(found):
                break
        return n_probes


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, [vectors.shape[1] // 2], axis=1)


def _k_means(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, using the first vectors as initial centroids."""
    centroids = vectors[:n_centroids].copy()
    cost = np.inf
    while True:
        labels = nearest(vectors, centroids)
        prev_cost = cost
        cost = ((vectors - centroids[labels]) ** 2).sum()
        if cost >= prev_cost * (1 - _CONVERGENCE_TOLERANCE):
            return centroids
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, vectors)
        np.divide(sums, sizes[:, None], out=centroids, where=sizes[:, None] > 0)
