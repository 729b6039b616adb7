"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector has its own codebook, so K centroids per half give a grid of K * K cells.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from matledger.llm.arrays import lengths_to_offsets

_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 8192
_BLOCK_ROWS = 2048


class MultiIndex:
    """A multi-index fitted to ``sample``, with a search margin calibrated for similarity ``cosine``.

    The margin is chosen so that a ``recall`` fraction of the neighbors at exactly that cosine
    similarity is found. Recall is higher for closer neighbors.
    """

    def __init__(
        self,
        sample: np.ndarray,
        n_centroids: int,
        cosine: float,
        recall: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self._codebooks = [
            _fit_kmeans(subspace, n_centroids, rng)
            for subspace in _split_subspaces(sample)
        ]
        self._side = len(self._codebooks[0])
        margins = (
            self._detours(sample, cosine, rng)
            for _ in range(_CALIBRATION_PAIRS // _BLOCK_ROWS)
        )
        self._reach = float(np.quantile(np.concatenate(list(margins)), recall))

    def cells_to_visit(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells to probe for each vector, nearest first, and the per-vector offsets.

        Runs the multi-sequence algorithm on all vectors at once, up to the search margin. With each
        subspace's centroids sorted by distance, the next nearest cell is always the first unvisited
        cell of some grid row.
        """
        distances = self._distances(vectors)
        row_codes, column_codes = (
            np.argsort(dists, axis=1, kind="stable") for dists in distances
        )
        row_dists, column_dists = (np.sort(dists, axis=1) for dists in distances)
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        max_distance = row_dists[:, 0] + column_dists[:, 0] + self._reach
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros(row_dists.shape, np.int64)
        active = np.arange(len(vectors))
        vector_indices = []
        cells = []
        for step in count(1):
            row = frontier[active, :step].argmin(axis=1)
            within_margin = frontier[active, row] <= max_distance[active]
            active = active[within_margin]
            row = row[within_margin]
            if not len(active):
                break
            column = next_column[active, row]
            vector_indices.append(active)
            cells.append(
                row_codes[active, row] * self._side + column_codes[active, column]
            )
            next_column[active, row] = column + 1
            frontier[active, row] = (
                row_dists[active, row] + column_dists[active, column + 1]
            )
        vector_indices = np.concatenate(vector_indices)
        sort_order = np.argsort(vector_indices, kind="stable")
        return np.concatenate(cells)[sort_order], lengths_to_offsets(
            np.bincount(vector_indices)
        )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(map(_distances, _split_subspaces(vectors), self._codebooks))

    def _detours(
        self, sample: np.ndarray, cosine: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the search margins that sampled vectors need to find a synthetic neighbor.

        Each is the squared distance to the neighbor's cell minus that to the vector's own cell.
        """
        vectors, directions = sample[rng.integers(len(sample), size=(2, _BLOCK_ROWS))]
        orthogonal = directions + 1e-3 * rng.standard_normal(directions.shape)
        orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-12
        neighbors = cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
        return sum(
            dists[np.arange(len(dists)), neighbor_dists.argmin(axis=1)]
            - dists.min(axis=1)
            for dists, neighbor_dists in zip(
                self._distances(vectors), self._distances(neighbors)
            )
        )


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = rng.permutation(points)[:k]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        counts = np.zeros((len(centroids), 1))
        for start in range(0, len(points), _BLOCK_ROWS):
            block = points[start : start + _BLOCK_ROWS]
            nearest = _distances(block, centroids).argmin(axis=1)
            np.add.at(sums, nearest, block)
            np.add.at(counts, nearest, 1)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
