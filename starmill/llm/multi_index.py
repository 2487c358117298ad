"""Product quantiser for an inverted multi-index, with one codebook per vector half and one cell per centroid pair.

See Babenko and Lempitsky, "The Inverted Multi-Index" (CVPR 2012).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_KMEANS_ITERATIONS = 12
_ASSIGNMENT_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Fit a k-means codebook to each half of the sample vectors. The sample must be in random order."""
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in order of the summed distance (negative inner product) to their two centroids.

        This is a multi-sequence traversal. With both codebooks sorted, a pair can only come next after its
        predecessor in the same row has been yielded, so the heap holds one pair per active row.
        """
        halves = np.array_split(query, 2)
        row_dists, column_dists = -(self.first @ halves[0]), -(self.second @ halves[1])
        rows, columns = (
            np.argsort(distances, kind="stable")
            for distances in (row_dists, column_dists)
        )
        row_dists, column_dists = (
            row_dists[rows].tolist(),
            column_dists[columns].tolist(),
        )
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix, zero-padding shorter vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ASSIGNMENT_BATCH_SIZE + 1)
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return centroids
