"""An R-tree over count vectors that generates candidate pairs for set similarity search.

Shingles are hashed into buckets, and each set is represented by its vector of bucket counts. Two sets
share at most the smaller count in each bucket, so the sum of element-wise minima is an upper bound on
their overlap. The same sum against a bounding box's upper corner bounds the overlap with every set in it.
See Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes" (ICDE 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starmill.llm.linking import Similarity
from starmill.llm.words import Ragged

FANOUT = 8
LEAF_SIZE = 16
MIN_GROUPS, MAX_GROUPS = 32, 4096


@dataclass(frozen=True)
class _Box:
    rows: np.ndarray
    upper_corner: np.ndarray
    smallest: int
    largest: int
    children: list["_Box"]


class CountTree:
    """An index over the given `rows` of `sets`, bulk-loaded top-down."""

    def __init__(self, sets: Ragged, rows: np.ndarray):
        self._sizes = sets.sizes
        self._points = build_count_vectors(sets)
        self._roots = [self._pack(rows)] if len(rows) else []

    def search(
        self, probes: np.ndarray, similarity: Similarity
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's (probe, indexed) row pairs whose bound meets the threshold, with no false negatives."""
        stack = [(root, probes) for root in self._roots]
        while stack:
            box, probes = stack.pop()
            max_overlap = np.minimum(self._points[probes], box.upper_corner).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = np.minimum(max_overlap, box.largest)
            probes = probes[
                similarity.reached(
                    max_overlap,
                    self._sizes[probes],
                    np.maximum(max_overlap, box.smallest),
                )
            ]
            if not len(probes):
                continue
            if box.children:
                stack += [(child, probes) for child in box.children]
                continue
            max_overlap = np.minimum(
                self._points[probes, None], self._points[box.rows]
            ).sum(axis=2, dtype=np.int64)
            left, right = np.nonzero(
                similarity.reached(
                    max_overlap, self._sizes[probes, None], self._sizes[box.rows]
                )
            )
            yield probes[left], box.rows[right]

    def _pack(self, rows: np.ndarray) -> _Box:
        """Build a subtree by splitting rows into slabs along the axis of widest spread. Set size counts as an axis."""
        points = self._points[rows]
        sizes = self._sizes[rows]
        children = []
        if len(rows) > LEAF_SIZE:
            spread = np.ptp(points, axis=0)
            coords = (
                sizes if np.ptp(sizes) >= spread.max() else points[:, spread.argmax()]
            )
            num_slabs = min(FANOUT, -(-len(rows) // LEAF_SIZE))
            children = [
                self._pack(slab)
                for slab in np.array_split(
                    rows[np.argsort(coords, kind="stable")], num_slabs
                )
            ]
        return _Box(rows, points.max(axis=0), sizes.min(), sizes.max(), children)


def build_count_vectors(sets: Ragged) -> np.ndarray:
    """Count each set's shingles per hash bucket. A bucket count near the mean set size keeps the bound tight."""
    num_buckets = min(max(len(sets.values) // len(sets), MIN_GROUPS), MAX_GROUPS)
    flat_indices = sets.rows * num_buckets + (sets.values % num_buckets).astype(np.intp)
    counts = np.bincount(flat_indices, minlength=len(sets) * num_buckets).reshape(
        -1, num_buckets
    )
    return counts.astype(np.min_scalar_type(counts.max()))


def tree_candidates(
    similarity: Similarity, sets: Ragged, probes: np.ndarray, indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return CountTree(sets, indexed).search(probes, similarity)
