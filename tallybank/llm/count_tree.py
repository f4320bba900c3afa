"""An R-tree over count vectors, used to find candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its per-bucket token counts. The
overlap of two sets is at most the sum of their element-wise minima, so a bounding box's upper
corner bounds the overlap for every set in it (Zhang et al., "A Transformation-Based Framework for
KNN Set Similarity Search", 2020).
"""

from __future__ import annotations

import numpy as np

from tallybank.llm.batches import concat_ranges

FANOUT = 16
FEWEST_GROUPS, MOST_GROUPS = 32, 1024


def is_similar(overlap, size, other_size, threshold_pct: int):
    """Return whether the Jaccard similarity of two sets is at least ``threshold_pct`` percent."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the count vector of each set.

    With as many buckets as tokens per set, the vectors of unrelated sets overlap by about half.
    """
    n_buckets = int(np.clip(sizes.mean(), FEWEST_GROUPS, MOST_GROUPS))
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * n_buckets, sizes) + tokens % n_buckets
    )
    return (
        np.bincount(flat_indices, minlength=len(sizes) * n_buckets)
        .astype(np.int32)
        .reshape(-1, n_buckets)
    )


class CountRTree:
    """A packed R-tree. Each node bounds similarity by its upper corner and minimum set size."""

    def __init__(self, points: np.ndarray):
        self.order = _packing_order(points, np.arange(len(points)))
        corners = points[self.order]
        self.levels = [(corners, corners.sum(axis=1))]
        while len(self.levels[0][0]) > FANOUT:
            corners, sizes = self.levels[0]
            offsets = np.arange(0, len(corners), FANOUT)
            parents = np.maximum.reduceat(corners, offsets), np.minimum.reduceat(
                sizes, offsets
            )
            self.levels.insert(0, parents)

    def search(self, query: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the indices of points whose Jaccard upper bound meets ``threshold_pct``."""
        nodes = np.zeros(1, np.int64)
        query_size = query.sum()
        for corners, sizes in self.levels:
            nodes = concat_ranges(
                nodes * FANOUT, np.minimum(len(corners) - nodes * FANOUT, FANOUT)
            )
            max_overlap = np.minimum(corners[nodes], query).sum(axis=1)
            nodes = nodes[
                is_similar(max_overlap, query_size, sizes[nodes], threshold_pct)
            ]
        return self.order[nodes]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively bisecting along the widest axis, always at a node boundary."""
    if len(indices) <= FANOUT:
        return indices
    axis = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    split_idx = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(points, part) for part in np.split(indices, [split_idx])]
    )
