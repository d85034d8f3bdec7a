"""Vantage-point trees over distinct unsigned 64-bit fingerprints, under Hamming distance.

See Yianilos, "Data structures and algorithms for nearest neighbor search in general metric spaces" (1993).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_VANTAGE_TRIALS = 8
_COMPARISONS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Leaf:
    """A leaf node whose fingerprints are compared by brute force. Leaves are numbered inner subtree first."""

    last_leaf: int
    members: np.ndarray


@dataclass(frozen=True)
class Split:
    """An internal node. Fingerprints within ``radius`` bits of ``vantage`` are in ``inner``, the rest in ``outer``."""

    last_leaf: int
    vantage: np.uint64
    radius: int
    inner: Leaf | Split
    outer: Leaf | Split


class VantageTree:
    """An index for finding the fingerprints within ``max_distance`` bits of a query."""

    def __init__(self, members: np.ndarray, max_distance: int, leaf_size: int):
        self.reach = max_distance
        self._leaf_size = leaf_size
        self._root = self._build(np.sort(members), 0)

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf that each query fingerprint belongs to."""
        leaf_ids = np.zeros(len(queries), np.int64)
        for leaf, indices in self._descend(queries, 0, leaf_ids.copy()):
            leaf_ids[indices] = leaf.last_leaf
        return leaf_ids

    def leaves_in_reach(
        self, queries: np.ndarray, min_leaf_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf's ID with the indices of the queries that may have a neighbour in it.

        A query skips leaves with an ID below its entry in ``min_leaf_ids``. In a self-join where each member
        starts at its own leaf, a pair that spans two leaves is then found once instead of twice.
        """
        return (
            (leaf.last_leaf, indices)
            for leaf, indices in self._descend(queries, self.reach, min_leaf_ids)
        )

    def pairs(
        self, queries: np.ndarray, min_leaf_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (query, member) pairs within the maximum distance as 2 x N arrays, excluding self-matches."""
        for leaf, indices in self._descend(queries, self.reach, min_leaf_ids):
            for batch in np.array_split(
                queries[indices],
                1 + len(indices) * len(leaf.members) // _COMPARISONS_PER_BATCH,
            ):
                rows, columns = np.nonzero(
                    np.bitwise_count(batch[:, None] ^ leaf.members) <= self.reach
                )
                matches = np.stack([batch[rows], leaf.members[columns]])
                yield matches[:, matches[0] != matches[1]]

    def _descend(
        self, queries: np.ndarray, max_distance: int, min_leaf_ids: np.ndarray
    ) -> Iterator[tuple[Leaf, np.ndarray]]:
        """Traverse the tree, yielding each candidate leaf with the indices of its queries.

        Subtrees are pruned by the triangle inequality: the distances of two neighbours to a vantage
        point differ by at most ``max_distance``.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if not len(indices):
                continue
            if isinstance(node, Leaf):
                yield node, indices
                continue
            distances = np.bitwise_count(queries[indices] ^ node.vantage)
            needs_inner = (distances <= node.radius + max_distance) & (
                min_leaf_ids[indices] <= node.inner.last_leaf
            )
            stack += [
                (node.outer, indices[distances > node.radius - max_distance]),
                (node.inner, indices[needs_inner]),
            ]

    def _build(self, members: np.ndarray, first_leaf: int) -> Leaf | Split:
        if len(members) <= self._leaf_size:
            return Leaf(first_leaf, members)
        candidates = members[:: -(-len(members) // _VANTAGE_TRIALS)]
        _, radius, vantage = min(
            (*self._best_radius(members, candidate), candidate)
            for candidate in candidates
        )
        is_inner = np.bitwise_count(members ^ vantage) <= radius
        inner = self._build(members[is_inner], first_leaf)
        outer = self._build(members[~is_inner], inner.last_leaf + 1)
        return Split(outer.last_leaf, vantage, radius, inner, outer)

    def _best_radius(self, members: np.ndarray, vantage: np.uint64) -> tuple[int, int]:
        """Return (comparison count, radius) for the split that minimises comparisons among ``members``."""
        inner_sizes = np.cumsum(np.bincount(np.bitwise_count(members ^ vantage)))
        radii = np.arange(len(inner_sizes) - 1)
        inner_query_counts = inner_sizes.take(radii + self.reach, mode="clip")
        outer_query_counts = len(members) - inner_sizes.take(
            radii - self.reach, mode="clip"
        ) * (radii >= self.reach)
        comparisons = (
            inner_sizes[:-1] * inner_query_counts
            + (len(members) - inner_sizes[:-1]) * outer_query_counts
        )
        return int(comparisons.min()), int(comparisons.argmin())
