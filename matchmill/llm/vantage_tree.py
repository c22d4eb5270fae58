"""A vantage-point tree (Yianilos 1993) over 64-bit hashes under Hamming distance, vectorized level by level.

Each node partitions its hashes by their distance from one of them, the vantage point: those within the node's radius go
to the inner child, and the rest to the outer. By the triangle inequality, the distances from the vantage point to a
query and to any match differ by at most ``max_distance``, so a child outside that range is pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from matchmill.llm.arrays import sizes_to_offsets, ragged_indices

LEAF_SIZE = 8
# Maximum number of (query, node) pairs processed at once.
_BATCH_SIZE = 2**15
_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


class VantageTree(NamedTuple):
    """Per-node vantage point, radius and ``inner`` child index (0 for leaves). The outer child is ``inner + 1``."""

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray

    @classmethod
    def grown(cls, hashes: np.ndarray, leaf_size: int) -> "VantageTree":
        """Build a tree from distinct hashes, splitting near the median distance until no leaf exceeds ``leaf_size``."""
        hashes = np.sort(hashes) if len(hashes) else np.zeros(1, np.int64)
        rng = np.random.default_rng(0)
        sizes = np.array([len(hashes)])
        levels = []
        num_nodes = 0
        while len(sizes):
            node = np.repeat(np.arange(len(sizes)), sizes)
            should_split = sizes > leaf_size
            vantage = hashes[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)]
            distance = hamming_distance(hashes, vantage[node])
            histogram = np.bincount(
                node * _NUM_DISTANCES + distance, minlength=len(sizes) * _NUM_DISTANCES
            )
            cumulative_counts = histogram.reshape(-1, _NUM_DISTANCES).cumsum(axis=1)
            radius = (
                np.abs(2 * cumulative_counts - sizes[:, None])
                .argmin(axis=1)
                .astype(np.int8)
            )
            inner = 2 * sizes_to_offsets(should_split)[:-1]
            num_nodes = num_nodes + len(sizes)
            levels.append((vantage, radius, (num_nodes + inner) * should_split))
            child = (inner[node] + (distance > radius[node]))[should_split[node]]
            hashes = hashes[should_split[node]][np.argsort(child, kind="stable")]
            sizes = np.bincount(child)
        return cls(*map(np.concatenate, zip(*levels)))

    def visits(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query index, leaf) pairs where the leaf may hold a hash within ``max_distance``."""
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query_idx, node = stack.pop()
            if len(query_idx) > _BATCH_SIZE:
                stack += zip(np.array_split(query_idx, 2), np.array_split(node, 2))
                continue
            inner = self.inner[node]
            is_leaf = inner == 0
            if is_leaf.any():
                yield query_idx[is_leaf], node[is_leaf]
            if not is_leaf.all():
                margin = (
                    hamming_distance(queries[query_idx], self.vantage[node])
                    - self.radius[node]
                )
                to_inner, to_outer = (
                    np.flatnonzero(mask & ~is_leaf)
                    for mask in (margin <= max_distance, margin > -max_distance)
                )
                stack.append(
                    (
                        query_idx[np.append(to_inner, to_outer)],
                        np.append(inner[to_inner], inner[to_outer] + 1),
                    )
                )

    def homes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each hash belongs to."""
        leaf_ids = np.empty(len(hashes), np.int64)
        for hash_idx, leaf in self.visits(hashes, 0):
            leaf_ids[hash_idx] = leaf
        return leaf_ids


def find_pairs_within_distance(
    indexed_hashes: np.ndarray,
    query_hashes: np.ndarray,
    max_distance: int,
    among_residents: bool = True,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query hash, indexed hash) pairs within ``max_distance``.

    If ``among_residents`` is set, also yield each matching pair of indexed hashes once. All hashes must be distinct.
    """
    tree = VantageTree.grown(indexed_hashes, LEAF_SIZE)
    leaf_ids = tree.homes(indexed_hashes)
    leaf_offsets = sizes_to_offsets(
        np.bincount(leaf_ids, minlength=len(tree.inner))
    ) + len(query_hashes)
    hashes = np.append(
        query_hashes, indexed_hashes[np.argsort(leaf_ids, kind="stable")]
    )
    for query_idx, leaf in tree.visits(
        hashes if among_residents else query_hashes, max_distance
    ):
        # Compare each hash only with later ones to avoid duplicate pairs. Query hashes come first, so they miss none.
        start = np.maximum(leaf_offsets[leaf], query_idx + 1)
        visit_idx, offset = ragged_indices(
            np.maximum(leaf_offsets[leaf + 1] - start, 0)
        )
        left = hashes[query_idx[visit_idx]]
        right = hashes[start[visit_idx] + offset]
        is_close = hamming_distance(left, right) <= max_distance
        if is_close.any():
            yield left[is_close], right[is_close]
