"""A hierarchical index for Hamming distance search over 64-bit fingerprints in Gray code order.

Adjacent fingerprints in Gray code order differ in few of their leading bits, so a contiguous range shares a masked
bit pattern. Each tree node stores the bits common to all fingerprints in its subtree, excluding those stored by its
parent. A search accumulates the Hamming distance to these patterns as it descends and prunes a subtree as soon as
the distance exceeds the limit (Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
# Maximum number of (query, node) pairs processed at once, which bounds a search's memory use.
_FRONTIER_SIZE = 1 << 14
_ALL_BITS = ~np.uint64(0)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class _Level(NamedTuple):
    """One tree level. Row ``i`` holds the children of parent node ``i``; each child covers ``span`` fingerprints."""

    masks: np.ndarray
    patterns: np.ndarray
    span: int


class GrayIndex:
    """An index over unsigned ``fingerprints``. Search results are indices into that array."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._order = np.argsort(gray_rank(fingerprints), kind="stable")
        self._sorted = fingerprints[self._order]
        self._levels: list[_Level] = []
        patterns = self._sorted
        masks = np.full(len(fingerprints), _ALL_BITS)
        span = 1
        while len(patterns):
            children = _group_siblings(patterns)
            child_masks = _group_siblings(masks)
            is_root = len(children) == 1
            parent_masks = np.bitwise_and.reduce(
                child_masks & ~(children ^ children[:, :1]), axis=1
            )
            self._levels.insert(
                0,
                _Level(
                    child_masks if is_root else child_masks & ~parent_masks[:, None],
                    children,
                    span,
                ),
            )
            if is_root:
                break
            patterns = children[:, 0]
            masks = parent_masks
            span = span * FAN_OUT

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) indices with a Hamming distance of at most ``max_distance``."""
        for query_ids, leaves in self._descend(
            queries, np.full(len(queries), len(self._sorted)), max_distance
        ):
            yield query_ids, self._order[leaves]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for indexed fingerprints within ``max_distance`` bits, each pair once."""
        for query_ids, leaves in self._descend(
            self._sorted, np.arange(len(self._sorted)), max_distance
        ):
            yield self._order[query_ids], self._order[leaves]

    def _descend(
        self, queries: np.ndarray, limits: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run a depth-first search for each query over the first ``limits[query]`` leaves."""
        n_queries = len(queries) if self._levels else 0
        stack = [
            (
                0,
                np.arange(n_queries),
                np.zeros(n_queries, np.int64),
                np.zeros(n_queries, np.uint8),
            )
        ]
        while stack:
            depth, query_ids, nodes, distances = stack.pop()
            if depth == len(self._levels):
                yield query_ids, nodes
                continue
            if len(query_ids) > _FRONTIER_SIZE:
                stack.append(
                    (
                        depth,
                        query_ids[_FRONTIER_SIZE:],
                        nodes[_FRONTIER_SIZE:],
                        distances[_FRONTIER_SIZE:],
                    )
                )
                query_ids = query_ids[:_FRONTIER_SIZE]
                nodes = nodes[:_FRONTIER_SIZE]
                distances = distances[:_FRONTIER_SIZE]
            masks, patterns, span = self._levels[depth]
            diff_bits = (
                patterns.take(nodes, axis=0) ^ queries[query_ids, None]
            ) & masks.take(nodes, axis=0)
            child_distances = (np.bitwise_count(diff_bits) + distances[:, None]).ravel()
            candidates = np.flatnonzero(child_distances <= max_distance)
            rows = candidates // FAN_OUT
            query_ids = query_ids[rows]
            children = (nodes[rows] - rows) * FAN_OUT + candidates
            in_bounds = children * span < limits[query_ids]
            stack.append(
                (
                    depth + 1,
                    query_ids[in_bounds],
                    children[in_bounds],
                    child_distances[candidates[in_bounds]],
                )
            )


def _group_siblings(values: np.ndarray) -> np.ndarray:
    """Reshape into rows of ``FAN_OUT``, padding with the last value. The padding is beyond every search's limit."""
    return np.pad(values, (0, -len(values) % FAN_OUT), mode="edge").reshape(-1, FAN_OUT)
