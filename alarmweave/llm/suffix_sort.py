"""Suffix sorting with merge sort and polynomial prefix hashes.

Prefix hashes give the hash of any substring in constant time, so a binary search finds the longest common prefix
(LCP) of two suffixes, and the next byte determines their order. A hash collision could produce a wrong result, so
the order is verified against the raw bytes and the sort is retried with another base if verification fails.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from alarmweave.llm.arrays import concat_ranges, run_bounds

# Arbitrary odd multipliers for hashing modulo 2 ** 64.
HASH_BASES = (
    0x9E3779B97F4A7C15,
    0xD1342543DE82EF95,
    0xAF251AF3B0F025B5,
    0xB564EF22EC7AECE5,
)
# Some strings of 1024 bytes or more collide under every base.
MAX_DEPTH = 1000

_MERGE_CHUNK_SIZE = 32
_VERIFY_BATCH_SIZE = 4096


def powers_of(base: int, count: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** count`` modulo 2 ** 64."""
    return np.cumprod(np.full(count, base, np.uint64))


class PrefixHashes:
    """Compares suffixes of ``data`` by their first ``depth`` bytes. Each suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int, base: int) -> None:
        self._data, self._depth = data, depth
        self._powers = powers_of(base, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._sums[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of start offsets, using binary search on the hashes."""
        # A substring's sum is scaled by the power at its start offset. Cross-multiply to make both sides comparable.
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        start_diff = self._sums[left] * left_scale - self._sums[right] * right_scale
        ends = left.copy()
        gaps = right - left
        remaining = self._depth
        while remaining:
            step = (remaining + 1) // 2
            shifted_sums = self._sums[step:]
            ends += step * (
                shifted_sums[ends] * left_scale
                - shifted_sums[ends + gaps] * right_scale
                == start_diff
            )
            remaining -= step
        return ends - left

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix is less than or equal to the right one."""
        compare_offset = np.minimum(self.common_extension(left, right), self._depth - 1)
        return self._data[left + compare_offset] <= self._data[right + compare_offset]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Sequence[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket's suffixes by their first ``depth`` bytes and return the suffix array and LCP array.

    ``starts`` must be grouped by ``buckets``. Each LCP is with the previous suffix, or zero for the first in a bucket.
    """
    bounds = run_bounds(buckets)
    non_first = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
    for base in bases:
        hashes = PrefixHashes(data, depth, base)
        suffixes = _merge_sort(hashes, starts, bounds)
        lcp = np.zeros(len(starts), np.int64)
        lcp[non_first] = hashes.common_extension(
            suffixes[non_first - 1], suffixes[non_first]
        )
        if _verify_suffix_order(
            data, depth, suffixes[non_first - 1], suffixes[non_first], lcp[non_first]
        ):
            return suffixes, lcp
    raise RuntimeError("the prefix hashes collided under every base")


def _merge_sort(
    hashes: PrefixHashes, starts: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized across all buckets."""
    suffixes = starts
    bucket_starts = bounds[:-1]
    bucket_ends = bounds[1:]
    width = 1
    while (is_unsorted := bucket_ends - bucket_starts > width).any():
        bucket_starts = bucket_starts[is_unsorted]
        bucket_ends = bucket_ends[is_unsorted]
        n_merges = (bucket_ends - bucket_starts + width - 1) // (2 * width)
        low = np.repeat(bucket_starts, n_merges) + 2 * width * concat_ranges(
            np.zeros_like(n_merges), n_merges
        )
        high = np.minimum(low + 2 * width, np.repeat(bucket_ends, n_merges))
        suffixes = _merge_runs(hashes, suffixes, low, low + width, high)
        width *= 2
    return suffixes


def _merge_runs(
    hashes: PrefixHashes,
    suffixes: np.ndarray,
    low: np.ndarray,
    middle: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Merge each run ``low:middle`` with ``middle:high``.

    Long merges are split into short output chunks, and all chunks advance together by one suffix per iteration.
    """
    n_chunks = -((low - high) // _MERGE_CHUNK_SIZE)
    low, middle, high = (np.repeat(bound, n_chunks) for bound in (low, middle, high))
    offsets = _MERGE_CHUNK_SIZE * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    left = low + _find_merge_splits(hashes, suffixes, low, middle, high, offsets)
    target = low + offsets
    right = middle + target - left
    merged = suffixes.copy()
    for _ in range(_MERGE_CHUNK_SIZE):
        take_left = left < middle
        to_compare = np.flatnonzero(take_left & (right < high))
        take_left[to_compare] = hashes.in_order(
            suffixes[left[to_compare]], suffixes[right[to_compare]]
        )
        merged[target] = suffixes[np.where(take_left, left, right)]
        left, right, target = left + take_left, right + ~take_left, target + 1
        active = np.flatnonzero(target < high)
        if not len(active):
            break
        if len(active) < len(target):
            left, right, target, middle, high = (
                values[active] for values in (left, right, target, middle, high)
            )
    return merged


def _find_merge_splits(
    hashes: PrefixHashes,
    suffixes: np.ndarray,
    low: np.ndarray,
    middle: np.ndarray,
    high: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return how many suffixes before each output offset come from the left run, using binary search."""
    lower = np.maximum(0, offsets - (high - middle))
    upper = np.minimum(offsets, middle - low)
    while len(active := np.flatnonzero(lower < upper)):
        pivot = (lower[active] + upper[active]) // 2
        is_too_low = hashes.in_order(
            suffixes[low[active] + pivot],
            suffixes[middle[active] + offsets[active] - pivot - 1],
        )
        lower[active[is_too_low]] = pivot[is_too_low] + 1
        upper[active[~is_too_low]] = pivot[~is_too_low]
    return lower


def _verify_suffix_order(
    data: np.ndarray, depth: int, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check that adjacent suffixes have the given LCP and are strictly ascending, with ties ordered by start offset.

    Strict ordering also proves that no hash collision caused a merge to duplicate one suffix and drop another.
    """
    windows = sliding_window_view(data, depth)
    for start in range(0, len(left), _VERIFY_BATCH_SIZE):
        a, b, batch_lcp = (
            values[start : start + _VERIFY_BATCH_SIZE] for values in (left, right, lcp)
        )
        first_diff = (windows[a] != windows[b]).argmax(axis=1)
        byte_a = data[a + first_diff]
        byte_b = data[b + first_diff]
        is_valid = np.where(
            byte_a == byte_b,
            (batch_lcp == depth) & (a < b),
            (batch_lcp == first_diff) & (byte_a < byte_b),
        )
        if not is_valid.all():
            return False
    return True
