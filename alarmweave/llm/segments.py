"""Apply per-word transformations to text batches, processing each distinct word once.

Texts are split into *segments* at configured byte-pair boundaries. Arrow deduplicates each batch's segments, and
Python converts only those missing from the worker's cache, typically a few percent of natural-language text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from alarmweave.llm.arrays import to_binary_array, flatten_bytes

MAX_CACHE_BYTES = 64 << 20
_ENTRY_OVERHEAD = 120


def build_split_table(
    left_bytes: Iterable[int], right_bytes: Iterable[int]
) -> np.ndarray:
    """Build a lookup table that allows a split between any byte in ``left_bytes`` and any byte in ``right_bytes``."""
    split_table = np.zeros((256, 256), bool)
    split_table[np.ix_(list(left_bytes), list(right_bytes))] = True
    return split_table


def build_word_split_table() -> np.ndarray:
    """Build a lookup table that splits before every non-alphanumeric ASCII character."""
    return build_split_table(
        range(256), (byte for byte in range(128) if not chr(byte).isalnum())
    )


class Segments(NamedTuple):
    """Dictionary-encoded segment results. Text ``i`` maps to ``results[choice[bounds[i] : bounds[i + 1]]]``."""

    results: list[bytes]
    choice: np.ndarray
    bounds: np.ndarray

    def concatenated(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated segment results and the byte offsets of the text boundaries."""
        data, offsets = flatten_bytes(
            pa.array(self.results, pa.large_binary()).take(self.choice)
        )
        return data, offsets[self.bounds]


class SegmentMapper:
    """Maps segments to bytes in bulk using ``convert_batch`` and stores the results in a size-limited cache."""

    def __init__(
        self,
        split_table: np.ndarray,
        convert_batch: Callable[[list[str]], Iterable[bytes]],
    ) -> None:
        self._cuts = split_table.ravel()
        self._convert = convert_batch
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def __call__(self, texts: pa.Array) -> Segments:
        data, offsets = flatten_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._cuts[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        encoded = to_binary_array(data, starts).dictionary_encode()
        distinct_segments = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return Segments(
            self._results(distinct_segments),
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    def _results(self, segments: list[bytes]) -> list[bytes]:
        if self._memo_bytes > MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        results = list(map(self._memo.get, segments))
        uncached_indices = [i for i, result in enumerate(results) if result is None]
        converted = self._convert(
            [segments[i].decode(errors="replace") for i in uncached_indices]
        )
        for i, result in zip(uncached_indices, converted, strict=True):
            results[i] = self._memo[segments[i]] = result
            self._memo_bytes += len(segments[i]) + len(result) + _ENTRY_OVERHEAD
        return results
