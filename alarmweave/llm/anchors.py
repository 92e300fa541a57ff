"""Content-defined anchors for grouping identical text windows (Schleimer et al., "Winnowing", 2003).

A window's anchor is its fixed-length substring with the smallest hash, taking the leftmost on a tie. Identical
windows have the same anchor at the same offset. Consecutive windows usually share an anchor, so each such run
(a *stretch*) is stored as a single row. A stretch whose anchor is unique contains no duplicate windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from alarmweave.llm.arrays import flatten_bytes
from alarmweave.llm.suffix_sort import HASH_BASES, powers_of

# Windows are hashed in blocks that fit in the CPU cache and whose positions fit in the low bits of a hash.
_POSITION_BITS = 16
_WINDOWS_PER_BLOCK = 1 << 15


class AnchorFinder:
    """Finds the stretches of all ``window_bytes`` long windows that lie within one text."""

    def __init__(self, window_bytes: int, anchor_bytes: int) -> None:
        self._window_bytes = window_bytes
        self._anchor_bytes = anchor_bytes
        size = _WINDOWS_PER_BLOCK + window_bytes
        self._powers = powers_of(HASH_BASES[0], size)
        self._inverse_powers = powers_of(
            pow(HASH_BASES[0], -1, 1 << 64), size
        ) * np.uint64(HASH_BASES[1])
        self._places = np.arange(size, dtype=np.uint64)

    def stretches(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each stretch's ``row`` index, ``anchor`` hash, first window ``start``, ``n_windows`` and
        ``lead`` (the offset from that start to the anchor)."""
        data, offsets = flatten_bytes(texts)
        blocks = [(np.zeros(0, np.int64),) * 3, *self._blocks(data)]
        starts, positions, anchor_hashes = map(np.concatenate, zip(*blocks))
        is_new_anchor = np.diff(positions, prepend=-1) != 0
        starts, positions, anchor_hashes = (
            starts[is_new_anchor],
            positions[is_new_anchor],
            anchor_hashes[is_new_anchor],
        )
        ends = np.append(starts, len(data) - self._window_bytes + 1)[1:]
        # The texts were scanned as one buffer, so drop windows that cross a text boundary.
        rows = np.searchsorted(offsets, positions, side="right") - 1
        starts, ends = np.maximum(starts, offsets[rows]), np.minimum(
            ends, offsets[rows + 1] - self._window_bytes + 1
        )
        span_columns = {
            "start": starts - offsets[rows],
            "n_windows": ends - starts,
            "lead": positions - starts,
        }
        columns = {"row": rows, "anchor": anchor_hashes} | {
            name: values.astype(np.int32) for name, values in span_columns.items()
        }
        return {name: values[ends > starts] for name, values in columns.items()}

    def _blocks(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block, yield the window starts, anchor positions and anchor hashes where the anchor changes."""
        anchor_bytes = self._anchor_bytes
        n_candidates = self._window_bytes - self._anchor_bytes + 1
        position_mask = np.uint64((1 << _POSITION_BITS) - 1)
        for block_start in range(
            0, len(data) - self._window_bytes + 1, _WINDOWS_PER_BLOCK
        ):
            block = data[
                block_start : block_start + _WINDOWS_PER_BLOCK + self._window_bytes - 1
            ]
            prefix_sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(self._powers[: len(block)] * block, out=prefix_sums[1:])
            hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
            hashes *= self._inverse_powers[: len(hashes)]
            rolling_min = (hashes & ~position_mask) | self._places[: len(hashes)]
            width = 1
            while width < n_candidates:
                step = min(width, n_candidates - width)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                width = width + step
            change_indices = np.append(
                0, np.flatnonzero(rolling_min[1:] != rolling_min[:-1]) + 1
            )
            positions = (rolling_min[change_indices] & position_mask).astype(np.int64)
            yield block_start + change_indices, block_start + positions, hashes[
                positions
            ].view(np.int64)
