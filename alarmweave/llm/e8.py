"""Locality-sensitive hashing of unit vectors using the E8 lattice.

Each hash table projects a unit vector onto a few blocks of eight Gaussian directions and decodes each block to its
nearest lattice point. Together these points identify the vector's *home* cell. The vector also *probes* one
neighbouring cell per block, across the nearest of the 240 facets. Two vectors collide if one's home cell is among the
other's cells (Jegou et al., "Query-Adaptive Locality Sensitive Hashing", 2008; Lv et al., "Multi-Probe LSH", 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Candidate cell sizes, expressed as the standard deviation (in lattice units) of each projected difference between
# two vectors at the similarity threshold.
GAPS_AT_THRESHOLD = np.geomspace(0.14, 0.26, 12)
# Candidate block counts per table. A single block would put too many vectors in the few cells near the origin.
BLOCK_COUNTS = range(2, 17)
_NUM_TRIALS = 8000
# Vectors and directions are quantized to this many steps per unit. This makes their dot products exact, so a
# vector hashes to the same cells on every machine and in every batch.
_VECTOR_STEPS = 1 << 20
_DIRECTION_STEPS = 1 << 10


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional row, choosing between D8 and D8 + 1/2 (Conway, Sloane)."""
    integer_points = _nearest_d8_points(points)
    half_integer_points = _nearest_d8_points(points - 0.5) + 0.5
    is_integer_closer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer_points, half_integer_points)


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_sum_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_sum_rows] - rounded[odd_sum_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_sum_rows, max_error_dims] += np.copysign(
        1, errors[np.arange(len(odd_sum_rows)), max_error_dims]
    )
    return rounded


def nearest_facets(residuals: np.ndarray) -> np.ndarray:
    """For each residual from a lattice point, return the offset to the closest of that point's 240 neighbours.

    An offset has either two coordinates of 1 or -1, or eight of 1/2 or -1/2 with an even number of minus signs.
    """
    rows = np.arange(len(residuals))[:, None]
    signs = np.copysign(1, residuals)
    magnitude_order = np.abs(residuals).argsort(axis=1, kind="stable")
    integer_offsets = np.zeros_like(residuals)
    half_integer_offsets = signs / 2
    integer_offsets[rows, magnitude_order[:, -2:]] = signs[
        rows, magnitude_order[:, -2:]
    ]
    half_integer_offsets[rows, magnitude_order[:, :1]] *= signs.prod(
        axis=1, keepdims=True
    )
    return np.where(
        (((integer_offsets - half_integer_offsets) * residuals).sum(axis=1) >= 0)[
            :, None
        ],
        integer_offsets,
        half_integer_offsets,
    )


class BlockCollisionRates(NamedTuple):
    """Per-block probabilities that two vectors decode to the ``same`` point or collide only by probe (``bridging``)."""

    same: float
    bridging: float

    @classmethod
    def simulated(cls, scale: float, cosine: float) -> BlockCollisionRates:
        """Estimate the rates by simulating random pairs, since the projections depend only on the angle."""
        rng = np.random.default_rng(0)
        base, noise = rng.standard_normal((2, _NUM_TRIALS, 8))
        shifts = rng.uniform(0, 2, (_NUM_TRIALS, 8))
        a, b = (
            projection * scale + shifts
            for projection in (base, cosine * base + math.sqrt(1 - cosine**2) * noise)
        )
        home_a = nearest_e8_points(a)
        home_b = nearest_e8_points(b)
        offset = home_b - home_a
        is_probe_hit = (nearest_facets(a - home_a) == offset).all(axis=1) | (
            nearest_facets(b - home_b) == -offset
        ).all(axis=1)
        return cls(
            max(1, np.count_nonzero(~offset.any(axis=1))) / _NUM_TRIALS,
            float(is_probe_hit.mean()),
        )

    def meeting_rate(self, n_blocks: int) -> float:
        """Return the per-table collision probability: all blocks match, at most one of them through a probe."""
        return self.same ** (n_blocks - 1) * (self.same + n_blocks * self.bridging)


@dataclass(frozen=True)
class LatticeHash:
    """LSH with ``n_tables`` independent tables of ``n_blocks`` blocks each. A larger ``scale`` gives smaller cells."""

    n_tables: int
    n_blocks: int
    scale: float
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_vectors: int, threshold: float, recall: float, max_false_positives: int
    ) -> LatticeHash:
        """Choose parameters that achieve ``recall`` at the cosine ``threshold``, and higher recall for closer pairs.

        Each cell size gets enough blocks to limit a vector's expected collisions with unrelated vectors to
        ``max_false_positives`` per table, and enough tables to reach the recall. The configuration with the fewest
        cells per vector is selected.
        """

        def generate_candidates() -> Iterator[tuple[float, LatticeHash]]:
            for scale in (
                GAPS_AT_THRESHOLD / math.sqrt(2 - 2 * min(threshold, 0.9999))
            ).tolist():
                similar_rates = BlockCollisionRates.simulated(scale, threshold)
                unrelated_rates = BlockCollisionRates.simulated(scale, 0.0)
                for n_blocks in BLOCK_COUNTS:
                    n_tables = math.ceil(
                        math.log1p(-recall)
                        / math.log1p(-min(similar_rates.meeting_rate(n_blocks), recall))
                    )
                    excess_collisions = max(
                        0,
                        n_vectors * unrelated_rates.meeting_rate(n_blocks)
                        - max_false_positives,
                    )
                    yield excess_collisions, cls(n_tables, n_blocks, scale)

        return min(
            generate_candidates(),
            key=lambda candidate: (
                candidate[0],
                candidate[1].n_cells,
                -candidate[1].scale,
            ),
        )[1]

    @property
    def n_cells(self) -> int:
        """The number of cells each vector hashes to across all tables."""
        return self.n_tables * (self.n_blocks + 1)

    def cells(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return each unit vector's 64-bit cell ids in one table: its home cell followed by its probes."""
        n_dimensions = unit_vectors.shape[1]
        rng = np.random.default_rng([self.seed, table_index, n_dimensions])
        directions = np.rint(
            rng.standard_normal((n_dimensions, 8 * self.n_blocks)) * _DIRECTION_STEPS
        )
        projected = (
            np.rint(unit_vectors * _VECTOR_STEPS)
            @ directions
            / (_VECTOR_STEPS * _DIRECTION_STEPS)
        )
        return self._decode(projected, table_index) + rng.integers(1 << 62)

    def _decode(self, projected: np.ndarray, table_index: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_index, 0, 1])
        # E8 has period 2 along every axis, so this shift places the origin uniformly within a cell.
        points = (
            projected * self.scale + rng.uniform(0, 2, 8 * self.n_blocks)
        ).reshape(-1, 8)
        weights = rng.integers(-(1 << 63), 1 << 63, (self.n_blocks, 8))

        def hash_points(lattice_points: np.ndarray) -> np.ndarray:
            return (
                (2 * lattice_points).astype(np.int64).reshape(-1, self.n_blocks, 8)
                * weights
            ).sum(axis=2)

        # The hash is linear, so a neighbouring cell's hash is the home hash plus the hash of the offset.
        nearest_points = nearest_e8_points(points)
        home_hashes = hash_points(nearest_points).sum(axis=1, keepdims=True)
        return np.hstack(
            [
                home_hashes,
                home_hashes + hash_points(nearest_facets(points - nearest_points)),
            ]
        )
