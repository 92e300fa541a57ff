"""Pack the candidate causal edges of each alarm onset into array blocks for expectation-maximization (EM).

Codes are indexed from 0. An onset is encoded as one integer (``mark``) from its second and its code. An edge is
encoded as one integer from its effect, scope and cause. A *block* is one row covering thousands of onsets:

``edges``                        the edge IDs in the block, sorted ascending
``n_preceded``, ``n_followed``   per edge, the number of onsets shortly preceded, and followed, by its cause
``claims``                       per onset, the indices into ``edges`` of its candidate causes (preceding codes)
``n_claims``                     per onset, the number of candidate causes
``backgrounds``, ``rates``       per background scope and onset, the index into ``edges`` and the background rate

The last four are read in every EM iteration, so they are stored as raw NumPy buffers to avoid deserialization.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAME_EQUIPMENT_SCOPE = "same_equipment"
UPLINK_SCOPE = "uplink"
NEIGHBOUR_SCOPES = (SAME_EQUIPMENT_SCOPE, UPLINK_SCOPE)
BACKGROUND_SCOPES = ("network_activity", "code_activity")
SCOPES = (*NEIGHBOUR_SCOPES, *BACKGROUND_SCOPES)

# Approximate number of entries per block, counting each onset's background terms and nearby onsets.
BLOCK_SIZE = 2**16
BLOCK_SCHEMA = """
    edges array<bigint>, n_preceded array<bigint>, n_followed array<bigint>,
    claims binary, n_claims binary, backgrounds binary, rates binary"""


def encode_onset(second: Column, code: Column, n_codes: int) -> Column:
    """Encode an onset's second and code index as a single integer."""
    return second * n_codes + code


def decode_edge(edge_id: Column, n_codes: int) -> dict[str, Column]:
    """Decode an edge ID into its ``cause`` and ``effect`` code indices and its ``scope``."""
    effect_and_scope = F.floor(edge_id / n_codes)
    scope = F.lit(list(SCOPES))[(effect_and_scope % len(SCOPES)).cast("int")]
    return {
        "cause": edge_id % n_codes,
        "effect": F.floor(effect_and_scope / len(SCOPES)),
        "scope": scope,
    }


def build_candidate_blocks(
    neighbourhoods: DataFrame, n_codes: int, max_lag: int
) -> DataFrame:
    """Build blocks of candidate causes, allowing up to ``max_lag`` seconds between cause and effect.

    Each row of ``neighbourhoods`` has an ``own`` array of onsets, each with its ``mark`` and both background
    rates, and an array of encoded nearby onsets for each neighbour scope.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_candidate_blocks(batch, n_codes, max_lag)

    neighbour_arrays = (
        F.coalesce(scope, F.array()).alias(scope) for scope in NEIGHBOUR_SCOPES
    )
    return neighbourhoods.select("own", *neighbour_arrays).mapInArrow(
        pack_batches, BLOCK_SCHEMA
    )


def compute_expected_counts(
    blocks: DataFrame, edge_ids: np.ndarray, strengths: np.ndarray
) -> np.ndarray:
    """Return the expected number of onsets attributed to each edge (the E-step).

    Each onset is split among its candidate edges in proportion to their weights. ``edge_ids`` must be sorted ascending.
    """
    model = blocks.sparkSession.sparkContext.broadcast((edge_ids, strengths))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model_edges, weights = model.value
        counts = np.zeros(len(model_edges))
        for batch in batches:
            for block_edges, *buffers in zip(*batch.columns):
                # Edges whose cause only ever follows the effect are not in the model. They add 0, so any index is safe.
                indices = np.searchsorted(
                    model_edges, block_edges.values.to_numpy()
                ).clip(max=len(model_edges) - 1)
                np.add.at(
                    counts,
                    indices,
                    _block_expected_counts(
                        weights[indices], *(buf.as_buffer() for buf in buffers)
                    ),
                )
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"slot": indices, "credit": counts[indices]})

    sums = (
        blocks.select("edges", "claims", "n_claims", "backgrounds", "rates")
        .mapInArrow(compute_partial_sums, "slot bigint, credit double")
        .groupBy("slot")
        .agg(F.sum("credit").alias("credit"))
        .toArrow()
    )
    model.destroy()
    return np.bincount(
        sums["slot"].to_numpy(), sums["credit"].to_numpy(), len(edge_ids)
    ).astype(float)


def _iter_candidate_blocks(
    batch: pa.RecordBatch, n_codes: int, max_lag: int
) -> Iterator[pa.RecordBatch]:
    onsets = batch["own"].flatten()
    parent_rows = batch["own"].value_parent_indices().to_numpy()
    seconds, effects = np.divmod(onsets.field("mark").to_numpy(), n_codes)
    rates = np.stack([onsets.field(name).to_numpy() for name in BACKGROUND_SCOPES])
    offsets = {scope: batch[scope].offsets.to_numpy() for scope in NEIGHBOUR_SCOPES}
    sizes = {scope: np.diff(offsets[scope])[parent_rows] for scope in NEIGHBOUR_SCOPES}

    def encode_edge(
        effect: np.ndarray, scope: str, cause: np.ndarray | int
    ) -> np.ndarray:
        return (effect * len(SCOPES) + SCOPES.index(scope)) * n_codes + cause

    def gather_neighbours(
        onset_idx: np.ndarray, scope: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a key and a lag per onset-neighbour pair. Keys encode onset position, scope and neighbour code."""
        counts = sizes[scope][onset_idx]
        shifts = np.repeat(
            offsets[scope][parent_rows[onset_idx]] - (np.cumsum(counts) - counts),
            counts,
        )
        encoded = batch[scope].values.to_numpy()[shifts + np.arange(len(shifts))]
        nearby_seconds = encoded // n_codes
        keys = (
            np.repeat(encode_edge(np.arange(len(onset_idx)), scope, 0), counts)
            + encoded
            - nearby_seconds * n_codes
        )
        return keys, nearby_seconds - np.repeat(seconds[onset_idx], counts)

    def deduplicate_edges(
        onset_idx: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys.sort()
        keys = keys[np.diff(keys, prepend=-1) > 0]
        positions = keys // (len(SCOPES) * n_codes)
        return positions, keys + (effects[onset_idx][positions] - positions) * (
            len(SCOPES) * n_codes
        )

    # Onsets with the same code share edges, so sort by code to pack them into the same blocks.
    order = np.argsort(effects)
    block_ids = (
        np.cumsum((sum(sizes.values()) + len(BACKGROUND_SCOPES))[order]) // BLOCK_SIZE
    )
    for onset_idx in np.split(order, np.flatnonzero(np.diff(block_ids)) + 1):
        keys, lags = map(
            np.concatenate,
            zip(*(gather_neighbours(onset_idx, scope) for scope in NEIGHBOUR_SCOPES)),
        )
        onset_positions, preceding = deduplicate_edges(
            onset_idx, keys[(lags < 0) & (lags >= -max_lag)]
        )
        _, following = deduplicate_edges(
            onset_idx, keys[(lags > 0) & (lags <= max_lag)]
        )
        background_edges = [
            encode_edge(effects[onset_idx], scope, effects[onset_idx])
            for scope in BACKGROUND_SCOPES
        ]
        edges, edge_idx = np.unique(
            np.concatenate([preceding, following, *background_edges]),
            return_inverse=True,
        )
        edge_idx = edge_idx.astype(np.min_scalar_type(len(edges)))
        cause_idx, following_idx, background_idx = np.split(
            edge_idx, [len(preceding), len(preceding) + len(following)]
        )
        scales = rates[:, onset_idx].ravel()
        block = {
            "edges": edges,
            "n_preceded": np.bincount(
                np.concatenate([cause_idx, background_idx[scales > 0]]),
                minlength=len(edges),
            ),
            "n_followed": np.bincount(following_idx, minlength=len(edges)),
            "claims": cause_idx.tobytes(),
            "n_claims": np.bincount(onset_positions, minlength=len(onset_idx))
            .astype(np.int32)
            .tobytes(),
            "backgrounds": background_idx.tobytes(),
            "rates": scales.tobytes(),
        }
        yield pa.record_batch({name: [value] for name, value in block.items()})


def _block_expected_counts(
    strengths: np.ndarray,
    causes: pa.Buffer,
    n_causes: pa.Buffer,
    backgrounds: pa.Buffer,
    rates: pa.Buffer,
) -> np.ndarray:
    """Return the expected onset count for each edge in one block, given the edges' ``strengths``."""
    cause_idx, background_idx = (
        np.frombuffer(buf, np.min_scalar_type(len(strengths)))
        for buf in (causes, backgrounds)
    )
    counts = np.frombuffer(n_causes, np.int32)
    positions = np.arange(len(counts))
    onset_idx = np.concatenate(
        [np.repeat(positions, counts), np.tile(positions, len(BACKGROUND_SCOPES))]
    )
    weights = np.concatenate(
        [strengths[cause_idx], strengths[background_idx] * np.frombuffer(rates)]
    )
    responsibilities = weights / np.bincount(onset_idx, weights)[onset_idx]
    return np.bincount(
        np.concatenate([cause_idx, background_idx]), responsibilities, len(strengths)
    )
