"""Detect near-duplicate embeddings with E8 lattice hashing and exact cosine similarity verification.

Identical vectors are deduplicated first. Each distinct vector is then hashed to its home and probe cells in every hash
table (:mod:`e8`), large cells are split into tiles, and each tile is verified with a single matrix multiplication.
A pair can collide in several cells but is counted only in the first. This lets tasks emit link counts and a spanning
forest, so the list of pairs is never materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmweave.llm.arrays import run_bounds, rebatch_by_key
from alarmweave.llm.components import UnionFind, label_components
from alarmweave.llm.e8 import LatticeHash
from alarmweave.llm.rows import content_digest
from alarmweave.llm.runtime import workspace
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.operators.tiling import assign_self_join_tiles
from alarmweave.scratch import materialize

_MEMBER_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CosineRule:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, regardless of input size. ``block_rows``
    limits the tile size, and ``tables_per_pass`` limits how many copies of the vectors are on disk at once. Neither
    affects which links are found.
    """

    threshold: float = 0.9
    recall: float = 0.98
    chance_meetings: int = 256
    block_rows: int = 512
    tables_per_pass: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and recall strictly between 0 and 1"
            )


def embedding_components(
    vectors: DataFrame, rule: CosineRule = CosineRule()
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. ``component_id`` is the smallest
    id in the component, and ``kept`` is true for rows with that id.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, have no links. Vectors of
    different dimensions are never linked. Rows with a duplicate or null id are matched on their own vector, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty input
    produces an empty result.
    """
    digest = content_digest(F.col("embedding").cast("string")).alias("digest")
    valid_df = vectors.filter(_is_finite_nonzero("embedding")).select(
        "vec_id", "embedding", digest
    )
    lattice = LatticeHash.tuned(
        vectors.count(), rule.threshold, rule.recall, rule.chance_meetings
    )
    with workspace(vectors.sparkSession) as persist_result:
        distinct_df = materialize(
            valid_df.groupBy("digest", "embedding")
            .agg(F.min("vec_id").alias("label"), F.count("*").alias("n_rows"))
            .withColumns(
                {
                    "node": F.xxhash64(F.monotonically_increasing_id()),
                    "cells": _hash_to_cells("embedding", lattice),
                }
            )
        )
        links = _find_similar_vectors(distinct_df, lattice, rule)
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_others"))
        nodes = (
            distinct_df.drop("embedding", "cells")
            .join(link_counts, "node", "left")
            .fillna(0, "n_others")
        )
        components = persist_result(
            label_components(nodes, links.filter(F.col("node") != F.col("other")))
        )
    labelled_df = join_summary_with_salting(
        valid_df.drop("embedding"), components, "digest", spread=["vec_id"]
    ).select(
        "vec_id",
        (F.col("n_others") + F.col("n_rows") - 1).alias("n_links"),
        F.col("label").alias("component_id"),
    )
    invalid_df = vectors.filter(~_is_finite_nonzero("embedding")).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return labelled_df.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    # Spark orders NaN above infinity, and a null makes the whole predicate null.
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda value: value != 0), F.lit(False)
    )


def _hash_to_cells(vector_col: str, lattice: LatticeHash) -> Column:
    """Return an array of the vector's home cell followed by its probe cells, for each hash table in order."""

    @F.arrow_udf("array<long>")
    def compute_cells(vectors: pa.Array) -> pa.Array:
        cells = np.zeros((len(vectors), lattice.n_cells), np.int64)
        for rows, unit_vectors in _unit_vectors(vectors):
            cells[rows] = np.hstack(
                [
                    lattice.cells(unit_vectors, table)
                    for table in range(lattice.n_tables)
                ]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1, dtype=np.int32) * cells.shape[1], cells.ravel()
        )

    return compute_cells(vector_col)


def _find_similar_vectors(
    distinct_df: DataFrame, lattice: LatticeHash, rule: CosineRule
) -> DataFrame:
    """Return rows of a ``node``, a partial ``n_links`` count and an ``other`` node in the same component."""
    cells_per_table = lattice.n_blocks + 1

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", _MEMBER_BATCH_SIZE):
            for rows, unit_vectors in _unit_vectors(batch["embedding"]):
                yield _find_links(
                    batch.drop_columns("embedding").take(rows),
                    unit_vectors,
                    lattice,
                    rule.threshold,
                )

    cell_members = distinct_df.select(
        "node", "n_rows", "embedding", F.posexplode("cells").alias("place", "cell")
    )
    tiles = assign_self_join_tiles(
        cell_members, ["cell"], "node", rule.block_rows
    ).select(
        F.xxhash64("cell", "_tile").alias("tile"),
        F.col("_side").alias("side"),
        F.floor(F.col("place") / cells_per_table).alias("table"),
        (F.col("place") % cells_per_table == 0).alias("is_home"),
        "node",
        "n_rows",
        "embedding",
    )
    pass_results = []
    for tables in batched(range(lattice.n_tables), rule.tables_per_pass):
        by_tile = (
            tiles.filter(F.col("table").isin(*tables))
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        pass_results.append(
            materialize(
                by_tile.mapInArrow(
                    verify_candidates, "node long, other long, n_links long"
                )
            )
        )
    return reduce(DataFrame.union, pass_results)


def _unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized float64 vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_links(
    batch: pa.RecordBatch,
    unit_vectors: np.ndarray,
    lattice: LatticeHash,
    threshold: float,
) -> pa.RecordBatch:
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.column_names
    }
    nodes = columns["node"]
    weights = columns["n_rows"]
    src, dst = _find_close_pairs(
        unit_vectors, columns["tile"], columns["is_home"], threshold
    )
    is_valid_pair = (columns["side"][src] + columns["side"][dst] == 0) & (src != dst)
    src, dst = _deduplicate_pairs(
        src[is_valid_pair],
        dst[is_valid_pair],
        unit_vectors,
        columns["table"],
        nodes,
        lattice,
    )
    forest = UnionFind(len(nodes))
    forest.link(src, dst)
    n_links = np.bincount(src, weights[dst], len(nodes)) + np.bincount(
        dst, weights[src], len(nodes)
    )
    links = pa.record_batch(
        {
            "node": nodes,
            "other": nodes[forest.roots],
            "n_links": n_links.astype(np.int64),
        }
    )
    return links.filter(n_links > 0)


def _find_close_pairs(
    unit_vectors: np.ndarray, tiles: np.ndarray, is_home: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a 2 x N array of index pairs that share a tile and have a cosine similarity of at least ``threshold``.

    The first vector of each pair is in its home cell.
    """
    pairs = [np.zeros((2, 0), np.int32)]
    for start, end in pairwise(run_bounds(tiles).tolist()):
        if end - start > 1:
            home_rows = start + np.flatnonzero(is_home[start:end])
            src, dst = np.nonzero(
                unit_vectors[home_rows] @ unit_vectors[start:end].T >= threshold
            )
            pairs.append(np.array([home_rows[src], start + dst], np.int32))
    return np.concatenate(pairs, axis=1)


def _deduplicate_pairs(
    src: np.ndarray,
    dst: np.ndarray,
    unit_vectors: np.ndarray,
    tables: np.ndarray,
    nodes: np.ndarray,
    lattice: LatticeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier hash table.

    A pair that collides in both vectors' home cells is kept only in the home cell of the smaller node id.
    """
    for table in range(tables.max() + 1):
        is_paired = np.zeros(len(unit_vectors), bool)
        is_paired[src] = is_paired[dst] = True
        if not (is_paired & (tables >= table)).any():
            break
        cells = np.zeros((lattice.n_blocks + 1, len(unit_vectors)), np.int64)
        cells[:, is_paired] = lattice.cells(unit_vectors[is_paired], table).T
        dst_in_src_home = (cells[:, dst] == cells[0, src]).any(axis=0)
        src_in_dst_home = (cells[:, src] == cells[0, dst]).any(axis=0)
        collided_earlier = (table < tables[src]) & (dst_in_src_home | src_in_dst_home)
        counted_in_dst_home = (
            (table == tables[src]) & src_in_dst_home & (nodes[dst] < nodes[src])
        )
        src = src[~(collided_earlier | counted_in_dst_home)]
        dst = dst[~(collided_earlier | counted_in_dst_home)]
    return src, dst
