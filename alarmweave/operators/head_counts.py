"""Exact intersection counts between sets of heads, for overlaps too small to detect with signatures.

With only a few thousand buckets, a constant fraction of all pairs share a head, so a join on individual heads
produces rows in proportion to the number of pairs. This module shuffles whole sets instead: both sides are
hash-partitioned into blocks, and each pair of blocks (a tile) is processed by its own task. The task builds an
inverted index from bucket to sets and counts how often each set occurs in the posting lists of a query's heads
(Li et al., "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008).

The cost is still O(queries * sets), but each task holds only two blocks and filters out incidental matches locally.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SETS = 2**18
QUERIES_PER_BATCH = 32
_EMPTY_POSTINGS = np.empty(0, np.int32)


def count_shared_heads(
    queries: DataFrame,
    sets: DataFrame,
    limit: int | None = None,
    block_size: int = BLOCK_SETS,
) -> DataFrame:
    """Match each query to the sets that share at least ``least`` of its heads (a per-query threshold of 1 or more).

    Both inputs have ``id`` and ``heads`` columns and are read twice. If ``limit`` is set, each block of sets returns
    only that many matches per query, by descending Jaccard similarity and then ``id``. The result is a superset of
    the global top ``limit``.

    Returns ``seeker`` (query ID), ``partner`` (matched set ID), ``seeker_heads`` and ``partner_heads`` (set sizes),
    and ``n_shared``.
    """
    n_queries = queries.count()
    parallelism = sets.sparkSession.sparkContext.defaultParallelism
    set_blocks = max(math.ceil(sets.count() / block_size), 1)
    min_query_blocks = min(
        math.ceil(parallelism / set_blocks), n_queries // QUERIES_PER_BATCH
    )
    query_blocks = max(math.ceil(n_queries / block_size), min_query_blocks, 1)

    def replicate(df: DataFrame, own_blocks: int, other_blocks: int) -> DataFrame:
        other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return df.select(
            "*",
            F.pmod(F.hash("id"), F.lit(own_blocks)).alias("own"),
            other_block_ids.alias("other"),
        )

    own, other = F.col("own"), F.col("other")
    probe_df = replicate(queries, query_blocks, set_blocks).select(
        "id", "heads", "least", own * set_blocks + other
    )
    build_df = replicate(sets, set_blocks, query_blocks).select(
        "id", "heads", F.lit(None), other * set_blocks + own
    )
    id_type = sets.schema["id"].dataType.simpleString()
    return (
        probe_df.filter(F.col("least").isNotNull())
        .union(build_df)
        .toDF("id", "heads", "least", "tile")
        .filter(F.size("heads") > 0)
        .repartitionById(query_blocks * set_blocks, "tile")
        .mapInArrow(
            lambda batches: _count_shared_heads_in_tile(list(batches), limit),
            f"seeker {id_type}, partner {id_type}, seeker_heads int, partner_heads int, n_shared int",
        )
    )


def _count_shared_heads_in_tile(
    batches: Sequence[pa.RecordBatch], limit: int | None
) -> Iterator[pa.RecordBatch]:
    if not batches:
        return
    tile = pa.Table.from_batches(batches)
    is_build_side = pc.field("least").is_null()
    sets = tile.filter(is_build_side).sort_by("id")
    if not len(sets):
        return
    ids = sets["id"].combine_chunks()
    sizes = pc.list_value_length(sets["heads"]).to_numpy()
    inverted_index = _build_inverted_index(
        pc.list_flatten(sets["heads"]).to_numpy(), sizes
    )

    def find_matches(
        heads: list[int], min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = np.concatenate(
            [inverted_index.get(head, _EMPTY_POSTINGS) for head in heads]
        )
        postings.sort()
        shifted = postings[min_overlap - 1 :]
        set_indices, overlaps = np.unique(
            shifted[shifted == postings[: len(shifted)]], return_counts=True
        )
        overlaps += min_overlap - 1
        if limit is None or len(set_indices) <= limit:
            return set_indices, overlaps
        top_k = _top_k_indices(
            overlaps / (len(heads) + sizes[set_indices] - overlaps), limit
        )
        return set_indices[top_k], overlaps[top_k]

    for batch in tile.filter(~is_build_side).to_batches(QUERIES_PER_BATCH):
        if matches := list(
            map(find_matches, batch["heads"].to_pylist(), batch["least"].to_pylist())
        ):
            query_indices = np.repeat(
                np.arange(len(matches)),
                [len(set_indices) for set_indices, _ in matches],
            )
            set_indices, overlaps = map(np.concatenate, zip(*matches))
            yield pa.record_batch(
                {
                    "seeker": batch["id"].take(query_indices),
                    "partner": ids.take(set_indices),
                    "seeker_heads": pc.list_value_length(batch["heads"]).take(
                        query_indices
                    ),
                    "partner_heads": sizes[set_indices],
                    "n_shared": overlaps.astype(np.int32),
                }
            )


def _build_inverted_index(
    heads: np.ndarray, sizes: np.ndarray
) -> Mapping[int, np.ndarray]:
    """Map each bucket to the indices of the sets that contain it. ``heads`` is the concatenation of all sets."""
    order = np.argsort(heads)
    buckets, starts = np.unique(heads[order], return_index=True)
    set_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    return dict(zip(buckets.tolist(), np.split(set_indices, starts[1:])))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the lowest index."""
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
