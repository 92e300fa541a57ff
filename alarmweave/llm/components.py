"""Connected components over 64-bit node ids, using repeated per-partition graph contraction.

Each task contracts a bounded range partition of the edges into trees. Trees that share a node are connected through
their roots, and the contracted graph is solved recursively until its edges fit in a single partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.scratch import materialize, materialize_with_count, release

LINKS_PER_TASK = 500_000


class UnionFind:
    """Vectorized union-find over ``0 .. size - 1``. ``roots`` maps each node to the smallest node in its component."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def label_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Replace the ``label`` of each unique ``node`` with the smallest label in its connected component.

    ``edges`` has the columns ``node`` and ``other``. Ids should be hashes: with randomly ordered ids, even a long
    chain shrinks by a constant fraction in each contraction.
    """
    roots = _find_component_roots(edges, links_per_task)
    members = materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    labels = materialize(
        members.groupBy("root").agg(
            F.min("label").alias("label"), F.count("*").alias("n_rows")
        )
    )
    member_structs = members.select(
        "root", F.struct(*nodes.drop("label").columns).alias("member")
    )
    return join_summary_with_salting(
        member_structs, labels, "root", spread=["member.node"]
    ).select("member.*", "label")


def _find_component_roots(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the smallest node in its component."""
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    materialized_edges, n_edges = materialize_with_count(oriented_edges)
    n_partitions = math.ceil(n_edges / links_per_task)
    if n_partitions <= 1:
        return materialize(
            materialized_edges.coalesce(1).mapInArrow(
                _contract_links, "node long, root long"
            )
        )
    # Range partitioning co-locates a node's edges so the graph shrinks, but can still split a high-degree node.
    partitioned_edges = materialized_edges.distinct().repartitionByRange(
        n_partitions, "node", "other"
    )
    trees = materialize(
        partitioned_edges.mapInArrow(_contract_links, "node long, root long")
    )
    release(materialized_edges)
    parents = materialize(trees.groupBy("node").agg(F.min("root").alias("parent")))
    contracted_edges = (
        trees.join(parents, "node")
        .filter(F.col("root") != F.col("parent"))
        .select("root", "parent")
        .distinct()
    )
    contracted_roots = _find_component_roots(
        contracted_edges.toDF("node", "other"), links_per_task
    )
    # Salt the join to handle skew: a high-degree node is the parent of all its neighbours across partitions.
    child_counts = parents.groupBy("parent").agg(F.count("*").alias("n_rows"))
    parent_summary = materialize(
        child_counts.join(contracted_roots.toDF("parent", "root"), "parent", "left")
    )
    joined = join_summary_with_salting(
        parents, parent_summary, "parent", spread=["node"]
    )
    roots = materialize(
        joined.select("node", F.coalesce("root", "parent").alias("root"))
    )
    release(trees, parents, contracted_roots, parent_summary)
    return roots


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.link(*node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[union_find.roots]})
