"""Cluster near-duplicate documents with an exact similarity join on their spot signatures.

Two sets can reach a Jaccard threshold only if their sizes are within that ratio (length filter) and their few rarest
signatures overlap (prefix filter). Fingerprints are therefore partitioned by length, in steps of that ratio, and
indexed by their prefix signatures in their own partition and the next. A *cell* is the blocking key: one such
signature in one partition.

To avoid an all-pairs comparison, each member of a cell is first compared only with the cell's leader, which connects
even a very large group of near duplicates. Only members still outside the cell's largest cluster are then compared
with the others, and only if both have enough signatures remaining to reach the threshold (the positional filter of
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmweave.llm.components import label_components
from alarmweave.llm.rows import content_digest
from alarmweave.llm.runtime import workspace
from alarmweave.llm.spotsigs import SIGNATURE_BYTES, SpotRule, SpotSigs, likeness
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.operators.tiling import tiled_join
from alarmweave.scratch import materialize

# Relax the bounds derived from the threshold by this margin so that rounding errors cannot drop a pair.
_ROUNDING_MARGIN = 1e-9


def spot_signature_classes(
    docs: DataFrame, threshold: float = 0.8, rule: SpotRule = SpotRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    Clusters are the connected components of pairs with a Jaccard similarity of at least ``threshold``. Null and empty
    texts form one cluster. Rows with a duplicate or null id are matched on their own text; ``class_id`` is null only
    if every id in the cluster is null. Other columns are ignored, and empty input produces empty output.
    """
    if not 0.01 <= threshold <= 1:
        raise ValueError("threshold must be between 0.01 and 1")
    fingerprint = (
        SpotSigs(docs.sparkSession, rule).fingerprint("text").alias("fingerprint")
    )
    with workspace(docs.sparkSession) as persist_result:
        hashed = materialize(
            docs.select("doc_id", fingerprint).withColumn(
                "digest", content_digest("fingerprint")
            )
        )
        signature_sets = materialize(
            hashed.groupBy("digest", "fingerprint")
            .agg(F.min("doc_id").alias("label"), F.count("*").alias("n_rows"))
            .withColumn("node", F.xxhash64(F.monotonically_increasing_id()))
        )
        min_ratio = threshold - _ROUNDING_MARGIN
        members = materialize(_cell_members(signature_sets, min_ratio))
        leader_edges = _verify_pairs(
            members.select("node", "leader"), signature_sets, threshold
        )
        other_edges = _verify_pairs(
            _find_candidate_pairs(members, signature_sets, leader_edges, min_ratio),
            signature_sets,
            threshold,
        )
        labelled = materialize(
            label_components(
                signature_sets.drop("fingerprint"), leader_edges.union(other_edges)
            )
        )
        clustered = join_summary_with_salting(
            hashed.drop("fingerprint"), labelled, "digest", spread=["doc_id"]
        )
        return persist_result(
            clustered.select("doc_id", F.col("label").alias("class_id"))
        )


def _cell_members(signature_sets: DataFrame, min_ratio: float) -> DataFrame:
    """Return ``cell``, ``node`` and the cell's ``leader`` for cells with more than one member.

    ``size`` is the node's signature count. ``n_left`` counts the cell's signature and those after it in frequency order.
    """
    size = F.col("size")
    non_empty = with_non_inlined_columns(
        signature_sets, size=(F.length("fingerprint") / SIGNATURE_BYTES).cast("int")
    ).filter(size > 0)
    signature = F.substring(
        "fingerprint", F.col("place") * SIGNATURE_BYTES + 1, SIGNATURE_BYTES
    ).alias("signature")
    postings = non_empty.withColumn(
        "place", F.explode(F.sequence(F.lit(0), size - 1))
    ).select("node", "size", signature)
    shared = materialize(
        postings.groupBy("signature")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    # Signatures unique to a set are its rarest. They count toward its prefix length but are not indexed.
    n_indexed = F.greatest(
        F.size("by_rarity") - F.ceil(size * min_ratio).cast("int") + 1, F.lit(0)
    )
    partition = F.floor(F.log(size) / -math.log(min_ratio))
    members = materialize(
        join_summary_with_salting(postings, shared, "signature", spread=["node"])
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_rows", "signature"))).alias(
                "by_rarity"
            )
        )
        .select(
            "*",
            F.posexplode(F.slice("by_rarity.signature", 1, n_indexed)).alias(
                "rank", "signature"
            ),
        )
        .select(
            "node",
            "size",
            "signature",
            (F.size("by_rarity") - F.col("rank")).alias("n_left"),
        )
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
        .select(
            "node", "size", "n_left", F.xxhash64("signature", "partition").alias("cell")
        )
    )
    cells = members.groupBy("cell").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_rows")
    )
    return join_summary_with_salting(
        members, materialize(cells.filter(F.col("n_rows") > 1)), "cell", spread=["node"]
    )


def _find_candidate_pairs(
    members: DataFrame, signature_sets: DataFrame, edges: DataFrame, min_ratio: float
) -> DataFrame:
    """Find pairs in a cell not yet connected by ``edges``, with at least one node outside its largest cluster."""
    clusters = label_components(
        signature_sets.select("node", F.col("node").alias("label")), edges
    )
    labelled = materialize(
        members.select("cell", "node", "size", "n_left").join(clusters, "node")
    )
    largest_clusters = materialize(
        labelled.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "label")).label.alias("main"),
            F.sum("count").alias("n_rows"),
        )
    )
    remaining = join_summary_with_salting(
        labelled, largest_clusters, "cell", spread=["node"]
    ).filter(F.col("label") != F.col("main"))
    pairs = tiled_join(
        materialize(remaining.select(labelled.columns)), labelled, ["cell"]
    )
    # This bound holds in the cell of a pair's rarest shared signature, and one cell is enough to find the pair.
    max_overlap = F.least("a.n_left", "b.n_left")
    can_match = max_overlap >= min_ratio * (
        F.col("a.size") + F.col("b.size") - max_overlap
    )
    return pairs.filter((F.col("a.label") != F.col("b.label")) & can_match).select(
        "a.node", "b.node"
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct ``pairs`` whose Jaccard similarity reaches ``threshold``, as ``node`` and ``other``."""
    ordered_pairs = pairs.toDF("a", "b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    distinct_pairs = materialize(
        ordered_pairs.filter(F.col("node") != F.col("other")).distinct()
    )
    fingerprints = signature_sets.select("node", "fingerprint")
    other_nodes = distinct_pairs.groupBy("other").agg(F.count("*").alias("n_rows"))
    other_nodes = materialize(
        other_nodes.join(fingerprints.toDF("other", "theirs"), "other")
    )
    joined = join_summary_with_salting(
        distinct_pairs.join(fingerprints, "node"), other_nodes, "other", spread=["node"]
    )
    return materialize(
        joined.filter(likeness("fingerprint", "theirs", threshold) > 0).select(
            "node", "other"
        )
    )
