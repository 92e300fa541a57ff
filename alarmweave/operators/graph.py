"""Iterative graph algorithms implemented with joins and aggregations.

``links`` are undirected edges with ``ne_a < ne_b``. They are read more than once, so callers should materialize them.
Each iteration is also materialized, which truncates the lineage and yields the convergence metric, and is released
once the next one is written. Neighbours are combined using partial (map-side) aggregation, so the neighbours of a
high-degree node are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.links import links_to_adjacency
from alarmweave.operators.tiling import BLOCK_ROWS, tiled_join
from alarmweave.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``ne`` with its ``component``, identified by the component's smallest node.

    With equal ranks, every node selects its smallest neighbour, so each root is the smallest node in its tree.
    """
    levels = [
        roots
        for _, roots in _iter_boruvka_contractions(
            links.select("ne_a", "ne_b", F.lit(0).alias("rank"))
        )
    ]
    if not levels:
        return links.select(F.col("ne_a").alias("ne"), F.col("ne_a").alias("component"))
    components = levels.pop()
    for roots in reversed(levels):
        final_roots = components.select(
            F.col("ne").alias("root"), F.col("root").alias("final")
        )
        components = roots.join(final_roots, "root", "left").select(
            "ne", F.coalesce("final", "root").alias("root")
        )
    return components.withColumnRenamed("root", "component")


def spanning_forest(links: DataFrame, rank: Column) -> DataFrame:
    """Return the links of the minimum spanning forest weighted by ``rank``, breaking ties by endpoints."""
    ranked = links.select(
        "ne_a",
        "ne_b",
        F.struct(rank, F.struct("ne_a", "ne_b").alias("ends")).alias("rank"),
    )
    selected = [
        min_edges.select("rank.ends.*")
        for min_edges, _ in _iter_boruvka_contractions(ranked)
    ]
    return (
        links.join(reduce(DataFrame.union, selected), ["ne_a", "ne_b"], "left_semi")
        if selected
        else links
    )


def _iter_boruvka_contractions(
    edges: DataFrame,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Run Boruvka's algorithm: select each node's minimum edge and contract the resulting trees to their roots.

    Each iteration at least halves the node count, regardless of graph diameter, and yields its edges and roots.
    """
    while True:
        best = (
            links_to_adjacency(edges)
            .groupBy("ne")
            .agg(F.min(F.struct("rank", "partner")).alias("best"))
        )
        min_edges, n_nodes = materialize_with_count(best.select("ne", "best.*"))
        if not n_nodes:
            release(min_edges, edges)
            return
        roots = _find_tree_roots(min_edges.select("ne", F.col("partner").alias("root")))
        yield min_edges, roots
        contracted = materialize(
            edges.join(roots.toDF("ne_a", "root_a"), "ne_a")
            .join(roots.toDF("ne_b", "root_b"), "ne_b")
            .filter(F.col("root_a") != F.col("root_b"))
            .groupBy(
                F.least("root_a", "root_b").alias("ne_a"),
                F.greatest("root_a", "root_b").alias("ne_b"),
            )
            .agg(F.min("rank").alias("rank"))
        )
        release(edges)
        edges = contracted


def _find_tree_roots(pointers: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping. The root is the smaller of the two nodes that point at each other."""
    pointers = pointers.withColumn("settled", F.lit(False))
    n_unresolved = 1
    is_cycle = F.col("next") == F.col("ne")
    jump_cols = [
        F.when(is_cycle, F.least("ne", "root")).otherwise(F.col("next")).alias("root"),
        (is_cycle | F.col("next_settled")).alias("settled"),
    ]
    while n_unresolved:
        next_pointers = pointers.join(
            pointers.toDF("root", "next", "next_settled"), "root"
        ).select("ne", *jump_cols)
        next_pointers, metrics = materialize_with_metrics(
            next_pointers, n_open=F.count_if(~F.col("settled"))
        )
        release(pointers)
        pointers = next_pointers
        n_unresolved = metrics["n_open"]
    return pointers.drop("settled")


def degrees(links: DataFrame) -> DataFrame:
    """Return each linked ``ne`` with its degree as ``n_partners``."""
    return links_to_adjacency(links).groupBy("ne").agg(F.count("*").alias("n_partners"))


def triangle_counts(links: DataFrame) -> DataFrame:
    """Return each linked ``ne`` with its degree (``n_partners``) and triangle count (``n_triangles``).

    Edges are oriented from the lower-degree endpoint to the higher-degree one. This bounds each node's
    out-degree by the square root of twice the edge count, and leaves hubs with almost no outgoing edges.
    """
    nodes = materialize(
        degrees(links).withColumn("id", F.monotonically_increasing_id())
    )
    ranks = nodes.select("ne", F.struct("n_partners", "id"))
    oriented_edges = materialize(
        links.join(ranks.toDF("ne_a", "a"), "ne_a")
        .join(ranks.toDF("ne_b", "b"), "ne_b")
        .select(
            F.least("a", "b").id.alias("low"), F.greatest("a", "b").id.alias("high")
        )
    )
    out_neighbours = materialize(
        oriented_edges.groupBy("low").agg(F.collect_list("high").alias("above_low"))
    )
    triangles = with_non_inlined_columns(
        oriented_edges.join(out_neighbours, "low").join(
            out_neighbours.toDF("high", "above_high"), "high"
        ),
        apexes=F.array_intersect("above_low", "above_high"),
    )
    # Both endpoints of an edge belong to all of its triangles; each common neighbour (apex) belongs to one.
    vertices = triangles.select(
        "apexes",
        F.posexplode(F.concat(F.array("low", "high"), "apexes")).alias("place", "id"),
    )
    n_triangles = F.sum(
        F.when(F.col("place") < 2, F.size("apexes")).otherwise(1)
    ).alias("n_triangles")
    return (
        nodes.join(vertices.groupBy("id").agg(n_triangles), "id", "left")
        .drop("id")
        .fillna(0)
    )


def core_numbers(links: DataFrame) -> DataFrame:
    """Return each linked ``ne`` with its ``core_number`` from the k-core decomposition.

    Starting from its degree, each node's estimate is repeatedly replaced by the h-index of its neighbours'
    estimates. This converges to the core numbers (Montresor et al., "Distributed k-Core
    Decomposition", 2013).
    """
    edges = links_to_adjacency(links).select("ne", "partner")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("ne").orderBy(F.desc("level"))
    )
    cores, metrics = materialize_with_metrics(
        degrees(links).toDF("ne", "core_number"), total=F.sum("core_number")
    )
    while True:
        new_cores = (
            edges.join(cores.toDF("partner", "level"), "partner")
            .groupBy("ne", "level")
            .count()
            .withColumn("reached", F.least("level", cumulative_count))
            .groupBy("ne")
            .agg(F.max("reached").alias("core_number"))
        )
        new_cores, new_metrics = materialize_with_metrics(
            new_cores, total=F.sum("core_number")
        )
        release(cores)
        if new_metrics == metrics:
            return new_cores.withColumn("core_number", F.col("core_number").cast("int"))
        cores, metrics = new_cores, new_metrics


def propagate_labels(links: DataFrame, passes: int) -> DataFrame:
    """Return each linked ``ne`` with its ``label`` after up to ``passes`` rounds of synchronous label propagation.

    Each node also votes for its own label, and ties are broken by the smallest label.
    """
    labels = degrees(links).select("ne", F.col("ne").alias("label"))
    edges = materialize(links_to_adjacency(links).select("ne", "partner").union(labels))
    is_self_loop = F.col("ne") == F.col("partner")
    top_label = F.min(F.struct(-F.col("votes"), "label", "is_own")).alias("winner")
    for _ in range(passes):
        new_labels = (
            edges.join(labels.select(F.col("ne").alias("partner"), "label"), "partner")
            .groupBy("ne", "label")
            .agg(F.count("*").alias("votes"), F.bool_or(is_self_loop).alias("is_own"))
            .groupBy("ne")
            .agg(top_label)
            .select("ne", "winner.label", "winner.is_own")
        )
        new_labels, metrics = materialize_with_metrics(
            new_labels, n_moved=F.count_if(~F.col("is_own"))
        )
        release(labels)
        labels = new_labels
        if not metrics["n_moved"]:
            break
    release(edges)
    return labels.select("ne", "label")


def page_rank(edges: DataFrame, passes: int, damping: float) -> DataFrame:
    """Return the PageRank ``score`` of each node (``ne``) in the directed ``edges`` (``source``, ``target``)."""
    endpoints = (
        edges.select("source", F.lit(1))
        .union(edges.select("target", F.lit(0)))
        .toDF("ne", "leaves")
    )
    nodes, n_nodes = materialize_with_count(
        endpoints.groupBy("ne").agg(F.sum("leaves").alias("out_degree"))
    )
    # Add zero-weight self-loops so that nodes with no incoming edges are not dropped.
    weighted_edges = materialize(
        edges.join(nodes.toDF("source", "out_degree"), "source")
        .select("source", "target", (damping / F.col("out_degree")).alias("share"))
        .union(nodes.select("ne", "ne", F.lit(0.0)))
    )
    # Scores sum to 1, so each score is the node's inflow plus a uniform share of the remaining mass.
    inflows = nodes.select("ne", F.lit(0.0).alias("inflow"))
    base_score = 1 / max(n_nodes, 1)
    for _ in range(passes if n_nodes else 0):
        by_target = weighted_edges.join(
            inflows.toDF("source", "inflow"), "source"
        ).groupBy("target")
        new_inflows = by_target.agg(
            F.sum((F.col("inflow") + base_score) * F.col("share"))
        ).toDF("ne", "inflow")
        new_inflows, metrics = materialize_with_metrics(
            new_inflows, total=F.sum("inflow")
        )
        release(inflows)
        inflows = new_inflows
        base_score = (1 - metrics["total"]) / n_nodes
    release(weighted_edges)
    return inflows.select("ne", (F.col("inflow") + base_score).alias("score"))


def hop_counts(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from all ``source_ne`` at once; return each other reachable ``ne`` with ``hops``."""
    edges = links_to_adjacency(links).select("ne", "partner")
    initial_frontier = sources.select(
        "source_ne", F.col("source_ne").alias("ne")
    ).distinct()
    # A hub reached from many sources causes join fan-out, so use a tiled join to handle the skew.
    has_hub = not degrees(links).filter(F.col("n_partners") > BLOCK_ROWS).isEmpty()
    join = tiled_join if has_hub else DataFrame.join
    levels, n_new = [initial_frontier], 1
    while n_new:
        neighbours = join(levels[-1], edges, ["ne"]).select(
            "source_ne", F.col("partner").alias("ne")
        )
        # The graph is undirected, so already visited neighbours can only be in the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        flagged = neighbours.withColumn("is_new", F.lit(True)).union(
            visited.withColumn("is_new", F.lit(False))
        )
        frontier = (
            flagged.groupBy("source_ne", "ne")
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )
        level, n_new = materialize_with_count(frontier.drop("is_new"))
        levels.append(level)
    return reduce(
        DataFrame.union,
        (
            level.withColumn("hops", F.lit(hops))
            for hops, level in enumerate(levels[1:], 1)
        ),
    )


def upstream_paths(parents: DataFrame) -> DataFrame:
    """Return each ``node`` paired with itself and each of its ancestors as ``upstream``, with the ``hops`` to it.

    Expects unique (``node``, ``parent``) rows. A path stops before a parent that is null, is unknown or would form
    a cycle. The maximum path length doubles with each iteration.
    """
    nodes = parents.select("node")
    first_hops = parents.join(nodes.toDF("parent"), "parent", "left_semi").filter(
        F.col("node") != F.col("parent")
    )
    paths = nodes.select(
        "node", F.col("node").alias("upstream"), F.lit(0).alias("hops")
    ).union(first_hops.select("node", "parent", F.lit(1)))
    hop_limit = max_hops = 1
    while max_hops == hop_limit:
        extended = (
            paths.filter(F.col("hops") == hop_limit)
            .join(paths.toDF("upstream", "beyond", "more"), "upstream")
            .select("node", "beyond", F.col("more") + hop_limit)
        )
        shortest_paths = (
            paths.union(extended)
            .groupBy("node", "upstream")
            .agg(F.min("hops").alias("hops"))
        )
        shortest_paths, metrics = materialize_with_metrics(
            shortest_paths, longest=F.max("hops")
        )
        release(paths)
        paths = shortest_paths
        hop_limit = 2 * hop_limit
        max_hops = metrics["longest"]
    return paths
