"""Tests that distributed graph algorithms match reference implementations on edge-case topologies."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from alarmweave.operators import graph
from alarmweave.plans.domains import association_core_numbers, compute_cohesion_metrics
from alarmweave.shared_sql import LINKS_CTE
from tests.builders import make_df
from tests.comparing import assert_rows_equal, fetch_sql_rows

SCHEMA = "ne_a string, ne_b string, coef double"


def generate_mixed_topology_links(chain_length: int) -> list[tuple[str, str, float]]:
    """Generate a randomly ordered chain, a clique, a star, an isolated edge and a random subgraph, with many tied weights."""
    rng = Random(4)
    chain = [f"chain{i:03}" for i in rng.sample(range(chain_length), chain_length)]
    pairs = [
        *pairwise(chain),
        *combinations([f"clique{i}" for i in range(6)], 2),
        *(("star", f"ray{i}") for i in range(12)),
        ("clique0", "ray0"),
        ("one", "two"),
        *rng.sample(list(combinations([f"tangle{i}" for i in range(16)], 2)), 40),
    ]
    return [(min(pair), max(pair), rng.choice([0.5, 0.6, 0.9])) for pair in pairs]


def build_adjacency(links) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for a, b, _ in links:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def distances_from(source: str, adjacency: dict[str, set[str]]) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_cohesion(links) -> list[tuple]:
    adjacency = build_adjacency(links)
    remaining, core_numbers, k = set(adjacency), {}, 0
    while remaining:
        degree, node = min(
            (len(adjacency[node] & remaining), node) for node in remaining
        )
        core_numbers[node] = k = max(k, degree)
        remaining.remove(node)
    return [
        (
            node,
            len(neighbours),
            sum(b in adjacency[a] for a, b in combinations(neighbours, 2)),
            core_numbers[node],
        )
        for node, neighbours in adjacency.items()
    ]


def test_connected_components_handles_long_chains(spark):
    links = generate_mixed_topology_links(120)
    adjacency = build_adjacency(links)
    expected = [(node, min(distances_from(node, adjacency))) for node in adjacency]
    assert_rows_equal(
        graph.connected_components(make_df(spark, links, SCHEMA)), expected
    )


def test_spanning_forest_matches_kruskal(spark):
    links = generate_mixed_topology_links(30)
    forest = []
    for a, b, coef in sorted(links, key=lambda link: (-link[2], link)):
        if b not in distances_from(a, build_adjacency(forest)):
            forest.append((a, b, coef))
    assert_rows_equal(
        graph.spanning_forest(make_df(spark, links, SCHEMA), -F.col("coef")), forest
    )


def test_core_numbers_and_triangle_counts_match_reference(spark):
    links = generate_mixed_topology_links(8)
    assert_rows_equal(
        compute_cohesion_metrics(make_df(spark, links, SCHEMA)),
        reference_cohesion(links),
    )


def test_association_core_numbers_match_reference(spark, odd_dir):
    links = fetch_sql_rows(f"with {LINKS_CTE} select * from links", odd_dir)
    assert_rows_equal(
        association_core_numbers(spark, odd_dir), reference_cohesion(links)
    )


def test_hop_counts_match_shortest_path_lengths(spark):
    links = generate_mixed_topology_links(6)
    sources = ["chain000", "clique5", "clique5", "tangle3", "nobody"]
    expected = [
        (source, node, hops)
        for source in set(sources)
        for node, hops in distances_from(source, build_adjacency(links)).items()
        if hops
    ]
    sources_df = make_df(spark, [(source,) for source in sources], "source_ne string")
    assert_rows_equal(
        graph.hop_counts(make_df(spark, links, SCHEMA), sources_df), expected
    )


def test_page_rank_redistributes_dangling_node_mass(spark):
    edges_df = make_df(
        spark,
        [("a", "root"), ("b", "root"), ("b", "a")],
        "source string, target string",
    )
    scores = dict(graph.page_rank(edges_df, passes=1, damping=0.85).collect())
    base_score = 0.15 / 3 + 0.85 / 9
    assert scores == pytest.approx(
        {"root": base_score + 0.85 / 2, "a": base_score + 0.85 / 6, "b": base_score}
    )


def test_upstream_paths_stop_at_cycles_and_missing_parents(spark):
    parents = {f"n{i}": f"n{i + 1}" for i in range(20)}
    parents |= {"n20": "n17", "self": "self", "orphan": "gone", "top": None}
    expected = []
    for start in parents:
        path = [start]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [(start, node, hops) for hops, node in enumerate(path)]
    assert_rows_equal(
        graph.upstream_paths(
            make_df(spark, parents.items(), "node string, parent string")
        ),
        expected,
    )


def test_empty_graph_returns_no_rows(spark):
    links_df = make_df(spark, [], SCHEMA)
    results = [
        graph.connected_components(links_df),
        graph.spanning_forest(links_df, F.col("coef")),
        graph.propagate_labels(links_df, 10),
        graph.page_rank(links_df.drop("coef").toDF("source", "target"), 20, 0.85),
        compute_cohesion_metrics(links_df),
    ]
    assert all(result_df.isEmpty() for result_df in results)
