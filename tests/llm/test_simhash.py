"""Tests that SimHash connected components match a brute-force pairwise comparison of fingerprints."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from alarmweave.llm.components import label_components
from alarmweave.llm.gray_index import GrayIndex, gray_rank
from alarmweave.llm.queries import simhash_duplicates
from alarmweave.llm.simhash import SimHashRule, drop_near_duplicates, fingerprint_links
from tests.builders import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_preserves_conflicting_columns,
    documents,
    replace_random_words,
    generate_edge_case_texts,
    generate_text,
    min_reachable_ids,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_codes(seed: int, count: int) -> np.ndarray:
    rng = Random(seed)
    codes = [rng.getrandbits(64) for _ in range(5)]
    while len(set(codes)) < count:
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.array(sorted(set(codes), key=lambda _: rng.random())[:count], np.uint64)


def close_pairs(codes, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(map(int, codes)), 2)
        if (x ^ y).bit_count() <= max_distance
    ]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert list(gray_rank(ranks ^ (ranks >> np.uint64(1)))) == list(ranks)


@pytest.mark.parametrize(
    ("count", "distance"), [(0, 3), (1, 3), (5, 40), (64, 0), (700, 3), (700, 9)]
)
def test_index_matches_brute_force_hamming_search(count, distance):
    codes = generate_clustered_codes(count, count)
    index = GrayIndex(codes)
    expected = close_pairs(codes, distance)
    assert (
        sorted(
            tuple(sorted(pair))
            for batch in index.close_pairs(distance)
            for pair in zip(*batch)
        )
        == expected
    )
    actual = sorted(
        pair for batch in index.search(codes, distance) for pair in zip(*batch)
    )
    assert actual == sorted(
        [*expected, *((b, a) for a, b in expected), *((a, a) for a in range(count))]
    )


def test_sharding_and_tiling_preserve_connected_components(spark):
    codes = generate_clustered_codes(1, 400)
    signed_codes = codes.view(np.int64).tolist()
    fingerprints = make_df(
        spark, [(value,) for value in signed_codes], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        fingerprint_links(fingerprints, len(signed_codes), SimHashRule(shard_size=2))
    )
    actual = min_reachable_ids(
        signed_codes, [(signed_codes.index(a), signed_codes.index(b)) for a, b in edges]
    )
    assert actual == min_reachable_ids(signed_codes, close_pairs(codes, 3))


def test_labels_chain_and_star_components_across_tasks(spark):
    edges = [(i, i + 1) for i in range(150)] + [(200, i) for i in range(201, 300)]
    nodes = spark.range(310).select(
        F.xxhash64("id").alias("node"), "id", F.col("id").alias("label")
    )
    hashed_edges = (
        make_df(spark, edges, "a bigint, b bigint")
        .select(F.xxhash64("a"), F.xxhash64("b"))
        .toDF("node", "other")
    )
    labelled = label_components(nodes, hashed_edges, links_per_task=40)
    assert_rows_equal(
        labelled.select("id", "label"),
        enumerate(min_reachable_ids(list(range(310)), edges)),
    )


def test_root_spanning_range_partitions_propagates_label_to_all_neighbours(spark):
    nodes = spark.range(3002).select(
        F.col("id").alias("node"), F.col("id").alias("label")
    )
    edges = spark.range(1, 3001).select(
        F.col("id").alias("node"), F.lit(0).cast("long").alias("other")
    )
    labelled = label_components(nodes, edges, links_per_task=500)
    assert_rows_equal(labelled.groupBy("label").count(), [(0, 3001), (3001, 1)])


def test_query_matches_brute_force_on_duplicates_and_edge_cases(spark, folder_with):
    rng = Random(4)
    originals = [generate_text(rng, 400) for _ in range(4)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.choice([0, 1, 2, 5, 30]))
        for _ in range(120)
    ]
    rows = [
        *enumerate([*texts, originals[0].replace("ka", "KA").replace(" ", "\t ")]),
        *generate_edge_case_texts(rng),
    ]
    rows += [(20_000 + i, "a hot group of copies") for i in range(1100)]
    codes = [reference_simhash(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    expected = list(
        zip(
            ids,
            (f"{code:016x}" for code in codes),
            min_reachable_ids(ids, close_pairs(codes, 3)),
        )
    )
    assert len({row[2] for row in expected}) < len(set(codes))
    assert_rows_equal(
        simhash_duplicates(spark, folder_with(documents=documents(spark, rows))),
        expected,
    )


def test_keeps_exactly_one_row_per_duplicate_cluster(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (3, "A b c"),
        (None, "a b c"),
        (2, "other"),
        (None, "x"),
        (7, None),
        (8, ""),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(2, "a b c"), (2, "other"), (None, "x"), (7, None)],
    )
    assert_preserves_conflicting_columns(deduplicated)


def test_deduplication_shuffles_text_column_once(spark, no_broadcasts_by_size, capsys):
    drop_near_duplicates(make_df(spark, [(1, "a"), (2, "a")], TEXT_SCHEMA)).explain(
        "formatted"
    )
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert (
        sum(
            bool(re.match(r"\s*\(\d+\) Exchange", node)) and "text#" in node
            for node in plan_nodes
        )
        == 1
    )
