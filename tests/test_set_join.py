"""Test that joins with candidate pruning match a brute-force comparison of all pairs."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from alarmweave import LinkRule
from alarmweave.operators.hot_keys import (
    HOT_KEY_ROW_THRESHOLD,
    join_summary_with_salting,
)
from alarmweave.operators.links import score_comparable_pairs, similar_pairs
from alarmweave.operators.nearest import find_nearest_sets
from alarmweave.operators.set_join import find_overlapping_pairs
from alarmweave.operators.signatures import SignatureScheme, choose_signature_length
from alarmweave.operators.tiling import assign_join_tiles, tiled_join, tiled_self_join
from tests.builders import make_df, make_head_set_df
from tests.comparing import assert_rows_equal, collect_sorted_rows


def generate_random_sets(seed: int, n_sets: int = 150) -> dict[str, set[int]]:
    """Generate noisy samples of a few faults to cover all overlap sizes. Most sets include alarm storm buckets."""
    rng = Random(seed)
    faults = [rng.sample(range(-50, 300), size) for size in (3, 9, 12, 16, 25, 45)]
    sets = {}
    for i in range(n_sets):
        fault = rng.choice(faults)
        storm_buckets = {bucket for bucket in (1000, 1006, 1012) if rng.random() < 0.7}
        noise = rng.sample(range(300), rng.randint(0, 4))
        sets[f"{i:03}"] = {
            *rng.sample(fault, rng.randint(len(fault) * 2 // 3, len(fault))),
            *storm_buckets,
            *noise,
        }
    return sets


def jaccard(a: set[int], b: set[int]) -> float:
    return len(a & b) / len(a | b)


def is_comparable(a: set[int], b: set[int], rule: LinkRule) -> bool:
    smaller, larger = sorted((len(a), len(b)))
    return (
        rule.min_heads <= smaller
        and larger <= rule.max_heads
        and (larger - smaller) / larger < rule.size_tolerance
    )


def reference_links(pairs, rule: LinkRule) -> list[tuple]:
    scored_pairs = [
        (x, y, jaccard(a, b)) for (x, a), (y, b) in pairs if is_comparable(a, b, rule)
    ]
    return [link for link in scored_pairs if link[2] > rule.threshold]


@pytest.mark.parametrize(
    "rule",
    [
        LinkRule(),
        LinkRule(1, 60, 1, 0),
        LinkRule(3, 30, 0.5, 0.25),
        LinkRule(threshold=0.8),
    ],
)
def test_similar_pairs_match_brute_force(spark, rule):
    sets = generate_random_sets(1)
    expected = reference_links(combinations(sets.items(), 2), rule)
    assert expected
    assert_rows_equal(
        similar_pairs(make_head_set_df(spark, sets), rule).select(
            "a.ne", "b.ne", "coef"
        ),
        expected,
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_finds_all_overlapping_pairs_for_every_signature_length(spark, length):
    sets = generate_random_sets(length)
    min_overlap = F.greatest(F.lit(7), F.floor(F.col("n_heads") / 2).cast("int"))
    pairs_df = find_overlapping_pairs(
        make_head_set_df(spark, sets),
        min_overlap,
        lambda *_: F.lit(True),
        length=length,
    )
    expected = [
        (x, y, len(a & b))
        for (x, a), (y, b) in combinations(sets.items(), 2)
        if len(a & b) >= max(7, len(a) // 2, len(b) // 2)
    ]
    assert_rows_equal(pairs_df.select("a.ne", "b.ne", "n_shared"), expected)


def test_two_sided_join_matches_left_to_right_within_groups(spark):
    all_sets = list(generate_random_sets(5).items())
    left = dict(all_sets[:100])
    right = dict(all_sets[50:])
    left_df, right_df = (
        make_head_set_df(spark, side).withColumn("group", F.right("ne", F.lit(1)))
        for side in (left, right)
    )
    links = reference_links(product(left.items(), right.items()), LinkRule())
    expected = [(x, y, coef) for x, y, coef in links if x[-1] == y[-1]]
    assert_rows_equal(
        similar_pairs(left_df, within=["group"], others=right_df).select(
            "a.ne", "b.ne", "coef"
        ),
        expected,
    )


def test_signature_length_increases_with_set_count():
    assert [
        choose_signature_length(n_sets, n_sets // 50)
        for n_sets in (0, 10**5, 10**7, 10**9, 10**12)
    ] == [2, 2, 3, 4, 4]


def test_buckets_shared_by_all_sets_do_not_create_hot_signatures(spark):
    rng = Random(8)
    hot_bucket_counts = {1000 + 6 * i: 300 for i in range(6)}
    sets_df = make_head_set_df(
        spark,
        {str(i): {*hot_bucket_counts, *rng.sample(range(900), 5)} for i in range(300)},
    )
    signatures_df = SignatureScheme(
        guaranteed=7, length=2, crowded=hot_bucket_counts
    ).sign(sets_df, F.lit(7), within=[])
    assert (
        max(Counter(collect_sorted_rows(signatures_df.select("signature"))).values())
        < 10
    )


@pytest.mark.parametrize(("length", "saving"), [(2, 2), (3, 4), (4, 4)])
def test_lower_recall_target_reduces_signatures_and_is_met_within_tolerance(
    spark, length, saving
):
    rng, sets = Random(9), {}
    for i in range(200):
        heads = rng.sample(range(2016), 42)
        sets |= {f"{i}_1": set(heads[:30]), f"{i}_2": set(heads[12:])}
    sets, min_overlap = make_head_set_df(
        spark, sets | {"small": set(range(7))}
    ), F.least("n_heads", F.lit(18))
    exact_df, approximate_df = (
        SignatureScheme(7, length, {}, recall).sign(sets, min_overlap, [])
        for recall in (1, 0.95)
    )
    assert approximate_df.count() * saving < exact_df.count()
    pairs_df = find_overlapping_pairs(
        sets, min_overlap, lambda *_: F.lit(True), recall=0.95, length=length
    )
    assert pairs_df.count() >= 0.92 * 200


def test_comparable_pairs_include_disjoint_sets(spark):
    sets = generate_random_sets(6)
    pairs_df = score_comparable_pairs(
        make_head_set_df(spark, sets).withColumn("eqp", F.lit("hub")), ["eqp"]
    )
    expected = [
        (x, y, jaccard(a, b))
        for (x, a), (y, b) in combinations(sets.items(), 2)
        if is_comparable(a, b, LinkRule())
    ]
    assert any(coef == 0 for *_, coef in expected)
    assert_rows_equal(pairs_df.select("a.ne", "b.ne", "coef"), expected)


@pytest.mark.parametrize(("min_shared", "block_sets"), [(3, 7), (1, 1000)])
def test_nearest_sets_match_brute_force(spark, min_shared, block_sets):
    sets = generate_random_sets(7, 80) | {
        "busy": set(range(0, 300, 2)),
        "lonely": {5000},
    }
    sets["twin"] = sets["000"]
    query_names = ["000", "000", "001", "002", "003", "busy", "lonely", "unknown"]
    expected = []
    for name in set(query_names) & set(sets):
        query_heads = sets[name]
        candidates = [
            (-jaccard(query_heads, heads), neighbor, len(query_heads & heads))
            for neighbor, heads in sets.items()
            if neighbor != name
        ]
        top_k = sorted(
            candidate for candidate in candidates if candidate[2] >= min_shared
        )[:4]
        expected += [
            (name, rank, neighbor, n_shared, -coef)
            for rank, (coef, neighbor, n_shared) in enumerate(top_k, 1)
        ]
    queries_df = make_df(spark, [(name,) for name in query_names], "ne string")
    assert_rows_equal(
        find_nearest_sets(
            make_head_set_df(spark, sets), queries_df, 4, min_shared, block_sets
        ),
        expected,
    )


def test_nearest_sets_break_ties_without_shuffling_heads_or_pairs(spark, capsys):
    sets_df = make_head_set_df(spark, {f"{i:03}": {0, 5, 10} for i in range(200)})
    nearest_df = find_nearest_sets(sets_df, sets_df.select("ne"), 2, 3, block_sets=64)
    nearest_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Join" not in plan
    expected = [
        (f"{i:03}", rank, f"{neighbor:03}", 3, 1.0)
        for i in range(200)
        for rank, neighbor in enumerate(sorted({0, 1, 2} - {i})[:2], 1)
    ]
    assert_rows_equal(nearest_df, expected)


SKEWED_ROWS = [("hot", i) for i in range(60)] + [
    ("pair", 60),
    ("pair", 61),
    ("single", 62),
]


def test_tiled_self_join_returns_each_pair_once(spark):
    joined_df = tiled_self_join(
        make_df(spark, SKEWED_ROWS, "key string, id int"), ["key"], "id", block_rows=7
    )
    expected = [
        (a, b)
        for (key_a, a), (key_b, b) in combinations(SKEWED_ROWS, 2)
        if key_a == key_b
    ]
    assert_rows_equal(joined_df.select("a.id", "b.id"), expected)


def test_tiled_join_matches_inner_join(spark):
    right_rows = [("hot", i % 20) for i in range(25)] + [("pair", 0), ("absent", 1)]
    left_df = make_df(spark, SKEWED_ROWS, "key string, id int")
    right_df = make_df(spark, right_rows, "key string, other int")
    assert collect_sorted_rows(
        tiled_join(left_df, right_df, ["key"], 7).select("key", "id", "other")
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_only_hot_keys_are_split_into_multiple_tiles(spark):
    skewed_df = make_df(spark, SKEWED_ROWS, "key string, id int")
    left_df, _, tile_columns = assign_join_tiles(
        skewed_df, skewed_df, ["key"], block_rows=10
    )
    rows_per_tile = Counter(collect_sorted_rows(left_df.select(*tile_columns)))
    assert Counter(key for key, _ in rows_per_tile) == {
        "hot": 36,
        "pair": 1,
        "single": 1,
    }
    assert max(rows_per_tile.values()) < 20


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_summary_join_matches_unsalted_join(spark, how):
    skewed_df = make_df(spark, [*SKEWED_ROWS, (None, 63)], "key string, id int")
    summary_df = make_df(
        spark,
        [
            ("hot", 2 * HOT_KEY_ROW_THRESHOLD),
            ("pair", 2),
            (None, 2 * HOT_KEY_ROW_THRESHOLD),
        ],
        "key string, n_rows bigint",
    )
    assert collect_sorted_rows(
        join_summary_with_salting(skewed_df, summary_df, "key", ["id"], how)
    ) == collect_sorted_rows(skewed_df.join(summary_df, "key", how))
