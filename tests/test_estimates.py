"""Tests that approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import combinations
from random import Random

import pytest

from alarmweave.plans import estimates
from alarmweave.shared_sql import CLEAN_ALARMS_CTE, LINKS_CTE
from tests.builders import cleaned, alarm_series
from tests.comparing import collect_sorted_rows, fetch_sql_rows


def make_alarms_with_heads(spark, head_sets):
    return cleaned(
        spark,
        [
            message
            for ne, heads in head_sets.items()
            for message in alarm_series(ne, heads)
        ],
    )


def test_approximate_links_are_deterministic_with_high_recall_and_no_false_positives(
    spark, sample_dir
):
    exact = set(fetch_sql_rows(f"with {LINKS_CTE} select * from links", sample_dir))
    actual = collect_sorted_rows(estimates.approx_association_pairs(spark, sample_dir))
    assert set(actual) <= exact
    assert len(actual) >= 0.98 * len(exact)
    assert {link for link in exact if link[2] >= 0.7} <= set(actual)
    assert (
        collect_sorted_rows(estimates.approx_association_pairs(spark, sample_dir))
        == actual
    )


def test_approximate_links_have_high_recall_near_threshold(spark):
    rng, head_sets = Random(6), {}
    for i in range(200):
        heads = rng.sample(range(0, 4000, 2), 17)
        head_sets |= {f"{i}_1": heads[:12], f"{i}_2": heads[5:]}
    assert (
        estimates.find_approximate_links(
            make_alarms_with_heads(spark, head_sets)
        ).count()
        >= 190
    )


def test_high_volume_link_estimates_are_accurate_when_sets_exceed_sketch_size(spark):
    rng, head_sets = Random(7), {}
    for size in (80, 300, 900):
        fault_buckets = rng.sample(range(0, 8000, 2), size)
        for i, fraction in enumerate((0.95, 0.9, 0.85, 0.8, 0.35, 0.3)):
            head_sets[f"{size}_{i}"] = set(
                rng.sample(fault_buckets, int(fraction * size))
            )
    exact = {
        (ne_a, ne_b): len(a & b) / len(a | b)
        for (ne_a, a), (ne_b, b) in combinations(sorted(head_sets.items()), 2)
        if min(len(a), len(b)) >= 50
        and abs(len(a) - len(b)) / max(len(a), len(b)) < 0.2
    }
    actual = {
        (a, b): coef
        for a, b, coef in estimates.estimate_high_volume_links(
            make_alarms_with_heads(spark, head_sets)
        ).collect()
    }
    assert {pair for pair, coef in exact.items() if coef >= 0.55} == set(actual)
    assert all(abs(coef - exact[pair]) < 0.1 for pair, coef in actual.items())


def test_distinct_counts_are_within_tolerance_at_every_grain(spark, sample_dir):
    exact = fetch_sql_rows(
        f"""with {CLEAN_ALARMS_CTE}, dated as (select *, left(event_time, 10) as day from kept)
        select ['day_class', 'day', 'class', 'total'][grouping(day, object_class) + 1], coalesce(day, '*'),
            coalesce(object_class, '*'), count(distinct ne), count(distinct (ne, bucket))
        from dated group by cube (day, object_class)""",
        sample_dir,
    )
    actual = collect_sorted_rows(estimates.approx_distinct_elements(spark, sample_dir))
    for estimated_row, exact_row in zip(actual, sorted(exact), strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.03, abs=1)


def test_gap_quantiles_are_observed_values_within_rank_error(spark, sample_dir):
    query = f"""
        with {CLEAN_ALARMS_CTE}, times as (select distinct ne, object_class, epoch(event_ts) as moment from kept),
        gaps as (select object_class, moment - lag(moment) over (partition by ne order by moment) as gap from times)
        select object_class, list(gap order by gap) from gaps where gap is not null group by all"""
    exact = dict(fetch_sql_rows(query, sample_dir))
    actual = estimates.approx_gap_quantiles(spark, sample_dir).collect()
    assert {row.object_class: row.n_gaps for row in actual} == {
        name: len(gaps) for name, gaps in exact.items()
    }
    for row in actual:
        gaps = exact[row.object_class]
        for name, quantile in estimates.GAP_QUANTILES.items():
            assert row[name] in gaps
            assert bisect_left(gaps, row[name]) <= (quantile + 0.002) * len(gaps) + 1
            assert bisect_right(gaps, row[name]) >= (quantile - 0.002) * len(gaps) - 1


def test_frequent_slot_patterns_match_exact_results(spark, sample_dir):
    query = f"""
        with {CLEAN_ALARMS_CTE}, patterns as (
            select string_agg(distinct code, '+' order by code) as codes from kept
            group by ne, bucket having count(distinct code) > 1
        )
        select codes, count(*) from patterns group by codes"""
    exact = fetch_sql_rows(query, sample_dir)
    min_support = math.ceil(0.0045 * sum(count for _, count in exact))
    expected = sorted(pattern for pattern in exact if pattern[1] >= min_support)
    assert (
        collect_sorted_rows(estimates.approx_frequent_slot_patterns(spark, sample_dir))
        == expected
    )
