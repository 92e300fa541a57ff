"""Tests for time interval merging, interval joins and coverage summaries."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations
from random import Random

from pyspark.sql import Window
from pyspark.sql import functions as F

from alarmweave.operators.coverage import (
    shared_seconds_upper_bound,
    with_coverage_summary,
)
from alarmweave.operators.intervals import (
    merge_intervals,
    anti_join_intervals,
    find_overlapping_intervals,
    select_low_density_segments,
)
from alarmweave.scratch import materialize
from tests.builders import at, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

INTERVALS_SCHEMA = "key string, starts_at timestamp_ntz, ends_at timestamp_ntz"


def test_merges_adjacent_nested_and_multi_day_intervals(spark):
    intervals = [
        (0, 1),
        (1, 2),
        (0, 1),
        (3, 4),
        (100, 500),
        (200, 201),
        (300, 301),
        (499, 502),
        (600, 600),
        (700, 650),
    ]
    rows = [("a", at(start), at(end)) for start, end in intervals] + [
        ("a", at(2), None),
        ("b", at(2), at(3)),
    ]
    expected = [
        ("a", at(0), at(2)),
        ("a", at(3), at(4)),
        ("a", at(100), at(502)),
        ("b", at(2), at(3)),
    ]
    assert_rows_equal(
        merge_intervals(make_df(spark, rows, INTERVALS_SCHEMA), ["key"]), expected
    )


def test_intervals_are_start_inclusive_and_end_exclusive(spark):
    intervals = [
        ("a", at(1), at(2)),
        ("a", at(5, 0.5), at(5, 2.5)),
        ("b", datetime(1, 1, 1), datetime(9999, 1, 1)),
        (None, at(0), at(9)),
    ]
    outside = [
        ("a", at(1, -1)),
        ("a", at(2)),
        ("a", at(5)),
        ("a", at(5, 3)),
        ("c", at(1)),
        (None, at(1)),
    ]
    inside = [
        ("a", at(1)),
        ("a", at(2, -1)),
        ("a", at(5, 1)),
        ("a", at(5, 2)),
        ("b", at(0)),
    ]
    points_df = make_df(spark, outside + inside, "key string, time timestamp_ntz")
    assert_rows_equal(
        anti_join_intervals(
            points_df, make_df(spark, intervals, INTERVALS_SCHEMA), "key", "time"
        ),
        outside,
    )


def test_overlaps_with_skewed_interval_lengths_match_brute_force(spark):
    rng = Random(3)
    intervals = [
        (start, start + rng.choice([1, 3, 70, 5000, 10**6]))
        for start in rng.choices(range(-80, 80), k=60)
    ]
    rows = [
        ("hub", at(start), at(end), member)
        for member, (start, end) in enumerate(intervals)
    ]
    expected = [
        (a, b, 600 * (min(end_a, end_b) - max(start_a, start_b)))
        for (a, (start_a, end_a)), (b, (start_b, end_b)) in combinations(
            enumerate(intervals), 2
        )
        if start_a < end_b and start_b < end_a
    ]
    overlaps_df = find_overlapping_intervals(
        make_df(spark, rows, f"{INTERVALS_SCHEMA}, member int"), "key", "member"
    )
    assert_rows_equal(
        overlaps_df.select(
            F.least("a.member", "b.member"),
            F.greatest("a.member", "b.member"),
            "seconds",
        ),
        expected,
    )


def make_group_intervals(spark, **group_sizes):
    rng = Random(5)
    rows = [
        (
            group,
            at(bucket, rng.randrange(900)),
            at(bucket, rng.randrange(900, 3000)),
            member,
        )
        for group, size in group_sizes.items()
        for member in range(size)
        for bucket in rng.sample(range(0, 100, 5), 12)
    ]
    long_intervals = [(group, at(-10), at(5000), -1) for group in group_sizes]
    return make_df(spark, rows + long_intervals, f"{INTERVALS_SCHEMA}, member int")


def test_small_group_stays_in_single_partition(spark, many_partitions):
    intervals_df = make_group_intervals(spark, site=8).filter("member >= 0")
    for result_df in (
        select_low_density_segments(intervals_df, "key", "member", F.lit(5000)),
        find_overlapping_intervals(intervals_df, "key", "member"),
    ):
        assert (
            len(
                {
                    row[-1]
                    for row in result_df.select("*", F.spark_partition_id()).collect()
                }
            )
            == 1
        )


def test_segments_and_overlaps_are_independent_of_block_size(spark):
    intervals_df = make_group_intervals(spark, site=2, hub=40)
    seconds = F.lit(5000)
    expected_segments = collect_sorted_rows(
        select_low_density_segments(intervals_df, "key", "member", seconds)
    )
    assert_rows_equal(
        select_low_density_segments(
            intervals_df, "key", "member", seconds, block_rows=25
        ),
        expected_segments,
    )
    assert_rows_equal(
        find_overlapping_intervals(intervals_df, "key", "member", block_rows=25),
        collect_sorted_rows(find_overlapping_intervals(intervals_df, "key", "member")),
    )


def test_coverage_bound_never_underestimates_overlap_and_prunes_most_pairs(spark):
    rng, active_minutes = Random(4), {}
    for member in range(40):
        lengths = [6000, 20] if member < 3 else rng.choices([1, 4, 9, 15, 30], k=25)
        starts = rng.sample(range(-5000, 15000), len(lengths))
        active_minutes[str(member)] = {
            start + offset
            for start, length in zip(starts, lengths)
            for offset in range(length)
        }
    active_minutes["twin"] = active_minutes["5"]
    rows = [
        (member, at(0, 60 * minute), at(0, 60 * minute + 60))
        for member, minutes in active_minutes.items()
        for minute in minutes
    ]
    intervals_df = merge_intervals(make_df(spark, rows, INTERVALS_SCHEMA), ["key"])
    coverage_df = materialize(
        with_coverage_summary(intervals_df, Window.partitionBy("key"))
        .drop("starts_at", "ends_at")
        .distinct()
    )
    pairs_df = coverage_df.alias("a").join(
        coverage_df.alias("b"), F.col("a.key") < F.col("b.key")
    )

    bounds = pairs_df.select("a.key", "b.key", shared_seconds_upper_bound()).collect()
    assert all(
        bound >= 60 * len(active_minutes[a] & active_minutes[b])
        for a, b, bound in bounds
    )
    is_candidate = [
        bound / (60 * (len(active_minutes[a]) + len(active_minutes[b])) - bound) > 0.4
        for a, b, bound in bounds
    ]
    assert 0 < sum(is_candidate) < 0.05 * len(bounds)
