"""Test that operators which split a key's rows across partitions match a sequential implementation."""

from __future__ import annotations

from itertools import groupby, pairwise
from random import Random

import pytest

from alarmweave.operators.ordering import (
    with_row_numbers,
    find_streaks,
    pair_consecutive_values,
)
from tests.builders import at, make_df
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


def group_by_key(rows):
    return [
        (key, list(group)) for key, group in groupby(sorted(rows), lambda row: row[0])
    ]


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(spark):
    rows = (
        [("hot", time // 3) for time in range(300)]
        + [("hot", 7)] * 200
        + [("a", 5), ("z", 1), ("z", 0)]
    )
    rows += [(f"m{length}", time) for length in range(20) for time in range(length)]
    Random(1).shuffle(rows)
    expected = [
        (*row, row_number, len(group))
        for _, group in group_by_key(rows)
        for row_number, row in enumerate(group, 1)
    ]
    assert_rows_equal(
        with_row_numbers(
            make_df(spark, rows, "ne string, time int"),
            ["ne"],
            ["time"],
            "number",
            "total",
        ),
        expected,
    )


def test_streaks_continue_across_partitions(spark):
    rng = Random(2)
    values = ["x"] * 150 + rng.choices("xyz", k=100) + ["y"] * 120 + ["x"]
    rows = [("hot", time, value) for time, value in enumerate(values)] + [
        ("a", 0, "x"),
        ("z", 0, "x"),
        ("z", 1, "x"),
    ]
    expected = []
    for key, group in group_by_key(rows):
        streaks = [list(streak) for _, streak in groupby(group, lambda row: row[2])]
        ends = [streak[0][1] for streak in streaks[1:]] + [None]
        for streak_number, (streak, end) in enumerate(zip(streaks, ends), 1):
            _, start, value = streak[0]
            expected.append((key, streak_number, value, len(streak), start, end))
    assert_rows_equal(
        find_streaks(
            make_df(spark, rows, "ne string, time int, home string"),
            "ne",
            ["time"],
            "home",
        ),
        expected,
    )


def test_consecutive_pairs_span_day_boundaries_and_empty_days(spark):
    rows = [("a", at(bucket)) for bucket in (-1, 0, 0, 1, 143, 144, 1000)] + [
        ("b", at(3))
    ]
    pairs_df = pair_consecutive_values(
        make_df(spark, rows, "ne string, time timestamp_ntz"), ["ne"], ["time"]
    )
    expected = [
        (key, earlier[1], later[1])
        for key, group in group_by_key(set(rows))
        for earlier, later in pairwise(group)
    ]
    assert_rows_equal(pairs_df.select("ne", "earlier.time", "later.time"), expected)
