"""Tests for column expressions and settings, using hand-computed cases."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from alarmweave import BucketGrid, ExportLayout, LinkRule
from alarmweave.functions.chance import log10_overlap_p_value
from alarmweave.functions.keys import element_number, join_sorted
from alarmweave.functions.sets import (
    within_size_tolerance,
    sizes_comparable,
    in_band,
    min_link_overlap,
    run_heads,
)
from alarmweave.functions.times import (
    bucket_index,
    bucket_start,
    floor_seconds_between,
    parse_leading_time,
    parse_time,
    text_slot,
)
from tests.builders import at, make_df
from tests.odd_network import MALFORMED_TIMESTAMPS


def evaluate(spark, column_fn, data_type, inputs):
    """Apply ``column_fn`` to columns of ``data_type`` and return one result per input value or tuple."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    column_names = "xyz"[: len(rows[0])]
    df = make_df(spark, rows, ", ".join(f"{name} {data_type}" for name in column_names))
    return [row[0] for row in df.select(column_fn(*map(F.col, column_names))).collect()]


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    assert evaluate(spark, parse_time, "string", MALFORMED_TIMESTAMPS) == [None] * len(
        MALFORMED_TIMESTAMPS
    )
    assert evaluate(spark, parse_time, "string", ["2014-03-09 02:30:00"]) == [
        datetime(2014, 3, 9, 2, 30)
    ]


def test_parse_leading_time_ignores_trailing_characters(spark):
    texts = ["2014-11-03 00:00:01.0", "2014-11-03 00:00"]
    assert evaluate(spark, parse_leading_time, "string", texts) == [at(0, 1), None]


@pytest.mark.parametrize(
    ("grid", "expected"),
    [
        (BucketGrid(), [0, 0, 1, 144, -1, 8495, 8496]),
        (BucketGrid(day_of_year=True), [0, 0, 1, 144, -1, 8495, -44064]),
        (
            BucketGrid(anchor=datetime(2014, 11, 3, 0, 17)),
            [-1, -1, 0, 143, -2, 8494, 8495],
        ),
        (
            BucketGrid(anchor=datetime(2014, 11, 3, 0, 17), day_of_year=True),
            [-1, -1, 0, 143, -2, 8494, -44065],
        ),
        (BucketGrid(minutes=720), [0, 0, 0, 2, -1, 117, 118]),
    ],
)
def test_bucket_index(spark, grid, expected):
    timestamps = [
        at(0),
        at(0, 599),
        at(1),
        at(144),
        at(0, -1),
        datetime(2014, 12, 31, 23, 59, 59),
        datetime(2015, 1, 1),
    ]
    assert (
        evaluate(spark, lambda ts: bucket_index(ts, grid), "timestamp_ntz", timestamps)
        == expected
    )


def test_bucket_start_ignores_dst_transitions(spark):
    buckets = [0, -135, -34401, 400_000_000]
    assert evaluate(
        spark, lambda bucket: bucket_start(bucket, BucketGrid()), "int", buckets
    ) == list(map(at, buckets))


def test_negative_fractional_seconds_round_down(spark):
    pairs = [(at(0), at(0, 1.75)), (at(0), at(0, -0.25))]
    assert evaluate(spark, floor_seconds_between, "timestamp_ntz", pairs) == [1, -1]


def test_text_slot_replaces_last_character(spark):
    texts = ["2014-11-03 00:00:59", "2014-11-03 00:17", "🔥"]
    assert evaluate(spark, text_slot, "string", texts) == [
        "2014-11-03 00:00:50",
        "2014-11-03 00:10",
        "0",
    ]


def test_run_heads(spark):
    bucket_sets = [[1, 2, 3, 7, 8, 10], [5], [-2, -1, 0], []]
    assert evaluate(spark, run_heads, "array<int>", bucket_sets) == [
        [1, 7, 10],
        [5],
        [-2],
        [],
    ]


def test_size_band(spark):
    assert evaluate(
        spark, lambda n: in_band(n, LinkRule()), "int", [10, 11, 49, 50]
    ) == [False, True, True, False]


def test_size_tolerance_is_exclusive_and_asymmetric(spark):
    sizes = [(15, 12), (12, 15), (16, 13), (13, 16)]
    within_tolerance = evaluate(
        spark, lambda a, b: within_size_tolerance(a, b, LinkRule()), "int", sizes
    )
    assert within_tolerance == [False, False, True, False]
    assert evaluate(
        spark, lambda a, b: sizes_comparable(a, b, LinkRule()), "int", sizes
    ) == [False, False, True, True]


@pytest.mark.parametrize(
    "rule", [LinkRule(), LinkRule(1, 30, 1, 0), LinkRule(5, 80, 0.5, 0.7)]
)
def test_min_link_overlap_is_tight_lower_bound(spark, rule):
    sizes = range(rule.min_heads, rule.max_heads + 1)
    for size, bound in zip(
        sizes, evaluate(spark, lambda n: min_link_overlap(n, rule), "int", list(sizes))
    ):
        exact_min = min(
            overlap
            for other_size in sizes
            for overlap in range(1, min(size, other_size) + 1)
            if abs(size - other_size) / max(size, other_size) < rule.size_tolerance
            and overlap / (size + other_size - overlap) > rule.threshold
        )
        assert exact_min - 1 <= bound <= exact_min


def test_element_number(spark):
    names = ["12_706", "-5_706", " 6_706", "8e1_706", "_", "9" * 16 + "_706", "1_2\n"]
    assert evaluate(spark, element_number, "string", names) == [
        12706,
        -5706,
        None,
        None,
        None,
        None,
        None,
    ]


def test_codes_are_sorted_lexicographically(spark):
    code_lists = [[7, 5, 10], []]
    assert evaluate(
        spark,
        lambda codes: join_sorted(codes.cast("array<string>")),
        "array<int>",
        code_lists,
    ) == ["10+5+7", None]


def test_overlap_p_value_matches_exact_hypergeometric_tail(spark):
    cases = [(7, 11, 11), (49, 49, 49), (13, 16, 13), (1, 40, 45)]
    expected = [
        math.log10(
            sum(
                math.comb(a, k) * math.comb(2016 - a, b - k)
                for k in range(overlap, min(a, b) + 1)
            )
        )
        - math.log10(math.comb(2016, b))
        for overlap, a, b in cases
    ]
    assert evaluate(
        spark, lambda *sizes: log10_overlap_p_value(*sizes, 2016), "int", cases
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (BucketGrid, {"minutes": 7}),
        (LinkRule, {"min_heads": 50}),
        (LinkRule, {"threshold": 1}),
        (LinkRule, {"size_tolerance": 0}),
        (ExportLayout, {"field_separator": "||"}),
    ],
)
def test_invalid_settings_raise_value_error(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
