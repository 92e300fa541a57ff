"""Test query boundary conditions against hand-calculated results."""

from __future__ import annotations

import math

import pytest

from alarmweave.catalog import all_queries
from alarmweave.plans.domains import detect_communities
from tests.builders import (
    TERMINATOR,
    add_table_file,
    alarm,
    make_arrow_table,
    at,
    make_delivery,
    export_text,
    make_df,
    alarm_series,
    spaced_buckets,
)
from tests.comparing import assert_rows_equal

BUCKETS_PER_WEEK = 1008


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that runs a named query on temporary tables containing only the given rows."""

    def run_query(name, alarms=(), **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for table, rows in {"alarms": alarms, **tables}.items():
            add_table_file(data_dir, table, make_arrow_table(rows, table))
        return all_queries()[name](spark, str(data_dir))

    return run_query


def make_cooccurring_alarms(elements: str, buckets, **fields):
    return [
        message
        for ne in elements.split()
        for message in alarm_series(ne, buckets, **fields)
    ]


def codes(ne: str, buckets, *ordered_codes: str):
    return [
        alarm(ne, b, 10 * n, standard_alarm_id=code)
        for b in buckets
        for n, code in enumerate(ordered_codes)
    ]


def test_fault_domain_episode_requires_majority_of_elements(run):
    alarms = make_cooccurring_alarms(
        "1_1 2_1 3_1", spaced_buckets(0, 11), second=9
    ) + alarm_series("4_1", spaced_buckets(0, 11), 5)
    alarms += make_cooccurring_alarms("1_1 2_1", [100]) + make_cooccurring_alarms(
        "2_1 3_1 4_1", [200]
    )
    episodes = [
        ("1_1", bucket, 4, 4, at(bucket, 5), "4_1") for bucket in spaced_buckets(0, 11)
    ]
    assert_rows_equal(
        run("fault_domain_episodes", alarms),
        [*episodes, ("1_1", 200, 4, 3, at(200), "2_1")],
    )


def test_links_are_classified_by_inventory_topology(run):
    equipment_ids = [
        "top",
        "top",
        "top",
        "left",
        "left",
        "right",
        "left",
        "far",
        "far",
        "left",
        "far",
        "gone",
    ]
    tables = {
        "alarms": [
            row
            for n in range(12)
            for row in alarm_series(
                f"{n + 10}_1", spaced_buckets(100 * (n // 2), 11 + (n == 9))
            )
        ],
        "network_elements": [
            (f"{n + 10}_1", "1", eqp_id, None) for n, eqp_id in enumerate(equipment_ids)
        ],
        "equipment": [
            ("top", "3", None, "a"),
            ("left", "3", "top", "b"),
            ("right", "3", "top", "b"),
            ("far", "3"),
        ],
    }
    relations = [
        "same_equipment",
        "uplink",
        "same_site",
        "unrelated",
        "unrelated",
        "unknown",
    ]
    ne_a_ids = [f"{n}_1" for n in range(10, 22, 2)]
    assert_rows_equal(
        run("pair_topology_check", **tables).select("ne_a", "relation"),
        zip(ne_a_ids, relations),
    )
    assert_rows_equal(
        run("unrecorded_dependencies", **tables),
        [("far", "left", 2, (1 + 11 / 12) / 2, 1.0)],
    )
    routes = [("top", 0, 0), ("top", 0, 1), ("top", 1, 1), *[(None, None, None)] * 3]
    assert_rows_equal(
        run("pair_common_upstream", **tables).drop("ne_b"),
        [(ne, *route) for ne, route in zip(ne_a_ids, routes)],
    )


@pytest.mark.parametrize("name", ["link_next_week_check", "link_second_source_check"])
def test_link_is_confirmed_only_above_threshold(run, name):
    baseline_alarms = make_cooccurring_alarms(
        "1_1 2_1", spaced_buckets(0, 11)
    ) + make_cooccurring_alarms("3_1 4_1", spaced_buckets(100, 11))
    baseline_alarms += make_cooccurring_alarms("5_1 6_1", spaced_buckets(200, 11))
    sizes = {"1_1": 5, "2_1": 2, "3_1": 4, "4_1": 2, "5_1": 3}
    validation_alarms = [
        message
        for ne, size in sizes.items()
        for message in alarm_series(ne, spaced_buckets(BUCKETS_PER_WEEK, size))
    ]
    if name == "link_next_week_check":
        result_df = run(name, baseline_alarms + validation_alarms)
    else:
        result_df = run(
            name,
            baseline_alarms,
            alarm_files=[make_delivery(1, export_text(validation_alarms))],
        )
    expected = [
        ("1_1", 1.0, 0.4, "unconfirmed"),
        ("3_1", 1.0, 0.5, "confirmed"),
        ("5_1", 1.0, None, "untested"),
    ]
    assert_rows_equal(result_df.drop("ne_b"), expected)


def make_cleared_alarms(ne: str, bucket: int, *intervals: tuple[int, int]):
    return [
        alarm(ne, bucket, start, clear_time=str(at(bucket, end)))
        for start, end in intervals
    ]


def test_alarm_intervals_merge_when_adjacent_but_not_one_second_apart(run):
    alarms = make_cleared_alarms(
        "1_1", 0, (0, 10), (10, 30), (5, 8), (31, 41), (50, 50), (70, 60)
    ) + make_cleared_alarms("2_1", 0, (0, 7))
    expected = [("1_1", 2, 40, 20.0, 30, 1.0), ("2_1", 1, 7, 7.0, 7, None)]
    assert_rows_equal(
        run("element_time_in_alarm", [*alarms, alarm("3_1", 0)]), expected
    )


def test_active_time_association_requires_over_40_percent_overlap_and_over_10_intervals(
    run,
):
    intervals = {"1_1": (550, 650), "2_1": (550, 590), "3_1": (609, 650)}
    alarms = [
        message
        for ne, interval in intervals.items()
        for b in spaced_buckets(0, 11)
        for message in make_cleared_alarms(ne, b, interval)
    ]
    alarms += [
        message
        for bucket in spaced_buckets(0, 10)
        for message in make_cleared_alarms("4_1", bucket, (550, 650))
    ]
    assert_rows_equal(
        run("active_time_association", alarms), [("1", "1_1", "3_1", 451, 1100, 0.41)]
    )


def test_incident_ends_only_when_gap_exceeds_600_seconds(run):
    alarms = [
        alarm("2_7", 0, 30),
        alarm("1_10", 0, 30),
        alarm("3_7", 1, 30),
        alarm("4_7", 2, 31),
        alarm("4_7", 2, 32),
    ]
    assert_rows_equal(
        run("equipment_incidents", alarms * 2),
        [("1", at(0, 30), at(1, 30), 3, 3, "1_10", "10+7")],
    )


def test_code_transition_requires_gap_of_at_most_600_seconds(run):
    events = [(0, "a"), (600, "b"), (1201, "a"), (1203, "b"), (1204, "a"), (1204, "c")]
    alarms = [
        alarm("1_1", 143, second, standard_alarm_id=code) for second, code in events
    ]
    expected = [
        ("a", "b", 2, 2 / 3, 301.0),
        ("a", "c", 1, 1 / 3, 0.0),
        ("b", "a", 1, 1.0, 1.0),
    ]
    assert_rows_equal(run("code_transitions", alarms), expected)


def test_code_patterns_require_min_support_of_5(run):
    alarms = (
        codes("1_1", spaced_buckets(0, 4), "b", "a", "c")
        + codes("1_1", [50], "b", "a")
        + codes("1_1", spaced_buckets(60, 3), "a")
    )
    alarms += codes("1_1", spaced_buckets(90, 2), "d")
    assert_rows_equal(
        run("code_cooccurrence", alarms), [("a", "b", 8, 5, 5, 5 / 8, 5 * 10 / (8 * 5))]
    )
    assert_rows_equal(run("frequent_code_sets", alarms), [("a+b", 2, 5, 0.5)])
    assert_rows_equal(run("frequent_code_sequences", alarms), [("b>a", 2, 5)])


def test_low_code_implies_high_code_on_same_equipment(run):
    alarms = codes("1_706", spaced_buckets(0, 8), "a") + codes(
        "2_10011", spaced_buckets(0, 5), "b"
    )
    alarms += codes("3_10011", spaced_buckets(0, 4), "c")
    rules_df = run("low_high_code_rules", alarms, alarm_codes=[("a", "fan")])
    assert_rows_equal(rules_df, [("a", "b", "fan", None, 8, 5, 5 / 8)])


def test_containment_rule_confidence_threshold_is_inclusive(run):
    alarms = (
        alarm_series("1_1", spaced_buckets(0, 15))
        + alarm_series("2_1", spaced_buckets(15, 40))
        + alarm_series("3_1", spaced_buckets(160, 15))
    )
    assert_rows_equal(
        run("containment_rules", alarms).select("ne_if", "ne_then", "confidence"),
        [("1_1", "2_1", 0.8)],
    )


def test_pair_with_equal_numeric_ids_is_returned_in_both_orders(run):
    pairs_df = run(
        "ne_association_pairs",
        make_cooccurring_alarms("1_23 12_3", spaced_buckets(0, 11))
        + make_cooccurring_alarms("9_1 10_1", spaced_buckets(100, 11)),
    )
    assert_rows_equal(
        pairs_df, [("1_23", "12_3", 1.0), ("12_3", "1_23", 1.0), ("10_1", "9_1", 1.0)]
    )


def test_storm_requires_at_least_10_elements_and_5_percent_share(run):
    pair_alarms = make_cooccurring_alarms(
        "1_1 2_1", spaced_buckets(0, 12)
    ) + alarm_series("1_1", [80])
    background_alarms = [
        alarm(f"{n}_2", 0, standard_alarm_id="7" if n < 5 else "500") for n in range(8)
    ]
    background_alarms += [alarm(f"{n}_3", 5 if n < 7 else 100 + n) for n in range(190)]
    assert_rows_equal(
        run("storm_buckets", pair_alarms + background_alarms),
        [(0, at(0), 10, 0.05, "500")],
    )
    assert_rows_equal(
        run("storm_free_association", pair_alarms + background_alarms),
        [("1_1", "2_1", 11 / 12)],
    )
    assert run(
        "storm_buckets", [*pair_alarms, *background_alarms, alarm("201_3", 999)]
    ).isEmpty()


def test_work_window_includes_start_and_excludes_end(run):
    alarms = alarm_series("1_1", spaced_buckets(0, 13)) + alarm_series(
        "2_1", spaced_buckets(0, 13), eqp_id="2"
    )
    assert_rows_equal(
        run("work_free_association", alarms, work_windows=[(1, "2", at(0), at(5))]),
        [("1_1", "2_1", 12 / 13)],
    )


def test_bucket_shared_by_all_elements_has_lower_weight(run):
    shared_weight = 11 * math.log(1 + 2 / 2)
    unshared_weight = math.log(1 + 2 / 1)
    links_df = run(
        "rarity_weighted_association",
        alarm_series("1_1", spaced_buckets(0, 11))
        + alarm_series("2_1", spaced_buckets(0, 12)),
    )
    assert_rows_equal(
        links_df, [("1_1", "2_1", shared_weight / (shared_weight + unshared_weight))]
    )


def test_link_evidence_lead_lag_significance_and_suppression(run):
    delays = dict(
        zip(spaced_buckets(0, 12), [-20, -20, -20, 0, 0, 2, 5, 9, 9, 9, 9, 9])
    )
    alarms = alarm_series("1_1", delays, 30) + [
        alarm("2_1", bucket, 30 + delay) for bucket, delay in delays.items()
    ]
    alarms += [
        alarm("2_1", 0, 99, standard_alarm_id="1000"),
        alarm("2_1", 1, standard_alarm_id="7"),
    ]
    expected_evidence = [
        (b, at(b, 30), at(b, 30 + delay), "500", "500" if b else "1000+500")
        for b, delay in delays.items()
    ]
    assert_rows_equal(
        run("pair_evidence", alarms).drop("ne_a", "ne_b"), expected_evidence
    )
    assert_rows_equal(run("pair_lead_lag", alarms), [("1_1", "2_1", 7, 3, 2, 3.5)])
    assert_rows_equal(
        run("pair_significance", alarms),
        [("1_1", "2_1", 12, 12, 12, 168.0, -math.log10(math.comb(2016, 12)))],
    )
    assert_rows_equal(
        run("alarm_suppression", alarms),
        [("1_1", 12, 3, 3 / 12), ("2_1", 14, 8, 8 / 14)],
    )


def test_element_with_two_classes_uses_min_class(run):
    alarms = alarm_series("1_2_3", spaced_buckets(0, 6)) + alarm_series(
        "1_2_3", spaced_buckets(30, 5), int_id="1", object_class="2_3"
    )
    matrix_df = run(
        "class_pair_matrix",
        alarms + make_cooccurring_alarms("7_9 8_9", spaced_buckets(0, 12)),
    )
    assert_rows_equal(
        matrix_df, [("2_3", "9", 2, 3, 11 / 12, 11 / 12), ("9", "9", 1, 2, 1.0, 1.0)]
    )


def test_inventory_is_reconciled_against_latest_alarm(run):
    rehoming_alarms = [
        alarm("1_1", bucket, eqp_id=eqp_id)
        for bucket, eqp_id in enumerate(["a", "a", "b", "", "a"])
    ]
    inventory = [
        ("1_1", "1", "b"),
        ("2_1", "1", None),
        ("4_1", "1", "a"),
        ("5_150111", "150111", "a"),
    ]
    expected_statuses = [
        ("1_1", "other_equipment", "b", "a", 5),
        ("2_1", "ok", None, "1", 1),
    ]
    expected_statuses += [
        ("3_1", "unlisted", None, "1", 1),
        ("4_1", "silent", "a", None, 0),
    ]
    assert_rows_equal(
        run(
            "inventory_reconciliation",
            rehoming_alarms + make_cooccurring_alarms("2_1 3_1", [0]),
            network_elements=inventory,
        ),
        expected_statuses,
    )
    expected_history = [
        (1, "a", at(0), at(2), 2),
        (2, "b", at(2), at(4), 1),
        (3, "a", at(4), None, 1),
    ]
    assert_rows_equal(
        run("element_rehoming_history", rehoming_alarms * 2).drop("ne"),
        expected_history,
    )


def test_daily_slot_spine_spans_ten_past_midnight_to_midnight(run):
    spine_df = run("ne_slot_spine", codes("1_1", [0, 1, 144, 145], "b", "a"))
    assert spine_df.count() == 144
    assert_rows_equal(
        spine_df.filter("n_rows > 0"),
        [("1_1", 1, at(1), 2, "a+b"), ("1_1", 144, at(144), 2, "a+b")],
    )


def test_requested_series_include_elements_dropped_by_cleaning(run):
    alarms = codes("1_150111", [3], "b", "a", "b") + codes("2_1", [3], "c")
    result_df = run(
        "requested_slot_codes", alarms, pair_requests=[(1, "9_9", "1_150111")]
    )
    assert [row[:3] for row in result_df.collect()] == [("1_150111", at(3), "a+b")]


def test_size_band_spans_11_to_49_inclusive(run):
    alarms = [
        message
        for size in (10, 11, 49, 50)
        for message in alarm_series(f"{size}_1", [*spaced_buckets(0, size), 1, 1])
    ]
    expected = [
        ("1", "below", 1, 12, 11, 10),
        ("1", "inside", 2, 64, 62, 60),
        ("1", "above", 1, 52, 51, 50),
    ]
    assert_rows_equal(run("size_band_coverage", alarms), expected)


def test_threshold_sweep_excludes_coefficient_equal_to_threshold(run):
    sweep_df = run(
        "threshold_sweep",
        alarm_series("1_1", spaced_buckets(0, 12))
        + alarm_series("2_1", spaced_buckets(20, 12)),
    )
    assert_rows_equal(
        sweep_df,
        [(30, 1, 2), (40, 1, 2), *((percent, 0, 0) for percent in range(50, 100, 10))],
    )


def test_alarms_15_minutes_apart_link_in_buckets_of_at_least_20_minutes(run):
    two_hourly_buckets = range(0, 132, 12)
    sweep_df = run(
        "bucket_width_sweep",
        alarm_series("1_1", two_hourly_buckets)
        + alarm_series("2_1", two_hourly_buckets, 900),
    )
    expected = [
        (5, 2, 0, 0, None),
        (10, 2, 0, 0, None),
        *((width, 2, 1, 0, 1.0) for width in (20, 30, 60)),
    ]
    assert_rows_equal(sweep_df, expected)


def test_link_spanning_two_days_appears_in_six_sliding_windows(run):
    stability_df = run(
        "sliding_week_stability",
        make_cooccurring_alarms("1_1 2_1", spaced_buckets(120, 11)),
    )
    assert_rows_equal(
        stability_df, [("1_1", "2_1", 6, at(-5 * 144).date(), at(0).date(), 1.0, 1.0)]
    )


def test_accuracy_counts_every_review_with_non_null_verdict(run):
    alarms = make_cooccurring_alarms("1_1 2_1", spaced_buckets(0, 14)) + alarm_series(
        "3_1", spaced_buckets(30, 14)
    )
    verdicts = [
        ("1_1", "2_1", True),
        ("2_1", "1_1", True),
        ("1_1", "2_1", False),
        ("1_1", "2_1", None),
    ]
    verdicts += [
        ("1_1", "3_1", True),
        ("1_1", "1_1", True),
        ("1_1", "unknown", True),
        ("3_1", "2_1", False),
    ]
    reviews = [(review_id, *verdict) for review_id, verdict in enumerate(verdicts)]
    assert_rows_equal(
        run("reviewed_pair_accuracy", alarms, pair_reviews=reviews),
        [(2, 1, 3, 1, 2 / 3, 2 / 5)],
    )


def test_community_detection_breaks_ties_by_smallest_label(spark):
    clique_edges = [
        (a, b) for group in ("abcd", "wxyz") for a in group for b in group if a < b
    ]
    links_df = make_df(
        spark, [*clique_edges, ("d", "m"), ("m", "z")], "ne_a string, ne_b string"
    )
    assert_rows_equal(
        detect_communities(links_df),
        [*((ne, "a", 5) for ne in "abcdm"), *((ne, "w", 4) for ne in "wxyz")],
    )


def test_delivery_audit_covers_every_collector_and_day(run):
    def make_dated_delivery(file_id, file_name, n_records, export_day, day=0):
        return make_delivery(file_id, f"x{TERMINATOR}" * n_records, file_name, day) | {
            "export_date": at(144 * export_day).date()
        }

    deliveries = [
        make_dated_delivery(1, "a_1", 3, 0),
        make_dated_delivery(2, "a_1", 2, 0),
        make_dated_delivery(3, "a_2", 1, 2),
        make_dated_delivery(4, "a_3", 0, 2),
    ]
    deliveries += [
        make_dated_delivery(5, "b", 4, 1, day=1),
        make_dated_delivery(6, "b", 1, 1),
        make_dated_delivery(7, "b", 0, 1, day=2),
    ]
    daily_stats = [(1, 2, 2, "shrunk"), (0, 0, 0, "missing"), (2, 2, 1, "empty")]
    daily_stats += [(0, 0, 0, "missing"), (1, 3, 4, "ok"), (0, 0, 0, "missing")]
    expected = [
        ("ab"[n // 3], at(144 * (n % 3)).date(), *stats)
        for n, stats in enumerate(daily_stats)
    ]
    assert_rows_equal(run("export_delivery_audit", alarm_files=deliveries), expected)
