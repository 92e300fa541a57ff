"""Evaluate the models on held-out rows or on synthetic alarms with a known structure."""

from __future__ import annotations

from itertools import islice
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alarmweave.learning.code_causes import learn_causal_edges
from alarmweave.learning.code_vectors import embed_codes
from alarmweave.learning.hidden_faults import (
    BACKGROUND_FAULT,
    _build_candidate_causes,
    estimate_fault_weights,
)
from alarmweave.learning.missing_codes import missing_code_prediction, predict_codes
from alarmweave.learning.next_day import (
    FORECAST_DATE,
    build_feature_snapshots,
    next_day_alarm_risk,
    predict_alarm_risk,
)
from alarmweave.learning.pair_causes import pair_cause_classifier, score_reviews
from alarmweave.learning.rhythms import (
    cluster_profiles,
    element_rhythm_clusters,
    hourly_profiles,
)
from alarmweave.shared_sql import CLEAN_ALARMS_CTE, head_sets
from alarmweave.sources.tables import read_clean_alarms, read_table
from tests.builders import alarm, cleaned, make_df, make_head_set_df, alarm_series
from tests.comparing import assert_rows_equal, collect_sorted_rows, fetch_sql_rows


def area_under_roc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def parse_logged_quality(caplog):
    (line,) = (
        record.message
        for record in caplog.records
        if record.name == "alarmweave.learning.quality"
    )
    return pytest.approx(float(line.split()[-1]), abs=0.002)


def test_pair_classifier_meets_auc_threshold_and_ignores_pair_order_and_held_out_labels(
    spark, sample_dir, caplog
):
    labels = dict(
        fetch_sql_rows("select review_id, same_cause from pair_reviews", sample_dir)
    )
    predictions = collect_sorted_rows(pair_cause_classifier(spark, sample_dir))
    unseen_ids = sorted(
        review_id
        for review_id, label in labels.items()
        if label is None or review_id % 5 == 0
    )
    assert [row[:2] for row in predictions] == [
        (review_id, labels[review_id] is not None) for review_id in unseen_ids
    ]
    assert all(0 <= score <= 1 for *_, score in predictions)
    auc = area_under_roc(
        *zip(
            *(
                (score, labels[review_id])
                for review_id, held_out, score in predictions
                if held_out
            )
        )
    )
    assert parse_logged_quality(caplog) == auc >= 0.88

    flipped_label = F.when(F.col("review_id") % 5 == 0, ~F.col("same_cause")).otherwise(
        F.col("same_cause")
    )
    modified_reviews_df = read_table(spark, sample_dir, "pair_reviews").withColumns(
        {"ne_a": F.col("ne_b"), "ne_b": F.col("ne_a"), "same_cause": flipped_label}
    )
    elements_df = read_table(spark, sample_dir, "network_elements")
    assert_rows_equal(
        score_reviews(
            read_clean_alarms(spark, sample_dir), modified_reviews_df, elements_df
        )[0],
        predictions,
    )


def test_pairs_get_default_score_without_training_data(spark):
    reviews_df = make_df(
        spark, [(5, "a", "b", True), (6, "a", "a", None)], "pair_reviews"
    )
    scores_df, auc = score_reviews(
        cleaned(spark, []), reviews_df, make_df(spark, [], "network_elements")
    )
    assert_rows_equal(scores_df, [(5, True, 0.5), (6, False, 0.5)])
    assert auc is None


def test_alarm_risk_predicts_next_day_without_data_leakage(spark, sample_dir, caplog):
    statement = f"""
        with {CLEAN_ALARMS_CTE}
        select ne, count(distinct event_ts::date) filter (event_ts < '2014-11-16') as n_days,
            bool_or(event_ts::date = '2014-11-16')
        from kept group by ne having n_days > 0"""
    ground_truth = sorted(fetch_sql_rows(statement, sample_dir))
    forecast = collect_sorted_rows(next_day_alarm_risk(spark, sample_dir))
    assert [row[:2] for row in forecast] == [row[:2] for row in ground_truth]
    assert (
        parse_logged_quality(caplog)
        == area_under_roc(
            [row[2] for row in forecast], [row[2] for row in ground_truth]
        )
        >= 0.77
    )

    history_df = read_clean_alarms(spark, sample_dir).filter(
        F.col("event_time") < str(FORECAST_DATE)
    )
    assert_rows_equal(predict_alarm_risk(history_df, FORECAST_DATE), forecast)


def test_old_alarms_contribute_to_risk(spark):
    rng = Random(3)
    rates = {f"{i}_1": 0.1 if i % 2 else 0.9 for i in range(40)}
    messages = [
        alarm(ne, 144 * day)
        for ne, rate in rates.items()
        for day in range(-60, 13)
        if rng.random() < rate
    ]
    messages += alarm_series(
        "often_1", range(-60 * 144, -20 * 144, 144)
    ) + alarm_series("once_1", [-60 * 144])
    risks = dict(
        predict_alarm_risk(cleaned(spark, messages), FORECAST_DATE, training_days=8)
        .select("ne", "risk")
        .collect()
    )
    assert risks["often_1"] > 2 * risks["once_1"]


def test_active_share_excludes_low_coverage_days_from_numerator_and_denominator(spark):
    messages = [alarm(f"{i}_1", 144 * (11 + i % 2)) for i in range(20)]
    messages += alarm_series("0_2", range(0, 1800, 144))
    share_counts_df = (
        build_feature_snapshots(cleaned(spark, messages), FORECAST_DATE, 0)
        .groupBy("active_share")
        .count()
    )
    assert_rows_equal(share_counts_df, [(0.5, 20), (1.0, 1)])


def test_code_prediction_meets_accuracy_threshold_on_held_out_messages(
    spark, sample_dir, caplog
):
    statement = """
        select distinct msg_id, alarm_codes.standard_alarm_id as code
        from alarms left join alarm_codes using (standard_alarm_id)
        where code is null or alarm_id % 5 = 0"""
    ground_truth = dict(fetch_sql_rows(statement, sample_dir))
    predictions = collect_sorted_rows(missing_code_prediction(spark, sample_dir))
    assert [row[:2] for row in predictions] == sorted(
        (msg_id, code is not None) for msg_id, code in ground_truth.items()
    )
    assert all(code is not None for *_, code in predictions)
    accuracy = np.mean(
        [
            code == ground_truth[msg_id]
            for msg_id, held_out, code in predictions
            if held_out
        ]
    )
    assert parse_logged_quality(caplog) == accuracy >= 0.85


def test_predicts_known_code_for_unseen_and_null_titles(spark):
    codes_df = make_df(
        spark, [("1", "fan", None, None), ("2", "link", None, None)], "alarm_codes"
    )
    training_alarms = [
        *alarm_series(
            "1_706",
            range(2),
            alarm_id=1,
            standard_alarm_id="1",
            title="Cabinet fan blocked",
        ),
        *alarm_series(
            "1_706",
            range(9),
            alarm_id=1,
            standard_alarm_id="2",
            title="Optical input lost",
        ),
    ]
    unlabeled_alarms = [
        alarm("1_45", 0, standard_alarm_id="9", title=title)
        for title in ("bloc.cabi.fan", "FAN_NOISY", None)
    ]
    predictions_df, _ = predict_codes(
        make_df(spark, training_alarms + unlabeled_alarms, "alarms"), codes_df
    )
    assert [code for *_, code in collect_sorted_rows(predictions_df)] == ["1", "1", "2"]
    untrained_predictions_df, accuracy = predict_codes(
        make_df(spark, unlabeled_alarms, "alarms"), codes_df
    )
    assert [code for *_, code in collect_sorted_rows(untrained_predictions_df)] == [
        None
    ] * 3
    assert accuracy is None


def test_rhythm_clusters_converge_and_beat_quarter_of_day_baseline(spark, sample_dir):
    sets = sorted(
        fetch_sql_rows(
            f"with {CLEAN_ALARMS_CTE}, {head_sets()} select ne, n, heads from sets where n > 10",
            sample_dir,
        )
    )
    profiles = np.array(
        [
            np.bincount(np.array(heads) % 144 // 6, minlength=24) / n
            for _, n, heads in sets
        ]
    )
    names, sizes, clusters, distances = map(
        np.array, zip(*collect_sorted_rows(element_rhythm_clusters(spark, sample_dir)))
    )
    assert list(zip(names, sizes)) == [row[:2] for row in sets]

    def compute_centroid_distances(assignments):
        return np.stack(
            [
                np.linalg.norm(
                    profiles - profiles[assignments == k].mean(axis=0), axis=1
                )
                for k in range(4)
            ]
        )

    centroid_distances = compute_centroid_distances(clusters)
    assert distances == pytest.approx(np.choose(clusters, centroid_distances))
    assert np.mean(centroid_distances.argmin(axis=0) == clusters) >= 0.95
    peak_quarters = profiles.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert np.sum(distances**2) <= np.sum(
        np.choose(peak_quarters, compute_centroid_distances(peak_quarters)) ** 2
    )


def test_clustering_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_profiles(
            hourly_profiles(read_clean_alarms(spark, sample_dir)), max_passes=1
        )


def test_embeds_every_code_consistently_in_large_vocabulary(spark):
    messages = [alarm("0_0", 0, standard_alarm_id="lonely")]
    for family in range(150):
        for variant in ("old", "new"):
            codes = [f"{family}-before", f"{family}-{variant}", f"{family}-after"]
            messages += [
                alarm(f"{family}_{variant}", 5 * i, standard_alarm_id=code)
                for i, code in enumerate(codes)
            ]
    embeddings = {
        row.code: row for row in embed_codes(cleaned(spark, messages)).collect()
    }
    assert len(embeddings) == 601
    assert all(
        embeddings[f"{family}-old"].nearest_code == f"{family}-new"
        for family in range(150)
    )
    assert embeddings["lonely"][1:] == (0, ["lonely"], [1.0], None, None)


def test_detects_faults_of_all_sizes_and_assigns_noise_to_background(spark):
    buckets = iter(Random(12).sample(range(0, 2016, 2), 420))
    faults = {size: list(islice(buckets, size)) for size in (5, 10, 60, 300)}
    heads_by_ne = {
        f"{member}_{size}": fault_buckets
        for size, fault_buckets in faults.items()
        for member in range(4)
    }
    heads_by_ne |= {"quiet_0": [next(buckets)], "noise_0": list(buckets)}
    alarms_df = cleaned(
        spark,
        [
            message
            for ne, heads in heads_by_ne.items()
            for message in alarm_series(ne, heads)
        ],
    )
    weights = estimate_fault_weights(alarms_df).collect()
    dominant_faults = {row.ne: row.fault for row in weights if row.weight > 0.8}
    assert dominant_faults == {
        ne: BACKGROUND_FAULT if ne.endswith("_0") else f"0{ne[1:]}"
        for ne in heads_by_ne
    }
    assert sum(row.weight for row in weights) == pytest.approx(len(heads_by_ne))


def test_interchangeable_codes_are_nearest_neighbors(spark):
    rng, messages = Random(8), []
    for bucket in range(0, 900, 3):
        family = rng.choice("abcd")
        codes = [
            f"{family}-{rng.choice(['old', 'new'])}",
            *rng.sample([f"{family}{n}" for n in range(4)], 2),
        ]
        messages += [alarm("1_706", bucket, standard_alarm_id=code) for code in codes]
    embeddings = {
        row.code: row for row in embed_codes(cleaned(spark, messages)).collect()
    }
    assert [embeddings[f"{family}-old"].nearest_code for family in "abcd"] == [
        f"{family}-new" for family in "abcd"
    ]
    assert all(
        np.linalg.norm(row.vector) == pytest.approx(1) for row in embeddings.values()
    )


def test_element_affected_by_two_faults_gets_weight_for_both(spark):
    buckets = Random(9).sample(range(0, 2016, 2), 80)
    fault_a = buckets[:30]
    fault_b = buckets[30:45]
    noise = buckets[45:]
    heads_by_ne = {
        "1_1": fault_a,
        "2_1": fault_a,
        "3_1": fault_a,
        "4_2": fault_b,
        "5_2": fault_b,
        "6_2": fault_b,
    }
    heads_by_ne |= {"both_0": fault_a + fault_b, "noise_0": noise}
    alarms_df = cleaned(
        spark,
        [
            message
            for ne, heads in heads_by_ne.items()
            for message in alarm_series(ne, heads)
        ],
    )
    weights = {
        (row.ne, row.fault): row.weight
        for row in estimate_fault_weights(alarms_df).collect()
        if row.fault != BACKGROUND_FAULT
    }
    expected = {(f"{i}_1", "1_1"): 1 for i in (1, 2, 3)} | {
        (f"{i}_2", "4_2"): 1 for i in (4, 5, 6)
    }
    assert weights == pytest.approx(
        expected | {("both_0", "1_1"): 2 / 3, ("both_0", "4_2"): 1 / 3}, abs=0.2
    )


def test_candidate_causes_match_brute_force_with_many_overlapping_faults(spark):
    rng = Random(14)
    faults = {
        f"{i}_1": rng.sample(range(0, 2016, 2), rng.randint(9, 16)) for i in range(2000)
    }
    sets = {
        ne: set(buckets)
        for fault, buckets in faults.items()
        for ne in (fault, f"{fault[:-1]}2")
    }
    for i in range(200):
        causes = rng.sample(list(faults.values()), 6)
        bucket_samples = (
            rng.sample(buckets, rng.randint(len(buckets) // 2, len(buckets)))
            for buckets in causes
        )
        sets[f"several_{i}"] = set().union(*bucket_samples)
    q1, q3 = np.percentile(
        [bucket for heads in sets.values() for bucket in heads], [25, 75]
    )

    def is_candidate_cause(heads, buckets):
        overlap = len(heads.intersection(buckets))
        expected_overlap = len(heads) * len(buckets) / float(q3 - q1 + 1)
        return 2 * overlap >= len(buckets) and overlap * np.log(
            overlap / expected_overlap
        ) - overlap + expected_overlap > np.log(len(sets))

    expected = [
        (ne, fault)
        for ne in sets
        for fault in faults
        if is_candidate_cause(sets[ne], faults[fault])
    ]
    actual = (
        _build_candidate_causes(make_head_set_df(spark, sets), len(sets))
        .select("ne", "fault")
        .distinct()
        .collect()
    )
    assert len(actual) == len(expected) > 4800
    assert set(actual) == set(expected)


def test_causal_edges_include_triggers_and_exclude_confounded_pairs_and_alarm_storms(
    spark,
):
    rng, messages = Random(10), []

    def emit_alarm(eqp_id, bucket, second, code, probability=1.0):
        if rng.random() < probability:
            messages.append(
                alarm("1_706", bucket, second, eqp_id=eqp_id, standard_alarm_id=code)
            )

    # "power" triggers three codes and "chatter" is noise. "smoke" and "sparks" share a latent cause,
    # while "rain" and "wind" co-occur only in a network-wide alarm storm.
    sites = [(f"top{i}", f"leaf{i}") for i in range(20)]
    for uplink, leaf in sites:
        for bucket in rng.sample(range(10, 2000, 4), 15):
            emit_alarm(uplink, bucket, 400, "power")
            emit_alarm(uplink, bucket, 500, "fan", 0.6)
            emit_alarm(uplink, bucket, 650, "heat", 0.6)
            emit_alarm(leaf, bucket, 450, "link", 0.8)
        for bucket in rng.sample(range(2000), 40):
            emit_alarm(uplink, bucket, rng.randrange(600), "chatter")
        for bucket in rng.sample(range(2000), 10):
            emit_alarm(leaf, bucket, rng.randrange(300), "smoke")
            emit_alarm(leaf, bucket, rng.randrange(300), "sparks")
        emit_alarm(leaf, 3, 10, "rain", 0.7)
        emit_alarm(leaf, 3, 20, "wind", 0.7)
    equipment_df = make_df(
        spark,
        [(leaf, "300", uplink, None, None, None) for uplink, leaf in sites],
        "equipment",
    )

    edges = {
        row[:3]: row.strength
        for row in learn_causal_edges(cleaned(spark, messages), equipment_df).collect()
    }
    expected_edges = {
        ("power", "fan", "same_equipment"): 0.6,
        ("power", "heat", "same_equipment"): 0.6,
        ("power", "link", "uplink"): 0.8,
    }
    assert edges == pytest.approx(expected_edges, abs=0.15)
