"""Tests for physical plan properties that determine how the jobs scale to large inputs."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from alarmweave.jobs.low_high_association import with_labels
from alarmweave.learning.code_causes import with_uplink_onsets
from alarmweave.operators.heads import banded, head_sets
from alarmweave.operators.links import build_element_links
from alarmweave.operators.ordering import number_non_hot_key_rows, with_row_numbers
from alarmweave.operators.validation import RecordRequirements, EventTimeRule
from alarmweave.plans.elements import (
    DICTIONARY_SHARDS,
    noisiest_elements,
    write_dictionary,
)
from alarmweave.plans.tuning import reviewed_pair_accuracy
from alarmweave.settings import DEFAULTS, DETAIL_FIELDS
from alarmweave.sources.exports import explode_records, with_fields
from alarmweave.sources.tables import read_clean_alarms, read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_rows_per_partition(df) -> list[int]:
    return list(
        Counter(
            row[-1] for row in df.select("*", F.spark_partition_id()).collect()
        ).values()
    )


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_head_sets_read_three_columns_and_shuffle_once(spark, sample_dir, plan_of):
    plan = plan_of(banded(head_sets(read_clean_alarms(spark, sample_dir), ["ne"])))
    assert (
        "ReadSchema: struct<int_id:string,object_class:string,event_time:string>"
        in plan
    )
    assert "Not(EqualTo(object_class,150111))" in plan
    assert "partial_collect_set" in plan
    assert extract_operators(plan).count("Exchange") == 1
    assert plan.count("RLIKE") == 1


def test_links_use_equi_joins_and_reuse_signature_exchange(spark, sample_dir, plan_of):
    links_df = build_element_links(read_clean_alarms(spark, sample_dir))
    links_df.collect()
    operators = set(extract_operators(plan_of(links_df)))
    assert "ReusedExchange" in operators
    assert not operators & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }


def test_filtering_does_not_reparse_records(spark, sample_dir, plan_of):
    requirements = RecordRequirements(DETAIL_FIELDS, EventTimeRule.EXACT)
    parsed_df = with_fields(
        explode_records(read_table(spark, sample_dir, "alarm_files")),
        requirements.fields,
    )
    plan = plan_of(parsed_df.filter(requirements.rejection(DEFAULTS).isNull()))
    assert plan.count("split(") == 1
    assert plan.count("substring_index(") == 2 * len(requirements.fields)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert (
        extract_operators(plan_of(noisiest_elements(spark, sample_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_dictionary_rows_are_shuffled_once(
    spark, sample_dir, tmp_path, plan_of, no_broadcasts_by_size
):
    alarms_df = read_clean_alarms(spark, sample_dir)
    plan = plan_of(
        with_row_numbers(alarms_df, ["ne"], ["event_time"], "number", "total")
    )
    assert not [
        node
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Exchange", node) and "alarm_text" in node
    ]
    write_dictionary(alarms_df, str(tmp_path / "dictionary"))
    assert len(list(tmp_path.rglob("part-*"))) < DICTIONARY_SHARDS + 8


def test_row_numbering_shuffles_rows_once_without_python_udfs(
    spark, sample_dir, plan_of, no_broadcasts_by_size
):
    plan = plan_of(
        number_non_hot_key_rows(
            read_clean_alarms(spark, sample_dir), ["ne"], ["event_time"]
        )
    )
    shuffles = [
        node
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Exchange", node) and "alarm_text" in node
    ]
    assert len(shuffles) == 1 and "Python" not in plan


def test_row_numbering_spreads_duplicate_rows_across_partitions(
    spark, no_broadcasts_by_size
):
    skewed_df = spark.range(8000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, string(id), 'hot') as ne", "0 as time"
    )
    counts = count_rows_per_partition(
        number_non_hot_key_rows(skewed_df, ["ne"], ["time"])
    )
    assert sum(counts) == 8000 and max(counts) <= 2500


def test_reviews_are_scored_without_a_set_join(spark, sample_dir, plan_of):
    assert "signature" not in plan_of(reviewed_pair_accuracy(spark, sample_dir))


def test_labeling_spreads_hot_key_across_partitions(spark, no_broadcasts_by_size):
    sets_df = spark.range(4000).selectExpr(
        "'hub' as eqp", "string(id) as ne", "'706' as object_class", "11 as n_heads"
    )
    counts = count_rows_per_partition(with_labels(sets_df, DEFAULTS.rule))
    assert sum(counts) == 4000 and max(counts) <= 2000


def test_uplink_join_avoids_skew_on_hot_and_null_keys(spark, no_broadcasts_by_size):
    onsets_df = spark.range(8000, numPartitions=8).selectExpr(
        "string(id) as eqp_id",
        "0 as bucket",
        "if(id % 2 = 0, 'hub', null) as uplink_id",
    )
    uplink_onsets_df = spark.range(1).selectExpr(
        "'hub' as eqp_id", "0 as bucket", "array('power') as same_equipment"
    )
    counts = count_rows_per_partition(with_uplink_onsets(onsets_df, uplink_onsets_df))
    assert sum(counts) == 8000 and max(counts) <= 2000
