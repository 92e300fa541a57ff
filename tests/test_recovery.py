"""Test that results stay correct when shuffle output is lost mid-query, as happens on executor failure."""

from __future__ import annotations

from alarmweave.jobs.jobs_sql import ASSOCIATION_STAGE_COUNTS
from alarmweave.jobs.ne_association import association_stage_counts
from alarmweave.plans.inventory import element_rehoming_history
from alarmweave.plans.inventory_sql import ELEMENT_REHOMING_HISTORY
from tests.comparing import assert_matches_sql


def test_stage_counts_are_exact_after_shuffle_loss(spark, odd_dir, lost_shuffles):
    assert_matches_sql(
        association_stage_counts(spark, odd_dir), ASSOCIATION_STAGE_COUNTS, odd_dir
    )


def test_range_partitions_are_consistent_after_shuffle_loss(
    spark, odd_dir, lost_shuffles
):
    assert_matches_sql(
        element_rehoming_history(spark, odd_dir), ELEMENT_REHOMING_HISTORY, odd_dir
    )
