"""Queries on active alarm time, from raise to clear, measured in seconds rather than buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.sets import jaccard
from alarmweave.functions.times import parse_time, seconds_between
from alarmweave.operators.cleaning import filter_alarms_with_equipment
from alarmweave.operators.coverage import (
    shared_seconds_upper_bound,
    with_coverage_summary,
)
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.intervals import (
    covered_seconds,
    duration_seconds,
    merge_intervals,
    find_overlapping_intervals,
    select_low_density_segments,
)
from alarmweave.operators.set_join import join_pair_rows
from alarmweave.scratch import materialize
from alarmweave.settings import DEFAULTS, LinkRule
from alarmweave.sources.tables import read_clean_alarms


def build_active_intervals(alarms: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the raise-to-clear intervals of cleared alarms into disjoint active intervals per key."""
    intervals = with_non_inlined_columns(
        alarms, ends_at=parse_time(F.col("clear_time"))
    )
    return merge_intervals(intervals.withColumnRenamed("event_ts", "starts_at"), keys)


def build_active_time_links(
    alarms: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Link elements of the same equipment whose active times have a Jaccard similarity above ``threshold``.

    Only elements with at least ``min_heads`` active intervals are considered. A qualifying pair must overlap in its
    lowest-density segments, so only those are joined (prefix filtering), which keeps a hub's peak periods out of
    the join. Most candidates are still false positives and are pruned within the join by an upper bound on their
    total overlap. The remaining pairs are scored on their full interval lists.
    """
    member_window = Window.partitionBy("eqp_id", "ne")
    intervals = build_active_intervals(
        filter_alarms_with_equipment(alarms), ["eqp_id", "ne"]
    ).withColumn("n_spells", F.count("*").over(member_window))
    intervals = materialize(
        with_coverage_summary(
            intervals.filter(F.col("n_spells") >= rule.min_heads).drop("n_spells"),
            member_window,
        )
    )
    prefix_segments = materialize(
        select_low_density_segments(
            intervals, "eqp_id", "ne", F.ceil((1 - rule.threshold) * F.col("total"))
        )
    )
    member_a, member_b = (F.struct(f"{side}.eqp_id", f"{side}.ne") for side in "ab")
    total_a = F.col("a.total")
    total_b = F.col("b.total")
    candidates = (
        find_overlapping_intervals(prefix_segments, "eqp_id", "ne")
        .filter(
            jaccard(shared_seconds_upper_bound(), total_a, total_b) > rule.threshold
        )
        .select(F.least(member_a, member_b), F.greatest(member_a, member_b))
    )
    members = intervals.groupBy(F.struct("eqp_id", "ne").alias("member"), "total").agg(
        F.collect_list(F.struct("starts_at", "ends_at")).alias("spans")
    )
    union_seconds = covered_seconds(F.concat("a.spans", "b.spans"))
    return (
        with_non_inlined_columns(
            join_pair_rows(candidates, members, "member"), either=union_seconds
        )
        .select(
            "a.member.eqp_id",
            "a.member.ne",
            "b.member.ne",
            total_a + total_b - F.col("either"),
            "either",
        )
        .toDF("eqp_id", "ne_a", "ne_b", "both_seconds", "either_seconds")
        .withColumn("coef", F.col("both_seconds") / F.col("either_seconds"))
        .filter(F.col("coef") > rule.threshold)
    )


@query
def active_time_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link elements of the same equipment by the overlap of their active alarm time."""
    return build_active_time_links(read_clean_alarms(spark, data_dir))


def summarize_time_in_alarm(alarms: DataFrame) -> DataFrame:
    """Return each element's active interval count, total, mean and maximum duration, and mean gap."""
    active_seconds = F.sum(duration_seconds())
    gap_seconds = seconds_between(F.min("starts_at"), F.max("ends_at")) - active_seconds
    return (
        build_active_intervals(alarms, ["ne"])
        .groupBy("ne")
        .agg(
            F.count("*").alias("n_spells"),
            active_seconds.alias("alarm_seconds"),
            F.avg(duration_seconds()).alias("mean_spell_seconds"),
            F.max(duration_seconds()).alias("longest_spell_seconds"),
            F.try_divide(gap_seconds, F.count("*") - 1).alias("mean_quiet_seconds"),
        )
    )


@query
def element_time_in_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each element's time in alarm and mean time to recurrence, counting overlapping alarms once."""
    return summarize_time_in_alarm(read_clean_alarms(spark, data_dir))
