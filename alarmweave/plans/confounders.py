"""Detect and control for alarm storms and planned work, which make unrelated elements alarm together."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.sets import (
    ROUNDING_MARGIN,
    array_sum,
    sizes_comparable,
    jaccard,
    min_comparable_size,
)
from alarmweave.functions.times import bucket_start
from alarmweave.operators.cleaning import coded
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.heads import banded, head_sets
from alarmweave.operators.intervals import anti_join_intervals
from alarmweave.operators.links import build_element_links, ends, similar_pairs
from alarmweave.operators.set_join import find_overlapping_pairs
from alarmweave.operators.signatures import find_hot_buckets
from alarmweave.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from alarmweave.settings import DEFAULTS, BucketGrid, LinkRule
from alarmweave.sources.tables import read_clean_alarms, read_table

STORM_MIN_ELEMENTS = 10
STORM_MIN_SHARE = 0.05
# Weighted links with fewer shared heads than this are rare, and are found in a separate join.
TYPICAL_WEIGHTED_OVERLAP = 5


def find_storms(sets_df: DataFrame, n_elements: int) -> DataFrame:
    """Return the buckets that appear in a large fraction of the ``n_elements`` head sets."""
    return (
        sets_df.select(F.explode("heads").alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n_starting"))
        .withColumn("element_share", F.col("n_starting") / n_elements)
        .filter(
            (F.col("n_starting") >= STORM_MIN_ELEMENTS)
            & (F.col("element_share") >= STORM_MIN_SHARE)
        )
    )


def summarize_storms(alarms: DataFrame, grid: BucketGrid = DEFAULTS.grid) -> DataFrame:
    """Return each storm bucket with its element count and share, and the code raised by the most elements."""
    storms = materialize(
        find_storms(*materialize_with_count(head_sets(alarms, ["ne"])))
    )
    top_codes = (
        coded(alarms)
        .join(storms, "bucket", "left_semi")
        .groupBy("bucket", "code")
        .agg(F.count_distinct("ne").alias("n_elements"))
        .groupBy("bucket")
        .agg(F.min_by("code", F.struct(-F.col("n_elements"), "code")).alias("top_code"))
    )
    start_time = bucket_start(F.col("bucket"), grid).alias("start_time")
    summary_df = storms.join(top_codes, "bucket", "left")
    return summary_df.select(
        "bucket", start_time, "n_starting", "element_share", "top_code"
    )


@query
def storm_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarm storms: buckets in which a large share of all elements start alarming at once."""
    return summarize_storms(read_clean_alarms(spark, data_dir))


def build_storm_free_head_sets(alarms: DataFrame) -> DataFrame:
    """Build each element's head set (run-start buckets), excluding storm buckets."""
    return remove_storm_buckets(*materialize_with_count(head_sets(alarms, ["ne"])))


def remove_storm_buckets(sets_df: DataFrame, n_elements: int) -> DataFrame:
    """Detect and remove storm buckets from the head sets of all ``n_elements`` elements.

    Storm buckets are collected into one array by a scalar subquery. Each storm involves at least 5% of all
    elements, so the array is at most 20 times the average head set size, regardless of network size.
    """
    storms = find_storms(sets_df, n_elements).agg(F.collect_list("bucket")).scalar()
    return sets_df.withColumn("heads", F.array_except("heads", storms)).withColumn(
        "n_heads", F.size("heads")
    )


@query
def storm_free_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return element links computed after excluding network-wide storms."""
    return similar_pairs(
        build_storm_free_head_sets(read_clean_alarms(spark, data_dir))
    ).select(*ends("ne"), "coef")


def exclude_planned_work(alarms: DataFrame, work_windows: DataFrame) -> DataFrame:
    """Filter out alarms raised during planned work on their equipment."""
    return anti_join_intervals(alarms, work_windows, "eqp_id", "event_ts")


@query
def work_free_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return element links computed after excluding alarms raised during planned work."""
    work_windows = read_table(spark, data_dir, "work_windows")
    return build_element_links(
        exclude_planned_work(read_clean_alarms(spark, data_dir), work_windows)
    )


def build_rarity_weighted_links(
    alarms: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Build links by weighted Jaccard similarity, where a bucket in n of N sets has IDF weight ln(1 + N/n).

    Each set needs a minimum overlap to reach ``threshold``, even if it shares its highest-weight heads. That
    bound prunes candidates in the exact set join. The few sets with a very low bound also go through a
    separate self-join, so that they do not weaken pruning for the rest.
    """
    sets_df, n_sets = materialize_with_count(banded(head_sets(alarms, ["ne"]), rule))
    lowest_weights = [
        math.log1p(n_sets / count)
        for count in find_hot_buckets(sets_df, rule.max_heads).values()
    ]
    has_low_bound = F.col("n_needed") < TYPICAL_WEIGHTED_OVERLAP
    sets_df, metrics = materialize_with_metrics(
        _with_rarity_weights(sets_df, n_sets).withColumn(
            "n_needed", _min_required_overlap(lowest_weights, rule)
        ),
        n_slight=F.count_if(has_low_bound),
    )

    def has_comparable_sizes(
        size_a: Column, size_b: Column, _n_shared: Column
    ) -> Column:
        return sizes_comparable(size_a, size_b, rule)

    pairs = find_overlapping_pairs(
        sets_df,
        F.greatest("n_needed", F.lit(TYPICAL_WEIGHTED_OVERLAP)),
        has_comparable_sizes,
    )
    if metrics["n_slight"] > 1:
        low_bound_pairs = find_overlapping_pairs(
            sets_df.filter(has_low_bound), F.col("n_needed"), has_comparable_sizes
        )
        pairs = pairs.union(
            low_bound_pairs.filter(F.col("n_shared") < TYPICAL_WEIGHTED_OVERLAP)
        )
    shared_weights = F.transform(
        F.array_intersect("a.heads", "b.heads"),
        lambda head: F.element_at(
            "a.weights", F.array_position("a.heads", head).cast("int")
        ),
    )
    return (
        with_non_inlined_columns(pairs, common=array_sum(shared_weights))
        .select(
            *ends("ne"),
            jaccard(F.col("common"), F.col("a.total"), F.col("b.total")).alias("coef"),
        )
        .filter(F.col("coef") > rule.threshold)
    )


def _with_rarity_weights(sets_df: DataFrame, n_sets: int) -> DataFrame:
    """Add ``weights``, one per head, and their ``total``."""
    heads = sets_df.select("ne", "n_heads", F.explode("heads").alias("bucket"))
    weights = materialize(
        heads.groupBy("bucket").agg(F.log1p(n_sets / F.count("*")).alias("weight"))
    )
    return (
        heads.join(weights, "bucket")
        .groupBy("ne", "n_heads")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "weight"))).alias("weighted")
        )
        .select(
            "ne",
            "n_heads",
            F.col("weighted.bucket").alias("heads"),
            F.col("weighted.weight").alias("weights"),
        )
        .withColumn("total", array_sum(F.col("weights")))
    )


def _min_required_overlap(lowest_weights: Sequence[float], rule: LinkRule) -> Column:
    """Return a lower bound on the number of shared heads a set needs to form a link.

    Assumes the best case: the set shares its highest-weight heads, the other set is as small as allowed, and
    the other set's remaining buckets have the network's ``lowest_weights``.
    """
    weight_prefix_sums = F.lit(list(accumulate(lowest_weights, initial=0.0)))
    min_other_size = min_comparable_size(F.col("n_heads"), rule)

    def accumulate_overlap(acc: Column, weight: Column) -> Column:
        union_weight = (
            F.col("total")
            + weight_prefix_sums[F.greatest(min_other_size - acc.taken, F.lit(0))]
        )
        below_threshold = (acc.taken == 0) | (
            acc.common <= rule.threshold * union_weight - ROUNDING_MARGIN
        )
        return F.struct(
            (acc.taken + below_threshold.cast("int")).alias("taken"),
            (acc.common + weight).alias("common"),
        )

    initial_acc = F.struct(F.lit(0).alias("taken"), F.lit(0.0).alias("common"))
    return F.aggregate(
        F.sort_array("weights", asc=False), initial_acc, accumulate_overlap
    ).taken


@query
def rarity_weighted_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return element links scored by a weighted Jaccard similarity that down-weights frequent buckets."""
    return build_rarity_weighted_links(read_clean_alarms(spark, data_dir))
