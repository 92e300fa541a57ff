"""Sketch-based approximate queries, for sizing a job or when the exact query is too expensive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.keys import join_sorted
from alarmweave.functions.times import seconds_between
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.heads import head_sets
from alarmweave.operators.links import ends, similar_pairs
from alarmweave.operators.ordering import pair_consecutive_values
from alarmweave.operators.sketches import (
    required_band_count,
    estimate_jaccard,
    find_lsh_candidates,
    bottom_k_hashes,
)
from alarmweave.plans.codes import build_code_baskets
from alarmweave.scratch import materialize, materialize_with_count
from alarmweave.settings import DEFAULTS, LinkRule
from alarmweave.sources.tables import read_clean_alarms

# 2**15 registers give a standard error of 0.6%.
HLL_LOG2_REGISTERS = 15
# High-volume elements share many buckets by chance, so long LSH bands are needed to limit false positives.
HIGH_VOLUME_BAND_LENGTH = 4
GAP_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_approximate_links(
    alarms: DataFrame, recall: float = 0.97, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Find links using a min-wise sample of the exact join's signatures, with no false positives.

    The weakest possible link is found with probability ``recall``, and stronger links almost always. The join
    shuffles between a third and three fifths as many rows as the exact join; the ratio falls as the network grows.
    """
    return similar_pairs(head_sets(alarms, ["ne"]), rule, recall=recall).select(
        *ends("ne"), "coef"
    )


@query
def approx_association_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all network-wide links using hash-based candidate generation and exact verification."""
    return find_approximate_links(read_clean_alarms(spark, data_dir))


def estimate_high_volume_links(
    alarms: DataFrame,
    sketch_size: int = 256,
    recall: float = 0.9,
    rule: LinkRule = DEFAULTS.rule,
) -> DataFrame:
    """Estimate links between elements above the size band, using bottom-k sketches of ``sketch_size`` hashes.

    A pair at the threshold is found with probability ``recall``; the probability rises steeply above the threshold.
    """
    high_volume_sets = head_sets(alarms, ["ne"]).filter(
        F.col("n_heads") > rule.max_heads
    )
    sketch = bottom_k_hashes(F.col("heads"), sketch_size, seed=F.lit(0))
    sketches = materialize(
        high_volume_sets.select("ne", "n_heads", sketch.alias("sketch"))
    )
    min_shared = max(math.ceil(rule.threshold * sketch_size), HIGH_VOLUME_BAND_LENGTH)
    n_bands = required_band_count(
        min_shared, sketch_size, HIGH_VOLUME_BAND_LENGTH, recall
    )
    scored_pairs = with_non_inlined_columns(
        find_lsh_candidates(sketches, "sketch", HIGH_VOLUME_BAND_LENGTH, n_bands, rule),
        coef_estimate=estimate_jaccard(
            F.col("a.sketch"), F.col("b.sketch"), sketch_size
        ),
    )
    return scored_pairs.filter(F.col("coef_estimate") > rule.threshold).select(
        *ends("ne"), "coef_estimate"
    )


@query
def approx_busy_element_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate links between the high-volume elements excluded by the size band."""
    return estimate_high_volume_links(read_clean_alarms(spark, data_dir))


def estimate_distinct_counts(alarms: DataFrame) -> DataFrame:
    """Estimate distinct elements and (element, bucket) pairs by day and class, with totals marked ``*``.

    HyperLogLog sketches are built once per day and class, then merged to compute all totals.
    """
    metrics = {"n_elements": ["ne"], "n_element_buckets": ["ne", "bucket"]}
    sketches = alarms.groupBy(
        F.left("event_time", F.lit(10)).alias("event_day"), "object_class"
    ).agg(
        *(
            F.hll_sketch_agg(F.xxhash64(*columns), HLL_LOG2_REGISTERS).alias(name)
            for name, columns in metrics.items()
        )
    )
    grain = F.lit(["day_class", "day", "class", "total"])[F.grouping_id().cast("int")]
    estimates = sketches.cube("event_day", "object_class").agg(
        grain.alias("grain"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in metrics),
    )
    return estimates.select("grain", "event_day", "object_class", *metrics).fillna("*")


@query
def approx_distinct_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of elements and (element, bucket) pairs with alarms, to size an association job."""
    return estimate_distinct_counts(read_clean_alarms(spark, data_dir))


def estimate_gap_quantiles(alarms: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate per-class quantiles of the gap, in seconds, between an element's consecutive alarm timestamps."""
    gap = seconds_between(F.col("earlier.event_ts"), F.col("later.event_ts"))
    quantiles = F.percentile_approx(
        gap, list(GAP_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        pair_consecutive_values(alarms, ["ne", "object_class"], ["event_ts"])
        .groupBy("object_class")
        .agg(
            F.count("*").alias("n_gaps"),
            *(quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)),
        )
    )


@query
def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class quantiles of the time between an element's alarms, to help choose a bucket width."""
    return estimate_gap_quantiles(read_clean_alarms(spark, data_dir))


def find_frequent_slot_patterns(
    alarms: DataFrame, min_support: float = 0.0045
) -> DataFrame:
    """Find the code combinations that account for at least ``min_support`` of all multi-code buckets.

    A Misra-Gries summary yields at most ``2 / min_support`` candidates, and only those are counted.
    """
    baskets = build_code_baskets(alarms, "ne").filter(F.size("codes") > 1)
    patterns, n_patterns = materialize_with_count(
        baskets.select(join_sorted(F.col("codes")).alias("codes"))
    )
    candidates = patterns.freqItems(["codes"], min_support / 2).select(
        F.explode("codes_freqItems").alias("codes")
    )
    counts = (
        patterns.join(F.broadcast(candidates), "codes")
        .groupBy("codes")
        .agg(F.count("*").alias("n_estimate"))
    )
    return counts.filter(F.col("n_estimate") >= min_support * n_patterns)


@query
def approx_frequent_slot_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent multi-code slot patterns without counting every rare pattern."""
    return find_frequent_slot_patterns(read_clean_alarms(spark, data_dir))
