"""Reports for tuning the association settings and evaluating link reliability."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.sets import sizes_comparable, jaccard
from alarmweave.functions.times import bucket_index
from alarmweave.operators.frames import create_values_df
from alarmweave.operators.heads import (
    banded,
    bucket_sets,
    distinct_buckets,
    head_sets,
    buckets_to_heads,
)
from alarmweave.operators.links import (
    build_element_links,
    ends,
    links_to_adjacency,
    similar_pairs,
)
from alarmweave.scratch import materialize
from alarmweave.settings import DEFAULTS, LinkRule, Settings
from alarmweave.sources.tables import read_clean_alarms, read_table


def compute_band_coverage(
    alarms: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Count the elements and alarms ``below``, ``inside`` and ``above`` the size band for each object class."""
    elements = alarms.groupBy("ne", "object_class").agg(
        distinct_buckets(), F.count("*").alias("n_rows")
    )
    n_heads = F.col("n_heads")
    band = (
        F.when(n_heads < rule.min_heads, "below")
        .when(n_heads > rule.max_heads, "above")
        .otherwise("inside")
    )
    return (
        buckets_to_heads(elements.withColumn("n_buckets", F.size("buckets")))
        .groupBy("object_class", band.alias("band"))
        .agg(
            F.count("*").alias("n_elements"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_buckets").alias("n_buckets"),
            F.sum("n_heads").alias("n_heads"),
        )
    )


@query
def size_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many elements fall below, inside and above the size band."""
    return compute_band_coverage(read_clean_alarms(spark, data_dir))


def sweep_thresholds(
    alarms: DataFrame,
    threshold_pcts: Sequence[int] = (30, 40, 50, 60, 70, 80, 90),
    rule: LinkRule = DEFAULTS.rule,
) -> DataFrame:
    """Count links and linked elements per threshold, using one similarity join at the lowest threshold."""
    link_counts = (
        links_to_adjacency(
            build_element_links(
                alarms, replace(rule, threshold=min(threshold_pcts) / 100)
            )
        )
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .filter(F.col("coef") > F.col("threshold_pct") / 100)
        .groupBy("threshold_pct")
        .agg(
            F.count_if(F.col("ne") < F.col("partner")).alias("n_links"),
            F.count_distinct("ne").alias("n_elements"),
        )
    )
    thresholds = create_values_df(alarms.sparkSession, "threshold_pct", threshold_pcts)
    return thresholds.join(link_counts, "threshold_pct", "left").fillna(0)


@query
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of links and linked elements at each similarity threshold."""
    return sweep_thresholds(read_clean_alarms(spark, data_dir))


def sweep_bucket_widths(
    alarms: DataFrame,
    widths: Sequence[int] = (5, 10, 20, 30, 60),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the links at each bucket width, and how many also exist at the baseline width in ``settings``.

    Alarms are shuffled once, at the finest granularity, and rolled up into the wider buckets. Each width is
    joined separately, since wider buckets produce denser sets that need longer signatures.
    """
    baseline_width = settings.grid.minutes
    all_widths = sorted({baseline_width, *widths})
    finest_grid = replace(
        settings.grid, anchor=settings.grid.midnight, minutes=math.gcd(*all_widths)
    )
    rebucketed = F.transform(
        "buckets",
        lambda bucket: F.floor(bucket / (F.col("width_minutes") / finest_grid.minutes)),
    )
    sets = (
        bucket_sets(
            alarms.withColumn("bucket", bucket_index(F.col("event_ts"), finest_grid)),
            ["ne"],
        )
        .withColumn("width_minutes", F.explode(F.lit(all_widths)))
        .withColumn("buckets", rebucketed.cast("array<int>"))
    )
    sets = materialize(banded(buckets_to_heads(sets), settings.rule))

    overlap_col = f"n_also_at_{baseline_width}"
    pair_dfs = (
        similar_pairs(sets.filter(F.col("width_minutes") == width), settings.rule)
        for width in all_widths
    )
    link_stats = (
        reduce(DataFrame.union, pair_dfs)
        .select("a.width_minutes", *ends("ne"), "coef")
        .withColumn(
            "is_usual",
            F.bool_or(F.col("width_minutes") == baseline_width).over(
                Window.partitionBy("ne_a", "ne_b")
            ),
        )
        .groupBy("width_minutes")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if("is_usual").alias(overlap_col),
            F.avg("coef").alias("mean_coef"),
        )
    )
    return (
        create_values_df(alarms.sparkSession, "width_minutes", widths)
        .join(
            sets.groupBy("width_minutes").agg(F.count("*").alias("n_banded")),
            "width_minutes",
            "left",
        )
        .join(link_stats, "width_minutes", "left")
        .fillna(0, ["n_banded", "n_links", overlap_col])
    )


@query
def bucket_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how sensitive the links are to the bucket width."""
    return sweep_bucket_widths(read_clean_alarms(spark, data_dir))


def compute_link_stability(
    alarms: DataFrame, window_days: int = 7, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Summarize each pair's links across windows of ``window_days`` calendar days that slide by one day."""
    daily_sets = bucket_sets(
        alarms.withColumn("day", F.col("event_ts").cast("date")), ["ne", "day"]
    )
    # Repartition by element before exploding days into windows, so the exploded rows need no shuffle.
    windowed_sets = (
        daily_sets.repartition("ne")
        .withColumn(
            "start", F.explode(F.sequence(F.date_sub("day", window_days - 1), "day"))
        )
        .groupBy("ne", "start")
        .agg(F.flatten(F.collect_list("buckets")).alias("buckets"))
    )
    return (
        similar_pairs(buckets_to_heads(windowed_sets), rule, within=["start"])
        .groupBy(*ends("ne"))
        .agg(
            F.count("*").cast("int").alias("n_windows"),
            F.min("a.start").alias("first_start"),
            F.max("a.start").alias("last_start"),
            F.min("coef").alias("min_coef"),
            F.max("coef").alias("max_coef"),
        )
    )


@query
def sliding_week_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish persistent from transient links by rerunning the association over sliding 7-day windows."""
    return compute_link_stability(read_clean_alarms(spark, data_dir))


def evaluate_against_reviews(
    alarms: DataFrame, reviews: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of ``rule`` against the ``same_cause`` labels.

    The rule is applied only to the two head sets of each reviewed pair; no other pairs are scored.
    """
    labeled_pairs = reviews.filter(F.col("same_cause").isNotNull())
    reviewed_elements = labeled_pairs.select(
        F.explode(F.array("ne_a", "ne_b")).alias("ne")
    ).distinct()
    sets = materialize(
        banded(
            head_sets(alarms, ["ne"]).join(reviewed_elements, "ne", "left_semi"), rule
        )
    )
    size_a = F.col("a.n_heads")
    size_b = F.col("b.n_heads")
    is_similar = (
        jaccard(F.array_size(F.array_intersect("a.heads", "b.heads")), size_a, size_b)
        > rule.threshold
    )
    matches_rule = (
        (F.col("ne_a") != F.col("ne_b"))
        & sizes_comparable(size_a, size_b, rule)
        & is_similar
    )
    predictions = (
        labeled_pairs.join(sets.alias("a"), F.col("ne_a") == F.col("a.ne"), "left")
        .join(sets.alias("b"), F.col("ne_b") == F.col("b.ne"), "left")
        .select("same_cause", F.coalesce(matches_rule, F.lit(False)).alias("linked"))
    )
    linked = F.col("linked")
    same_cause = F.col("same_cause")
    true_pos = F.count_if(linked & same_cause)
    return predictions.agg(
        true_pos.alias("true_pos"),
        F.count_if(linked & ~same_cause).alias("false_pos"),
        F.count_if(~linked & same_cause).alias("false_neg"),
        F.count_if(~linked & ~same_cause).alias("true_neg"),
        F.try_divide(true_pos, F.count_if(linked)).alias("link_precision"),
        F.try_divide(true_pos, F.count_if(same_cause)).alias("link_recall"),
    )


@query
def reviewed_pair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the link rule's precision and recall on operator-labeled pairs."""
    return evaluate_against_reviews(
        read_clean_alarms(spark, data_dir), read_table(spark, data_dir, "pair_reviews")
    )
