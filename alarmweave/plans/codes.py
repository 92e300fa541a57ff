"""Pattern mining on alarm codes.

Codes are deduplicated within each basket or sequence, so its length is bounded by the number of distinct codes,
which does not grow with the network. Code combinations are only generated within a single such row.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.keys import join_sorted
from alarmweave.functions.sets import jaccard
from alarmweave.functions.times import seconds_between
from alarmweave.operators.cleaning import (
    coded,
    is_low_or_high_class,
    filter_alarms_with_equipment,
)
from alarmweave.operators.frames import create_empty_df
from alarmweave.operators.ordering import pair_consecutive_values
from alarmweave.scratch import materialize_with_metrics
from alarmweave.settings import DEFAULTS, Cleaning
from alarmweave.sources.tables import read_clean_alarms, read_table

MIN_OCCURRENCES = 5
# A frequent pattern must also occur in at least 1 / MIN_SUPPORT_DENOMINATOR of all baskets or sequences.
MIN_SUPPORT_DENOMINATOR = 2000


def build_code_baskets(alarms: DataFrame, group_col: str) -> DataFrame:
    """Collect the sorted, distinct ``codes`` per ``group_col`` (``ne`` or ``eqp_id``) and bucket that has any."""
    return (
        coded(alarms)
        .groupBy(group_col, "bucket")
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
    )


def find_cooccurring_codes(
    alarms: DataFrame, min_baskets: int = MIN_OCCURRENCES
) -> DataFrame:
    """Compute Jaccard coefficient and lift for code pairs in at least ``min_baskets`` (equipment, bucket) baskets."""
    baskets, metrics = materialize_with_metrics(
        build_code_baskets(filter_alarms_with_equipment(alarms), "eqp_id")
        .groupBy("codes")
        .count(),
        n_baskets=F.sum("count"),
    )
    basket_items = baskets.select("*", F.posexplode("codes").alias("index", "code_a"))
    code_counts = basket_items.groupBy("code_a").agg(F.sum("count").alias("n_a"))
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    n_both = F.col("n_both")
    return (
        basket_items.withColumn(
            "code_b", F.explode(F.slice("codes", F.col("index") + 2, F.size("codes")))
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("n_both"))
        .filter(n_both >= min_baskets)
        .join(code_counts, "code_a")
        .join(code_counts.toDF("code_b", "n_b"), "code_b")
        .select("code_a", "code_b", n_a, n_b, n_both)
        .withColumns(
            {
                "coef": jaccard(n_both, n_a, n_b),
                "lift": n_both / n_a * metrics["n_baskets"] / n_b,
            }
        )
    )


@query
def code_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarm code pairs that co-occur on the same equipment in the same bucket."""
    return find_cooccurring_codes(read_clean_alarms(spark, data_dir))


def mine_low_to_high_rules(
    alarms: DataFrame,
    code_lookup: DataFrame,
    min_baskets: int = MIN_OCCURRENCES,
    cleaning: Cleaning = DEFAULTS.cleaning,
) -> DataFrame:
    """Mine association rules from low-class to high-class element codes within the same equipment and bucket."""
    low = cleaning.low_class
    high = cleaning.high_class
    low_codes = F.collect_set(F.when(F.col("object_class") == low, F.col("code")))
    high_codes = F.collect_set(F.when(F.col("object_class") == high, F.col("code")))
    # Append a null high code to every basket as a sentinel; its count is the low code's total basket count.
    pair_counts = (
        coded(filter_alarms_with_equipment(alarms))
        .filter(is_low_or_high_class(cleaning))
        .groupBy("eqp_id", "bucket")
        .agg(
            low_codes.alias("low_codes"),
            F.array_append(high_codes, F.lit(None).cast("string")).alias("high_codes"),
        )
        .withColumn("low_code", F.explode("low_codes"))
        .withColumn("high_code", F.explode("high_codes"))
        .groupBy("low_code", "high_code")
        .agg(F.count("*").alias("n_both"))
        .withColumn("n_if", F.max("n_both").over(Window.partitionBy("low_code")))
    )
    code_names = code_lookup.select("standard_alarm_id", "standard_name")
    return (
        pair_counts.filter(
            F.col("high_code").isNotNull() & (F.col("n_both") >= min_baskets)
        )
        .join(code_names.toDF("low_code", "low_name"), "low_code", "left")
        .join(code_names.toDF("high_code", "high_name"), "high_code", "left")
        .select(
            "low_code",
            "high_code",
            "low_name",
            "high_name",
            "n_if",
            "n_both",
            F.col("n_both") / F.col("n_if"),
        )
        .toDF(
            f"code_{low}",
            f"code_{high}",
            f"name_{low}",
            f"name_{high}",
            "n_if",
            "n_both",
            "confidence",
        )
    )


@query
def low_high_code_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules from codes on class 706 elements to codes on class 10011 elements, with code names."""
    return mine_low_to_high_rules(
        read_clean_alarms(spark, data_dir), read_table(spark, data_dir, "alarm_codes")
    )


def count_transitions(alarms: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Count transitions between consecutive codes on the same element, with probability and mean time gap."""
    transitions = pair_consecutive_values(
        coded(alarms), ["ne"], ["event_ts", "code"]
    ).select(
        F.col("earlier.code").alias("from_code"),
        F.col("later.code").alias("to_code"),
        seconds_between(F.col("earlier.event_ts"), F.col("later.event_ts")).alias(
            "gap"
        ),
    )
    probability = F.col("n") / F.sum("n").over(Window.partitionBy("from_code"))
    return (
        transitions.filter(F.col("gap") <= max_gap_seconds)
        .groupBy("from_code", "to_code")
        .agg(F.count("*").alias("n"), F.avg("gap").alias("mean_gap_seconds"))
        .select(
            "from_code",
            "to_code",
            "n",
            probability.alias("probability"),
            "mean_gap_seconds",
        )
    )


@query
def code_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarm code transitions on the same element, with probability and mean delay."""
    return count_transitions(read_clean_alarms(spark, data_dir))


def mine_code_sets(alarms: DataFrame) -> DataFrame:
    """Mine frequent itemsets of two or more codes from (element, bucket) baskets using FP-growth."""
    baskets, metrics = _prepare_mining_input(build_code_baskets(alarms, "ne"))
    if metrics["support"] > 1:
        itemsets = create_empty_df(
            alarms.sparkSession, "items array<string>, freq bigint"
        )
    else:
        itemsets = (
            FPGrowth(itemsCol="codes", minSupport=metrics["support"])
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.filter(F.size("items") > 1).select(
        join_sorted(F.col("items")).alias("codes"),
        F.size("items").alias("n_codes"),
        F.col("freq").alias("n_baskets"),
        (F.col("freq") / metrics["n_lists"]).alias("support"),
    )


@query
def frequent_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return code sets that elements often raise together, as candidates for merging into one alarm."""
    return mine_code_sets(read_clean_alarms(spark, data_dir))


def build_run_sequences(alarms: DataFrame) -> DataFrame:
    """Collect each alarm run's distinct ``codes`` in order of first occurrence, omitting runs without codes."""
    element_window = Window.partitionBy("ne").orderBy("bucket")
    prev_bucket = F.lag("bucket").over(element_window)
    return (
        alarms.groupBy("ne", "bucket", "code")
        .agg(F.min("event_ts").alias("first_time"))
        .withColumn(
            "opening",
            F.when(
                prev_bucket.isNull() | (prev_bucket < F.col("bucket") - 1),
                F.col("bucket"),
            ),
        )
        .withColumn("head_bucket", F.max("opening").over(element_window))
        .filter(F.col("code").isNotNull())
        .groupBy("ne", "head_bucket", "code")
        .agg(F.min("first_time").alias("first_time"))
        .groupBy("ne", "head_bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("first_time", "code")))["code"].alias(
                "codes"
            )
        )
    )


def mine_code_sequences(alarms: DataFrame) -> DataFrame:
    """Mine frequent subsequences of two or more codes within a run using PrefixSpan, allowing gaps."""
    runs, metrics = _prepare_mining_input(build_run_sequences(alarms))
    if metrics["support"] > 1:
        patterns = create_empty_df(
            alarms.sparkSession, "sequence array<array<string>>, freq bigint"
        )
    else:
        prefix_span = PrefixSpan(
            minSupport=metrics["support"], maxPatternLength=metrics["longest"]
        )
        itemsets = F.transform("codes", lambda code: F.array(code))
        patterns = prefix_span.findFrequentSequentialPatterns(
            runs.select(itemsets.alias("sequence"))
        )
    return patterns.filter(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), ">").alias("codes"),
        F.size("sequence").alias("n_codes"),
        F.col("freq").alias("n_runs"),
    )


@query
def frequent_code_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent code sequences within alarm runs, which show how faults develop."""
    return mine_code_sequences(read_clean_alarms(spark, data_dir))


def _prepare_mining_input(code_lists: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Return the lists with two or more codes, and metrics including the minimum ``support`` relative to them."""
    is_multi_code = F.size("codes") > 1
    materialized_df, metrics = materialize_with_metrics(
        code_lists.select("codes"),
        n_lists=F.count("*"),
        n_long=F.count_if(is_multi_code),
        longest=F.max(F.size("codes")),
    )
    min_count = max(
        MIN_OCCURRENCES, math.ceil(metrics["n_lists"] / MIN_SUPPORT_DENOMINATOR)
    )
    # FPGrowth and PrefixSpan use ceil(support * row count); subtracting 0.5 makes that exactly min_count.
    return materialized_df.filter(is_multi_code), metrics | {
        "support": (min_count - 0.5) / max(metrics["n_long"], 1)
    }
