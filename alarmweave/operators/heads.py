"""Bucket sets, runs and run heads.

A run is a sequence of consecutive buckets in which a member raises alarms, and its head is the first bucket.
Comparing heads rather than buckets makes a fault that lasts all day count once.

Alarms are deduplicated to distinct buckets before they are shuffled by member. The data shuffled to
one task per member is therefore bounded by the time range (144 buckets a day at the default width),
regardless of alarm volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmweave.functions.sets import in_band, run_heads
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.settings import DEFAULTS, LinkRule


def distinct_buckets() -> Column:
    """Aggregate a group's distinct buckets into the ascending array ``buckets``."""
    return F.sort_array(F.collect_set("bucket")).alias("buckets")


def bucket_sets(alarms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``buckets`` that contain alarms for each member, identified by ``keys``."""
    return alarms.groupBy(*keys).agg(distinct_buckets())


def buckets_to_heads(sets: DataFrame) -> DataFrame:
    """Replace ``buckets`` with the run ``heads`` and their count, ``n_heads``."""
    heads = with_non_inlined_columns(sets, heads=run_heads(F.col("buckets")))
    return heads.drop("buckets").withColumn("n_heads", F.size("heads"))


def head_sets(alarms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``heads`` and ``n_heads`` for each member."""
    return buckets_to_heads(bucket_sets(alarms, keys))


def is_head() -> Column:
    """Return whether a bucket starts a run. Requires distinct (``ne``, ``bucket``) rows."""
    previous_bucket = F.lag("bucket").over(Window.partitionBy("ne").orderBy("bucket"))
    return ~previous_bucket.eqNullSafe(F.col("bucket") - 1)


def build_detailed_head_sets(
    alarms: DataFrame, rule: LinkRule, **aggregations: Column
) -> DataFrame:
    """Build the head sets within the size band, adding ``starts``: the ``aggregations`` per head bucket, in order."""
    buckets = alarms.groupBy("ne", "bucket").agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    n_heads = F.count("*").over(Window.partitionBy("ne")).cast("int")
    heads = (
        buckets.withColumn("is_head", is_head())
        .filter("is_head")
        .withColumn("n_heads", n_heads)
    )
    return (
        banded(heads, rule)
        .groupBy("ne", "n_heads")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", *aggregations))).alias(
                "starts"
            )
        )
        .withColumn("heads", F.col("starts.bucket"))
    )


def banded(sets: DataFrame, rule: LinkRule = DEFAULTS.rule) -> DataFrame:
    """Filter to head sets within the rule's size band; those with too few or too many heads are uninformative."""
    return sets.filter(in_band(F.col("n_heads"), rule))


def build_single_bucket_runs(alarms: DataFrame) -> DataFrame:
    """Build a run of length one for each element and bucket with alarms, as input to :func:`merge_runs`."""
    runs = alarms.groupBy("ne", F.col("bucket").alias("head_bucket")).agg(
        F.min("event_ts").alias("first_time"),
        F.max("event_ts").alias("last_time"),
        F.count("*").alias("n_rows"),
    )
    return runs.withColumn("last_bucket", F.col("head_bucket"))


def merge_runs(runs: DataFrame, *aggregations: Column) -> DataFrame:
    """Merge each element's adjacent or overlapping runs into maximal runs, computing ``aggregations`` for each."""
    element_window = Window.partitionBy("ne").orderBy("head_bucket", "last_bucket")
    previous_max_end = F.max("last_bucket").over(
        element_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = previous_max_end.isNull() | (
        F.col("head_bucket") > previous_max_end + 1
    )
    run_head = F.max(F.when(is_new_run, F.col("head_bucket"))).over(element_window)
    return (
        runs.withColumn("head_bucket", run_head)
        .groupBy("ne", "head_bucket")
        .agg(
            F.max("last_bucket").alias("last_bucket"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *aggregations,
        )
    )
