"""Link analysis queries: supporting evidence, lead/lag, significance, class summaries and alarm suppression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.chance import log10_overlap_p_value
from alarmweave.functions.keys import join_sorted
from alarmweave.functions.times import seconds_between
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.heads import (
    build_detailed_head_sets,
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
from alarmweave.settings import DEFAULTS, LinkRule
from alarmweave.sources.tables import read_clean_alarms

TWO_WEEKS_OF_BUCKETS = 14 * DEFAULTS.grid.per_day


def _head_details_at(side: str, bucket: Column) -> Column:
    """Look up the head details at ``bucket`` for side ``a`` or ``b`` of a pair of detailed head sets."""
    return F.element_at(
        f"{side}.starts", F.array_position(f"{side}.heads", bucket).cast("int")
    )


def get_shared_head_details(
    alarms: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Return one row per link and shared head, with each element's first alarm time and codes in that bucket.

    The details are stored alongside the head sets to avoid joining the links back to the alarms.
    """
    sets = build_detailed_head_sets(
        alarms, rule, time=F.min("event_ts"), codes=join_sorted(F.collect_set("code"))
    )
    a = _head_details_at("a", F.col("bucket"))
    b = _head_details_at("b", F.col("bucket"))
    return (
        similar_pairs(sets, rule)
        .withColumn("bucket", F.explode(F.array_intersect("a.heads", "b.heads")))
        .select("a.ne", "b.ne", "bucket", a.time, b.time, a.codes, b.codes)
        .toDF("ne_a", "ne_b", "bucket", "time_a", "time_b", "codes_a", "codes_b")
    )


@query
def pair_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence for each link: every run head that its two elements share."""
    return get_shared_head_details(read_clean_alarms(spark, data_dir))


def compute_lead_lag(alarms: DataFrame, rule: LinkRule = DEFAULTS.rule) -> DataFrame:
    """For each link, count how often each element alarms first and compute the median lag of ``ne_b`` in seconds."""
    pairs = similar_pairs(
        build_detailed_head_sets(alarms, rule, time=F.min("event_ts")), rule
    )
    delays = F.transform(
        F.array_intersect("a.heads", "b.heads"),
        lambda bucket: seconds_between(
            _head_details_at("a", bucket).time, _head_details_at("b", bucket).time
        ),
    )
    median_low, median_high = (
        F.get("delays", F.shiftright(F.col("n_shared") - offset, 1))
        for offset in (1, 0)
    )
    return with_non_inlined_columns(pairs, delays=F.sort_array(delays)).select(
        *ends("ne"),
        F.size(F.filter("delays", lambda delay: delay > 0)).alias("n_a_first"),
        F.size(F.filter("delays", lambda delay: delay < 0)).alias("n_b_first"),
        F.size(F.filter("delays", lambda delay: delay == 0)).alias("n_tied"),
        ((median_low + median_high) / 2).alias("median_seconds"),
    )


@query
def pair_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which element of each link usually alarms first, and by how many seconds."""
    return compute_lead_lag(read_clean_alarms(spark, data_dir))


def compute_link_significance(
    alarms: DataFrame,
    period_buckets: int = TWO_WEEKS_OF_BUCKETS,
    rule: LinkRule = DEFAULTS.rule,
) -> DataFrame:
    """Compute each link's ``lift`` and ``log10_p`` against a null model of random heads over ``period_buckets``."""
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    n_shared = F.col("n_shared")
    pairs = similar_pairs(head_sets(alarms, ["ne"]), rule).select(
        *ends("ne"), *ends("n_heads", "n"), "n_shared"
    )
    return pairs.withColumns(
        {
            "lift": n_shared * period_buckets / (n_a * n_b),
            "log10_p": log10_overlap_p_value(n_shared, n_a, n_b, period_buckets),
        }
    )


@query
def pair_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistical significance of each link's overlap."""
    return compute_link_significance(read_clean_alarms(spark, data_dir))


def summarize_links_by_class(
    alarms: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Aggregate links by the object classes of their two endpoints.

    If IDs contain underscores, one element key (e.g. ``1_2_3``) can map to two classes. The smaller class is used.
    """
    class_columns = ("a.object_class", "b.object_class")
    bucket_sets = alarms.groupBy("ne").agg(
        F.min("object_class").alias("object_class"), distinct_buckets()
    )
    return (
        similar_pairs(buckets_to_heads(bucket_sets), rule)
        .select("*", F.posexplode(F.array("a.ne", "b.ne")).alias("end", "ne"))
        .groupBy(
            F.least(*class_columns).alias("class_a"),
            F.greatest(*class_columns).alias("class_b"),
        )
        .agg(
            F.count_if(F.col("end") == 0).alias("n_links"),
            F.count_distinct("ne").alias("n_elements"),
            F.avg("coef").alias("mean_coef"),
            F.max("coef").alias("max_coef"),
        )
    )


@query
def class_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize links by class pair to show which element classes fail together."""
    return summarize_links_by_class(read_clean_alarms(spark, data_dir))


def count_redundant_alarms(alarms: DataFrame, links: DataFrame) -> DataFrame:
    """Count each linked element's alarms, and how many follow a partner's alarm in the same bucket."""
    edges = materialize(links_to_adjacency(links).select("ne", "partner"))
    elements = materialize(edges.select("ne").distinct())
    linked_alarms = materialize(
        alarms.join(elements, "ne", "left_semi").select(
            "ne", "bucket", "alarm_id", "event_ts"
        )
    )
    first_alarms = (
        linked_alarms.groupBy("ne", "bucket")
        .agg(F.min("event_ts"))
        .toDF("partner", "bucket", "warned_at")
    )
    cutoffs = (
        edges.join(first_alarms, "partner")
        .groupBy("ne", "bucket")
        .agg(F.min("warned_at").alias("warned_at"))
    )
    return (
        linked_alarms.join(materialize(cutoffs), ["ne", "bucket"], "left")
        .groupBy("ne", "alarm_id")
        .agg(F.bool_or(F.col("warned_at") < F.col("event_ts")).alias("is_redundant"))
        .groupBy("ne")
        .agg(
            F.count("*").alias("n_alarms"),
            F.count_if("is_redundant").alias("n_redundant"),
        )
        .withColumn("redundant_share", F.col("n_redundant") / F.col("n_alarms"))
    )


@query
def alarm_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each element's alarms that could be suppressed because a linked element alarmed just before."""
    alarms = read_clean_alarms(spark, data_dir)
    return count_redundant_alarms(alarms, build_element_links(alarms))
