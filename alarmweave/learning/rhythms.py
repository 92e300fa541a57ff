"""Cluster elements by the hours of the day at which they start alarming."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.sets import array_sum
from alarmweave.functions.times import bucket_start
from alarmweave.operators.heads import head_sets
from alarmweave.scratch import materialize
from alarmweave.settings import DEFAULTS, Settings
from alarmweave.sources.tables import read_clean_alarms

HOURS_PER_DAY = 24
NUM_CLUSTERS = 4
# K-means has converged when at most this fraction of the elements would be reassigned.
CONVERGENCE_THRESHOLD = 0.01


def hourly_profiles(alarms: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the hour-of-day distribution of heads for each element with at least ``min_heads``."""
    hours = F.transform("heads", lambda head: F.hour(bucket_start(head, settings.grid)))
    hourly_fractions = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: (F.col("n_heads") - F.size(F.array_remove("hours", hour)))
        / F.col("n_heads"),
    )
    eligible_elements = head_sets(alarms, ["ne"]).filter(
        F.col("n_heads") >= settings.rule.min_heads
    )
    return eligible_elements.withColumn("hours", hours).select(
        "ne", "n_heads", hourly_fractions.alias("profile")
    )


def cluster_profiles(profiles: DataFrame, max_passes: int = 100) -> DataFrame:
    """Run k-means on the profiles and return each element's ``cluster_no`` and ``distance`` to its centroid.

    Clusters are initialized from each element's busiest quarter of the day. The result is therefore
    deterministic, at least as compact as that grouping, and numbered night, morning, afternoon, evening.
    Each iteration runs one aggregation and collects only the four centroids to the driver.
    """
    profiles = materialize(profiles)
    assignment = _busiest_quarter()
    centroids, _ = _update_centroids(profiles, assignment, assignment)
    for n_passes in count(1) if centroids else ():
        new_assignment = _argmin(_centroid_distances(centroids))
        new_centroids, reassigned_fraction = _update_centroids(
            profiles, assignment, new_assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        if n_passes >= max_passes:
            raise RuntimeError(f"the clusters did not settle in {max_passes} passes")
        assignment, centroids = new_assignment, new_centroids

    distance_cases = [
        F.when(F.col("cluster_no") == cluster_no, distance)
        for cluster_no, distance in _centroid_distances(centroids).items()
    ]
    distance = F.coalesce(*distance_cases, F.lit(0.0)).alias("distance")
    return profiles.withColumn("cluster_no", assignment).select(
        "ne", "n_heads", "cluster_no", distance
    )


def _busiest_quarter() -> Column:
    hours_per_quarter = HOURS_PER_DAY // NUM_CLUSTERS
    fractions = (
        array_sum(
            F.slice("profile", quarter * hours_per_quarter + 1, hours_per_quarter)
        )
        for quarter in range(NUM_CLUSTERS)
    )
    return _argmin(
        {quarter: -F.round(fraction, 9) for quarter, fraction in enumerate(fractions)}
    )


def _update_centroids(
    profiles: DataFrame, old_assignment: Column, new_assignment: Column
) -> tuple[dict[int, list[float]], float]:
    """Return the centroids under ``new_assignment`` and the fraction of elements that changed cluster."""
    centroid = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    cluster_stats = (
        profiles.withColumn("cluster_no", new_assignment)
        .withColumn("moved", F.col("cluster_no") != old_assignment)
        .groupBy("cluster_no")
        .agg(
            centroid.alias("mean"),
            F.count("*").alias("n"),
            F.count_if("moved").alias("n_moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.n_moved for row in cluster_stats) / max(
        sum(row.n for row in cluster_stats), 1
    )
    return {row.cluster_no: row.mean for row in cluster_stats}, reassigned_fraction


def _centroid_distances(centroids: dict[int, list[float]]) -> dict[int, Column]:
    def euclidean_distance(centroid: list[float]) -> Column:
        centroid_array = F.expr(
            f"array({', '.join(f'{fraction!r}D' for fraction in centroid)})"
        )
        return F.sqrt(
            array_sum(F.zip_with("profile", centroid_array, lambda x, y: (x - y) ** 2))
        )

    return {
        cluster_no: euclidean_distance(centroid)
        for cluster_no, centroid in centroids.items()
    }


def _argmin(costs: dict[int, Column]) -> Column:
    """Return the key with the lowest cost, breaking ties by the lowest key."""
    candidates = (
        F.struct(cost.alias("cost"), F.lit(key).alias("key"))
        for key, cost in costs.items()
    )
    return F.array_min(F.array(*candidates)).key


@query
def element_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster elements by hourly alarm profile to separate daily routines from real faults."""
    return cluster_profiles(hourly_profiles(read_clean_alarms(spark, data_dir)))
