"""Incident detection: sessionize each piece of equipment's alarms into bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.keys import join_sorted
from alarmweave.functions.times import seconds_between, time_bin_index
from alarmweave.operators.cleaning import filter_alarms_with_equipment
from alarmweave.sources.tables import read_clean_alarms


def group_into_incidents(
    alarms: DataFrame, max_gap_seconds: int = 600, min_elements: int = 2
) -> DataFrame:
    """Sessionize alarms by equipment and return the incidents involving at least ``min_elements`` elements.

    A gap longer than ``max_gap_seconds`` starts a new incident, so a time bin of that width never spans two.
    Boundaries are therefore computed from one row per bin, which avoids sorting a hub's alarms in a single task.
    """
    binned = filter_alarms_with_equipment(alarms).withColumn(
        "cell", time_bin_index(F.col("event_ts"), max_gap_seconds)
    )
    equipment_window = Window.partitionBy("eqp_id").orderBy("cell")
    gap = seconds_between(
        F.lag("last_time").over(equipment_window), F.col("first_time")
    )
    incident_bins = (
        binned.groupBy("eqp_id", "cell")
        .agg(
            F.min("event_ts").alias("first_time"), F.max("event_ts").alias("last_time")
        )
        .withColumn(
            "opening",
            F.when(gap.isNull() | (gap > max_gap_seconds), F.col("first_time")),
        )
        .select(
            "eqp_id",
            "cell",
            F.max("opening").over(equipment_window).alias("start_time"),
        )
    )
    incident_key = ["eqp_id", "start_time"]
    # Grouping sets give one row per element, class and alarm of an incident, so plain counts are distinct counts.
    dimensions = ["ne", "object_class", "alarm_id"]
    return (
        binned.join(incident_bins, ["eqp_id", "cell"])
        .groupingSets(
            [[*incident_key, dimension] for dimension in dimensions],
            *incident_key,
            *dimensions,
        )
        .agg(
            F.min("event_ts").alias("first_time"), F.max("event_ts").alias("last_time")
        )
        .groupBy(*incident_key)
        .agg(
            F.max("last_time").alias("end_time"),
            F.count("alarm_id").alias("n_alarms"),
            F.count("ne").alias("n_elements"),
            F.min(
                F.when(F.col("first_time") == F.col("start_time"), F.col("ne"))
            ).alias("first_ne"),
            join_sorted(F.collect_set("object_class")).alias("classes"),
        )
        .filter(F.col("n_elements") >= min_elements)
    )


@query
def equipment_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents involving multiple elements on the same equipment, with the first element to alarm."""
    return group_into_incidents(read_clean_alarms(spark, data_dir))
