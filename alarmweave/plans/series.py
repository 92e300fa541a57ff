"""Time series of alarm codes, with one slot per bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.keys import join_sorted
from alarmweave.functions.times import bucket_start, add_seconds
from alarmweave.operators.cleaning import parse_alarms
from alarmweave.operators.slots import (
    collect_slot_codes,
    get_requested_elements,
    explode_day_slots,
)
from alarmweave.settings import DEFAULTS, BucketGrid
from alarmweave.sources.tables import read_clean_alarms, read_table


@query
def requested_slot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarm code series of the requested elements, including those that cleaning would drop."""
    requested = get_requested_elements(read_table(spark, data_dir, "pair_requests"))
    # With few requests, Spark filters before aggregating; otherwise, noisy elements are aggregated before the join.
    return collect_slot_codes(parse_alarms(read_table(spark, data_dir, "alarms"))).join(
        requested, "ne", "left_semi"
    )


def build_first_day_series(
    alarms: DataFrame, grid: BucketGrid = DEFAULTS.grid
) -> DataFrame:
    """Build one day of slots per element, including empty slots, from the midnight before its first alarm.

    The few non-empty slots are collected into a map per element, so the dense series is never shuffled.
    """
    slots = alarms.groupBy(
        "ne", bucket_start(F.col("bucket"), grid).alias("slot_time")
    ).agg(
        F.struct(
            F.count("*").alias("n_rows"),
            join_sorted(F.collect_set("code")).alias("codes"),
        ).alias("content")
    )
    midnight = (
        F.min("slot_time")
        .over(Window.partitionBy("ne"))
        .cast("date")
        .cast("timestamp_ntz")
    )
    slot_maps = (
        slots.withColumn("midnight", midnight)
        .filter(
            F.col("slot_time")
            <= add_seconds(F.col("midnight"), F.lit(grid.per_day * grid.seconds))
        )
        .groupBy("ne", "midnight")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot_time", "content"))).alias(
                "filled"
            )
        )
    )
    content = F.try_element_at("filled", "slot_time")
    return explode_day_slots(slot_maps, F.col("midnight"), grid).select(
        "ne",
        "step",
        "slot_time",
        F.coalesce(content.n_rows, F.lit(0)).alias("n_rows"),
        content.codes.alias("codes"),
    )


@query
def ne_slot_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense series of 144 ten-minute slots for each element's first alarm day."""
    return build_first_day_series(read_clean_alarms(spark, data_dir))
