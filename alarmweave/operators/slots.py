"""Time series of alarm codes.

Code sets are collected per element and slot. They are deduplicated before the shuffle, so their size is bounded by
the number of distinct codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmweave.functions.keys import element_key, join_sorted
from alarmweave.functions.times import bucket_start, add_seconds, text_slot
from alarmweave.operators.cleaning import coded
from alarmweave.settings import DEFAULTS, BucketGrid


def slot_codes(messages: DataFrame) -> DataFrame:
    """Collect ``codes`` per ``ne`` and string ``slot`` from raw messages. Also supports streaming DataFrames."""
    valid_df = messages.dropna(
        subset=["int_id", "object_class", "standard_alarm_id"]
    ).filter(F.col("event_time") != "")
    slots = valid_df.groupBy(
        element_key().alias("ne"), text_slot(F.col("event_time")).alias("slot")
    )
    return slots.agg(join_sorted(F.collect_set("standard_alarm_id")).alias("codes"))


def collect_slot_codes(
    alarms: DataFrame, grid: BucketGrid = DEFAULTS.grid
) -> DataFrame:
    """Collect ``codes`` for each element and bucket that has any; ``slot_time`` is the bucket's start time."""
    codes = F.collect_set("standard_alarm_id")
    slots = coded(alarms).groupBy(
        "ne", bucket_start(F.col("bucket"), grid).alias("slot_time")
    )
    return slots.agg(join_sorted(codes).alias("codes"), F.size(codes).alias("n_codes"))


def get_requested_elements(requests: DataFrame) -> DataFrame:
    """Return the distinct ``ne`` values that appear on either side of a request."""
    return requests.select(F.explode(F.array("ne_1", "ne_2")).alias("ne")).distinct()


def explode_day_slots(df: DataFrame, start: Column, grid: BucketGrid) -> DataFrame:
    """Explode each row to one day of slots, with a 1-based ``step`` and ``slot_time`` that many slots after ``start``."""
    exploded_df = df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(grid.per_day)))
    )
    return exploded_df.withColumn(
        "slot_time", add_seconds(start, F.col("step") * grid.seconds)
    )
