"""Parse and filter raw alarm messages into alarms with a network element key and an event timestamp."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmweave.functions.keys import element_key, null_if_empty
from alarmweave.functions.times import bucket_index, parse_time
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.settings import DEFAULTS, BucketGrid, Cleaning, Settings


def has_corrupt_id(cleaning: Cleaning) -> Column:
    """Return whether the element ID is corrupt, or null if the ID is null."""
    return F.col("int_id").contains(cleaning.mangled_id_mark)


def has_excluded_class(cleaning: Cleaning) -> Column:
    """Return whether the element class is excluded, or null if the class is null."""
    return F.col("object_class").isin(*cleaning.excluded_classes)


def is_low_or_high_class(cleaning: Cleaning) -> Column:
    """Return whether the element class is one of the two compared by the low/high analyses."""
    return F.col("object_class").isin(cleaning.low_class, cleaning.high_class)


def parse_alarms(messages: DataFrame, grid: BucketGrid = DEFAULTS.grid) -> DataFrame:
    """Parse alarm messages, keeping those with an element ID, an element class and a valid timestamp.

    Adds ``ne``, ``event_ts``, ``bucket`` and ``code`` (null if the alarm has no code).
    """
    with_element = messages.filter(
        F.col("int_id").isNotNull() & F.col("object_class").isNotNull()
    )
    parsed = with_non_inlined_columns(
        with_element, event_ts=parse_time(F.col("event_time"))
    )
    return parsed.filter(F.col("event_ts").isNotNull()).withColumns(
        {
            "ne": element_key(),
            "bucket": bucket_index(F.col("event_ts"), grid),
            "code": null_if_empty("standard_alarm_id"),
        }
    )


def clean_alarms(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter out corrupt IDs and excluded classes, then apply :func:`parse_alarms`. Supports streaming DataFrames.

    Every parameter named ``alarms`` in this library expects the output of this function.
    """
    is_valid = ~has_corrupt_id(settings.cleaning) & ~has_excluded_class(
        settings.cleaning
    )
    return parse_alarms(messages.filter(is_valid), settings.grid)


def rebucket_alarms(alarms: DataFrame, grid: BucketGrid) -> DataFrame:
    """Recompute ``bucket`` using ``grid``, regardless of the grid used during cleaning."""
    return alarms.withColumn("bucket", bucket_index(F.col("event_ts"), grid))


def is_raised_before(cutoff: date) -> Column:
    """Return whether an alarm was raised before a date or datetime.

    Valid timestamps sort lexicographically, and comparing the raw string allows predicate pushdown.
    """
    return F.col("event_time") < str(cutoff)


def raised_on(day: date) -> Column:
    """Return whether an alarm was raised on ``day``, using string comparisons to allow predicate pushdown."""
    return ~is_raised_before(day) & is_raised_before(day + timedelta(days=1))


def filter_alarms_with_equipment(alarms: DataFrame) -> DataFrame:
    """Return the alarms with a non-empty equipment ID."""
    return alarms.filter(F.col("eqp_id") != "")


def coded(alarms: DataFrame) -> DataFrame:
    """Return the alarms with a non-empty alarm code."""
    return alarms.filter(F.col("standard_alarm_id") != "")
