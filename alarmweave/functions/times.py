"""Wall-clock timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from alarmweave.settings import BucketGrid

# Timestamps use the format yyyy-MM-dd HH:mm:ss; year 0000 is invalid.
TIME_LENGTH = 19
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd HH:mm:ss``; null for other formats and invalid dates."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_leading_time(text: Column) -> Column:
    """Parse like :func:`parse_time`, ignoring any suffix after the seconds, such as ``.0``."""
    return parse_time(F.substring(text, 1, TIME_LENGTH))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the seconds from ``earlier`` to ``later``, truncated toward zero."""
    return (later - earlier).cast("long")


def floor_seconds_between(earlier: Column, later: Column) -> Column:
    """Return the seconds from ``earlier`` to ``later``, rounded toward negative infinity."""
    return F.floor((later - earlier).cast("decimal(20, 6)")).cast("long")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add ``seconds`` to a wall-clock timestamp."""
    return timestamp + F.expr("INTERVAL 1 SECOND") * seconds


def time_bin_index(timestamp: Column, width_seconds: Column | int) -> Column:
    """Return the index of the fixed-width bin containing ``timestamp``, for use as a join or partition key."""
    return F.floor(
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
        / width_seconds
    )


def bucket_index(timestamp: Column, grid: BucketGrid) -> Column:
    """Return the index of the bucket containing ``timestamp``; negative before the grid's origin."""
    if grid.day_of_year:
        origin = grid.origin
        days = F.dayofyear(timestamp) - origin.timetuple().tm_yday
        minutes = (
            (F.hour(timestamp) - origin.hour) * 60 + F.minute(timestamp) - origin.minute
        )
        return (days * grid.per_day + F.floor(minutes / grid.minutes)).cast("int")
    return F.floor(
        seconds_between(timestamp_ntz_literal(grid.origin), timestamp) / grid.seconds
    ).cast("int")


def bucket_start(bucket: Column, grid: BucketGrid) -> Column:
    """Return the start timestamp of a bucket."""
    if grid.day_of_year:
        raise ValueError(
            "day-of-year bucket numbers repeat every year and name no single time"
        )
    return add_seconds(
        timestamp_ntz_literal(grid.origin), bucket.cast("long") * grid.seconds
    )


def text_slot(text: Column) -> Column:
    """Replace the last character of ``text`` with 0, mapping a full timestamp (valid or not) to a ten-second slot."""
    return F.concat(F.left(text, F.length(text) - 1), F.lit("0"))
