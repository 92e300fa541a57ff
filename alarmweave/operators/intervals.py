"""Operations on half-open time intervals, stored in the columns ``starts_at`` and ``ends_at``.

Range joins between points and intervals run as equi-joins on time bins (cells). Short intervals use narrow cells and
long ones wider cells, so an interval that spans years because of a clock error still covers only a few dozen.

Exploding to cells multiplies the row count, so only groups that are too large for one tile are shuffled by cell.
All other groups are shuffled once, unsplit, and processed within their partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alarmweave.functions.times import (
    add_seconds,
    seconds_between,
    time_bin_index,
    timestamp_ntz_literal,
)
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.operators.tiling import BLOCK_ROWS, tiled_join
from alarmweave.scratch import materialize, materialize_with_metrics

CELLS_PER_INTERVAL = 64
# Ten minutes, about eleven hours, four weeks, five years, three centuries.
CELL_WIDTHS = tuple(600 * CELLS_PER_INTERVAL**level for level in range(5))


def duration_seconds() -> Column:
    """Return an interval's duration in whole seconds."""
    return seconds_between(F.col("starts_at"), F.col("ends_at"))


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals, dropping those of zero or negative length.

    To limit skew from hot keys, intervals are first reduced to the longest per start time and merged per day,
    so the final pass only processes intervals that are disjoint within a day.
    """
    longest_per_start = (
        intervals.filter(F.col("ends_at") > F.col("starts_at"))
        .groupBy(*keys, "starts_at")
        .agg(F.max("ends_at").alias("ends_at"))
    )
    daily = _merge_overlapping(
        longest_per_start.withColumn("_day", F.col("starts_at").cast("date")),
        [*keys, "_day"],
    )
    return _merge_overlapping(daily, keys)


def anti_join_intervals(
    points: DataFrame, intervals: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Return the rows of ``points`` whose ``timestamp_col`` is outside every interval with the same ``key``."""
    merged_intervals = merge_intervals(intervals.filter(F.col(key).isNotNull()), [key])
    cells, metrics = materialize_with_metrics(
        _explode_to_cells(merged_intervals).withColumnRenamed(key, "_key"),
        widths=F.collect_set("_width"),
    )
    for width in metrics["widths"]:
        join_conditions = [
            F.col(key) == F.col("_key"),
            time_bin_index(F.col(timestamp_col), width) == F.col("_cell"),
            F.col("starts_at") <= F.col(timestamp_col),
            F.col(timestamp_col) < F.col("ends_at"),
        ]
        points = points.join(
            cells.filter(F.col("_width") == width), join_conditions, "left_anti"
        )
    return points


def find_overlapping_intervals(
    intervals: DataFrame, group: str, member: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each pair of overlapping intervals in a ``group`` once, as structs ``a`` and ``b`` with ``seconds``.

    Each member's intervals must be disjoint. Two intervals overlap if and only if one starts inside the other, so
    in groups of more than ``block_rows`` intervals, start times are joined to the cells that the intervals cover.
    """
    small_groups, large_groups = _split_by_group_size(intervals, group, block_rows)
    widths = large_groups.groupBy(group).agg(
        F.collect_set(_cell_width()).alias("_widths"), F.count("*").alias("n_rows")
    )
    starts = (
        join_summary_with_salting(
            large_groups, materialize(widths), group, spread=[member, "starts_at"]
        )
        .select(*intervals.columns, F.explode("_widths").alias("_width"))
        .withColumn("_cell", time_bin_index(F.col("starts_at"), F.col("_width")))
    )
    start_a = F.col("a.starts_at")
    start_b = F.col("b.starts_at")
    a_precedes_b = (start_a < start_b) | (
        (start_a == start_b) & (F.col(f"a.{member}") < F.col(f"b.{member}"))
    )

    def select_overlaps(candidates: DataFrame) -> DataFrame:
        return candidates.filter(a_precedes_b & (start_b < F.col("a.ends_at"))).select(
            *(
                F.struct(*(f"{side}.{name}" for name in intervals.columns)).alias(side)
                for side in "ab"
            ),
            seconds_between(start_b, F.least("a.ends_at", "b.ends_at")).alias(
                "seconds"
            ),
        )

    group_pairs = tiled_join(
        small_groups, small_groups, [group], block_rows, max_crowd=block_rows
    )
    cell_pairs = tiled_join(
        _explode_to_cells(large_groups), starts, [group, "_width", "_cell"], block_rows
    )
    return select_overlaps(group_pairs).union(select_overlaps(cell_pairs))


def select_low_density_segments(
    intervals: DataFrame,
    group: str,
    member: str,
    tolerance_seconds: Column,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Select segments of each member's disjoint intervals totaling more than ``tolerance_seconds``, or else all.

    This is a prefix filter: intervals are split at the narrowest cells, and each group's cells are ordered by
    ascending row count. If two members are each active for at most their ``tolerance_seconds`` without the other,
    the first cell in which they overlap is therefore selected for both. Intervals too long to split are kept whole.
    Groups of more than ``block_rows`` intervals are distributed across tasks.
    """
    width = CELL_WIDTHS[0]
    epoch = timestamp_ntz_literal(datetime(1970, 1, 1))
    is_short = _cell_width() == width

    def split_by_cell(df: DataFrame) -> DataFrame:
        return (
            _explode_to_cells(df)
            .withColumn(
                "starts_at",
                F.greatest("starts_at", add_seconds(epoch, F.col("_cell") * width)),
            )
            .withColumn(
                "ends_at",
                F.least("ends_at", add_seconds(epoch, (F.col("_cell") + 1) * width)),
            )
            .filter(F.col("starts_at") < F.col("ends_at"))
        )

    def select_prefix(segments: DataFrame) -> DataFrame:
        member_window = Window.partitionBy(group, member).orderBy("n_rows", "_cell")
        cell_window = member_window.rangeBetween(Window.currentRow, Window.currentRow)
        return (
            segments.withColumn(
                "_before",
                F.sum(duration_seconds()).over(member_window)
                - F.sum(duration_seconds()).over(cell_window),
            )
            .filter(F.col("_before") <= tolerance_seconds)
            .select(*intervals.columns)
        )

    small_groups, large_groups = _split_by_group_size(
        intervals.filter(is_short), group, block_rows
    )
    small_with_counts = split_by_cell(small_groups.repartition(group)).withColumn(
        "n_rows", F.count("*").over(Window.partitionBy(group, "_cell"))
    )
    large_group_segments = split_by_cell(large_groups).withColumn(
        "_place", F.concat_ws(":", "_cell", group)
    )
    cell_counts = materialize(
        large_group_segments.groupBy("_place").agg(F.count("*").alias("n_rows"))
    )
    large_with_counts = join_summary_with_salting(
        large_group_segments, cell_counts, "_place", spread=[member]
    )
    return (
        select_prefix(small_with_counts)
        .union(select_prefix(large_with_counts))
        .union(intervals.filter(~is_short))
    )


def covered_seconds(intervals: Column) -> Column:
    """Return the seconds covered by the union of an array of intervals, which must not be empty."""

    def accumulate_coverage(acc: Column, interval: Column) -> Column:
        max_end = F.greatest(acc.reach, interval.ends_at)
        added_seconds = seconds_between(
            F.greatest(acc.reach, interval.starts_at), max_end
        )
        return F.struct(
            max_end.alias("reach"), (acc.seconds + added_seconds).alias("seconds")
        )

    initial = F.struct(
        F.lit(None).cast("timestamp_ntz").alias("reach"),
        F.lit(0).cast("long").alias("seconds"),
    )
    return F.aggregate(F.sort_array(intervals), initial, accumulate_coverage).seconds


def _split_by_group_size(
    intervals: DataFrame, group: str, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split the intervals into those in groups of at most ``block_rows`` rows and those in larger groups."""
    group_sizes = intervals.groupBy(F.col(group).alias("_large")).count()
    large_keys = materialize(
        group_sizes.filter(F.col("count") > block_rows).select("_large")
    )
    keys_match = F.col(group).eqNullSafe(F.col("_large"))
    return intervals.join(large_keys, keys_match, "left_anti"), intervals.join(
        large_keys, keys_match, "left_semi"
    )


def _merge_overlapping(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy("starts_at")
    previous_max_end = F.max("ends_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = previous_max_end.isNull() | (
        F.col("starts_at") > previous_max_end
    )
    return (
        intervals.withColumn(
            "starts_at",
            F.max(F.when(is_new_interval, F.col("starts_at"))).over(key_window),
        )
        .groupBy(*keys, "starts_at")
        .agg(F.max("ends_at").alias("ends_at"))
    )


def _cell_width() -> Column:
    """Return the smallest cell width at which an interval is at most ``CELLS_PER_INTERVAL`` cells long."""
    return F.coalesce(
        *(
            F.when(duration_seconds() <= width * CELLS_PER_INTERVAL, width)
            for width in CELL_WIDTHS
        )
    )


def _explode_to_cells(intervals: DataFrame) -> DataFrame:
    first, last = (
        time_bin_index(F.col(bound), F.col("_width"))
        for bound in ("starts_at", "ends_at")
    )
    return intervals.withColumn("_width", _cell_width()).withColumn(
        "_cell", F.explode(F.sequence(first, last))
    )
