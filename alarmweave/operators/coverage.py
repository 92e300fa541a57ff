"""Fixed-size bitmap summaries of a member's intervals, used to bound its time overlap with another member.

Time is divided into fixed-width cells, which map onto a circular bitmap. Each interval sets the bits of the cells
it touches. Two members can overlap only in cells whose bit is set in both bitmaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from alarmweave.functions.times import time_bin_index
from alarmweave.operators.intervals import duration_seconds

CELL_SECONDS = 600
BITMAP_WORD_COLUMNS = tuple(f"ring_{word}" for word in range(8))
BITMAP_BITS = 64 * len(BITMAP_WORD_COLUMNS)


def with_coverage_summary(intervals: DataFrame, by_member: WindowSpec) -> DataFrame:
    """Add a member's ``total`` seconds and coverage summary to each of its disjoint intervals.

    A piece is the part of an interval within one cell. The summary consists of the bitmap, ``piece_seconds``
    (an upper bound on piece duration) and ``n_hidden`` (the number of pieces that collided with an already set bit).
    """
    first_cell, last_cell = (
        time_bin_index(F.col(name), CELL_SECONDS) for name in ("starts_at", "ends_at")
    )
    bitmap = {
        name: F.bit_or(_interval_bitmask(word)).over(by_member)
        for word, name in enumerate(BITMAP_WORD_COLUMNS)
    }
    summary = {
        "total": F.sum(duration_seconds()).over(by_member),
        "piece_seconds": F.max(F.least(duration_seconds(), F.lit(CELL_SECONDS))).over(
            by_member
        ),
        "_n_pieces": F.sum("_n_cells").over(by_member),
    }
    return (
        intervals.withColumns(
            {"_first_cell": first_cell, "_n_cells": last_cell - first_cell + 1}
        )
        .withColumns(summary | bitmap)
        .withColumn(
            "n_hidden",
            F.col("_n_pieces") - sum(F.bit_count(name) for name in BITMAP_WORD_COLUMNS),
        )
        .drop("_first_cell", "_n_cells", "_n_pieces")
    )


def shared_seconds_upper_bound() -> Column:
    """Return an upper bound on two members' overlap in seconds, given their coverage summaries ``a`` and ``b``."""
    n_common = sum(
        F.bit_count(F.col(f"a.{name}").bitwiseAND(F.col(f"b.{name}")))
        for name in BITMAP_WORD_COLUMNS
    )
    piece_bounds = (
        (n_common + F.col(f"{side}.n_hidden")) * F.col(f"{side}.piece_seconds")
        for side in "ab"
    )
    return F.least("a.total", "b.total", *piece_bounds)


def _interval_bitmask(word: int) -> Column:
    """Return the bits an interval sets in one bitmap word, including wraparound."""
    start = F.pmod(F.col("_first_cell") - 64 * word, BITMAP_BITS)
    end = start + F.col("_n_cells")
    return (
        _low_bits_mask(end)
        .bitwiseXOR(_low_bits_mask(start))
        .bitwiseOR(_low_bits_mask(end - BITMAP_BITS))
    )


def _low_bits_mask(n_bits: Column) -> Column:
    mask = F.bitwise_not(
        F.call_function("shiftleft", F.lit(-1).cast("long"), n_bits.cast("int"))
    )
    return F.when(n_bits <= 0, 0).when(n_bits >= 64, -1).otherwise(mask)
