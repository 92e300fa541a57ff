"""Data-skipping predicates that let a scan skip stored files irrelevant to a batch.

A join alone would scan the full history. A small number of range predicates can be pushed down to the Parquet reader,
which checks them against each row group's min/max statistics.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32


def compute_covering_ranges(
    df: DataFrame, column: Column | str
) -> list[tuple[Any, Any]]:
    """Compute at most ``MAX_RANGES`` inclusive ranges, with similar distinct counts, covering all non-null values."""
    partitioned_df = (
        df.select(column)
        .toDF("value")
        .dropna()
        .distinct()
        .repartitionByRange(MAX_RANGES, "value")
    )
    bounds = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min("value"), F.max("value")
    )
    return [(low, high) for _, low, high in bounds.collect()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; the result is false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def build_skipping_predicate(df: DataFrame, col_name: str) -> Column:
    """Build a range predicate on ``col_name`` that matches all its non-null values in ``df`` and few others."""
    return any_of(
        F.col(col_name).between(low, high)
        for low, high in compute_covering_ranges(df, col_name)
    )
