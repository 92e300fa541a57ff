"""Small general-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns whose expressions are too expensive to evaluate twice.

    Catalyst inlines a regular column's expression into every downstream filter on it. These columns are
    produced by a single-row generator instead, which blocks predicate pushdown for them. Filters on other
    columns are still pushed down to the scan.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def create_values_df(
    spark: SparkSession, col_name: str, values: Sequence[int | str]
) -> DataFrame:
    """Create one row per parameter value, so that reports also include values that have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(col_name)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
