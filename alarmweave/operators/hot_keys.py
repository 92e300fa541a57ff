"""Salted join of rows to a per-key summary, for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROW_THRESHOLD = 1000
MAX_SALTED_KEYS = 256


def join_summary_with_salting(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    spread: Sequence[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to the materialized ``summary``, whose ``n_rows`` column holds the row count per ``key``.

    Rows with the hottest keys are salted across all partitions by a hash of their ``spread`` columns, and those
    keys' summary rows are replicated for every salt value. Keys beyond the cap each hold less than 1/256 of the rows.
    """
    hottest = (
        summary.filter(F.col("n_rows") > HOT_KEY_ROW_THRESHOLD)
        .orderBy(F.desc("n_rows"))
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = [row[0] for row in hottest.select(key).collect()]
    if not hot_keys:
        return df.join(summary, key, how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.when(F.col(key).isin(hot_keys), n_partitions).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*spread), n_salts))
    replicated_summary = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_summary, [key, "_salt"], how).drop("_salt")
