"""Skew-tolerant operations on each key's rows in time order.

A window partitioned by the key alone would sort all alarms of a chattering element in one task. These
operations split a key's rows across partitions and combine the results using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmweave.scratch import materialize


def pair_consecutive_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Pair each key's consecutive distinct ``order_by`` values, as structs ``earlier`` and ``later``.

    The first ``order_by`` column must be a timestamp; each key's rows are partitioned by its date.
    """
    distinct_df = (
        df.select(*keys, *order_by)
        .distinct()
        .withColumn("_day", F.col(order_by[0]).cast("date"))
    )
    # Both branches below reuse this shuffle, so the input is scanned once.
    partitioned_df = distinct_df.repartition(*keys, "_day").withColumn(
        "later", F.struct(*order_by)
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy(*order_by)
    within_days = partitioned_df.select(
        *keys, F.lag("later").over(day_window).alias("earlier"), "later"
    )
    across_days = (
        partitioned_df.groupBy(*keys, "_day")
        .agg(F.min("later").alias("later"), F.max("later").alias("_last"))
        .select(
            *keys,
            F.lag("_last")
            .over(Window.partitionBy(*keys).orderBy("_day"))
            .alias("earlier"),
            "later",
        )
    )
    return within_days.unionByName(across_days).filter(F.col("earlier").isNotNull())


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    number_col: str,
    total_col: str,
) -> DataFrame:
    """Add a 1-based row number per key (``number_col``), sorted by ``order_by``, and its row count (``total_col``).

    Rows are shuffled once and returned in sorted range partitions. Only hot keys are split across partitions. Their
    row number is the position in the partition plus an offset; at most two offsets per partition are broadcast.
    """
    indexed_df = materialize(
        _with_partition_positions(number_non_hot_key_rows(df, keys, order_by))
    )
    running_count = F.sum("_n_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        indexed_df.filter("_is_busy")
        .groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_n_rows"), F.max("_place").alias("_last"))
        .select(*keys, "_slice", (running_count - F.col("_last")).alias("_shift"))
    )
    return indexed_df.join(F.broadcast(offsets), [*keys, "_slice"], "left").select(
        *df.columns,
        F.coalesce(F.col("_place") + F.col("_shift"), "_number").alias(number_col),
        F.col("_total").alias(total_col),
    )


def number_non_hot_key_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, adding each key's ``_total``, hot-key flag ``_is_busy`` and, if not hot, ``_number``.

    There are as many hot keys as partitions, so any other key holds less than one partition's share of the rows.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_n_busy"))
        .orderBy(F.desc("_n_busy"), *keys)
        .limit(n_partitions)
    )
    is_hot_key = F.col("_n_busy").isNotNull()
    # Range partitioning never splits a subkey, so the window needs no extra shuffle. A non-hot key has one subkey.
    subkey = F.when(
        is_hot_key, F.struct(*order_by, F.spark_partition_id().alias("_source"))
    )
    subkey_window = Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    unbounded_window = subkey_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn("_piece", subkey)
        .repartitionByRange(*keys, "_piece")
        .select(
            *df.columns,
            is_hot_key.alias("_is_busy"),
            F.row_number().over(subkey_window).alias("_number"),
            F.coalesce("_n_busy", F.count("*").over(unbounded_window)).alias("_total"),
        )
    )


def find_streaks(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Find each key's maximal sequences of consecutive rows with the same ``value_col``, which must be non-null.

    Returns ``key``, ``streak_no`` (1-based), ``value_col``, ``n_rows``, ``start`` and ``next_start``. The last
    two come from the first ``order_by`` column; ``next_start`` is null for the last streak.
    """
    partition_window = Window.partitionBy(key, "_slice").orderBy("_place")
    value_changed = ~F.col(value_col).eqNullSafe(
        F.lag(value_col).over(partition_window)
    )
    partial_streaks = materialize(
        _range_partition_and_sort(df, [key, *order_by])
        .withColumn("_piece", F.count_if(value_changed).over(partition_window))
        .groupBy(key, "_slice", "_piece", value_col)
        .agg(F.min(order_by[0]).alias("start"), F.count("*").alias("n_rows"))
    )

    key_window = Window.partitionBy(key).orderBy("_slice")
    continues_streak = (
        F.col("_first").eqNullSafe(F.lag("_last").over(key_window)).cast("int")
    )
    offsets = (
        partial_streaks.groupBy(key, "_slice")
        .agg(
            F.min_by(value_col, "_piece").alias("_first"),
            F.max_by(value_col, "_piece").alias("_last"),
            F.max("_piece").alias("_pieces"),
        )
        .withColumn("_opened", F.col("_pieces") - continues_streak)
        .select(
            key,
            "_slice",
            (F.sum("_opened").over(key_window) - F.col("_pieces")).alias("_shift"),
        )
    )

    # Also emit each partial streak under the previous streak number, to supply that streak's next_start.
    is_current = F.col("_back") == 0
    return (
        partial_streaks.join(offsets, [key, "_slice"])
        .withColumn("_back", F.explode(F.lit([0, 1])))
        .groupBy(
            key, (F.col("_piece") + F.col("_shift") - F.col("_back")).alias("streak_no")
        )
        .agg(
            F.max(F.when(is_current, F.col(value_col))).alias(value_col),
            F.sum(F.when(is_current, F.col("n_rows"))).alias("n_rows"),
            F.min(F.when(is_current, F.col("start"))).alias("start"),
            F.min(F.when(~is_current, F.col("start"))).alias("next_start"),
        )
        .filter(F.col("streak_no") > 0)
    )


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort into range partitions of roughly equal size, adding each row's ``_slice`` and ``_place``.

    The result is materialized because range boundaries are non-deterministic across evaluations. The input
    partition ID breaks ties, so even a large number of identical rows is split across partitions.
    """
    partitioned_df = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .drop("_source")
    )
    return materialize(
        _with_partition_positions(partitioned_df.sortWithinPartitions(*order_by))
    )


def _with_partition_positions(df: DataFrame) -> DataFrame:
    """Add the partition ID as ``_slice`` and a row position, consecutive within each partition, as ``_place``."""
    return df.withColumns(
        {"_slice": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
