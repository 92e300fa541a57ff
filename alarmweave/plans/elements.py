"""Per-element queries: cleaned alarms, alarm runs, the alarm dictionary and the noisiest elements."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.keys import equipment_key
from alarmweave.functions.sets import in_band
from alarmweave.functions.times import bucket_index
from alarmweave.operators.cleaning import is_low_or_high_class
from alarmweave.operators.frames import top_n_per_group
from alarmweave.operators.heads import build_single_bucket_runs, merge_runs
from alarmweave.operators.ordering import with_row_numbers
from alarmweave.scratch import materialize, new_scratch_path
from alarmweave.settings import DEFAULTS, DETAIL_FIELDS, LinkRule, Settings
from alarmweave.sources.tables import read_clean_alarms

DICTIONARY_SHARDS = 32


def select_alarm_keys(alarms: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select each alarm's keys and bucket, plus the day-of-year bucket for matching legacy results."""
    return alarms.select(
        "msg_id",
        "ne",
        equipment_key().alias("eqp"),
        "bucket",
        bucket_index(F.col("event_ts"), replace(settings.grid, day_of_year=True)).alias(
            "legacy_bucket"
        ),
        is_low_or_high_class(settings.cleaning).alias("is_low_high"),
    )


@query
def alarms_clean_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned alarms with their element key, equipment key and ten-minute bucket."""
    return select_alarm_keys(read_clean_alarms(spark, data_dir))


def alarm_runs(alarms: DataFrame, rule: LinkRule = DEFAULTS.rule) -> DataFrame:
    """Number each element's runs of consecutive buckets and flag whether its run count is in the size band."""
    element_window = Window.partitionBy("ne")
    return merge_runs(
        build_single_bucket_runs(alarms), F.sum("n_rows").alias("n_rows")
    ).select(
        "ne",
        "head_bucket",
        "last_bucket",
        F.row_number().over(element_window.orderBy("head_bucket")).alias("run_no"),
        "first_time",
        "last_time",
        "n_rows",
        in_band(F.count("*").over(element_window), rule).alias("in_band"),
    )


@query
def ne_alarm_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's alarm runs, whose heads (first buckets) are compared to find associations."""
    return alarm_runs(read_clean_alarms(spark, data_dir))


def write_dictionary(alarms: DataFrame, path: str) -> DataFrame:
    """Write the alarms to ``path``, numbered in time order per element, and return the written table.

    Entries are rows rather than array items, so high-volume elements cannot exceed the array size limit. Files are
    partitioned by element hash and sorted by element, so :func:`read_dictionary_entries` can skip nearly all data.
    """
    details = alarms.select(
        _shard_id(F.col("ne")).alias("shard"), "ne", "msg_id", *DETAIL_FIELDS
    )
    # Row numbering range-partitions the data evenly; sorting by shard first makes that order match the write order.
    numbered = with_row_numbers(
        details, ["shard", "ne"], ["event_time", "msg_id"], "entry_no", "n_entries"
    )
    entries = numbered.select("ne", "entry_no", "n_entries", *DETAIL_FIELDS, "shard")
    entries.sortWithinPartitions("shard", "ne").write.partitionBy("shard").parquet(path)
    return alarms.sparkSession.read.schema(entries.schema).parquet(path).drop("shard")


def read_dictionary_entries(spark: SparkSession, path: str, element: str) -> DataFrame:
    """Read one element's entries from the dictionary at ``path``."""
    entries = spark.read.parquet(path)
    return entries.filter(
        (F.col("shard") == _shard_id(F.lit(element))) & (F.col("ne") == element)
    ).drop("shard")


def _shard_id(element: Column) -> Column:
    return F.pmod(F.xxhash64(element), DICTIONARY_SHARDS).cast("int")


@query
def ne_alarm_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of each element's alarm records, for drilling down into a link."""
    return write_dictionary(
        read_clean_alarms(spark, data_dir), new_scratch_path(spark, "dictionary")
    )


def rank_noisiest_elements(alarms: DataFrame, limit: int = 20) -> DataFrame:
    """Return each day's top ``limit`` elements by alarm count, with their share of the daily total."""
    daily_counts = materialize(
        alarms.groupBy(F.col("event_ts").cast("date").alias("event_date"), "ne").agg(
            F.count_distinct("alarm_id").alias("n_alarms"),
            F.count_distinct("bucket").cast("int").alias("n_buckets"),
        )
    )
    totals = daily_counts.groupBy("event_date").agg(F.sum("n_alarms").alias("n_of_day"))
    ranked = top_n_per_group(
        daily_counts, ["event_date"], [F.desc("n_alarms"), F.asc("ne")], limit, "place"
    )
    day_share = (F.col("n_alarms") / F.col("n_of_day")).alias("day_share")
    return ranked.join(totals, "event_date").select(
        "event_date", "place", "ne", "n_alarms", "n_buckets", day_share
    )


@query
def noisiest_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 elements with the most alarms each day, to identify sources of alarm fatigue."""
    return rank_noisiest_elements(read_clean_alarms(spark, data_dir))
