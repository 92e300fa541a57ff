"""Streaming alarm activity counts and alarm storm alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.times import bucket_start
from alarmweave.operators.cleaning import clean_alarms
from alarmweave.scratch import new_scratch_path
from alarmweave.sinks.keyed_table import KeyedTable
from alarmweave.sources.tables import stream_table
from alarmweave.stores.buckets import expand_to_nearby_buckets
from alarmweave.streaming.copies import deduplicate_stream
from alarmweave.streaming.live import StreamingUpsertJob

ALERT_MIN_ELEMENTS = 5
ALERT_LOOKBACK_BUCKETS = 6


class BucketActivityJob(StreamingUpsertJob):
    """Maintain exact distinct counts of messages and elements per bucket and object class.

    Each message and each element in a bucket has its own state key, so an alarm storm is distributed across all
    partitions instead of accumulating in a single set.
    """

    schema = "window_start timestamp_ntz, object_class string, n_messages bigint, n_elements bigint"
    key = ("window_start", "object_class")

    def transform(self, feed: DataFrame) -> DataFrame:
        exploded_ids = clean_alarms(feed, self.settings).select(
            "bucket",
            "object_class",
            F.posexplode(F.array(F.col("msg_id").cast("string"), "ne")).alias(
                "kind", "identity"
            ),
        )
        return (
            deduplicate_stream(exploded_ids)
            .groupBy(
                bucket_start(F.col("bucket"), self.settings.grid).alias("window_start"),
                "object_class",
            )
            .agg(
                F.count_if(F.col("kind") == 0).alias("n_messages"),
                F.count_if(F.col("kind") == 1).alias("n_elements"),
            )
        )


@query
def stream_bucket_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming ten-minute counts of messages and alarming elements per object class."""
    return BucketActivityJob(spark, new_scratch_path(spark, "activity")).catch_up(
        stream_table(spark, data_dir, "alarms")
    )


class StormAlertJob(StreamingUpsertJob):
    """Alert when a district's count of alarming elements in one bucket exceeds the total over the lookback window.

    A late alarm raises the baseline of subsequent buckets, which can retract their alerts.
    """

    schema = "district string, bucket int, n_elements bigint, n_before bigint"
    key = ("district", "bucket")
    count_schema = "district string, bucket int, n_elements bigint"

    def transform(self, feed: DataFrame) -> DataFrame:
        alarming_elements = (
            clean_alarms(feed, self.settings)
            .filter(F.col("district") != "")
            .select(*self.key, "ne")
        )
        return (
            deduplicate_stream(alarming_elements)
            .groupBy(*self.key)
            .agg(F.count("*").alias("n_elements"))
        )

    def apply(self, batch: DataFrame) -> None:
        batch = self.settled(batch)
        counts_table = KeyedTable(
            self.spark, f"{self.folder}/counts", self.count_schema, self.key
        )
        counts_table.upsert(batch)

        affected_keys = expand_to_nearby_buckets(
            batch, "district", 0, ALERT_LOOKBACK_BUCKETS
        )
        lookup_keys = expand_to_nearby_buckets(
            batch, "district", ALERT_LOOKBACK_BUCKETS, ALERT_LOOKBACK_BUCKETS
        )
        lookback_window = (
            Window.partitionBy("district")
            .orderBy("bucket")
            .rangeBetween(-ALERT_LOOKBACK_BUCKETS, -1)
        )
        alerts = (
            counts_table.read(matching=lookup_keys)
            .withColumn(
                "n_before",
                F.coalesce(F.sum("n_elements").over(lookback_window), F.lit(0)),
            )
            .filter(
                (F.col("n_elements") >= ALERT_MIN_ELEMENTS)
                & (F.col("n_elements") > F.col("n_before"))
            )
        )
        self.table.replace(
            affected_keys, alerts.join(affected_keys, list(self.key), "left_semi")
        )


@query
def stream_storm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming alerts for districts with a spike in alarming elements."""
    return StormAlertJob(spark, new_scratch_path(spark, "storm_alerts")).catch_up(
        stream_table(spark, data_dir, "alarms")
    )
