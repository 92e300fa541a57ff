"""Streaming as-of join of high-class alarms to the low-class alarms that precede them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.times import seconds_between
from alarmweave.operators.cleaning import (
    clean_alarms,
    is_low_or_high_class,
    filter_alarms_with_equipment,
)
from alarmweave.scratch import new_scratch_path
from alarmweave.sources.tables import stream_table
from alarmweave.stores.buckets import open_bucket_table, expand_to_nearby_buckets
from alarmweave.streaming.live import StreamingUpsertJob


class LowHighMatchJob(StreamingUpsertJob):
    """Match each high-class message to the latest low-class one on its equipment, at most one bucket width earlier.

    Messages are stored by equipment and bucket. A new message can only affect matches in its own bucket and the
    next, so each micro-batch reads only the same and adjacent buckets. A stored message at the edge of that range
    may go unmatched but is never matched incorrectly, so the upsert preserves its existing match.
    """

    schema = "msg_id bigint, eqp_id string, ne string, prior_msg_id bigint, prior_ne string, gap_seconds int"
    key = ("msg_id",)
    message_schema = "eqp_id string, bucket int, msg_id bigint, ne string, event_ts timestamp_ntz, is_high boolean"
    message_key = ("eqp_id", "bucket", "is_high", "msg_id")

    def transform(self, feed: DataFrame) -> DataFrame:
        cleaning = self.settings.cleaning
        alarms = filter_alarms_with_equipment(clean_alarms(feed, self.settings)).filter(
            is_low_or_high_class(cleaning)
        )
        is_high = F.col("object_class") == cleaning.high_class
        return alarms.select(
            "eqp_id", "bucket", "msg_id", "ne", "event_ts", is_high.alias("is_high")
        )

    def apply(self, batch: DataFrame) -> None:
        batch = self.settled(batch.distinct())
        message_table = open_bucket_table(
            self.spark, f"{self.folder}/messages", self.message_schema, self.message_key
        )
        candidates = batch.unionByName(
            message_table.read(matching=expand_to_nearby_buckets(batch, "eqp_id", 1, 1))
        )
        high_alarms = candidates.filter(F.col("is_high"))
        low_alarms = candidates.filter(~F.col("is_high"))
        self.table.upsert(
            asof_join_by_equipment(
                high_alarms, low_alarms, self.settings.grid.seconds
            ).distinct()
        )
        message_table.upsert(batch)


def asof_join_by_equipment(
    high_alarms: DataFrame, low_alarms: DataFrame, bucket_seconds: int
) -> DataFrame:
    """As-of join alarms by equipment, looking back one bucket width and breaking ties by the greatest ``msg_id``.

    Both sides are reduced to one row per second before being sorted within each bucket, so the work
    stays linear and free of skew even for hub equipment during an alarm storm.
    """
    candidates = (
        low_alarms.groupBy("eqp_id", "bucket", "event_ts")
        .agg(F.max(F.struct("event_ts", "msg_id", "ne")).alias("offer"))
        .withColumn("bucket", F.explode(F.array("bucket", F.col("bucket") + 1)))
    )
    join_keys = ["eqp_id", "bucket", "event_ts"]
    gap = seconds_between(F.col("prior.event_ts"), F.col("event_ts"))
    prior_alarms = (
        candidates.unionByName(
            high_alarms.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .withColumn(
            "prior",
            F.max("offer").over(
                Window.partitionBy("eqp_id", "bucket").orderBy("event_ts")
            ),
        )
        .filter(F.col("offer").isNull() & (gap <= bucket_seconds))
        .select(
            *join_keys,
            F.col("prior.msg_id").alias("prior_msg_id"),
            F.col("prior.ne").alias("prior_ne"),
            gap.cast("int").alias("gap_seconds"),
        )
    )
    return high_alarms.join(prior_alarms, join_keys)


@query
def stream_low_high_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed class 10011 alarm to the class 706 alarm that just preceded it on the same equipment."""
    return LowHighMatchJob(spark, new_scratch_path(spark, "low_high")).catch_up(
        stream_table(spark, data_dir, "alarms")
    )
