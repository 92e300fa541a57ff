"""Streaming watchlist for the element pairs requested by network operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.times import bucket_start
from alarmweave.operators.cleaning import clean_alarms
from alarmweave.operators.links import symmetrize_pairs
from alarmweave.operators.slots import get_requested_elements
from alarmweave.operators.tiling import tiled_join
from alarmweave.scratch import new_scratch_path
from alarmweave.settings import DEFAULTS, Settings
from alarmweave.sources.tables import read_table, stream_table
from alarmweave.stores.buckets import open_bucket_table
from alarmweave.streaming.live import StreamingUpsertJob


class WatchlistHitsJob(StreamingUpsertJob):
    """Report every bucket at or after a request's start time in which both of its elements raise an alarm.

    Each watched element's first alarm per bucket is stored. An alarm from either element can insert a hit or move
    its timestamps earlier, but hits are never deleted.
    """

    schema = "request_id bigint, bucket int, time_1 timestamp_ntz, time_2 timestamp_ntz"
    key = ("request_id", "bucket")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        requests: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.requests = requests.filter(
            (F.col("ne_1") != F.col("ne_2")) & F.col("start_time").isNotNull()
        )
        self.first_alarms = open_bucket_table(
            spark,
            f"{folder}/first_alarms",
            "ne string, bucket int, event_ts timestamp_ntz",
            ["ne", "bucket"],
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return clean_alarms(feed, self.settings).select("ne", "bucket", "event_ts")

    def apply(self, batch: DataFrame) -> None:
        new_alarms = self.settled(
            _first_alarm_per_bucket(batch).join(
                get_requested_elements(self.requests), "ne", "left_semi"
            )
        )
        affected_keys = new_alarms.select("ne", "bucket")
        self.first_alarms.upsert(
            _first_alarm_per_bucket(
                new_alarms.union(self.first_alarms.read(affected_keys))
            )
        )
        self.table.upsert(self._hits_in(affected_keys))

    def _hits_in(self, affected_keys: DataFrame) -> DataFrame:
        """Return the hits where either side matches an (``ne``, ``bucket``) key in ``affected_keys``."""
        watched_pairs = symmetrize_pairs(
            self.requests.withColumns({"ne": F.col("ne_1"), "partner": F.col("ne_2")}),
            "ne",
            "partner",
        )
        partner_alarms = self.first_alarms.read(affected_keys.select("bucket")).toDF(
            "partner", "bucket", "partner_ts"
        )
        is_first = F.col("ne") == F.col("ne_1")
        event_ts = F.col("event_ts")
        partner_ts = F.col("partner_ts")
        # Many requests reference the same high-volume element, so use a tiled join to handle the skew.
        return (
            tiled_join(self.first_alarms.read(affected_keys), watched_pairs, ["ne"])
            .filter(
                bucket_start(F.col("bucket"), self.settings.grid) >= F.col("start_time")
            )
            .join(partner_alarms, ["partner", "bucket"])
            .select(
                *self.key,
                F.when(is_first, event_ts).otherwise(partner_ts).alias("time_1"),
                F.when(is_first, partner_ts).otherwise(event_ts).alias("time_2"),
            )
            .distinct()
        )


def _first_alarm_per_bucket(alarms: DataFrame) -> DataFrame:
    return alarms.groupBy("ne", "bucket").agg(F.min("event_ts").alias("event_ts"))


@query
def stream_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets of the alarm stream in which both elements of a requested pair raise an alarm."""
    job = WatchlistHitsJob(
        spark,
        new_scratch_path(spark, "watchlist"),
        read_table(spark, data_dir, "pair_requests"),
    )
    return job.catch_up(stream_table(spark, data_dir, "alarms"))
