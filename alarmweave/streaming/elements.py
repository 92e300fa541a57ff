"""Streaming jobs that maintain per-element views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.operators.cleaning import clean_alarms
from alarmweave.operators.heads import build_single_bucket_runs, merge_runs
from alarmweave.operators.skipping import any_of, compute_covering_ranges
from alarmweave.operators.slots import slot_codes
from alarmweave.scratch import new_scratch_path
from alarmweave.sources.tables import stream_table
from alarmweave.streaming.live import StreamingUpsertJob


class AlarmRunsJob(StreamingUpsertJob):
    """Maintain each element's alarm runs; an alarm that fills a gap merges two stored runs into one.

    The run table is the only state: each batch's buckets are merged with the stored runs of its elements. The table
    is clustered by time, and only runs that overlap or are adjacent to the batch's days are read.
    """

    schema = "ne string, head_bucket int, last_bucket int, first_time timestamp_ntz, last_time timestamp_ntz"
    key = ("ne", "head_bucket")
    clustered_by = "head_bucket"

    def transform(self, feed: DataFrame) -> DataFrame:
        return clean_alarms(feed, self.settings).select("ne", "bucket", "event_ts")

    def apply(self, batch: DataFrame) -> None:
        incoming = self.settled(build_single_bucket_runs(batch).drop("n_rows"))
        buckets_per_day = self.settings.grid.per_day
        # A stored run is only ever extended at its end, so once it matches this predicate, all later versions do too.
        overlaps_batch = any_of(
            (F.col("last_bucket") >= first * buckets_per_day - 1)
            & (F.col("head_bucket") <= (last + 1) * buckets_per_day)
            for first, last in compute_covering_ranges(
                incoming, F.floor(F.col("head_bucket") / buckets_per_day)
            )
        )
        stored = self.table.read(matching=incoming.select("ne"), within=overlaps_batch)
        self.table.revise(stored, merge_runs(stored.unionByName(incoming)))


@query
def stream_alarm_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each element's alarm runs from the stream, extending and merging them as alarms arrive out of order."""
    return AlarmRunsJob(spark, new_scratch_path(spark, "alarm_runs")).catch_up(
        stream_table(spark, data_dir, "alarms")
    )


class SlotCodesJob(StreamingUpsertJob):
    """Maintain the code string per element and slot; only slots with a new alarm are rewritten."""

    schema = "ne string, slot string, codes string"
    key = ("ne", "slot")

    def transform(self, feed: DataFrame) -> DataFrame:
        return slot_codes(feed)


@query
def stream_slot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each element's per-slot code string incrementally from the stream."""
    return SlotCodesJob(spark, new_scratch_path(spark, "slot_codes")).catch_up(
        stream_table(spark, data_dir, "alarms")
    )
