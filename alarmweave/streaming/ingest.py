"""Streaming jobs that ingest records exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from alarmweave.catalog import query
from alarmweave.functions.keys import element_key
from alarmweave.functions.times import bucket_index, floor_seconds_between, parse_time
from alarmweave.operators.cleaning import clean_alarms
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.validation import (
    FILTERED_REASONS,
    RecordRequirements,
    EventTimeRule,
)
from alarmweave.scratch import new_scratch_path
from alarmweave.settings import DETAIL_FIELDS
from alarmweave.sources.exports import explode_records, stream_deliveries, with_fields
from alarmweave.sources.tables import stream_table
from alarmweave.streaming.copies import deduplicate_stream
from alarmweave.streaming.live import StreamingJob

STATUS_KEPT = "kept"
LATE_AFTER_SECONDS = 600


class ExportIngestJob(StreamingJob):
    """Ingest export records, deduplicating them across deliveries.

    The output is partitioned by ``status``: ``kept`` for valid records, or the rejection reason for malformed ones,
    which are quarantined with their raw text. The state store holds only a SHA-256 digest of each record.
    """

    intake = RecordRequirements(DETAIL_FIELDS, EventTimeRule.EXACT)
    schema = f"""
        ne string, event_ts timestamp_ntz, {", ".join(f"{name} string" for name in intake.fields)},
        record_text string, status string"""

    def transform(self, feed: DataFrame) -> DataFrame:
        layout = self.settings.layout
        status = F.col("status")
        records = explode_records(feed.select("content"), layout)
        parsed = with_fields(records, self.intake.fields, layout)
        validated = with_non_inlined_columns(
            parsed, status=self.intake.rejection(self.settings).otherwise(STATUS_KEPT)
        )
        output_records = validated.filter(~status.isin(*FILTERED_REASONS)).select(
            F.unhex(F.sha2("record", 256)).alias("digest"),
            element_key().alias("ne"),
            parse_time(F.col("event_time")).alias("event_ts"),
            *self.intake.fields,
            F.when(status != STATUS_KEPT, F.col("record")).alias("record_text"),
            status,
        )
        return deduplicate_stream(output_records, ["digest"]).drop("digest")

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy("status")
            .option("path", f"{self.folder}/records")
        )

    def read(self) -> DataFrame:
        """Return the valid records."""
        return (
            self._records()
            .filter(F.col("status") == STATUS_KEPT)
            .drop("status", "record_text")
        )

    def read_set_aside(self) -> DataFrame:
        """Return the ``reason`` and ``record_text`` of each quarantined record."""
        return (
            self._records()
            .filter(F.col("status") != STATUS_KEPT)
            .select(F.col("status").alias("reason"), "record_text")
        )

    def _records(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/records")


@query
def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries as a stream, and count the distinct records per element and bucket."""
    job = ExportIngestJob(spark, new_scratch_path(spark, "export_ingest"))
    return (
        job.catch_up(stream_deliveries(spark, data_dir))
        .groupBy(
            "ne", bucket_index(F.col("event_ts"), job.settings.grid).alias("bucket")
        )
        .agg(F.count("*").alias("n_records"), F.min("event_ts").alias("first_time"))
    )


class AlarmDeduplicationJob(StreamingJob):
    """Deduplicate cleaned messages by ``msg_id`` and store them with their arrival delay."""

    schema = """
        msg_id bigint, alarm_id bigint, ne string, event_ts timestamp_ntz, bucket int,
        delay_seconds bigint, is_late boolean"""

    def transform(self, feed: DataFrame) -> DataFrame:
        delay = floor_seconds_between(F.col("event_ts"), F.col("received_at")).alias(
            "delay_seconds"
        )
        messages = clean_alarms(feed, self.settings).select(
            "msg_id", "alarm_id", "ne", "event_ts", "bucket", delay
        )
        return deduplicate_stream(messages, ["msg_id"]).withColumn(
            "is_late", F.col("delay_seconds") > LATE_AFTER_SECONDS
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/messages")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/messages")


@query
def stream_alarm_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the alarm stream, adding each message's arrival delay."""
    return AlarmDeduplicationJob(
        spark, new_scratch_path(spark, "alarm_dedupe")
    ).catch_up(stream_table(spark, data_dir, "alarms"))
