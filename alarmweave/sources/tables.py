"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.functions.times import timestamp_ntz_literal
from alarmweave.operators.cleaning import clean_alarms

SCHEMAS = {
    "alarms": """
        msg_id bigint, alarm_id bigint, received_at timestamp_ntz, int_id string, object_class string,
        event_time string, clear_time string, severity string, alarm_type string, title string,
        alarm_text string, maker string, standard_name string, standard_alarm_id string, eqp_id string,
        eqp_object_class string, district string, site string, ne_name string""",
    "alarm_files": """
        file_id bigint, file_name string, export_date date, delivered_at timestamp_ntz, content string""",
    "network_elements": "ne string, object_class string, eqp_id string, ne_name string",
    "equipment": """
        eqp_id string, eqp_object_class string, uplink_id string, site string, district string,
        maker string""",
    "work_windows": "window_id bigint, eqp_id string, starts_at timestamp_ntz, ends_at timestamp_ntz",
    "pair_requests": "request_id bigint, ne_1 string, ne_2 string, start_time timestamp_ntz",
    "pair_reviews": "review_id bigint, ne_a string, ne_b string, same_cause boolean",
    "alarm_codes": "standard_alarm_id string, standard_name string, alarm_type string, severity string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_clean_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alarm feed and clean it with the default settings."""
    return clean_alarms(read_table(spark, data_dir, "alarms"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up new files in its directory."""
    # The file source accepts a single file only as a glob pattern; the braces turn the name into a glob.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    # By default Spark would ignore a new file whose modification time is over a week old.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(pattern)


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` equal time intervals of ``arrival_col`` for a backfill."""
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts is None:
        return []
    starts = [
        timestamp_ntz_literal(min_ts + (max_ts - min_ts) * i / n_batches)
        for i in range(n_batches)
    ]
    arrival_ts = F.col(arrival_col)
    bounded_batches = [
        df.filter((arrival_ts >= start) & (arrival_ts < end))
        for start, end in zip(starts, starts[1:])
    ]
    return [*bounded_batches, df.filter(arrival_ts >= starts[-1])]
