"""Queries that profile, validate and load raw exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave import files
from alarmweave.catalog import query
from alarmweave.functions.keys import null_if_empty
from alarmweave.functions.times import parse_time
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.skipping import build_skipping_predicate
from alarmweave.operators.validation import (
    MALFORMED_REASONS,
    RecordRequirements,
    MalformedExportError,
    EventTimeRule,
)
from alarmweave.scratch import materialize_with_count, new_scratch_path
from alarmweave.settings import DEFAULTS, FIELD_POSITIONS, ExportLayout, Settings
from alarmweave.sinks.folders import write_partitioned_parquet
from alarmweave.sources.exports import (
    split_fields,
    field_count,
    explode_records,
    read_deliveries,
    with_fields,
)

RECORD_KEY = ["file_id", "record_no"]


def profile_records(
    deliveries: DataFrame, layout: ExportLayout = DEFAULTS.layout
) -> DataFrame:
    """Profile each record's structure. Truncated files end in an unterminated record; stray separators add fields."""
    record = F.col("record")
    return explode_records(deliveries, layout).select(
        *RECORD_KEY,
        field_count(record, layout).alias("n_fields"),
        F.length(record).alias("n_chars"),
        record.contains("\n").alias("has_newline"),
        "is_terminated",
    )


@query
def export_record_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archived record to detect truncated files and shifted fields."""
    return profile_records(read_deliveries(spark, data_dir))


def profile_fields(
    records: DataFrame, layout: ExportLayout = DEFAULTS.layout
) -> DataFrame:
    """Compute record, non-empty and distinct counts, maximum length and most frequent value per field position."""
    is_non_empty = F.col("value") != ""
    return (
        records.select(
            F.posexplode(split_fields(F.col("record"), layout)).alias(
                "field_no", "value"
            )
        )
        .groupBy("field_no", "value")
        .count()
        .groupBy("field_no")
        .agg(
            F.sum("count").alias("n_records"),
            F.sum(F.when(is_non_empty, F.col("count")).otherwise(0)).alias("n_filled"),
            F.count_if(is_non_empty).alias("n_distinct"),
            F.max(F.length("value")).alias("max_chars"),
            F.min(F.when(is_non_empty, F.struct(-F.col("count"), "value")))[
                "value"
            ].alias("top_value"),
        )
    )


@query
def export_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field positions of the archived exports, which have no embedded schema."""
    return profile_fields(explode_records(read_deliveries(spark, data_dir)))


def quarantine(
    deliveries: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Write records that fail a cleaning rule to ``path``, partitioned by ``reason``, and return them.

    With ``strict``, raise ``MalformedExportError`` after the write if a record has too few fields or an invalid time.
    """
    validated = _validate_records(
        deliveries, RecordRequirements(("ne_name",), EventTimeRule.EXACT), settings
    )
    rejected = write_partitioned_parquet(
        _select_rejected_records(validated), path, "reason"
    )
    if strict and (
        bad_row := rejected.filter(F.col("reason").isin(*MALFORMED_REASONS)).first()
    ):
        raise MalformedExportError(
            f"record {bad_row.record_no} of file {bad_row.file_id}: {bad_row.reason}; see {path}"
        )
    return rejected


@query
def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived records that fail a cleaning rule, with their source and rejection reason."""
    return quarantine(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def load_exports(
    deliveries: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append deliveries to the typed table ``<output_dir>/alarms``, partitioned by event date, and return the table.

    Records with too few fields or no valid event time are written to ``<output_dir>/rejected``. Only new records
    are appended, so the load is idempotent and resumable. Both the check for existing records and the final
    row count reconciliation skip stored files from other dates and deliveries.
    """
    requirements = RecordRequirements(
        tuple(FIELD_POSITIONS), EventTimeRule.EXACT, cleaned=False
    )
    is_rejected = F.col("reason").isNotNull()
    validated, n_read = materialize_with_count(
        _validate_records(deliveries, requirements, settings).withColumn(
            "record", F.when(is_rejected, F.col("record"))
        )
    )
    event_ts = parse_time(F.col("event_time"))
    typed = validated.filter(~is_rejected).select(
        *RECORD_KEY,
        event_ts.cast("date").alias("event_date"),
        event_ts.alias("event_ts"),
        *(
            null_if_empty(name).alias(name)
            for name in FIELD_POSITIONS
            if name != "event_time"
        ),
    )
    file_filter = build_skipping_predicate(validated, "file_id")
    date_filter = build_skipping_predicate(typed, "event_date")
    loaded = _append_new_records(
        typed, f"{output_dir}/alarms", "event_date", file_filter & date_filter
    )
    rejected = _append_new_records(
        _select_rejected_records(validated),
        f"{output_dir}/rejected",
        "reason",
        file_filter,
    )

    stored = (
        loaded.filter(date_filter)
        .select("file_id")
        .union(rejected.select("file_id"))
        .filter(file_filter)
    )
    n_stored = stored.join(deliveries.select("file_id"), "file_id", "left_semi").count()
    if n_stored != n_read:
        raise RuntimeError(
            f"read {n_read} records, but {output_dir} holds {n_stored} of these deliveries"
        )
    return loaded


@query
def export_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived exports into a typed table so downstream jobs do not need to parse text."""
    return load_exports(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "export_table")
    )


def _validate_records(
    deliveries: DataFrame, requirements: RecordRequirements, settings: Settings
) -> DataFrame:
    records = explode_records(deliveries.select("file_id", "content"), settings.layout)
    return with_non_inlined_columns(
        with_fields(records, requirements.fields, settings.layout),
        reason=requirements.rejection(settings),
    )


def _select_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNotNull()).select(
        *RECORD_KEY, "reason", F.col("record").alias("record_text")
    )


def _append_new_records(
    df: DataFrame, path: str, partition_column: str, skipping_predicate: Column
) -> DataFrame:
    spark = df.sparkSession
    if files.exists(spark, path):
        df = df.join(
            spark.read.schema(df.schema).parquet(path).filter(skipping_predicate),
            RECORD_KEY,
            "left_anti",
        )
    return write_partitioned_parquet(df, path, partition_column, append=True)
