"""Audit deliveries for daily completeness, because missing or truncated exports silently distort the links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave import files
from alarmweave.catalog import query
from alarmweave.scratch import materialize, materialize_with_metrics, new_scratch_path
from alarmweave.settings import DEFAULTS, ExportLayout
from alarmweave.sinks.folders import write_text
from alarmweave.sources.exports import read_deliveries, split_records

STATUS_COMPLETE = "ok"


def audit_deliveries(
    deliveries: DataFrame, output_path: str, layout: ExportLayout = DEFAULTS.layout
) -> DataFrame:
    """Return the delivery status for each collector and day in the archive's date range.

    Rows that need redelivery are written to ``output_path`` as text. Each file is evaluated on its latest non-empty
    delivery. A day is ``missing`` if it has no files, ``empty`` if any file has only empty deliveries, ``shrunk`` if
    any file has fewer records than in an earlier delivery, and ``ok`` otherwise.
    """
    files.require_path_absent(deliveries.sparkSession, output_path)
    n_records = F.col("n_records")
    epoch_day = F.unix_date("export_date")
    record_counts, date_range = materialize_with_metrics(
        deliveries.withColumn(
            "n_records", F.array_size(split_records(F.col("content"), layout))
        ).drop("content"),
        first=F.min(epoch_day),
        last=F.max(epoch_day),
    )
    latest_count = F.max(
        F.when(n_records > 0, F.struct("delivered_at", "file_id", n_records))
    )["n_records"]
    status = F.when(F.bool_or(n_records.isNull()), "empty").when(
        F.bool_or(n_records < F.col("most_records")), "shrunk"
    )
    daily = (
        record_counts.groupBy("file_name", "export_date")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.max(n_records).alias("most_records"),
            latest_count.alias("n_records"),
        )
        .groupBy(
            F.substring_index("file_name", "_", 1).alias("collector"), "export_date"
        )
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_deliveries").alias("n_deliveries"),
            F.sum(n_records).alias("n_current"),
            status.otherwise(STATUS_COMPLETE).alias("status"),
        )
        .withColumnRenamed("n_current", "n_records")
    )
    date_spine = F.sequence(
        *(
            F.date_from_unix_date(F.lit(date_range[key]).cast("int"))
            for key in ("first", "last")
        )
    )
    expected = (
        daily.select("collector")
        .distinct()
        .withColumn("export_date", F.explode(date_spine))
    )
    audit = materialize(
        expected.join(daily, ["collector", "export_date"], "left")
        .fillna(0)
        .fillna("missing", "status")
    )
    write_text(audit.filter(F.col("status") != STATUS_COMPLETE), output_path)
    return audit


@query
def export_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export delivery completeness for each collector and day."""
    return audit_deliveries(
        read_deliveries(spark, data_dir), new_scratch_path(spark, "exports_to_request")
    )
