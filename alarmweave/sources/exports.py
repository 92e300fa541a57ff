"""Read and parse delimited text exports, which have positional fields and no header, quoting or escaping."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.scratch import new_scratch_path
from alarmweave.settings import DEFAULTS, ExportLayout
from alarmweave.sources.tables import read_table, stream_table


def read_exports(
    spark: SparkSession, path: str, layout: ExportLayout = DEFAULTS.layout
) -> DataFrame:
    """Read the non-empty records of the text files at ``path`` into a ``record`` column; large files are split."""
    lines = spark.read.text(path, lineSep=layout.record_terminator)
    return lines.select(F.col("value").alias("record")).filter(F.col("record") != "")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered export files, one row per file."""
    archive = read_table(spark, data_dir, "alarm_files")
    return _repartition_if_few_splits(archive, archive)


def stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered export files as a stream."""
    return _repartition_if_few_splits(
        stream_table(spark, data_dir, "alarm_files"),
        read_table(spark, data_dir, "alarm_files"),
    )


def _repartition_if_few_splits(deliveries: DataFrame, archive: DataFrame) -> DataFrame:
    """Repartition the deliveries to the default parallelism only if the archive has very few input splits.

    Export text compresses more than 20x, so even one split can hold enough parsing work for every core.
    """
    cores = archive.sparkSession.sparkContext.defaultParallelism
    return (
        deliveries.repartition(cores, "file_id")
        if archive.rdd.getNumPartitions() * 2 < cores
        else deliveries
    )


def unpack_deliveries(
    spark: SparkSession, data_dir: str, layout: ExportLayout = DEFAULTS.layout
) -> str:
    """Write the archived deliveries as text files to the shared scratch directory and return the output path."""
    path = new_scratch_path(spark, "exports")
    contents = (
        read_deliveries(spark, data_dir)
        .select("content")
        .filter(F.col("content").isNotNull())
    )
    contents.write.text(path, lineSep=layout.record_terminator)
    return path


def explode_records(
    deliveries: DataFrame, layout: ExportLayout = DEFAULTS.layout
) -> DataFrame:
    """Explode each delivery's ``content`` into one row per non-empty record.

    Replaces ``content`` with ``record``, ``record_no`` (1-based, in file order) and ``is_terminated``, which is
    false for a final record with no terminator.
    """
    content = F.col("content")
    passthrough_cols = [name for name in deliveries.columns if name != "content"]
    record_arrays = deliveries.select(
        *passthrough_cols,
        split_records(content, layout).alias("records"),
        content.endswith(layout.record_terminator).alias("is_closed"),
    ).withColumn("n_records", F.size("records"))
    # A non-outer explode would make Spark split each file a second time just to check for an empty array.
    records = record_arrays.select(
        "*", F.posexplode_outer("records").alias("index", "record")
    )
    record_no = F.col("index") + 1
    return records.filter(F.col("record").isNotNull()).select(
        *passthrough_cols,
        record_no.alias("record_no"),
        "record",
        (F.col("is_closed") | (record_no < F.col("n_records"))).alias("is_terminated"),
    )


def split_records(content: Column, layout: ExportLayout = DEFAULTS.layout) -> Column:
    """Split file content into its non-empty records, preserving order."""
    return F.array_remove(F.split(content, re.escape(layout.record_terminator)), "")


def has_records(content: Column, layout: ExportLayout = DEFAULTS.layout) -> Column:
    """Check whether a file contains anything other than record terminators."""
    return ~content.rlike(rf"^(?:{re.escape(layout.record_terminator)})*+\z")


def split_fields(record: Column, layout: ExportLayout = DEFAULTS.layout) -> Column:
    """Split a record into fields, including trailing empty ones."""
    return F.split(record, re.escape(layout.field_separator))


def field_count(record: Column, layout: ExportLayout = DEFAULTS.layout) -> Column:
    """Count the fields in a record without splitting it."""
    separator = F.lit(layout.field_separator)
    separator_bytes = F.octet_length(record) - F.octet_length(
        F.replace(record, separator)
    )
    return (separator_bytes / F.octet_length(separator) + 1).cast("int")


def with_fields(
    records: DataFrame,
    field_names: Iterable[str],
    layout: ExportLayout = DEFAULTS.layout,
) -> DataFrame:
    """Extract the named fields of ``record`` as columns; fields past the end of the record are null.

    The record is scanned once, skipping from one requested field to the next. Splitting all 180 fields to
    keep only a few takes several times as long, and parsing dominates the runtime of every export job.
    """
    separator = layout.field_separator
    ordered_fields = sorted(set(field_names), key=layout.positions.__getitem__)
    unparsed = F.col("_rest")
    parsed = records.withColumn("_rest", F.col("record"))
    position = 0
    for name in ordered_fields:
        if layout.positions[name] > position:
            skipped = F.substring_index(
                unparsed, separator, layout.positions[name] - position
            )
            parsed = parsed.withColumn(
                "_passed", F.octet_length(skipped) + len(separator.encode())
            )
            remainder = F.substr(unparsed.cast("binary"), F.col("_passed") + 1).cast(
                "string"
            )
            parsed = parsed.withColumn(
                "_rest", F.when(F.col("_passed") <= F.octet_length(unparsed), remainder)
            )
        parsed = parsed.withColumn(name, F.substring_index(unparsed, separator, 1))
        position = layout.positions[name]
    return with_non_inlined_columns(
        parsed.drop("_rest", "_passed"),
        **{name: F.col(name) for name in ordered_fields},
    )
