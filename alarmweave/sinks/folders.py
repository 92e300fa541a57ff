"""Writers and readers for output folders. The writers never overwrite existing data."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alarmweave import files
from alarmweave.scratch import materialize_with_count

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_FILE = 100_000
# TSV options that preserve surrounding spaces and carriage returns in ids.
TEXT_OPTIONS = {
    "header": "true",
    "sep": "\t",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Hive-style partition path encoding, as expected by Spark's readers.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
KEY_ESCAPES = {code: f"%{code:02X}" for code in (*range(32), *b"\"#%'*/:=?\\\x7f{[]^")}


def write_partitioned_json(
    df: DataFrame,
    path: str,
    key: str,
    partitions: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write JSON Lines partitioned into ``<key>=<value>`` folders, and return the materialized DataFrame.

    The partition key is stored only in the folder name. Characters such as ``/`` are percent-encoded, and an
    empty key maps to Spark's default partition name.

    Creating the folders costs more than writing the data, so keys are hash-partitioned into a fixed number of
    ``partitions`` that Spark cannot coalesce. Each key gets one file, unless its row count exceeds both
    ``rows_per_file`` and the average partition size. Such skewed keys, at most ``partitions`` of them, are salted.

    On a mounted file system, tasks write the files directly. Without its native library, the Hadoop client
    would spawn a ``chmod`` process for every folder, file and checksum, and then move the folders sequentially.
    """
    materialized, n_rows = materialize_with_count(df)
    partitions = partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = F.lit(0)
    if n_rows > rows_per_file:
        skewed_keys = (
            materialized.groupBy(key)
            .count()
            .filter(F.col("count") > max(rows_per_file, n_rows // partitions))
        )
        is_skewed = F.array_contains(
            skewed_keys.agg(F.collect_list(key)).scalar(), F.col(key)
        )
        salt = F.when(
            is_skewed, F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
    salted = materialized.withColumn("_salt", salt).repartition(
        partitions, key, "_salt"
    )
    output_uri = files.qualify_path(df.sparkSession, path)
    if output_uri.startswith("file:"):
        _write_to_mounted_fs(salted.drop("_salt"), output_uri, key)
    else:
        salted.drop("_salt").write.partitionBy(key).json(path)
    return materialized


def _write_to_mounted_fs(df: DataFrame, output_uri: str, key: str) -> None:
    """Write to a hidden sibling staging folder, then rename it to ``output_uri`` once all tasks finish."""
    files.require_path_absent(df.sparkSession, output_uri)
    parent, _, name = output_uri.removeprefix("file:").rpartition("/")
    staging_path = Path(f"{parent}/_{name}.{uuid4().hex}")
    staging_path.mkdir(parents=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for value, chunks in groupby(_group_lines_by_key(batches), itemgetter(0)):
            folder = (
                staging_path
                / f"{key.translate(KEY_ESCAPES)}={(value or HIVE_DEFAULT_PARTITION).translate(KEY_ESCAPES)}"
            )
            folder.mkdir(exist_ok=True)
            # Every attempt of a task commits to the same file name, so a retry cannot duplicate rows.
            attempt_path = folder / f".attempt-{task_context.taskAttemptId()}"
            with attempt_path.open("wb") as file:
                file.writelines(chunk for _, chunk in chunks)
            attempt_path.replace(folder / f"part-{task_context.partitionId():05}.json")
        yield from ()

    partition_value = F.coalesce(
        F.nullif(F.col(key).cast("string"), F.lit(HIVE_DEFAULT_PARTITION)), F.lit("")
    )
    json_line = F.concat(F.to_json(F.struct(*df.drop(key).columns)), F.lit("\n")).cast(
        "binary"
    )
    sorted_lines = df.select(
        partition_value.alias("key"), json_line.alias("line")
    ).sortWithinPartitions("key")
    sorted_lines.mapInArrow(write_partition, "key string").collect()
    (staging_path / "_SUCCESS").touch()
    files.commit_path(df.sparkSession, f"file:{staging_path}", output_uri)


def _group_lines_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield the key and concatenated lines for each run of consecutive rows in a batch that share a ``key``."""
    for batch in batches:
        runs = pc.run_end_encode(batch["key"])
        for value, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield value, b"".join(batch["line"][start:end].to_pylist())


def read_partitioned_json(
    spark: SparkSession, path: str, key: str, schema: StructType
) -> DataFrame:
    """Read the output of :func:`write_partitioned_json` for a string partition key."""
    return spark.read.schema(schema).json(path).fillna("", [key]).select(*schema.names)


def write_partitioned_parquet(
    df: DataFrame, path: str, key: str, append: bool = False
) -> DataFrame:
    """Write a Parquet table partitioned by the low-cardinality column ``key``, and read it back.

    The rebalance hint compacts each partition into a few files and splits any that is too large for one task.
    """
    df.hint("rebalance", key).write.mode("append" if append else "error").partitionBy(
        key
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text with a header."""
    df.write.options(**TEXT_OPTIONS).csv(path)


def read_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_text`."""
    return spark.read.schema(schema).options(**TEXT_OPTIONS, multiLine="true").csv(path)
