"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Results that are used twice, or fed into the next pass of a loop, are written there as Parquet. They
outlive any executor and are read back column by column. They also have a measured size, by which Spark
decides between broadcasting and shuffling them in a join.

An aggregate is also materialized before it is joined back on a key that may be hot: adaptive execution
splits a skewed join only if both sides come straight from a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from tempfile import gettempdir
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return Path(gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _resolve_hadoop_path(
    context: SparkContext, folder: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(folder)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def _make_folder(context: SparkContext, folder: str) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(context, folder)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


@cache
def _create_run_folder(context: SparkContext, parent: str) -> str:
    """Create a unique folder for this run that is deleted on exit."""
    folder = f"{parent}/alarmweave-{uuid4().hex}"
    fs, hadoop_path = _make_folder(context, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder that is cleaned up when the current run or scope ends."""
    parent = _scope_folder.get() or _create_run_folder(
        spark.sparkContext, get_shared_folder(spark)
    )
    return f"{parent}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's materialized tables on exit, so a long-running application does not fill the disk.

    Yields a function that materializes a result outside the scope, so it remains readable after the block.
    """
    folder = new_scratch_path(spark, "scope")
    result_prefix = new_scratch_path(spark, "table")
    fs, hadoop_path = _make_folder(spark.sparkContext, folder)
    token = _scope_folder.set(folder)
    try:
        yield lambda rows: _store(rows, spark, f"{result_prefix}-{uuid4().hex[:8]}")
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, in ``session`` if given, to truncate their lineage."""
    spark = session or rows.sparkSession
    return _store(rows, spark, new_scratch_path(spark, "table"))


def _store(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            fs, hadoop_path = _resolve_hadoop_path(
                table.sparkSession.sparkContext, folder
            )
            fs.delete(hadoop_path, True)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to be computed during the next action on ``rows``.

    Attach them after the last shuffle: only there does Spark count a retried task exactly once.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute named aggregates over them in the same pass."""
    observed, observation = observe_metrics(rows, **metrics)
    return materialize(observed), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, n=F.count("*"))
    return materialized, metrics["n"]
