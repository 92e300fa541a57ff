"""Spark session helpers for limiting Arrow batch sizes, broadcasting models and cleaning up temporary files."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from alarmweave.scratch import scratch_scope

BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already has a limit configured.

    A task's memory usage is a multiple of its batch size. The setting is not restored because DataFrames are lazy.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a ``model`` of bounded size for processing text batches. Each worker reuses its copy across tasks."""
    limit_arrow_batch_size(spark)
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Cloudpickle wrapper that unpickles as the wrapped object. A plain broadcast pickles classes only by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch_scope` in which each step's shuffle files are deleted as soon as its table is written."""
    limit_arrow_batch_size(spark)
    previous_setting = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark) as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_setting)
