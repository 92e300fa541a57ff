"""Base classes and shared configuration for streaming jobs.

Alarms can arrive days late and most are sent only after they clear, so no job sets a watermark. Results
are persisted in tables that late alarms update. Operator state is kept in RocksDB, on disk, because without a
watermark it grows without bound.

On restart, Spark replays the unfinished micro-batch from the job's checkpoint. Append jobs rely on the
file sink's commit log for exactly-once output; upsert jobs are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from alarmweave import files
from alarmweave.scratch import materialize, scratch_scope
from alarmweave.settings import DEFAULTS, Settings
from alarmweave.sinks.keyed_table import KeyedTable

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint each batch's changelog rather than full state files, and skip a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in ``folder``.

    Resuming fails if ``settings`` differ from those of the first run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Transform the input stream before it reaches the sink."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        files.ensure_folder_config(self.spark, self.folder, {"settings": self.settings})
        writer = self.sink(self.transform(feed).writeStream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _use_state_store_defaults(self.spark):
            return writer.start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process the data added to ``feed`` since the last run and return the result."""
        self.start(feed).awaitTermination()
        return self.read()


class StreamingUpsertJob(StreamingJob):
    """A job that upserts micro-batches into ``table``, defined by ``schema`` and the primary key ``key``."""

    schema: str
    key: Sequence[str]
    clustered_by: str | None = None

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/result",
            self.schema,
            self.key,
            clustered_by=self.clustered_by,
        )

    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the tables. Implementations must be idempotent."""
        self.table.upsert(batch)

    def settled(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch for reuse in the job's own session, where AQE handles skewed joins."""
        return materialize(batch, self.spark)

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        def apply_batch(batch: DataFrame, _: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch)

        return writer.outputMode("update").foreachBatch(apply_batch)

    def read(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to streams started in this block, without overriding session settings."""
    missing_conf = {
        name: value
        for name, value in STATE_STORE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_conf:
            spark.conf.unset(name)
