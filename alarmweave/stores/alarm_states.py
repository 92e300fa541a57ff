"""The current state of every alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.scratch import new_scratch_path
from alarmweave.sinks.keyed_table import KeyedTable
from alarmweave.sources.tables import split_by_arrival_time, read_table

FIELDS = (
    "int_id",
    "object_class",
    "event_time",
    "clear_time",
    "severity",
    "standard_alarm_id",
)
SCHEMA = """
    alarm_id bigint, msg_id bigint, received_at timestamp_ntz, first_received_at timestamp_ntz,
    int_id string, object_class string, event_time string, clear_time string, severity string,
    standard_alarm_id string"""


class AlarmStateStore:
    """Store the latest message and the first arrival time for each ``alarm_id``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, SCHEMA, ["alarm_id"], clustered_by="alarm_id"
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert the latest message per alarm. An older message never overwrites a newer stored one."""
        incoming = messages.withColumn(
            "first_received_at", F.col("received_at")
        ).select(*self.table.columns)
        latest_message = F.max(F.struct("received_at", "msg_id", *FIELDS))
        self.table.upsert(
            incoming.union(self.table.read(matching=messages.select("alarm_id")))
            .groupBy("alarm_id")
            .agg(
                latest_message.alias("newest"),
                F.min("first_received_at").alias("first_received_at"),
            )
            .select("alarm_id", "first_received_at", "newest.*")
        )

    def read(self) -> DataFrame:
        return self.table.read()


@query
def alarm_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in batches and return the latest state of each alarm."""
    store = AlarmStateStore(spark, new_scratch_path(spark, "alarm_states"))
    for batch in split_by_arrival_time(
        read_table(spark, data_dir, "alarms"), "received_at"
    ):
        store.merge(batch)
    return store.read()
