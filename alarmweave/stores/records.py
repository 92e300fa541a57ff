"""The current records of export files that may be delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave import files
from alarmweave.catalog import query
from alarmweave.scratch import materialize, materialize_with_metrics, new_scratch_path
from alarmweave.settings import DEFAULTS, ExportLayout
from alarmweave.sinks.keyed_table import KeyedTable
from alarmweave.sources.exports import (
    explode_records,
    has_records,
    read_deliveries,
    with_fields,
)
from alarmweave.sources.tables import split_by_arrival_time

FIELDS = ("int_id", "object_class", "event_time", "standard_alarm_id")
FILE_SCHEMA = "file_name string, delivered_at timestamp_ntz, file_id bigint"
RECORD_KEY = ("file_id", "record_no")
RECORD_SCHEMA = (
    f"file_id bigint, record_no int, {', '.join(f'{name} string' for name in FIELDS)}"
)


class RecordStore:
    """Store the records of the latest non-empty delivery for each file name.

    A small manifest table tracks each file's current delivery, and only that delivery's records are visible. It is
    updated after the new records are written and before the old ones are deleted, so readers never see a partial file.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: ExportLayout = DEFAULTS.layout
    ) -> None:
        self.current = KeyedTable(spark, f"{path}/files", FILE_SCHEMA, ["file_name"])
        self.table = KeyedTable(
            spark, f"{path}/records", RECORD_SCHEMA, RECORD_KEY, clustered_by="file_id"
        )
        self.path, self.layout = path, layout

    def merge(self, deliveries: DataFrame) -> None:
        """Replace all records of each file that has a newer delivery than the stored one.

        The latest deliveries are selected by file name and delivery time, so only their content is parsed. Stored
        records are read only if they are being replaced.
        """
        files.ensure_folder_config(
            self.table.spark, self.path, {"layout settings": self.layout}
        )
        incoming = deliveries.filter(has_records(F.col("content"), self.layout)).select(
            *self.current.columns
        )
        stored = self.current.read(matching=deliveries.select("file_name"))
        latest_deliveries, metrics = materialize_with_metrics(
            incoming.withColumn("is_held", F.lit(False))
            .union(stored.withColumn("is_held", F.lit(True)))
            .groupBy("file_name")
            .agg(
                F.max(F.struct("delivered_at", "file_id", "is_held")).alias("newest"),
                F.max(F.when(F.col("is_held"), F.col("file_id"))).alias("replaced_id"),
            )
            .filter(~F.col("newest.is_held"))
            .select("file_name", "newest.*", "replaced_id"),
            n_replaced=F.count("replaced_id"),
        )
        records = explode_records(
            deliveries.join(latest_deliveries, "file_id", "left_semi"), self.layout
        )
        self.table.upsert(
            materialize(
                with_fields(records, FIELDS, self.layout).select(*self.table.columns)
            )
        )
        self.current.upsert(latest_deliveries)
        if metrics["n_replaced"]:
            self.table.upsert(
                self.table.read(
                    latest_deliveries.select(F.col("replaced_id").alias("file_id"))
                ),
                removed=True,
            )

    def read(self) -> DataFrame:
        current_records = self.table.read().join(self.current.read(), "file_id")
        return current_records.select("file_name", "record_no", "file_id", *FIELDS)


@query
def export_redelivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived deliveries in batches and return the records of each file's latest delivery."""
    store = RecordStore(spark, new_scratch_path(spark, "records"))
    for batch in split_by_arrival_time(
        read_deliveries(spark, data_dir), "delivered_at"
    ):
        store.merge(batch)
    return store.read()
