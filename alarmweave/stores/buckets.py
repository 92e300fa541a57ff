"""Incrementally maintain each element's alarm buckets, handling out-of-order alarms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave import files
from alarmweave.catalog import query
from alarmweave.functions.sets import run_heads
from alarmweave.operators.cleaning import rebucket_alarms
from alarmweave.operators.heads import bucket_sets, is_head, buckets_to_heads
from alarmweave.scratch import materialize, new_scratch_path
from alarmweave.settings import DEFAULTS, Settings
from alarmweave.sinks.keyed_table import KeyedTable
from alarmweave.sources.tables import split_by_arrival_time, read_clean_alarms

# A week of ten-minute buckets.
BUCKETS_PER_PERIOD = 1008


def open_bucket_table(
    spark: SparkSession, path: str, schema: str, key: Sequence[str]
) -> KeyedTable:
    """Open a table whose key includes ``bucket``, partitioned by period so a batch reads only affected partitions."""
    return KeyedTable(
        spark,
        path,
        schema,
        key,
        periods={"period": F.floor(F.col("bucket") / BUCKETS_PER_PERIOD)},
    )


def expand_to_nearby_buckets(
    df: DataFrame, key_col: str, n_before: int, n_after: int
) -> DataFrame:
    """Explode each row into (``key_col``, ``bucket``) rows from ``bucket - n_before`` through ``bucket + n_after``."""
    bucket = F.col("bucket")
    return df.select(
        key_col,
        F.explode(F.sequence(bucket - n_before, bucket + n_after)).alias("bucket"),
    )


class BucketStore:
    """Store one row per element and alarm bucket, flagged if it is a run head (the first bucket of a run).

    Alarms are rebucketed using the store's ``settings``. Writes are rejected if the bucket or cleaning settings
    differ from those of the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        schema = (
            "ne string, bucket int, is_head boolean, first_received_at timestamp_ntz"
        )
        self.table = open_bucket_table(spark, path, schema, ["ne", "bucket"])
        self.terms = {
            "bucket settings": settings.grid,
            "cleaning settings": settings.cleaning,
        }
        self.grid = settings.grid

    def merge(self, alarms: DataFrame) -> None:
        """Upsert the buckets of ``alarms`` and update ``is_head`` on adjacent buckets.

        Buckets are only ever added, so ``is_head`` can only change from true to false, and only when the
        preceding bucket arrives. Only the batch's buckets and their immediate neighbours need to be read.
        """
        files.ensure_folder_config(self.table.spark, self.table.path, self.terms)
        first_received = F.min("received_at").alias("first_received_at")
        incoming = materialize(
            rebucket_alarms(alarms, self.grid)
            .groupBy("ne", "bucket")
            .agg(first_received)
        )
        neighbours = self.table.read(
            matching=expand_to_nearby_buckets(incoming, "ne", 1, 1)
        )
        self.table.upsert(
            neighbours.unionByName(incoming.withColumn("is_head", F.lit(True)))
            .repartition("ne")
            .groupBy("ne", "bucket")
            .agg(
                F.bool_and("is_head").alias("was_head"),
                F.min("first_received_at").alias("first_received_at"),
            )
            .withColumn("is_head", F.col("was_head") & is_head())
        )

    def read(self) -> DataFrame:
        return self.table.read()


@query
def bucket_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in batches and return each element's buckets and run heads."""
    store = BucketStore(spark, new_scratch_path(spark, "buckets"))
    for batch in split_by_arrival_time(
        read_clean_alarms(spark, data_dir), "received_at"
    ):
        store.merge(batch)
    return store.read()


class BucketSetStore:
    """Store the full bucket set per key, so links can be recomputed without rereading historical alarms.

    Process a batch in three steps: find the updated sets with :meth:`grown`, update downstream tables, and only
    then :meth:`commit` the sets. A batch that fails before the commit therefore detects the same changes on retry.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        schema = ", ".join([*(f"{key} string" for key in keys), "buckets array<int>"])
        self.table = KeyedTable(spark, path, schema, keys, clustered_by=keys[0])

    def grown(self, alarms: DataFrame) -> DataFrame:
        """Return the keys that gain buckets from ``alarms``, with their merged ``buckets`` and a ``new_heads`` flag."""
        incoming = materialize(bucket_sets(alarms, self.keys), self.table.spark)
        if not self.table.versions():
            return incoming.withColumn("new_heads", F.lit(True))
        buckets = F.col("buckets")
        stored = F.col("stored")
        return materialize(
            incoming.join(
                self.table.read(incoming.select(*self.keys)).toDF(*self.keys, "stored"),
                self.keys,
                "left",
            )
            .withColumn(
                "buckets",
                F.sort_array(F.array_union(buckets, F.coalesce(stored, buckets))),
            )
            .filter(~buckets.eqNullSafe(stored))
            .select(
                *self.keys,
                buckets,
                (~run_heads(buckets).eqNullSafe(run_heads(stored))).alias("new_heads"),
            )
        )

    def changed_head_sets(self, updated_sets: DataFrame) -> DataFrame:
        """Return the head sets that changed in ``updated_sets``. Extending the end of a run does not change its head."""
        return buckets_to_heads(updated_sets.filter("new_heads").drop("new_heads"))

    def head_sets(
        self, updated_sets: DataFrame, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the head sets of ``updated_sets`` and of the other stored keys selected by ``matching``."""
        unchanged_sets = self.table.read(matching).join(
            updated_sets, self.keys, "left_anti"
        )
        return buckets_to_heads(
            unchanged_sets.unionByName(updated_sets.drop("new_heads"))
        )

    def commit(self, updated_sets: DataFrame) -> None:
        self.table.upsert(updated_sets)
