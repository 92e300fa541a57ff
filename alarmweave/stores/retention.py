"""Archive expired buckets from the stored history so that elements' run-head counts do not exceed the size band."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave import files
from alarmweave.catalog import query
from alarmweave.functions.sets import in_band, run_heads
from alarmweave.scratch import materialize_with_count, new_scratch_path, scratch_scope
from alarmweave.settings import DEFAULTS, LinkRule, Settings
from alarmweave.sources.tables import read_clean_alarms
from alarmweave.stores.buckets import BucketStore, open_bucket_table

RETENTION_CUTOFF = datetime(2014, 11, 10)


def expire_buckets(
    spark: SparkSession,
    store_path: str,
    archive_path: str,
    cut_off: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Archive the :class:`BucketStore` buckets that start before ``cut_off`` and return a per-element report.

    The archive is written and validated first. A single commit then deletes the buckets from the store and marks those
    at the cut-off as run heads. Both tables are keyed, so retrying after a failure neither loses nor duplicates rows.
    """
    grid = settings.grid
    bucket = F.col("bucket")
    key = ["ne", "bucket"]
    if grid.day_of_year:
        raise ValueError(
            "day-of-year bucket numbers repeat every year and cannot expire"
        )
    cutoff_bucket = -((grid.origin - cut_off) // timedelta(seconds=grid.seconds))
    store = BucketStore(spark, store_path, settings)
    archive = open_bucket_table(
        spark,
        archive_path,
        "ne string, bucket int, first_received_at timestamp_ntz",
        key,
    )
    for path in (store_path, archive_path):
        files.ensure_folder_config(spark, path, store.terms)

    snapshot = store.read()
    with scratch_scope(spark):
        expired, n_expired = materialize_with_count(
            snapshot.filter(bucket < cutoff_bucket)
        )
        archive.upsert(
            expired.join(archive.read(expired.select(*key)), key, "left_anti")
        )
        n_archived = archive.read(expired.select(*key)).count()
        if n_archived != n_expired:
            raise RuntimeError(
                f"{archive_path} holds {n_archived} of {n_expired} expired buckets; none was removed"
            )
        new_heads = snapshot.filter(
            (bucket == cutoff_bucket) & ~F.col("is_head")
        ).withColumn("is_head", F.lit(True))
        store.table.upsert(expired.union(new_heads), removed=bucket < cutoff_bucket)
    n_before = snapshot.count()
    n_remaining = store.read().count()
    if n_archived + n_remaining != n_before:
        raise RuntimeError(
            f"{n_archived} archived and {n_remaining} remaining buckets are not the {n_before} stored"
        )
    return _build_retention_report(archive.read(), store.read(), settings.rule)


def _build_retention_report(
    archived: DataFrame, remaining: DataFrame, rule: LinkRule
) -> DataFrame:
    """Compute per-element counts over the full archive, so they do not depend on how many runs populated it."""
    return (
        remaining.unionByName(archived, allowMissingColumns=True)
        .groupBy("ne")
        .agg(
            F.count_if(F.col("is_head").isNull()).alias("n_expired"),
            F.count("is_head").alias("n_remaining"),
            F.size(run_heads(F.collect_set("bucket")))
            .cast("long")
            .alias("heads_before"),
            F.count_if("is_head").alias("heads_after"),
        )
        .withColumn("in_band", in_band(F.col("heads_after"), rule))
    )


@query
def history_retention_job(
    spark: SparkSession, data_dir: str, cut_off: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Archive the buckets before the second week and report expired and retained counts per element."""
    store_path = new_scratch_path(spark, "buckets")
    BucketStore(spark, store_path).merge(read_clean_alarms(spark, data_dir))
    return expire_buckets(
        spark, store_path, new_scratch_path(spark, "bucket_archive"), cut_off
    )
