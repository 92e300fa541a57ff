"""Persisted link tables: one refreshed incrementally as alarms arrive, and one computed per day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave import files
from alarmweave.catalog import query
from alarmweave.functions.times import timestamp_ntz_literal
from alarmweave.operators.cleaning import rebucket_alarms, raised_on
from alarmweave.operators.heads import head_sets
from alarmweave.operators.links import symmetrize_pairs, ends, similar_pairs
from alarmweave.operators.skipping import any_of
from alarmweave.scratch import materialize, new_scratch_path
from alarmweave.settings import DEFAULTS, Settings
from alarmweave.sinks.keyed_table import KeyedTable
from alarmweave.sources.tables import read_clean_alarms
from alarmweave.stores.buckets import BucketSetStore

LAST_DAY = datetime(2014, 11, 16)


class LinkStore:
    """Store the network-wide links for all ingested alarms, along with the bucket sets they are derived from.

    Each link is stored in both directions, so a single lookup finds all links of an element. Writes are rejected
    if ``settings`` differ from those of the first write.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        schema = "ne_a string, ne_b string, coef double"
        self.sets = BucketSetStore(spark, f"{folder}/bucket_sets", ["ne"])
        self.links = KeyedTable(
            spark, f"{folder}/links", schema, ["ne_a", "ne_b"], clustered_by="ne_a"
        )
        self.folder, self.settings = folder, settings

    def load(self, alarms: DataFrame) -> None:
        """Ingest historical alarms and recompute the links of all elements."""
        updated_sets = self._grown(alarms)
        pairs = similar_pairs(self.sets.head_sets(updated_sets), self.settings.rule)
        self.links.revise(
            self.links.read(), symmetrize_pairs(pairs).select(*ends("ne"), "coef")
        )
        self.sets.commit(updated_sets)

    def refresh(self, new_alarms: DataFrame) -> DataFrame:
        """Ingest new alarms, update the links incrementally, and return the applied changes.

        Historical alarms are not read, and only pairs with an endpoint whose run heads changed are rescored. If a
        refresh fails partway, it must be retried before any other refresh runs.
        """
        updated_sets = self._grown(new_alarms)
        changed_heads = self.sets.changed_head_sets(updated_sets)
        pairs = similar_pairs(
            changed_heads, self.settings.rule, others=self.sets.head_sets(updated_sets)
        )
        new_links = (
            pairs.filter(F.col("a.ne") != F.col("b.ne"))
            .select(F.least("a.ne", "b.ne"), F.greatest("a.ne", "b.ne"), "coef")
            .toDF("ne_a", "ne_b", "new_coef")
            .distinct()
        )
        old_links = (
            self.links.read(changed_heads.select(F.col("ne").alias("ne_a")))
            .select(F.least("ne_a", "ne_b"), F.greatest("ne_a", "ne_b"), "coef")
            .toDF("ne_a", "ne_b", "old_coef")
            .distinct()
        )

        old_coef = F.col("old_coef")
        new_coef = F.col("new_coef")
        change_type = (
            F.when(old_coef.isNull(), "insert")
            .when(new_coef.isNull(), "delete")
            .otherwise("update")
        )
        changes = materialize(
            old_links.join(new_links, ["ne_a", "ne_b"], "full")
            .filter(~old_coef.eqNullSafe(new_coef))
            .select(
                "ne_a", "ne_b", change_type.alias("change_type"), old_coef, new_coef
            )
        )
        self.links.upsert(
            symmetrize_pairs(changes, "ne_a", "ne_b").withColumn("coef", new_coef),
            removed=new_coef.isNull(),
        )
        self.sets.commit(updated_sets)
        return changes

    def read(self) -> DataFrame:
        return self.links.read().filter(F.col("ne_a") < F.col("ne_b"))

    def _grown(self, alarms: DataFrame) -> DataFrame:
        files.ensure_folder_config(
            self.links.spark, self.folder, {"settings": self.settings}
        )
        return self.sets.grown(rebucket_alarms(alarms, self.settings.grid))


@query
def association_daily_refresh(
    spark: SparkSession, data_dir: str, day: datetime = LAST_DAY
) -> DataFrame:
    """Return the link inserts, updates and deletes caused by the alarms received on the last day."""
    alarms = read_clean_alarms(spark, data_dir)
    is_new = F.col("received_at") >= timestamp_ntz_literal(day)
    store = LinkStore(spark, new_scratch_path(spark, "link_store"))
    store.load(alarms.filter(~is_new))
    return store.refresh(alarms.filter(is_new))


class DailyLinkStore:
    """Store links computed independently from each day's alarms, partitioned by ``event_date``."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULTS
    ) -> None:
        schema = "event_date date, ne_a string, ne_b string, coef double"
        partition_exprs = {"event_date": F.col("event_date")}
        self.table = KeyedTable(
            spark, path, schema, ["event_date", "ne_a", "ne_b"], partition_exprs
        )
        self.settings = settings

    def recompute(self, alarms: DataFrame, days: Sequence[date] | None = None) -> None:
        """Recompute the links for ``days`` (all days by default) in one pass, leaving other days unchanged."""
        files.ensure_folder_config(
            self.table.spark, self.table.path, {"settings": self.settings}
        )
        date_filter = F.lit(True)
        if days is not None:
            date_filter = F.col("event_date").isin(*days)
            alarms = alarms.filter(any_of(map(raised_on, days)))
        bucketed = rebucket_alarms(alarms, self.settings.grid).withColumn(
            "event_date", F.col("event_ts").cast("date")
        )
        pairs = similar_pairs(
            head_sets(bucketed, ["event_date", "ne"]),
            self.settings.rule,
            within=["event_date"],
        )
        self.table.revise(
            self.table.read().filter(date_filter),
            pairs.select("a.event_date", *ends("ne"), "coef"),
        )

    def read(self) -> DataFrame:
        return self.table.read()


@query
def daily_association_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily association pairs in one pass, computing each day independently."""
    store = DailyLinkStore(spark, new_scratch_path(spark, "daily_links"))
    store.recompute(read_clean_alarms(spark, data_dir))
    return store.read()
