"""Streaming updates of within-equipment links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.jobs.equipment_association import equipment_pair_rows
from alarmweave.operators.cleaning import clean_alarms
from alarmweave.operators.links import similar_pairs
from alarmweave.scratch import new_scratch_path
from alarmweave.sources.tables import stream_table
from alarmweave.stores.buckets import BucketSetStore
from alarmweave.streaming.live import StreamingUpsertJob


class EquipmentAssociationJob(StreamingUpsertJob):
    """Incrementally update directed within-equipment pairs, rescoring only members whose run heads changed."""

    schema = "eqp_id string, id1 string, id2 string, coef double"
    key = ("eqp_id", "id1", "id2")
    clustered_by = "eqp_id"

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            clean_alarms(feed, self.settings)
            .filter(F.col("eqp_id").isNotNull())
            .select("eqp_id", "int_id", "bucket")
        )

    def apply(self, batch: DataFrame) -> None:
        rule = self.settings.rule
        store = BucketSetStore(
            self.spark, f"{self.folder}/bucket_sets", ["eqp_id", "int_id"]
        )
        updated_sets = store.grown(batch)
        changed_heads = store.changed_head_sets(updated_sets)
        # In the first batch all members are new, and a self-join does half the work.
        neighbours = (
            store.head_sets(updated_sets, changed_heads.select("eqp_id"))
            if store.table.versions()
            else None
        )
        pairs = similar_pairs(changed_heads, rule, within=["eqp_id"], others=neighbours)
        rescored_pairs = (
            equipment_pair_rows(pairs, rule)
            .filter(F.col("id1") != F.col("id2"))
            .distinct()
        )
        existing_pairs = (
            self.table.read(changed_heads.select("eqp_id"))
            .withColumn("int_id", F.explode(F.array("id1", "id2")))
            .join(changed_heads, ["eqp_id", "int_id"], "left_semi")
            .drop("int_id")
            .distinct()
        )
        self.table.revise(existing_pairs, rescored_pairs)
        store.commit(updated_sets)


@query
def stream_equipment_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, rescore and delete within-equipment links as alarms arrive, and return the final links."""
    job = EquipmentAssociationJob(spark, new_scratch_path(spark, "equipment_pairs"))
    return job.catch_up(stream_table(spark, data_dir, "alarms"))
