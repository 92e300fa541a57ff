"""The within-equipment association job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.jobs.runner import ExportJob, JobResult
from alarmweave.operators.heads import head_sets
from alarmweave.operators.links import to_directed_pairs, similar_pairs
from alarmweave.operators.validation import RecordRequirements, EventTimeRule
from alarmweave.settings import LinkRule


class EquipmentAssociation(ExportJob):
    """Find directed pairs of elements with correlated alarms within each piece of equipment.

    Elements are identified by id only, regardless of class. An element that moved is treated as a
    separate member on each piece of equipment.
    """

    name = "equipment_association"
    intake = RecordRequirements(("eqp_id",), EventTimeRule.LEADING)
    member_fields = ("eqp_id", "int_id")
    folder_key = "eqp_id"

    def compute(self, records: DataFrame) -> JobResult:
        rule = self.settings.rule
        pairs = similar_pairs(
            head_sets(records, self.member_fields), rule, within=["eqp_id"]
        )
        return JobResult(equipment_pair_rows(pairs, rule), {})


def equipment_pair_rows(pairs: DataFrame, rule: LinkRule) -> DataFrame:
    """Return one (``eqp_id``, ``id1``, ``id2``, ``coef``) row per pair direction that passes the size check."""
    return to_directed_pairs(pairs, rule).select(
        "a.eqp_id",
        F.col("a.int_id").alias("id1"),
        F.col("b.int_id").alias("id2"),
        "coef",
    )


@query
def equipment_association_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed pairs within each piece of equipment in the archived exports."""
    return EquipmentAssociation().run_on_archive(spark, data_dir)
