"""The low/high association job, which compares the two main element classes within each piece of equipment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.keys import LIST_SEPARATOR, equipment_key, join_sorted
from alarmweave.functions.sets import sizes_comparable
from alarmweave.jobs.runner import ExportJob, JobResult
from alarmweave.operators.cleaning import is_low_or_high_class
from alarmweave.operators.heads import banded, head_sets
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.operators.links import score_comparable_pairs, ends
from alarmweave.operators.validation import RecordRequirements, EventTimeRule
from alarmweave.scratch import materialize
from alarmweave.settings import LinkRule


class LowHighAssociation(ExportJob):
    """Score and label every comparable pair of low- and high-class elements on the same equipment.

    No similarity threshold is applied, so pairs with no overlap are reported with coefficient 0. The label
    combines the equipment key and the classes present in its pairs, e.g. ``1_300+10011+706``.
    """

    name = "low_high_association"
    intake = RecordRequirements(("eqp_id", "eqp_object_class"), EventTimeRule.EXACT)
    member_fields = ("int_id", "object_class", "eqp_id", "eqp_object_class")
    folder_key = "label"

    def in_scope(self) -> Column:
        return is_low_or_high_class(self.settings.cleaning)

    def compute(self, records: DataFrame) -> JobResult:
        rule = self.settings.rule
        keyed_records = records.withColumn("eqp", equipment_key())
        sets_df = materialize(
            banded(head_sets(keyed_records, ["eqp", "ne", "object_class"]), rule)
        )
        pairs = score_comparable_pairs(with_labels(sets_df, rule), ["eqp"], rule)
        return JobResult(pairs.select("a.eqp", "a.label", *ends("ne"), "coef"), {})


def with_labels(sets_df: DataFrame, rule: LinkRule) -> DataFrame:
    """Add the equipment ``label`` to each head set, dropping equipment with no pairs.

    Skewed equipment keys are salted to distribute their rows across all tasks.
    """
    return join_summary_with_salting(
        sets_df, materialize(equipment_labels(sets_df, rule)), "eqp", spread=["ne"]
    ).drop("n_rows")


def equipment_labels(sets_df: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the ``label`` and paired member count (``n_rows``) for each ``eqp`` with at least one pair.

    Whether a member is paired depends only on the head counts present on its equipment, so labels are
    derived from one row per class and head count, without generating the pairs.
    """
    size_counts = sets_df.groupBy("eqp", "object_class", "n_heads").count()
    partner_sizes = size_counts.select(
        "eqp", F.col("n_heads").alias("other_heads"), F.col("count").alias("n_members")
    )
    return (
        size_counts.join(partner_sizes, "eqp")
        .filter(sizes_comparable(F.col("n_heads"), F.col("other_heads"), rule))
        .groupBy("eqp", "object_class", "n_heads", "count")
        .agg((F.sum("n_members") - 1).alias("n_partners"))
        .filter(F.col("n_partners") > 0)
        .groupBy("eqp")
        .agg(
            F.concat_ws(
                LIST_SEPARATOR, "eqp", join_sorted(F.collect_set("object_class"))
            ).alias("label"),
            F.sum("count").alias("n_rows"),
        )
    )


@query
def low_high_association_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled low/high pairs for each piece of equipment in the archived exports."""
    return LowHighAssociation().run_on_archive(spark, data_dir)
