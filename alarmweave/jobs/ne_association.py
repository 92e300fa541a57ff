"""The network-wide association job, which finds elements with correlated alarms and returns their alarm records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.keys import element_key
from alarmweave.functions.sets import in_band
from alarmweave.functions.times import bucket_index, parse_leading_time
from alarmweave.jobs.runner import ExportJob, JobResult
from alarmweave.operators.heads import distinct_buckets, head_sets, buckets_to_heads
from alarmweave.operators.links import build_oriented_pairs
from alarmweave.operators.validation import RecordRequirements, EventTimeRule
from alarmweave.scratch import materialize, materialize_with_metrics
from alarmweave.settings import DEFAULTS, DETAIL_FIELDS, Settings
from alarmweave.sources.exports import explode_records, read_deliveries, with_fields


class NeAssociation(ExportJob):
    """Link elements across the network and join each link's owner to all of its alarm records.

    A link's owner is the element with the larger numeric key. The other element is omitted from the result, so
    links are deduplicated by owner and coefficient. Duplicate alarm records are preserved.
    """

    name = "ne_association"
    intake = RecordRequirements(DETAIL_FIELDS, EventTimeRule.LEADING)
    folder_key = "ne"

    def compute(self, records: DataFrame) -> JobResult:
        pairs = build_oriented_pairs(head_sets(records, ["ne"]), self.settings.rule)
        owners, counts = materialize_with_metrics(
            link_owners(pairs),
            pairs=F.coalesce(F.sum("n_pairs"), F.lit(0)),
            enriched_pairs=F.count("*"),
        )
        return JobResult(
            records.join(owners, "ne").select("ne", "coef", *DETAIL_FIELDS), counts
        )


def link_owners(pairs: DataFrame) -> DataFrame:
    """Count oriented pairs (``n_pairs``) by left element (``ne``) and ``coef``."""
    return pairs.groupBy(F.col("ne_left").alias("ne"), "coef").agg(
        F.count("*").alias("n_pairs")
    )


def count_stages(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the records, elements and pairs remaining after each stage of :class:`NeAssociation`."""
    requirements = NeAssociation.intake
    is_valid = requirements.rejection(settings).isNull()
    bucket = bucket_index(parse_leading_time(F.col("event_time")), settings.grid)
    # Group rejected records under a null element key, so all stages share a single scan of the raw text.
    element_buckets = (
        with_fields(records, requirements.fields, settings.layout)
        .select(
            F.when(is_valid, element_key()).alias("ne"),
            F.when(is_valid, bucket).alias("bucket"),
        )
        .groupBy("ne")
        .agg(distinct_buckets(), F.count("*").alias("n_records"))
    )
    sets_df = materialize(buckets_to_heads(element_buckets))
    record_counts = sets_df.agg(
        F.sum("n_records").alias("raw"),
        F.sum(F.when(F.col("ne").isNotNull(), F.col("n_records"))).alias("clean"),
        F.count("ne").alias("elements"),
        F.count_if(in_band(F.col("n_heads"), settings.rule)).alias("banded"),
    )
    pair_counts = link_owners(
        build_oriented_pairs(sets_df.drop("n_records"), settings.rule)
    ).agg(F.sum("n_pairs").alias("pairs"), F.count("*").alias("owners"))
    return (
        record_counts.unpivot([], None, "stage", "n")
        .union(pair_counts.unpivot([], None, "stage", "n"))
        .fillna(0)
    )


@query
def ne_association_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link owner in the archived exports with its link coefficient and alarm records."""
    return NeAssociation().run_on_archive(spark, data_dir)


@query
def association_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each stage of the network-wide association job."""
    return count_stages(explode_records(read_deliveries(spark, data_dir)))
