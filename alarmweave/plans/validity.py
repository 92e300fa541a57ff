"""Validation of links against holdout data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.sets import jaccard
from alarmweave.operators.cleaning import clean_alarms, is_raised_before
from alarmweave.operators.heads import head_sets
from alarmweave.operators.links import build_element_links
from alarmweave.scratch import materialize
from alarmweave.settings import DEFAULTS, LinkRule
from alarmweave.sources.exports import explode_records, read_deliveries, with_fields
from alarmweave.sources.tables import read_clean_alarms

SECOND_WEEK_START = datetime(2014, 11, 10)


def revalidate_links(
    links: DataFrame, holdout_alarms: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Rescore ``links`` on ``holdout_alarms``, adding the ``check_coef`` and ``verdict`` columns.

    A link is ``confirmed`` if ``check_coef`` also exceeds the threshold, regardless of head counts,
    ``unconfirmed`` if it does not, and ``untested`` if either element has no holdout alarms.
    """
    holdout_sets = materialize(head_sets(holdout_alarms, ["ne"]))
    n_shared = F.array_size(F.array_intersect("a.heads", "b.heads"))
    check_coef = F.col("check_coef")
    verdict = F.when(check_coef.isNull(), "untested").when(
        check_coef > rule.threshold, "confirmed"
    )
    return (
        links.join(holdout_sets.alias("a"), F.col("ne_a") == F.col("a.ne"), "left")
        .join(holdout_sets.alias("b"), F.col("ne_b") == F.col("b.ne"), "left")
        .select(
            *links.columns,
            jaccard(n_shared, F.col("a.n_heads"), F.col("b.n_heads")).alias(
                "check_coef"
            ),
        )
        .withColumn("verdict", verdict.otherwise("unconfirmed"))
    )


@query
def link_next_week_check(
    spark: SparkSession, data_dir: str, split: datetime = SECOND_WEEK_START
) -> DataFrame:
    """Validate first-week links against second-week alarms to measure their predictive power."""
    alarms = read_clean_alarms(spark, data_dir)
    is_holdout = ~is_raised_before(split)
    return revalidate_links(
        build_element_links(alarms.filter(~is_holdout)), alarms.filter(is_holdout)
    )


@query
def link_second_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate links from the live feed against the second management system's exports."""
    fields = ["int_id", "object_class", "event_time", "standard_alarm_id"]
    records = with_fields(explode_records(read_deliveries(spark, data_dir)), fields)
    return revalidate_links(
        build_element_links(read_clean_alarms(spark, data_dir)), clean_alarms(records)
    )
