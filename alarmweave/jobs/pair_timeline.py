"""Pair timeline job: compare two elements' alarm codes per time slot over one day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.keys import join_sorted
from alarmweave.functions.times import floor_seconds_between, time_bin_index
from alarmweave.jobs.runner import ExportJob, JobResult
from alarmweave.operators.cleaning import coded
from alarmweave.operators.slots import get_requested_elements, explode_day_slots
from alarmweave.operators.validation import RecordRequirements, EventTimeRule
from alarmweave.settings import DEFAULTS, BucketGrid
from alarmweave.sources.tables import read_table


@dataclass(frozen=True, kw_only=True)
class PairTimeline(ExportJob):
    """Build a one-day timeline of alarm codes for each requested pair of elements.

    ``requests`` has the columns ``request_id``, ``ne_1``, ``ne_2`` and ``start_time``.
    """

    name = "pair_timeline"
    intake = RecordRequirements(
        ("standard_alarm_id",), EventTimeRule.EXACT, cleaned=False
    )

    requests: DataFrame

    def compute(self, records: DataFrame) -> JobResult:
        return JobResult(
            build_pair_timelines(records, self.requests, self.settings.grid), {}
        )


def build_pair_timelines(
    alarms: DataFrame, requests: DataFrame, grid: BucketGrid = DEFAULTS.grid
) -> DataFrame:
    """Return both elements' codes per slot for one day from each request's start time, skipping null start times.

    A request may start at any second, so its slots are not aligned with the fixed buckets. A slot covers the
    end of one bucket and the start of the next, and contains a code if and only if it contains that code's
    last alarm in the earlier bucket or its first in the later one. Only those two alarms per bucket and code
    are joined, which keeps the join small for noisy elements that appear in many requests.
    """
    valid_requests = requests.filter(F.col("start_time").isNotNull())
    code_time_ranges = (
        coded(alarms)
        .groupBy(
            "ne",
            time_bin_index(F.col("event_ts"), grid.seconds).alias("cell"),
            "standard_alarm_id",
        )
        .agg(
            F.min("event_ts").alias("first_time"), F.max("event_ts").alias("last_time")
        )
        .join(get_requested_elements(valid_requests), "ne", "left_semi")
    )
    start_bin = time_bin_index(F.col("start_time"), grid.seconds)
    request_bins = valid_requests.select(
        "request_id",
        "start_time",
        F.posexplode(F.array("ne_1", "ne_2")).alias("side", "ne"),
    ).withColumn("cell", F.explode(F.sequence(start_bin, start_bin + grid.per_day + 1)))

    slot_index = F.floor(
        floor_seconds_between(F.col("start_time"), F.col("seen")) / grid.seconds
    ).cast("int")
    side_codes = [
        join_sorted(
            F.collect_set(F.when(F.col("side") == side, F.col("standard_alarm_id")))
        ).alias(name)
        for side, name in enumerate(("codes_1", "codes_2"))
    ]
    codes_by_slot = (
        request_bins.hint("merge")
        .join(code_time_ranges, ["ne", "cell"])
        .withColumn("seen", F.explode(F.array("first_time", "last_time")))
        .groupBy("request_id", slot_index.alias("step"))
        .agg(*side_codes)
    )
    spine = explode_day_slots(valid_requests, F.col("start_time"), grid).select(
        "request_id", "step", "slot_time"
    )
    return spine.join(codes_by_slot, ["request_id", "step"], "left")


@query
def pair_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timelines requested by operators from the archived exports."""
    return PairTimeline(
        requests=read_table(spark, data_dir, "pair_requests")
    ).run_on_archive(spark, data_dir)
