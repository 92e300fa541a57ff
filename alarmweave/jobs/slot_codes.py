"""Code series jobs: list the alarm codes raised by each element in each time slot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.keys import element_key
from alarmweave.jobs.runner import ExportJob, JobResult
from alarmweave.operators.slots import collect_slot_codes, slot_codes
from alarmweave.operators.validation import RecordRequirements, EventTimeRule


@dataclass(frozen=True, kw_only=True)
class SlotCodes(ExportJob):
    """Build the code string for each ten-second slot, optionally filtered to one element.

    This is a view of the raw data, so the id, class and time cleaning filters are not applied.
    """

    name = "ne_slot_codes"
    intake = RecordRequirements(
        ("standard_alarm_id",), EventTimeRule.NON_EMPTY, cleaned=False
    )

    element: str | None = None

    def in_scope(self) -> Column:
        return F.lit(True) if self.element is None else element_key() == self.element

    def compute(self, records: DataFrame) -> JobResult:
        return JobResult(slot_codes(records), {})


class BucketCodes(SlotCodes):
    """Build the code series at bucket granularity. Requires a valid event time in every record."""

    name = "ne_bucket_codes"
    intake = RecordRequirements(
        ("standard_alarm_id",), EventTimeRule.EXACT, cleaned=False
    )

    def compute(self, records: DataFrame) -> JobResult:
        return JobResult(collect_slot_codes(records, self.settings.grid), {})


@query
def ne_slot_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each element's time series of code strings from the archived exports."""
    return SlotCodes().run_on_archive(spark, data_dir)
