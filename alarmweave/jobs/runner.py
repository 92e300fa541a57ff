"""Shared staging, validation and output logic for export jobs.

The raw text is parsed once into a narrow staging table, with record counts collected in the same pass.
Each job then writes::

    <output>/results/      the job's result, partitioned by its folder key if it has one
    <output>/rejected/     malformed records with their raw text, partitioned by reason (if there are any)
    <output>/counts.json   record and pair counts for each stage; written last
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave import files
from alarmweave.functions.keys import element_key
from alarmweave.functions.times import bucket_index, parse_leading_time
from alarmweave.operators.validation import (
    MALFORMED_REASONS,
    OUT_OF_SCOPE,
    RecordRequirements,
    MalformedExportError,
)
from alarmweave.scratch import materialize, observe_metrics, new_scratch_path
from alarmweave.settings import DEFAULTS, Settings
from alarmweave.sinks.folders import write_partitioned_json
from alarmweave.sources.exports import read_exports, unpack_deliveries, with_fields

log = logging.getLogger(__name__)

COUNTS_FILE = "counts.json"


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and the counts for its run log."""

    rows: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class StagedRecords:
    """Export records parsed and validated for one job.

    ``kept`` has the job's fields plus ``ne``, ``event_ts`` and ``bucket``; ``malformed`` has ``reason``
    and ``record_text``. ``counts`` holds the number of ``raw``, ``malformed``, ``clean`` and ``kept``
    records, where ``kept`` means clean and in the job's scope.
    """

    kept: DataFrame
    malformed: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True, kw_only=True)
class ExportJob(ABC):
    """Base class for jobs that process raw exports.

    With ``strict``, a malformed record fails the job instead of being quarantined. ``sink_partitions``
    sets the number of hash partitions used for writing, overriding the session's default.
    """

    name: ClassVar[str]
    intake: ClassVar[RecordRequirements]
    member_fields: ClassVar[tuple[str, ...]] = ("int_id", "object_class")
    folder_key: ClassVar[str | None] = None

    settings: Settings = DEFAULTS
    strict: bool = False
    sink_partitions: int | None = None

    @abstractmethod
    def compute(self, records: DataFrame) -> JobResult:
        """Compute the job's result from its clean, in-scope records."""

    def in_scope(self) -> Column:
        """Return the predicate that selects which clean records the job processes."""
        return F.lit(True)

    def run(self, spark: SparkSession, input_path: str, output_path: str) -> JobResult:
        """Run the job on the export files at ``input_path`` and write to ``output_path``, which must not exist."""
        files.require_path_absent(spark, output_path)
        (staged,) = stage_exports(spark, input_path, [self])
        return self.finish(staged, output_path)

    def run_on_archive(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run the job end to end on the archived deliveries in ``data_dir`` and return its rows."""
        exports_path = unpack_deliveries(spark, data_dir, self.settings.layout)
        return self.run(spark, exports_path, new_scratch_path(spark, self.name)).rows

    def finish(self, staged: StagedRecords, output_path: str) -> JobResult:
        """Compute the result from staged records and write the output folder."""
        if staged.counts["malformed"]:
            if self.strict:
                raise MalformedExportError(
                    f"{self.name}: {staged.counts['malformed']} malformed records"
                )
            staged.malformed.hint("rebalance", "reason").write.partitionBy(
                "reason"
            ).json(f"{output_path}/rejected")
        result = self.compute(staged.kept)
        result_df = self._write(result.rows, f"{output_path}/results")
        counts = staged.counts | result.counts
        files.write_json(result_df.sparkSession, f"{output_path}/{COUNTS_FILE}", counts)
        log.info("%s finished: %s", self.name, counts)
        return JobResult(result_df, counts)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        """Write the result and return a DataFrame that reads it without recomputation."""
        if self.folder_key is None:
            df.write.parquet(path)
            return df.sparkSession.read.schema(df.schema).parquet(path)
        return write_partitioned_json(df, path, self.folder_key, self.sink_partitions)


def stage_exports(
    spark: SparkSession, input_path: str, jobs: Sequence[ExportJob]
) -> list[StagedRecords]:
    """Parse the exports once and validate every record for each job. All ``jobs`` must share a layout."""
    layout = jobs[0].settings.layout
    fields = sorted({name for job in jobs for name in job.intake.fields})
    validated = with_fields(
        read_exports(spark, input_path, layout), fields, layout
    ).withColumns(
        {
            job.name: job.intake.rejection(job.settings).when(
                ~job.in_scope(), OUT_OF_SCOPE
            )
            for job in jobs
        }
    )
    count_exprs = {
        f"{job.name}_{stage}": expr
        for job in jobs
        for stage, expr in _count_expressions(job).items()
    }
    observed, observation = observe_metrics(validated, **count_exprs)

    reasons = F.array(*(job.name for job in jobs))
    is_malformed = F.arrays_overlap(reasons, F.lit(list(MALFORMED_REASONS)))
    is_needed = is_malformed | F.array_contains(
        F.array(*(F.isnull(job.name) for job in jobs)), True
    )
    staging_df = materialize(
        observed.filter(is_needed).withColumn(
            "record", F.when(is_malformed, F.col("record"))
        )
    )
    counts = observation.get
    return [_build_staged_records(job, staging_df, counts) for job in jobs]


def _count_expressions(job: ExportJob) -> dict[str, Column]:
    reason = F.col(job.name)
    return {
        "raw": F.count("*"),
        "malformed": F.count_if(reason.isin(*MALFORMED_REASONS)),
        "clean": F.count_if(reason.isNull() | (reason == OUT_OF_SCOPE)),
        "kept": F.count_if(reason.isNull()),
    }


def _build_staged_records(
    job: ExportJob, staging_df: DataFrame, counts: dict[str, int]
) -> StagedRecords:
    validated = staging_df.withColumnsRenamed(
        {job.name: "reason", "record": "record_text"}
    )
    event_ts = parse_leading_time(F.col("event_time"))
    return StagedRecords(
        kept=validated.filter(F.col("reason").isNull()).select(
            *job.intake.fields,
            element_key().alias("ne"),
            event_ts.alias("event_ts"),
            bucket_index(event_ts, job.settings.grid).alias("bucket"),
        ),
        malformed=validated.filter(F.col("reason").isin(*MALFORMED_REASONS)).select(
            "reason", "record_text"
        ),
        counts={
            stage: counts[f"{job.name}_{stage}"] for stage in _count_expressions(job)
        },
    )
