"""Run all four export jobs as one resumable pipeline.

Each job attempt writes to its own directory, ``<output>/<job>/attempt-<n>``. The counts file is written last and acts
as the success marker. Completed attempts are recorded in ``<output>/manifest``, which points to the directory to read.
A restart skips completed jobs and reruns the rest. No directory is renamed, so this also works on object stores.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave import files
from alarmweave.catalog import query
from alarmweave.jobs.equipment_association import EquipmentAssociation
from alarmweave.jobs.low_high_association import LowHighAssociation
from alarmweave.jobs.ne_association import NeAssociation
from alarmweave.jobs.runner import COUNTS_FILE, ExportJob, stage_exports
from alarmweave.jobs.slot_codes import SlotCodes
from alarmweave.scratch import new_scratch_path
from alarmweave.sources.exports import unpack_deliveries

log = logging.getLogger(__name__)

JOB_TYPES = (NeAssociation, EquipmentAssociation, LowHighAssociation, SlotCodes)
MANIFEST_SCHEMA = "job string, n_records bigint, n_kept bigint, n_members bigint"


def run_resumable(
    spark: SparkSession, jobs: Sequence[ExportJob], input_path: str, output_path: str
) -> DataFrame:
    """Run the ``jobs`` not yet completed in ``output_path``, parsing the exports once, and return the manifest.

    A restart fails if the settings differ, or if an input file was added, removed or modified.
    """
    input_digest = _listing_digest(spark, input_path)
    files.ensure_folder_config(
        spark, output_path, {"input files": input_digest, "settings": jobs[0].settings}
    )
    pending = []
    for job in jobs:
        attempts = _list_attempts(spark, job, output_path)
        if attempts and files.exists(
            spark, f"{output_path}/{attempts[-1]}/{COUNTS_FILE}"
        ):
            log.info("%s is already finished", job.name)
            _enter_in_manifest(spark, job, output_path, attempts[-1])
        else:
            pending.append(job)

    for job, staged in zip(
        pending, stage_exports(spark, input_path, pending) if pending else []
    ):
        n_members = staged.kept.select(*job.member_fields).distinct().count()
        attempts = _list_attempts(spark, job, output_path)
        attempt = f"{job.name}/attempt-{int(attempts[-1].rpartition('-')[2]) + 1 if attempts else 1:04}"
        job.finish(
            replace(staged, counts=staged.counts | {"members": n_members}),
            f"{output_path}/{attempt}",
        )
        _enter_in_manifest(spark, job, output_path, attempt)
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{output_path}/manifest")


def _listing_digest(spark: SparkSession, input_path: str) -> tuple[int, int | None]:
    """Return the file count and a hash of the paths, sizes and modification times, without reading file contents."""
    listing = spark.read.format("binaryFile").load(input_path)
    return tuple(
        listing.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def _list_attempts(spark: SparkSession, job: ExportJob, output_path: str) -> list[str]:
    names = files.list_names(spark, f"{output_path}/{job.name}")
    return [f"{job.name}/{name}" for name in names if name.startswith("attempt-")]


def _enter_in_manifest(
    spark: SparkSession, job: ExportJob, output_path: str, attempt: str
) -> None:
    path = f"{output_path}/manifest/{job.name}.json"
    if not files.exists(spark, path):
        counts = files.read_json(spark, f"{output_path}/{attempt}/{COUNTS_FILE}")
        entry = {
            "job": job.name,
            "n_records": counts["raw"],
            "n_kept": counts["kept"],
            "n_members": counts["members"],
        }
        files.write_json(spark, path, entry | {"folder": attempt})


@query
def all_jobs_resumable_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four export jobs over the archived exports and return the manifest."""
    jobs = [job_type() for job_type in JOB_TYPES]
    return run_resumable(
        spark,
        jobs,
        unpack_deliveries(spark, data_dir),
        new_scratch_path(spark, "all_jobs"),
    )
