"""Commands that run jobs over raw export files."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from typing import Any

from alarmweave.cli.arguments import (
    CommandFactory,
    add_setting_arguments,
    get_docstring_summary,
)
from alarmweave.jobs.all_jobs import JOB_TYPES, run_resumable
from alarmweave.jobs.equipment_association import EquipmentAssociation
from alarmweave.jobs.low_high_association import LowHighAssociation
from alarmweave.jobs.ne_association import NeAssociation
from alarmweave.jobs.pair_timeline import PairTimeline
from alarmweave.jobs.slot_codes import BucketCodes, SlotCodes
from alarmweave.session import build_session
from alarmweave.sources.tables import SCHEMAS

EXPORT_JOBS = {
    "ne-association": NeAssociation,
    "equipment-association": EquipmentAssociation,
    "low-high-association": LowHighAssociation,
    "slot-codes": SlotCodes,
    "bucket-codes": BucketCodes,
    "pair-timeline": PairTimeline,
}


def add_commands(add_parser: CommandFactory) -> None:
    """Register one command per export job, plus ``all-jobs``."""
    for name, job_type in EXPORT_JOBS.items():
        parser = add_parser(name, help=get_docstring_summary(job_type))
        if job_type is PairTimeline:
            parser.add_argument(
                "requests",
                help="Parquet table of request_id, ne_1, ne_2 and start_time",
            )
        if issubclass(job_type, SlotCodes):
            parser.add_argument(
                "--element", help="report on this element only, such as 12_706"
            )
        _add_job_arguments(parser)
        parser.set_defaults(action=_run_job, job_type=job_type)

    parser = add_parser(
        "all-jobs", help="Run the three associations and the code series; resumable."
    )
    _add_job_arguments(parser)
    parser.set_defaults(action=_run_all_jobs)


def _add_job_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("input", help="export file, folder or pattern")
    parser.add_argument("output", help="folder to create")
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed record instead of setting it aside",
    )
    parser.add_argument(
        "--sink-partitions", type=int, help="tasks that write the folders per key"
    )
    add_setting_arguments(parser)


def _job_options(args: Namespace) -> dict[str, Any]:
    return {
        "settings": args.settings,
        "strict": args.strict,
        "sink_partitions": args.sink_partitions,
    }


def _run_job(args: Namespace) -> None:
    spark = build_session(args.job_type.name)
    options = _job_options(args)
    if "element" in args:
        options["element"] = args.element
    if "requests" in args:
        options["requests"] = spark.read.schema(SCHEMAS["pair_requests"]).parquet(
            args.requests
        )
    print(
        json.dumps(args.job_type(**options).run(spark, args.input, args.output).counts)
    )


def _run_all_jobs(args: Namespace) -> None:
    jobs = [job_type(**_job_options(args)) for job_type in JOB_TYPES]
    run_resumable(build_session("all_jobs"), jobs, args.input, args.output).show(
        truncate=False
    )
