"""The command that runs a streaming job."""

from __future__ import annotations

from argparse import Namespace

from alarmweave.cli.arguments import CommandFactory, add_setting_arguments
from alarmweave.session import build_session
from alarmweave.sources.exports import stream_deliveries
from alarmweave.sources.tables import read_table, stream_table
from alarmweave.streaming.activity import BucketActivityJob, StormAlertJob
from alarmweave.streaming.elements import AlarmRunsJob, SlotCodesJob
from alarmweave.streaming.ingest import AlarmDeduplicationJob, ExportIngestJob
from alarmweave.streaming.matches import LowHighMatchJob
from alarmweave.streaming.pairs import EquipmentAssociationJob
from alarmweave.streaming.watchlist import WatchlistHitsJob

STREAMING_JOBS = {
    "export-ingest": ExportIngestJob,
    "alarm-dedupe": AlarmDeduplicationJob,
    "bucket-activity": BucketActivityJob,
    "storm-alerts": StormAlertJob,
    "alarm-runs": AlarmRunsJob,
    "slot-codes": SlotCodesJob,
    "equipment-association": EquipmentAssociationJob,
    "low-high-matches": LowHighMatchJob,
    "watchlist-hits": WatchlistHitsJob,
}


def add_commands(add_parser: CommandFactory) -> None:
    """Register the ``stream`` command."""
    parser = add_parser(
        "stream", help="Run a streaming job, resuming where it stopped."
    )
    parser.add_argument("name", choices=STREAMING_JOBS)
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("folder", help="where the job keeps its tables and checkpoint")
    parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up once",
    )
    add_setting_arguments(parser)
    parser.set_defaults(action=_run_stream)


def _run_stream(args: Namespace) -> None:
    spark = build_session(args.name)
    job_type = STREAMING_JOBS[args.name]
    static_tables = (
        [read_table(spark, args.data_dir, "pair_requests")]
        if job_type is WatchlistHitsJob
        else []
    )
    if job_type is ExportIngestJob:
        stream_df = stream_deliveries(spark, args.data_dir)
    else:
        stream_df = stream_table(spark, args.data_dir, "alarms")
    job_type(spark, args.folder, *static_tables, args.settings).start(
        stream_df, args.every
    ).awaitTermination()
