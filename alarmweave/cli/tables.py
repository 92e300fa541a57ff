"""Commands that update stored tables. All of them are safe to rerun."""

from __future__ import annotations

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmweave.cli.arguments import (
    CommandFactory,
    add_setting_arguments,
    get_docstring_summary,
)
from alarmweave.functions.times import timestamp_ntz_literal
from alarmweave.jobs.delivery_audit import audit_deliveries
from alarmweave.operators.cleaning import clean_alarms
from alarmweave.plans.exports import load_exports
from alarmweave.session import build_session
from alarmweave.sources.tables import read_table
from alarmweave.stores.alarm_states import AlarmStateStore
from alarmweave.stores.buckets import BucketStore
from alarmweave.stores.links import DailyLinkStore, LinkStore
from alarmweave.stores.records import RecordStore
from alarmweave.stores.retention import expire_buckets

ARRIVAL_COLUMNS = {"alarms": "received_at", "alarm_files": "delivered_at"}


def add_commands(add_parser: CommandFactory) -> None:
    """Register one command per stored table, plus the retention and audit commands."""
    actions = {
        "load-exports": _load_exports,
        "merge-records": _merge_records,
        "merge-alarm-states": _merge_alarm_states,
        "merge-buckets": _merge_buckets,
        "refresh-links": _refresh_links,
        "daily-links": _daily_links,
    }
    for name, action in actions.items():
        parser = add_parser(name, help=get_docstring_summary(action))
        parser.add_argument("data_dir", help="folder of Parquet tables")
        parser.add_argument("folder", help="where the table is kept")
        parser.add_argument(
            "--since",
            type=datetime.fromisoformat,
            help="take only what arrived from this time on",
        )
        parser.add_argument(
            "--until",
            type=datetime.fromisoformat,
            help="take only what arrived before this time",
        )
        if action is _daily_links:
            parser.add_argument(
                "--days",
                type=date.fromisoformat,
                nargs="+",
                help="replace only these days",
            )
        if action in (_merge_buckets, _refresh_links, _daily_links):
            add_setting_arguments(parser)
        parser.set_defaults(action=action)

    parser = add_parser("expire-buckets", help=get_docstring_summary(_expire_buckets))
    parser.add_argument("folder", help="where merge-buckets keeps its table")
    parser.add_argument("archive", help="where expired buckets are kept")
    parser.add_argument(
        "cut_off",
        type=datetime.fromisoformat,
        help="buckets that begin before this time expire",
    )
    add_setting_arguments(parser)
    parser.set_defaults(action=_expire_buckets)

    parser = add_parser(
        "audit-deliveries", help=get_docstring_summary(_audit_deliveries)
    )
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output", help="folder to create for the list")
    parser.set_defaults(action=_audit_deliveries)


def _read_arrivals(args: Namespace, table: str) -> DataFrame:
    df = read_table(build_session(), args.data_dir, table)
    arrival_time = F.col(ARRIVAL_COLUMNS[table])
    if args.since:
        df = df.filter(arrival_time >= timestamp_ntz_literal(args.since))
    if args.until:
        df = df.filter(arrival_time < timestamp_ntz_literal(args.until))
    return df


def _load_exports(args: Namespace) -> None:
    """Load delivered exports into a typed table partitioned by event date."""
    load_exports(_read_arrivals(args, "alarm_files"), args.folder)


def _merge_records(args: Namespace) -> None:
    """Merge the records from the latest delivery of each export file."""
    RecordStore(build_session(), args.folder).merge(_read_arrivals(args, "alarm_files"))


def _merge_alarm_states(args: Namespace) -> None:
    """Upsert the latest message for each alarm."""
    AlarmStateStore(build_session(), args.folder).merge(_read_arrivals(args, "alarms"))


def _merge_buckets(args: Namespace) -> None:
    """Merge new alarms into each element's active buckets and run heads."""
    alarms = clean_alarms(_read_arrivals(args, "alarms"), args.settings)
    BucketStore(build_session(), args.folder, args.settings).merge(alarms)


def _refresh_links(args: Namespace) -> None:
    """Update the stored links with new alarms and show counts by change type."""
    alarms = clean_alarms(_read_arrivals(args, "alarms"), args.settings)
    LinkStore(build_session(), args.folder, args.settings).refresh(alarms).groupBy(
        "change_type"
    ).count().show()


def _daily_links(args: Namespace) -> None:
    """Compute and store links for each day using only that day's alarms."""
    alarms = clean_alarms(_read_arrivals(args, "alarms"), args.settings)
    DailyLinkStore(build_session(), args.folder, args.settings).recompute(
        alarms, args.days
    )


def _expire_buckets(args: Namespace) -> None:
    """Archive expired buckets and show how many elements are in the size band afterwards."""
    report = expire_buckets(
        build_session(), args.folder, args.archive, args.cut_off, args.settings
    )
    report.groupBy("in_band").count().show()


def _audit_deliveries(args: Namespace) -> None:
    """List the export dates that each collector needs to redeliver."""
    audit = audit_deliveries(
        read_table(build_session(), args.data_dir, "alarm_files"), args.output
    )
    audit.groupBy("status").count().show()
