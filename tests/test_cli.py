"""Tests for the CLI commands that operate on a directory of tables."""

from __future__ import annotations

from datetime import date

import pytest

from alarmweave.catalog import all_queries
from alarmweave.cli import main
from alarmweave.stores.alarm_states import AlarmStateStore
from alarmweave.stores.buckets import BucketStore
from alarmweave.stores.links import DailyLinkStore, LinkStore
from alarmweave.stores.records import RecordStore
from tests.builders import (
    add_table_file,
    make_arrow_table,
    make_delivery,
    export_text,
    alarm_series,
    spaced_buckets,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Write two days of data for two elements, with eleven co-occurring alarms and one export per day."""
    daily_alarms = [
        alarm_series("1_706", spaced_buckets(start, 11))
        + alarm_series("2_706", spaced_buckets(start, 11))
        for start in (0, 144)
    ]
    add_table_file(
        tmp_path,
        "alarms",
        make_arrow_table(daily_alarms[0] + daily_alarms[1], "alarms"),
    )
    deliveries = [
        make_delivery(day, export_text(messages), day=day - 1)
        for day, messages in enumerate(daily_alarms)
    ]
    add_table_file(tmp_path, "alarm_files", make_arrow_table(deliveries, "alarm_files"))
    return str(tmp_path)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())


def test_invalid_settings_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["ne-association", "in", "out", "--bucket-minutes", "7"])
    assert "must divide the day" in capsys.readouterr().err


def test_query_writes_parquet(spark, data_dir, folder):
    main(["query", "size_band_coverage", data_dir, folder])
    assert_rows_equal(spark.read.parquet(folder), [("706", "inside", 2, 44, 44, 44)])


def test_stream_processes_available_data_and_stops(spark, data_dir, folder):
    main(["stream", "alarm-dedupe", data_dir, folder])
    assert spark.read.parquet(f"{folder}/messages").count() == 44


@pytest.mark.parametrize(
    ("command", "store"),
    [
        ("merge-records", RecordStore),
        ("merge-alarm-states", AlarmStateStore),
        ("merge-buckets", BucketStore),
    ],
)
def test_merge_filters_by_arrival_time(spark, data_dir, folder, command, store):
    main([command, data_dir, folder, "--since", "2014-11-04"])
    assert store(spark, folder).read().count() == 22


def test_load_exports_writes_alarms(spark, data_dir, folder):
    main(["load-exports", data_dir, folder, "--until", "2014-11-04"])
    assert_rows_equal(
        spark.read.parquet(f"{folder}/alarms").groupBy("event_date").count(),
        [(date(2014, 11, 3), 22)],
    )


def test_refresh_links_populates_empty_store(spark, data_dir, folder):
    main(["refresh-links", data_dir, folder])
    assert_rows_equal(LinkStore(spark, folder).read(), [("1_706", "2_706", 1.0)])


def test_daily_links_stores_only_requested_days(spark, data_dir, folder):
    main(["daily-links", data_dir, folder, "--days", "2014-11-04"])
    assert_rows_equal(
        DailyLinkStore(spark, folder).read(),
        [(date(2014, 11, 4), "1_706", "2_706", 1.0)],
    )


def test_old_buckets_are_expired(spark, data_dir, folder):
    main(["merge-buckets", data_dir, folder])
    main(["expire-buckets", folder, f"{folder}_archive", "2014-11-04"])
    assert BucketStore(spark, folder).read().count() == 22


def test_audit_lists_files_needing_redelivery(spark, data_dir, folder, tmp_path):
    add_table_file(
        tmp_path,
        "alarm_files",
        make_arrow_table([make_delivery(9, None, "silent_1.txt")], "alarm_files"),
    )
    main(["audit-deliveries", data_dir, folder])
    assert_rows_equal(
        spark.read.csv(folder, sep="\t", header=True).select("collector", "status"),
        [("silent", "empty")],
    )
