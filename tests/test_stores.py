"""Test that store writes are idempotent and independent of batch order."""

from __future__ import annotations

from datetime import date

import pytest

from alarmweave import BucketGrid, Settings
from alarmweave.sinks.keyed_table import KeyedTable
from alarmweave.stores.alarm_states import AlarmStateStore
from alarmweave.stores.buckets import BucketStore
from alarmweave.stores.links import DailyLinkStore, LinkStore
from alarmweave.stores.records import RecordStore
from alarmweave.stores.retention import expire_buckets
from tests.builders import (
    TERMINATOR,
    alarm,
    at,
    cleaned,
    make_delivery,
    export_text,
    make_df,
    alarm_series,
    spaced_buckets,
)
from tests.comparing import assert_rows_equal

HOURLY_SETTINGS = Settings(grid=BucketGrid(minutes=60))


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0)])
def test_latest_non_empty_delivery_replaces_all_file_records(spark, tmp_path, order):
    batches = [
        make_delivery(1, export_text(alarm_series("1_706", range(3))), "a.txt", day=0),
        make_delivery(2, export_text(alarm_series("2_706", range(1))), "a.txt", day=1),
        make_delivery(3, TERMINATOR, "a.txt", day=2),
    ]
    store = RecordStore(spark, str(tmp_path))
    for index in order:
        store.merge(make_df(spark, [batches[index]], "alarm_files"))
    assert_rows_equal(
        store.read().select("file_name", "record_no", "file_id", "int_id"),
        [("a.txt", 1, 2, "2")],
    )


def test_older_message_does_not_overwrite_newer_state(spark, tmp_path):
    raised = alarm("1_706", 0, alarm_id=7, severity="1", received_at=at(0))
    cleared = alarm("1_706", 0, alarm_id=7, severity=None, received_at=at(5))
    store = AlarmStateStore(spark, str(tmp_path))
    for message in (cleared, raised, raised):
        store.merge(make_df(spark, [message, message], "alarms"))
    states_df = store.read().select(
        "msg_id", "received_at", "first_received_at", "severity"
    )
    assert_rows_equal(states_df, [(cleared["msg_id"], at(5), at(0), None)])


def test_late_alarm_updates_head_flags(spark, tmp_path):
    store = BucketStore(spark, str(tmp_path))
    initial_batch = alarm_series("1_706", [0, 1, 3, 4, 9], received_at=at(10))
    late_batch = alarm_series("1_706", [2, 4], received_at=at(20))
    store.merge(cleaned(spark, initial_batch))
    assert_rows_equal(
        store.read().filter("is_head").select("bucket"), [(0,), (3,), (9,)]
    )
    for batch in (late_batch, initial_batch):
        store.merge(cleaned(spark, batch))
    expected = [
        ("1_706", bucket, bucket in (0, 9), at(20 if bucket == 2 else 10))
        for bucket in (0, 1, 2, 3, 4, 9)
    ]
    assert_rows_equal(store.read(), expected)


def test_refresh_applies_changes_idempotently(spark, tmp_path):
    history = {
        f"{number}_706": spaced_buckets(
            200 * ((number - 1) // 2), 10 if number == 4 else 11
        )
        for number in range(1, 9)
    }
    store = LinkStore(spark, str(tmp_path))
    store.load(
        cleaned(
            spark,
            [
                message
                for ne, buckets in history.items()
                for message in alarm_series(ne, buckets)
            ],
        )
    )
    # 1_706 gains a head bucket, 4_706 enters the size band, and 6_706 leaves it because two runs merge.
    new_alarms_df = cleaned(
        spark,
        alarm_series("1_706", [100])
        + alarm_series("4_706", [250])
        + alarm_series("6_706", range(401, 405)),
    )

    expected_changes = [
        ("1_706", "2_706", "update", 1.0, 11 / 12),
        ("3_706", "4_706", "insert", None, 1.0),
        ("5_706", "6_706", "delete", 1.0, None),
    ]
    assert_rows_equal(store.refresh(new_alarms_df), expected_changes)
    versions = store.links.versions()
    assert store.refresh(new_alarms_df).isEmpty()
    assert store.links.versions() == versions
    assert_rows_equal(
        store.read(),
        [("1_706", "2_706", 11 / 12), ("3_706", "4_706", 1.0), ("7_706", "8_706", 1.0)],
    )


def test_recompute_overwrites_only_requested_date_partitions(spark, tmp_path):
    three_day_buckets = (
        spaced_buckets(0, 11) + spaced_buckets(144, 11) + spaced_buckets(288, 11)
    )
    store = DailyLinkStore(spark, str(tmp_path))
    store.recompute(
        cleaned(
            spark,
            alarm_series("1_706", three_day_buckets)
            + alarm_series("2_706", three_day_buckets),
        )
    )
    assert len(list(tmp_path.glob("*/event_date=2014-11-0[345]"))) == 3

    corrected_alarms = alarm_series("1_706", three_day_buckets) + alarm_series(
        "3_706", spaced_buckets(0, 11) + spaced_buckets(144, 11)
    )
    store.recompute(
        cleaned(spark, corrected_alarms), days=[date(2014, 11, 4), date(2014, 11, 5)]
    )
    assert_rows_equal(
        store.read(),
        [
            (date(2014, 11, 3), "1_706", "2_706", 1.0),
            (date(2014, 11, 4), "1_706", "3_706", 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("store", "write"),
    [(BucketStore, "merge"), (LinkStore, "load"), (DailyLinkStore, "recompute")],
)
def test_store_rejects_mismatched_settings(spark, tmp_path, store, write):
    alarms_df = cleaned(spark, [alarm("1_706", 60)])
    getattr(store(spark, str(tmp_path)), write)(alarms_df)
    with pytest.raises(FileExistsError, match="settings"):
        getattr(store(spark, str(tmp_path), HOURLY_SETTINGS), write)(alarms_df)


def test_store_assigns_buckets_using_configured_grid(spark, tmp_path):
    store = BucketStore(spark, str(tmp_path), HOURLY_SETTINGS)
    store.merge(cleaned(spark, [alarm("1_706", 60)]))
    assert_rows_equal(store.read().select("bucket"), [(10,)])


def test_incremental_expiry_recovers_from_interruption_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    paths = str(tmp_path / "store"), str(tmp_path / "archive")
    store = BucketStore(spark, paths[0])
    store.merge(
        cleaned(
            spark,
            alarm_series("1_706", [-3, 8, 9, 10, 11, 20]) + alarm_series("2_706", [5]),
        )
    )

    def fail_before_delete(table, rows, removed=False, upsert=KeyedTable.upsert):
        if table.path == paths[0]:
            raise InterruptedError
        upsert(table, rows, removed)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_before_delete)
        expire_buckets(spark, *paths, at(9))
    for _ in range(2):
        report_df = expire_buckets(spark, *paths, at(9, 1))
        assert_rows_equal(
            report_df, [("1_706", 3, 3, 3, 2, False), ("2_706", 1, 0, 1, 0, False)]
        )
    assert_rows_equal(
        store.read().select("bucket", "is_head"), [(10, True), (11, False), (20, True)]
    )
