"""Test that streaming results match batch results despite out-of-order data, restarts and replays."""

from __future__ import annotations

import os
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from alarmweave import BucketGrid, Settings
from alarmweave.sources.tables import read_table, stream_table
from alarmweave.streaming import streaming_sql
from alarmweave.streaming.activity import BucketActivityJob, StormAlertJob
from alarmweave.streaming.elements import AlarmRunsJob, SlotCodesJob
from alarmweave.streaming.ingest import AlarmDeduplicationJob, ExportIngestJob
from alarmweave.streaming.matches import LowHighMatchJob
from alarmweave.streaming.pairs import EquipmentAssociationJob
from alarmweave.streaming.watchlist import WatchlistHitsJob
from tests.builders import (
    add_table_file,
    alarm,
    make_arrow_table,
    make_delivery,
    export_text,
    alarm_series,
    spaced_buckets,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

STATEMENTS = {
    AlarmDeduplicationJob: streaming_sql.STREAM_ALARM_DEDUPE,
    BucketActivityJob: streaming_sql.STREAM_BUCKET_ACTIVITY,
    StormAlertJob: streaming_sql.STREAM_STORM_ALERTS,
    AlarmRunsJob: streaming_sql.STREAM_ALARM_RUNS,
    SlotCodesJob: streaming_sql.STREAM_SLOT_CODES,
    EquipmentAssociationJob: streaming_sql.STREAM_EQUIPMENT_ASSOCIATION,
    LowHighMatchJob: streaming_sql.STREAM_LOW_HIGH_MATCHES,
    WatchlistHitsJob: streaming_sql.STREAM_WATCHLIST_HITS,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends source rows, starts or resumes the job, and returns its result."""

    def append_and_run(job_factory, rows, table="alarms"):
        add_table_file(tmp_path, table, make_arrow_table(rows, table))
        return job_factory(spark, str(tmp_path / "job")).catch_up(
            stream_table(spark, str(tmp_path), table)
        )

    return append_and_run


@pytest.mark.parametrize("job_type", STATEMENTS)
def test_result_matches_sql_after_each_out_of_order_batch(
    spark, odd_dir, tmp_path, deliver, job_type
):
    messages = pq.read_table(f"{odd_dir}/alarms.parquet").to_pylist()
    Random(5).shuffle(messages)
    add_table_file(
        tmp_path, "pair_requests", pq.read_table(f"{odd_dir}/pair_requests.parquet")
    )
    job_factory = job_type
    if job_type is WatchlistHitsJob:
        job_factory = partial(
            WatchlistHitsJob, requests=read_table(spark, odd_dir, "pair_requests")
        )
    late_count = len(messages) // 4
    for batch in (messages[late_count:], messages[: late_count + 100]):
        assert_matches_sql(
            deliver(job_factory, batch), STATEMENTS[job_type], str(tmp_path)
        )


def test_replaying_uncommitted_batch_is_idempotent(deliver):
    class FailAfterWriteJob(BucketActivityJob):
        def apply(self, batch_df):
            super().apply(batch_df)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        deliver(FailAfterWriteJob, alarm_series("1_706", [0, 0]))
    assert_rows_equal(
        deliver(BucketActivityJob, alarm_series("2_706", [0])).select(
            "n_messages", "n_elements"
        ),
        [(3, 2)],
    )


def test_ingest_removes_duplicates_and_quarantines_malformed_records(
    spark, tmp_path, deliver
):
    first, second, third = alarm_series("1_706", [0, 1, 2])
    excluded_alarm = alarm("1E9_706", 0)
    missing_time_alarm = alarm("1_706", 0, event_time="")
    deliver(
        ExportIngestJob,
        [make_delivery(1, export_text([first, first, second, excluded_alarm]) + "cut")],
        "alarm_files",
    )
    valid_df = deliver(
        ExportIngestJob,
        [make_delivery(2, export_text([second, third, missing_time_alarm]) + "cut")],
        "alarm_files",
    )
    assert_rows_equal(
        valid_df.select("event_time"),
        [(message["event_time"],) for message in (first, second, third)],
    )
    quarantined_df = ExportIngestJob(spark, str(tmp_path / "job")).read_set_aside()
    assert_rows_equal(
        quarantined_df.select("reason"), [("too_short",), ("time_length",)]
    )


def test_stream_rejects_restart_with_mismatched_settings(deliver):
    deliver(AlarmRunsJob, alarm_series("1_706", [60]))
    with pytest.raises(FileExistsError, match="other settings"):
        deliver(
            partial(AlarmRunsJob, settings=Settings(grid=BucketGrid(minutes=60))),
            alarm_series("1_706", [60]),
        )


def test_late_alarms_retract_storm_alert(deliver):
    assert_rows_equal(
        deliver(StormAlertJob, [alarm(f"{number}_706", 10) for number in range(5)]),
        [("north", 10, 5, 0)],
    )
    assert deliver(StormAlertJob, alarm_series("9_706", [4, 5, 6, 7, 8])).isEmpty()


def test_pair_is_retracted_when_merged_runs_drop_element_below_size_band(deliver):
    pair_alarms = alarm_series("1_706", spaced_buckets(0, 11)) + alarm_series(
        "2_706", spaced_buckets(0, 11)
    )
    assert deliver(EquipmentAssociationJob, pair_alarms).count() == 2
    assert deliver(
        EquipmentAssociationJob, alarm_series("2_706", [1, 2, 3, 4])
    ).isEmpty()


def test_closer_alarm_in_previous_bucket_updates_match(deliver):
    earlier_low = alarm("1_706", 0, 30)
    high_alarm = alarm("2_10011", 1, 30)
    later_low = alarm("3_706", 0, 599)
    assert_rows_equal(
        deliver(LowHighMatchJob, [earlier_low, high_alarm]).select(
            "prior_ne", "gap_seconds"
        ),
        [("1_706", 600)],
    )
    assert_rows_equal(
        deliver(LowHighMatchJob, [later_low]).select("prior_ne", "gap_seconds"),
        [("3_706", 31)],
    )


def test_running_stream_processes_new_files_with_old_modification_times(
    spark, tmp_path
):
    add_table_file(
        tmp_path, "alarms", make_arrow_table(alarm_series("1_706", [1, 3]), "alarms")
    )
    job = AlarmRunsJob(spark, str(tmp_path / "job"))
    query = job.start(stream_table(spark, str(tmp_path), "alarms"), every="1 second")
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        late_file = tmp_path / "late.parquet"
        pq.write_table(
            make_arrow_table(alarm_series("1_706", [2]), "alarms"), late_file
        )
        os.utime(late_file, (10**9, 10**9))
        late_file.rename(tmp_path / "alarms.parquet" / late_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read().select("head_bucket", "last_bucket"), [(1, 3)])
