"""Tests that incremental batches skip unrelated historical data and rescore only what changed."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from alarmweave.plans.exports import load_exports
from alarmweave.sources.tables import read_clean_alarms
from alarmweave.stores import links
from alarmweave.stores.alarm_states import AlarmStateStore
from alarmweave.stores.records import RecordStore
from alarmweave.streaming import pairs
from alarmweave.streaming.elements import AlarmRunsJob
from tests.builders import (
    add_table_file,
    alarm,
    make_arrow_table,
    cleaned,
    make_delivery,
    export_text,
    make_df,
    alarm_series,
    spaced_buckets,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows


class FooterOnlyParquet:
    """Temporarily corrupt the Parquet files under a directory so row reads fail while footers stay readable."""

    def __init__(self, folder: Path) -> None:
        self.contents = {
            path: path.read_bytes() for path in folder.rglob("part-*.parquet")
        }
        assert self.contents

    def __enter__(self) -> None:
        # Deliberately overwrite everything between the leading magic bytes and the footer.
        for path, content in self.contents.items():
            footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
            path.write_bytes(
                content[:4] + b"\xff" * (footer_start - 4) + content[footer_start:]
            )
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)

    def __exit__(self, *_: object) -> None:
        for path, content in self.contents.items():
            path.write_bytes(content)


@pytest.fixture
def rescored(monkeypatch):
    """Record the probe-side members of each set similarity join run for the link tables."""
    calls = []

    def spy_similar_pairs(sets, *args, original_fn=links.similar_pairs, **kwargs):
        calls.append([row[-3] for row in collect_sorted_rows(sets)])
        return original_fn(sets, *args, **kwargs)

    monkeypatch.setattr(links, "similar_pairs", spy_similar_pairs)
    monkeypatch.setattr(pairs, "similar_pairs", spy_similar_pairs)
    return calls


def test_merging_new_alarms_skips_older_alarm_states(spark, tmp_path):
    store = AlarmStateStore(spark, str(tmp_path))
    store.merge(make_df(spark, alarm_series("1_706", range(5)), "alarms"))
    with FooterOnlyParquet(tmp_path):
        store.merge(
            make_df(
                spark, [alarm("1_706", 9), alarm("1_706", 9, alarm_id=-1)], "alarms"
            )
        )
    assert store.read().count() == 7


def test_redelivery_skips_records_from_other_files(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    text = export_text(alarm_series("1_706", range(3)))
    store.merge(make_df(spark, [make_delivery(1, text, "old.txt")], "alarm_files"))
    with FooterOnlyParquet(tmp_path / "records"):
        for file_id in (2, 3):
            store.merge(
                make_df(spark, [make_delivery(file_id, text, "new.txt")], "alarm_files")
            )
    assert_rows_equal(store.table.read().groupBy("file_id").count(), [(1, 3), (3, 3)])


def test_load_skips_files_from_previous_loads(spark, tmp_path):
    text = export_text(alarm_series("1_706", range(3))) + "cut"
    load_exports(make_df(spark, [make_delivery(1, text)], "alarm_files"), str(tmp_path))
    with FooterOnlyParquet(tmp_path):
        for _ in range(2):
            loaded_df = load_exports(
                make_df(spark, [make_delivery(2, text)], "alarm_files"), str(tmp_path)
            )
    assert loaded_df.count() == 6


def test_batch_skips_other_days_but_extends_run_ending_at_midnight(spark, tmp_path):
    job = AlarmRunsJob(spark, str(tmp_path))
    job.apply(cleaned(spark, alarm_series("1_706", [3, 4])))
    with FooterOnlyParquet(tmp_path):
        job.apply(cleaned(spark, alarm_series("1_706", [1007, 1152])))
        job.apply(cleaned(spark, alarm_series("1_706", [-9000, 1008, 1151])))
    assert_rows_equal(
        job.read().select("head_bucket", "last_bucket"),
        [(-9000, -9000), (3, 4), (1007, 1008), (1151, 1152)],
    )


def test_daily_recompute_skips_alarms_from_other_days(spark, tmp_path):
    add_table_file(
        tmp_path,
        "alarms",
        make_arrow_table(alarm_series("1_706", spaced_buckets(0, 11)), "alarms"),
    )
    store = links.DailyLinkStore(spark, str(tmp_path / "daily"))
    with FooterOnlyParquet(tmp_path):
        second_day_alarms = alarm_series("1_7", spaced_buckets(144, 11)) + alarm_series(
            "2_7", spaced_buckets(144, 11)
        )
        add_table_file(
            tmp_path, "alarms", make_arrow_table(second_day_alarms, "alarms")
        )
        store.recompute(
            read_clean_alarms(spark, str(tmp_path)), days=[date(2014, 11, 4)]
        )
    assert_rows_equal(store.read(), [(date(2014, 11, 4), "1_7", "2_7", 1.0)])


def test_refresh_skips_unrelated_links_and_elements_with_unchanged_run_heads(
    spark, tmp_path, rescored
):
    store = links.LinkStore(spark, str(tmp_path))
    store.load(
        cleaned(
            spark,
            alarm_series("1_7", spaced_buckets(0, 11))
            + alarm_series("2_7", spaced_buckets(0, 11)),
        )
    )
    with FooterOnlyParquet(tmp_path / "links"):
        store.refresh(
            cleaned(
                spark,
                alarm_series("1_7", [1]) + alarm_series("3_7", spaced_buckets(0, 11)),
            )
        )
    assert rescored[-1] == ["3_7"]
    assert store.read().count() == 3


def test_equipment_job_rescores_only_changed_members_including_on_replay(
    spark, tmp_path, rescored, monkeypatch
):
    job = pairs.EquipmentAssociationJob(spark, str(tmp_path))
    job.apply(
        cleaned(
            spark,
            [
                message
                for i in range(3)
                for message in alarm_series(f"{i}_7", spaced_buckets(0, 11))
            ],
        )
    )
    batch_df = cleaned(spark, alarm_series("0_7", [100]) + alarm_series("1_7", [0, 1]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(pairs.BucketSetStore, "commit", None)
        job.apply(batch_df)
    job.apply(batch_df)
    assert rescored[1:] == [["0"], ["0"]]
    assert_rows_equal(
        job.read(),
        [
            ("1", a, b, 11 / 12 if "0" in a + b else 1.0)
            for a in "012"
            for b in "012"
            if a != b
        ],
    )
