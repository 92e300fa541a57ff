"""Tests for reading, validating and loading text exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alarmweave import ExportLayout
from alarmweave.operators.validation import MalformedExportError
from alarmweave.plans.exports import load_exports, quarantine
from alarmweave.sources.exports import (
    explode_records,
    read_exports,
    unpack_deliveries,
    with_fields,
)
from alarmweave.sources.tables import read_table
from tests.builders import (
    TERMINATOR,
    alarm,
    make_delivery,
    export_text,
    make_df,
    record,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows


def list_subdirectories(path):
    return sorted(child.name for child in path.iterdir() if child.is_dir())


def test_text_files_are_split_only_on_record_terminator(spark, tmp_path):
    # Synthetic records that exercise parsing edge cases.
    records = [
        "two\nlines",
        "trailing_|_|",
        "ends in a backslash \\",
        "almost \\ | the end",
        "告警",
        "unterminated",
    ]
    (tmp_path / "export.txt").write_text(
        TERMINATOR + (TERMINATOR * 2).join(records), encoding="utf-8"
    )
    assert_rows_equal(read_exports(spark, str(tmp_path)), [(text,) for text in records])


def test_no_records_are_lost_across_input_splits(spark, tmp_path):
    messages = [alarm("1_706", bucket) for bucket in range(200)]
    (tmp_path / "export.txt").write_text(export_text(messages))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4099)
    records_df = read_exports(session, str(tmp_path))
    assert records_df.rdd.getNumPartitions() > 10
    assert_rows_equal(records_df, [(record(message),) for message in messages])


def test_unpacked_records_match_archive(spark, odd_dir):
    archived_df = explode_records(read_table(spark, odd_dir, "alarm_files")).select(
        "record"
    )
    assert collect_sorted_rows(
        read_exports(spark, unpack_deliveries(spark, odd_dir))
    ) == collect_sorted_rows(archived_df)


def test_empty_and_missing_fields_match_str_split(spark):
    layout = ExportLayout(positions={"first": 0, "second": 1, "fifth": 4})
    texts = [
        "a",
        "a_|",
        "_|_|_|_|",
        "é_|告警_|_|x_|🔥_|z",
        "__||_||_|_|_",
        "a_|b_|c_|d",
    ]
    fields_df = with_fields(
        make_df(spark, [(text,) for text in texts], "record string"),
        layout.positions,
        layout,
    )
    padded_fields = {text: text.split("_|") + [None] * 5 for text in texts}
    assert_rows_equal(
        fields_df,
        [(text, parts[0], parts[1], parts[4]) for text, parts in padded_fields.items()],
    )


@pytest.fixture
def deliveries(spark):
    messages = [
        alarm("1_706", 0),
        alarm("1E9_706", 144),
        alarm("1_706", 0, event_time="2014-11-31 00:00:00"),
    ]
    rows = [
        make_delivery(1, export_text(messages) + "cut_|short"),
        make_delivery(2, export_text([alarm("2_150111", 288)])),
    ]
    return make_df(spark, rows, "alarm_files")


def test_quarantine_is_partitioned_by_reason(deliveries, tmp_path):
    rejected_df = quarantine(deliveries, str(tmp_path / "out"))
    expected = [
        (1, 2, "mangled_id"),
        (1, 3, "invalid_time"),
        (1, 4, "too_short"),
        (2, 1, "excluded_class"),
    ]
    assert_rows_equal(rejected_df.drop("record_text"), expected)
    assert list_subdirectories(tmp_path / "out") == sorted(
        f"reason={reason}" for *_, reason in expected
    )


def test_strict_quarantine_fails_on_malformed_records_only(deliveries, tmp_path):
    with pytest.raises(MalformedExportError):
        quarantine(deliveries, str(tmp_path / "both"), strict=True)
    assert (
        quarantine(
            deliveries.filter(F.col("file_id") == 2),
            str(tmp_path / "second"),
            strict=True,
        ).count()
        == 1
    )


def test_reload_adds_only_new_records(spark, deliveries, tmp_path):
    assert (
        load_exports(deliveries.filter(F.col("file_id") == 1), str(tmp_path)).count()
        == 2
    )
    for _ in range(2):
        assert_rows_equal(
            load_exports(deliveries, str(tmp_path)).select("file_id", "record_no"),
            [(1, 1), (1, 2), (2, 1)],
        )
    assert list_subdirectories(tmp_path / "alarms") == [
        f"event_date=2014-11-0{day}" for day in (3, 4, 5)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected_df.count() == 2
    assert (
        rejected_df.filter(F.col("reason") == "too_short").first().record_text
        == "cut_|short"
    )


def test_load_fails_on_record_count_mismatch(spark, deliveries, tmp_path):
    load_exports(deliveries, str(tmp_path))
    truncated_df = make_df(
        spark, [make_delivery(1, export_text([alarm("1_706", 0)]))], "alarm_files"
    )
    with pytest.raises(RuntimeError, match="read 1 records"):
        load_exports(truncated_df, str(tmp_path))
