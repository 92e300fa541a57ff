"""End-to-end tests for the export jobs, from input text files to output directories."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from alarmweave import BucketGrid, LinkRule, Settings
from alarmweave.cli import main
from alarmweave.jobs import all_jobs
from alarmweave.jobs.equipment_association import EquipmentAssociation
from alarmweave.jobs.low_high_association import LowHighAssociation
from alarmweave.jobs.ne_association import NeAssociation
from alarmweave.jobs.slot_codes import SlotCodes
from alarmweave.operators.validation import MalformedExportError
from alarmweave.sinks.folders import read_partitioned_json
from tests.builders import (
    TERMINATOR,
    add_table_file,
    alarm,
    make_arrow_table,
    at,
    export_text,
    alarm_series,
    spaced_buckets,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

BUCKETS_PER_YEAR = 365 * 144


@pytest.fixture
def exports(tmp_path) -> str:
    messages = [
        *alarm_series(
            "12_706", spaced_buckets(0, 16), eqp_id="2/7", alarm_text="two\nlines"
        ),
        *alarm_series("9_10011", spaced_buckets(0, 13), eqp_id="2/7", title="告警"),
        *alarm_series("5_706", spaced_buckets(1000, 11), eqp_id=""),
        *alarm_series("6_201", spaced_buckets(1000, 11), eqp_id=""),
        alarm("1E9_706", 0),
        alarm("3_150111", 0),
        alarm("4_706", 0, event_time="yesterday"),
    ]
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "first.txt").write_text(
        export_text(messages[:20]) + "cut_|short", encoding="utf-8"
    )
    (export_dir / "second.txt").write_text(
        export_text(messages[20:]).removesuffix(TERMINATOR), encoding="utf-8"
    )
    return str(export_dir)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def list_result_directories(output_dir) -> list[str]:
    return sorted(
        child.name for child in (output_dir / "results").iterdir() if child.is_dir()
    )


def test_ne_association_writes_records_partitioned_by_element(spark, exports, output):
    result = NeAssociation().run(spark, exports, str(output))

    expected_counts = {
        "raw": 55,
        "malformed": 2,
        "clean": 51,
        "kept": 51,
        "pairs": 2,
        "enriched_pairs": 2,
    }
    assert (
        result.counts
        == json.loads((output / "counts.json").read_text())
        == expected_counts
    )
    assert list_result_directories(output) == ["ne=6_201", "ne=9_10011"]
    (part_file,) = (output / "results" / "ne=9_10011").glob("part-*")
    records = [
        json.loads(line) for line in part_file.read_text(encoding="utf-8").splitlines()
    ]
    assert len(records) == 13
    assert all(
        "ne" not in record and record["coef"] == 13 / 16 and record["title"] == "告警"
        for record in records
    )
    assert_rows_equal(
        spark.read.json(str(output / "rejected")).select("reason"),
        [("invalid_time",), ("too_short",)],
    )


def test_equipment_job_handles_empty_ids_and_slashes_in_partition_values(
    spark, exports, output
):
    result = EquipmentAssociation(sink_partitions=5).run(spark, exports, str(output))

    assert list_result_directories(output) == [
        "eqp_id=2%2F7",
        "eqp_id=__HIVE_DEFAULT_PARTITION__",
    ]
    written_df = read_partitioned_json(
        spark, str(output / "results"), "eqp_id", result.rows.schema
    )
    assert_rows_equal(
        written_df,
        [("2/7", "12", "9", 13 / 16), ("", "5", "6", 1.0), ("", "6", "5", 1.0)],
    )


def test_low_high_job_counts_clean_records_of_all_classes(spark, exports, output):
    result = LowHighAssociation().run(spark, exports, str(output))

    assert (result.counts["clean"], result.counts["kept"]) == (51, 40)
    assert list_result_directories(output) == ["label=2%2F7_300+10011+706"]
    assert collect_sorted_rows(
        read_partitioned_json(
            spark, str(output / "results"), "label", result.rows.schema
        )
    ) == collect_sorted_rows(result.rows)


def test_day_of_year_buckets_collide_across_years(spark, tmp_path, output):
    path = tmp_path / "two_years.txt"
    path.write_text(
        export_text(
            alarm_series("1_706", spaced_buckets(0, 11))
            + alarm_series("2_706", spaced_buckets(BUCKETS_PER_YEAR, 11))
        )
    )
    job = EquipmentAssociation(settings=Settings(grid=BucketGrid(day_of_year=True)))
    assert job.run(spark, str(path), str(output)).rows.count() == 2


def test_existing_output_directory_raises_and_is_not_modified(spark, exports, output):
    output.mkdir()
    with pytest.raises(FileExistsError):
        NeAssociation().run(spark, exports, str(output))
    assert not any(output.iterdir())


def test_strict_mode_fails_before_writing(spark, exports, output):
    with pytest.raises(MalformedExportError, match="2 malformed"):
        NeAssociation(strict=True).run(spark, exports, str(output))
    assert not output.exists()


def test_interrupted_run_resumes_from_unfinished_job(
    spark, exports, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    jobs = [SlotCodes(), EquipmentAssociation()]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(EquipmentAssociation, "compute", raise_interrupted)
        all_jobs.run_resumable(spark, jobs, exports, str(output))
    assert [entry.name for entry in (output / "manifest").glob("*.json")] == [
        "ne_slot_codes.json"
    ]
    assert not list((output / "equipment_association").glob("*/counts.json"))

    monkeypatch.setattr(SlotCodes, "compute", raise_interrupted)
    manifest = all_jobs.run_resumable(spark, jobs, exports, str(output))
    assert_rows_equal(
        manifest, [("ne_slot_codes", 55, 54, 7), ("equipment_association", 55, 51, 4)]
    )
    assert (
        len(list_result_directories(output / "equipment_association" / "attempt-0002"))
        == 2
    )


def test_result_missing_from_manifest_is_registered_without_recomputing(
    spark, exports, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(all_jobs, "_enter_in_manifest", None)
        all_jobs.run_resumable(spark, [SlotCodes()], exports, str(output))

    monkeypatch.setattr(all_jobs, "stage_exports", None)
    assert_rows_equal(
        all_jobs.run_resumable(spark, [SlotCodes()], exports, str(output)),
        [("ne_slot_codes", 55, 54, 7)],
    )
    reconfigured_job = SlotCodes(settings=Settings(rule=LinkRule(threshold=0.5)))
    with pytest.raises(FileExistsError, match="other settings"):
        all_jobs.run_resumable(spark, [reconfigured_job], exports, str(output))


def test_partially_written_job_is_rerun_and_changed_inputs_are_rejected(
    spark, exports, output
):
    # Simulate an interrupted run: the results directory exists, but the counts file (written last) does not.
    (output / "ne_slot_codes" / "attempt-0001" / "results").mkdir(parents=True)
    assert_rows_equal(
        all_jobs.run_resumable(spark, [SlotCodes()], exports, str(output)),
        [("ne_slot_codes", 55, 54, 7)],
    )
    entry = json.loads((output / "manifest" / "ne_slot_codes.json").read_text())
    assert entry["folder"] == "ne_slot_codes/attempt-0002"

    Path(exports, "third.txt").write_text(export_text([alarm("1_706", 0)]))
    with pytest.raises(FileExistsError, match="other input files"):
        all_jobs.run_resumable(
            spark, [SlotCodes(), EquipmentAssociation()], exports, str(output)
        )
    assert not (output / "equipment_association").exists()


def test_cli_filters_to_single_element(spark, exports, output, capsys):
    main(["slot-codes", exports, str(output), "--element", "4_706"])
    assert json.loads(capsys.readouterr().out)["kept"] == 1
    assert_rows_equal(
        spark.read.parquet(str(output / "results")), [("4_706", "yesterda0", "500")]
    )


def test_cli_writes_code_series_with_custom_bucket_size(spark, exports, output):
    main(
        [
            "bucket-codes",
            exports,
            str(output),
            "--element",
            "12_706",
            "--bucket-minutes",
            "720",
        ]
    )
    expected = [("12_706", at(0), "500", 1), ("12_706", at(72), "500", 1)]
    assert_rows_equal(spark.read.parquet(str(output / "results")), expected)


def test_cli_passes_settings_to_job(spark, exports, output):
    main(["equipment-association", exports, str(output), "--threshold", "0.9"])
    assert list_result_directories(output) == ["eqp_id=__HIVE_DEFAULT_PARTITION__"]
    with pytest.raises(SystemExit, match="1"):
        main(["equipment-association", exports, str(output)])


def test_cli_writes_pair_timelines(spark, exports, output, tmp_path):
    add_table_file(
        tmp_path,
        "requests",
        make_arrow_table([(1, "12_706", "3_150111", at(-1))], "pair_requests"),
    )
    main(["pair-timeline", str(tmp_path / "requests.parquet"), exports, str(output)])
    timeline = collect_sorted_rows(spark.read.parquet(str(output / "results")))
    assert len(timeline) == 144
    assert timeline[:2] == [(1, 1, at(0), "500", "500"), (1, 2, at(1), None, None)]
