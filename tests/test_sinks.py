"""Test that sinks round-trip data unchanged and that failed writes are never visible to readers."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from alarmweave.plans.elements import read_dictionary_entries, write_dictionary
from alarmweave.sinks.folders import (
    read_partitioned_json,
    read_text,
    write_partitioned_json,
    write_text,
)
from alarmweave.sinks.keyed_table import KeyedTable
from tests.builders import cleaned, make_df, alarm_series
from tests.comparing import assert_rows_equal

SCHEMA = "owner string, item int, value string"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["owner", "item"], fold_after=3
    )


def test_upsert_keeps_latest_row_per_key_and_preserves_earlier_snapshots(spark, table):
    assert table.read().isEmpty()
    table.upsert(make_df(spark, [("a", 1, "old"), ("a", 2, "kept")], SCHEMA))
    snapshot_df = table.read()
    table.upsert(make_df(spark, [("a", 1, None)], SCHEMA))
    assert_rows_equal(table.read(), [("a", 1, None), ("a", 2, "kept")])
    assert_rows_equal(snapshot_df, [("a", 1, "old"), ("a", 2, "kept")])


def test_replace_deletes_only_within_scope_and_is_idempotent(spark, table):
    table.upsert(make_df(spark, [("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x")], SCHEMA))
    for _ in range(2):
        table.replace(
            make_df(spark, [("a",)], "owner string"),
            make_df(spark, [("a", 2, None), ("a", 3, "y")], SCHEMA),
        )
    assert_rows_equal(table.read(), [("a", 2, None), ("a", 3, "y"), ("b", 1, "x")])
    assert len(table.versions()) == 2


def test_failed_upsert_is_not_visible_to_readers(spark, table):
    input_df = make_df(spark, [("a", item, "x") for item in range(8)], SCHEMA)
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.upsert(
            input_df.repartition(4).withColumn(
                "value", F.when(F.col("item") == 7, F.raise_error("disk full"))
            )
        )
    table.upsert(make_df(spark, [("b", 1, "x")], SCHEMA))
    assert_rows_equal(table.read(), [("b", 1, "x")])


def test_compaction_does_not_restore_deleted_rows(spark, table):
    for item in range(13):
        table.upsert(
            make_df(spark, [("a", item, "x"), ("a", item - 2, "x")], SCHEMA),
            removed=F.col("item") < item,
        )
    assert [version.level for version in table.versions()] == [2, 1, 0]
    assert len(table.obsolete_folders()) == 15
    assert_rows_equal(table.read(), [("a", 11, "x"), ("a", 12, "x")])


def test_read_prunes_non_matching_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["item"],
        periods={"decade": F.floor(F.col("item") / 10)},
    )
    table.upsert(
        make_df(spark, [("a", item, "x") for item in (-1, 11, 12, 25)], SCHEMA)
    )
    # Corrupt this file on purpose so the read fails unless its partition is pruned.
    next(tmp_path.glob("*/decade=2/part-*")).write_text("not Parquet")
    assert_rows_equal(
        table.read(make_df(spark, [(-1,), (11,)], "item int")),
        [("a", -1, "x"), ("a", 11, "x")],
    )
    assert table.read(make_df(spark, [], "item int")).isEmpty()


def test_only_hot_keys_are_split_across_multiple_files(spark, tmp_path):
    rows = [("hot", 0, "same")] * 300 + [("007", item, "x") for item in range(20)]
    written_df = write_partitioned_json(
        make_df(spark, rows, SCHEMA), str(tmp_path / "out"), "owner", rows_per_file=50
    )
    assert len(list((tmp_path / "out" / "owner=hot").glob("part-*"))) == 8
    assert len(list((tmp_path / "out" / "owner=007").glob("part-*"))) == 1
    assert_rows_equal(
        read_partitioned_json(spark, str(tmp_path / "out"), "owner", written_df.schema),
        rows,
    )


def test_mounted_filesystem_output_matches_spark_writer_without_checksum_files(
    spark, tmp_path
):
    keys = [
        None,
        "",
        "告警",
        "..",
        "a%2Fb",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    values = [None, "two\nlines", '告警 "x"']
    rows = [(key, item, value) for key in keys for item, value in enumerate(values)]
    input_df = make_df(
        spark, rows + [("long", item, "x") for item in range(25_000)], SCHEMA
    )
    actual_dir = tmp_path / "with space %20" / "out"
    expected_dir = tmp_path / "plain"
    write_partitioned_json(input_df, str(actual_dir), "owner", partitions=2)
    input_df.write.partitionBy("owner").json(str(expected_dir))

    def read_partition_lines(directory):
        part_files = directory.glob("*/part-*")
        return sorted(
            (part_file.parent.name, line)
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        )

    assert read_partition_lines(actual_dir) == read_partition_lines(expected_dir)
    assert (
        len(list(actual_dir.glob("*/*")))
        == len(list(actual_dir.glob("*/part-*")))
        == len([*keys, "long"])
    )
    assert list(actual_dir.parent.iterdir()) == [actual_dir]
    with pytest.raises(FileExistsError):
        write_partitioned_json(input_df, str(actual_dir), "owner")


def test_text_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [
        (" 6_706", 1, "706 "),
        ("tab\there", 2, 'say "x"'),
        ("two\nlines", 3, "告警"),
        ("#1", 4, "back\\slash"),
    ]
    rows.insert(0, ("\ufeffmarked", 0, "carriage\rreturns\r\n"))
    input_df = make_df(spark, rows, SCHEMA)
    write_text(input_df, str(tmp_path / "out"))
    assert_rows_equal(read_text(spark, str(tmp_path / "out"), input_df.schema), rows)


def test_dictionary_lookup_reads_one_shard(spark, tmp_path, capsys):
    path = str(tmp_path / "dictionary")
    write_dictionary(
        cleaned(spark, alarm_series("1_706", [9, 3]) + alarm_series("2_706", [4])), path
    )
    entries_df = read_dictionary_entries(spark, path, "1_706")
    assert_rows_equal(
        entries_df.select("entry_no", "event_time"),
        [(1, "2014-11-03 00:30:00"), (2, "2014-11-03 01:30:00")],
    )
    entries_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(shard" in capsys.readouterr().out
