"""Tests for the storage location and cleanup of intermediate tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from alarmweave.operators.graph import page_rank
from alarmweave.scratch import (
    materialize,
    release,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file:"))


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert (
        Path(get_shared_folder(spark).removeprefix("file:"))
        in get_first_input_file(materialize(spark.range(3))).parents
    )


def test_scratch_scope_deletes_only_tables_materialized_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(outer_df))
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert materialize(outer_df).count() == 3


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(spark.range(3))
    release(source_df, materialized_df)
    assert (
        get_first_input_file(source_df).exists()
        and not get_first_input_file(materialized_df).exists()
    )


def test_page_rank_cleans_up_earlier_iterations(spark):
    with scratch_scope(spark):
        page_rank(
            spark.range(3).selectExpr("id as source", "id + 1 as target"),
            passes=6,
            damping=0.85,
        )
        assert (
            len(
                list(
                    Path(
                        new_scratch_path(spark, "any").removeprefix("file:")
                    ).parent.iterdir()
                )
            )
            == 2
        )


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_must_be_configured_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))
