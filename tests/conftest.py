"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from alarmweave import scratch
from alarmweave.session import build_session
from tests.odd_network import write_edge_case_network

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "alarmweave-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST ended in this zone on 2014-11-02, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with about 26,000 alarms."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory combining the smallest sample tables with a hand-built network of edge cases."""
    return write_edge_case_network(
        tmp_path_factory.mktemp("odd_network"), f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    )


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so even tiny shuffles use all partitions, as on a cluster."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def lost_shuffles(spark: SparkSession, many_partitions: None) -> Iterator[None]:
    """Drop all shuffle map output up to three times, staying below Spark's limit on attempts per stage."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_map_outputs():
        for _ in range(3):
            if not stop_event.wait(0.7):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = Thread(target=drop_map_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def stored_tables(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, int]]:
    """Record the schema and row count of each materialized intermediate table."""
    tables = []

    def store_and_record(*args, store=scratch._store):
        table = store(*args)
        tables.append((table.schema.simpleString(), table.count()))
        return table

    monkeypatch.setattr(scratch, "_store", store_and_record)
    return tables


@pytest.fixture
def no_broadcasts_by_size(spark: SparkSession, many_partitions: None) -> Iterator[None]:
    """Disable automatic broadcasts so joins are planned as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
