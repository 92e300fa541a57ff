"""Builders for small test inputs. All alarms, elements and files they produce are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from alarmweave.operators.cleaning import clean_alarms
from alarmweave.settings import FIELD_POSITIONS
from alarmweave.sources.tables import SCHEMAS

TERMINATOR = "\\ |\n"
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
}

Row = dict[str, Any]
_id_counter = count(1)


def at(bucket: int, second: float = 0) -> datetime:
    """Return the timestamp ``second`` seconds into a ten-minute bucket."""
    return datetime(2014, 11, 3) + timedelta(minutes=10 * bucket, seconds=second)


def alarm(ne: str, bucket: int, second: int = 0, **overrides: Any) -> Row:
    """Build an alarm message for the element ``ne``, such as ``12_706``."""
    int_id, _, object_class = ne.rpartition("_")
    msg_id = next(_id_counter)
    return {
        "msg_id": msg_id,
        "alarm_id": msg_id,
        "received_at": at(bucket, second + 5),
        "int_id": int_id,
        "object_class": object_class,
        "event_time": str(at(bucket, second)),
        "standard_alarm_id": "500",
        "eqp_id": "1",
        "eqp_object_class": "300",
        "district": "north",
    } | overrides


def alarm_series(
    ne: str, buckets: Iterable[int], second: int = 0, **overrides: Any
) -> list[Row]:
    return [alarm(ne, bucket, second, **overrides) for bucket in buckets]


def spaced_buckets(first_bucket: int, n_heads: int) -> list[int]:
    """Return buckets far enough apart for each to be a run head."""
    return list(range(first_bucket, first_bucket + 5 * n_heads, 5))


def record(message: Row, n_fields: int = 180) -> str:
    """Serialize a message as an export record, without the terminator."""
    fields = [""] * 180
    fields[0] = str(message["msg_id"])
    for name, position in FIELD_POSITIONS.items():
        fields[position] = message.get(name) or ""
    return "_|".join(fields[:n_fields])


def export_text(messages: Iterable[Row]) -> str:
    return "".join(record(message) + TERMINATOR for message in messages)


def make_delivery(
    file_id: int, content: str | None, file_name: str | None = None, day: int = 0
) -> Row:
    return {
        "file_id": file_id,
        "file_name": file_name or f"export_{file_id}.txt",
        "export_date": at(0).date(),
        "delivered_at": at(144 * (day + 1)),
        "content": content,
    }


def make_arrow_table(rows: Iterable[Row | tuple], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or a DDL string such as ``"ne string, bucket int"``."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(","))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark: SparkSession, rows: Iterable[Row | tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def cleaned(spark: SparkSession, messages: Iterable[Row]) -> DataFrame:
    return clean_alarms(make_df(spark, messages, "alarms"))


def make_head_set_df(spark: SparkSession, head_sets: dict[str, set[int]]) -> DataFrame:
    rows = [(ne, sorted(heads), len(heads)) for ne, heads in head_sets.items()]
    return make_df(spark, rows, "ne string, heads array<int>, n_heads int")


def add_table_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append one Parquet part file to the table ``table_name`` in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{next(_id_counter):09}.parquet")
