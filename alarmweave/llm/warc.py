"""Write web pages as WARC archives, and read archives in parallel using boundary-chain verification.

Record boundaries are ambiguous: a payload can contain the same magic bytes, or even a nested archive. The only
guarantees are that a file starts with a record and that each record determines the offset of the next. The reader
therefore works in three steps:

1. Tasks scan byte ranges (*splits*) and emit every candidate record with the offset of its successor.
2. Pointer jumping finds the candidates that are reachable from the start of their file: first within each split,
   then across the splits of a file in a logarithmic number of joins.
3. Tasks read each split starting from its first verified record.

Only offsets are shuffled. Tasks access files through ``pyarrow.fs``, which supports mounted directories, HDFS and the
common object stores.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain
from urllib.parse import quote
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alarmweave import files
from alarmweave.llm.rows import text_or_empty
from alarmweave.llm.runtime import BATCH_BYTES, workspace
from alarmweave.llm.warc_format import (
    BLANK_LINE,
    WarcReader,
    WarcRecord,
    encode_record,
    escape_uri,
)
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.scratch import materialize, materialize_with_metrics, release

RECORD_SCHEMA = """
    file string, offset long, record_type string, record_id string, refers_to string, url string,
    headers map<string, string>, payload binary"""
# Custom header for the page ID, and the standard WARC profile URI for identical-payload revisits.
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to ``output_dir``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is a ``response``, and
    its duplicates are ``revisit`` records that reference it and omit the payload. Null html becomes an empty payload,
    a null url becomes ``about:blank``, and a null ID sorts last and has no ID header. Rows tied for the smallest ID
    are all responses. Other columns are ignored.

    Each task writes one archive to a hidden temporary file and then renames it, so retries are idempotent.
    The manifest (``file``, ``n_records``, ``n_bytes``) is written last, to ``_archives``, and returned.
    """
    spark = pages.sparkSession
    files.require_path_absent(spark, output_dir)
    output_dir = files.qualify_path(spark, output_dir)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_page_record(page, warc_date, gzip_level)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first := next(records, None):
            filename = f"part-{TaskContext.get().partitionId():06d}.warc" + (
                "" if gzip_level is None else ".gz"
            )
            yield _write_archive(output_dir, filename, chain([first], records))

    payload = text_or_empty("html").cast("binary")
    df = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    with workspace(spark):
        originals = materialize(
            df.groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("n_rows"))
            .where(F.col("n_rows") > 1)
        )
        is_revisit = (F.length("payload") >= min_revisit_bytes) & ~F.col(
            "page_id"
        ).eqNullSafe(F.col("original"))
        annotated = join_summary_with_salting(
            df, originals, "digest", spread=["page_id", "url"], how="left"
        ).select(
            "page_id",
            "url",
            "payload",
            "digest",
            F.when(is_revisit, F.col("original")).alias("original"),
        )
        manifest = materialize(
            annotated.mapInArrow(
                write_partition, "file string, n_records long, n_bytes long"
            )
        )
        manifest.coalesce(1).write.parquet(f"{output_dir}/_archives/list")
    return spark.read.schema(manifest.schema).parquet(f"{output_dir}/_archives/list")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read a WARC file or directory, uncompressed or gzipped per record, into a DataFrame with ``RECORD_SCHEMA``.

    ``headers`` has lowercase keys. ``payload`` is the content block, with HTTP headers stripped from HTTP messages.
    Empty files and directories produce no rows. If a file's record chain breaks before EOF, the job fails in
    ``strict`` mode; otherwise the file's output ends with a row whose ``record_type`` is ``damaged``.
    """
    with workspace(spark) as keep:
        listing = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
        split_starts = F.explode(
            F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
        )
        splits, metrics = materialize_with_metrics(
            listing.select(F.col("path").alias("file"), split_starts.alias("start")),
            n_splits=F.count("*"),
            last_start=F.max("start"),
        )
        n_tasks = max(
            1,
            min(
                metrics["n_splits"], int(spark.conf.get("spark.sql.shuffle.partitions"))
            ),
        )
        candidates = materialize(_scan_splits(splits.repartition(n_tasks), split_bytes))
        reachable = _find_split_entry_offsets(
            candidates, splits, n_hops=(metrics["last_start"] or 0) // split_bytes
        )
        entry_offsets = keep(reachable)

    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, offset in _iter_column_pairs(batches, "file", "offset"):
            rows, n_bytes = [], 0
            for row in _read_split(
                file, offset, (offset // split_bytes + 1) * split_bytes, strict
            ):
                rows.append(row)
                n_bytes += len(row.get("payload", b""))
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return entry_offsets.repartition(n_tasks).mapInArrow(read_partition, RECORD_SCHEMA)


def _scan_splits(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Return each candidate's ``offset``, ``successor`` and ``exit`` (its chain's first offset past the split)."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in _iter_column_pairs(batches, "file", "start"):
            with _open_input_file(file) as source:
                spans = list(WarcReader(source).candidates(start, start + split_bytes))
            offsets, successors = np.array(spans, np.int64).reshape(-1, 2).T
            chain_ends = successors[_find_chain_ends(offsets, successors)]
            exits = pa.array(chain_ends, mask=chain_ends < start + split_bytes)
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, len(spans)),
                    "offset": offsets,
                    "successor": successors,
                    "exit": exits,
                }
            )

    return splits.mapInArrow(
        scan_partition, "file string, offset long, successor long, exit long"
    )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of the last candidate in each candidate's chain, using pointer jumping."""
    pointers = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers


def _find_split_entry_offsets(
    candidates: DataFrame, splits: DataFrame, n_hops: int
) -> DataFrame:
    """Return the ``file`` and ``offset`` where a file's record chain enters each split, in at most ``n_hops`` hops."""
    reachable = splits.where(F.col("start") == 0).toDF("file", "offset")
    if not n_hops:
        return reachable
    exits = candidates.where(F.col("exit").isNotNull()).select("file", "offset", "exit")
    candidate_entries = reachable.union(exits.select("file", "exit")).distinct()
    jumps = materialize(exits.join(candidate_entries, ["file", "offset"], "left_semi"))
    # Each iteration doubles both the hops per jump and the number of verified hops.
    for remaining in reversed(range(n_hops.bit_length())):
        previous_dfs = (reachable, jumps)
        reachable = materialize(
            reachable.union(
                reachable.join(jumps, ["file", "offset"]).select("file", "exit")
            )
        )
        if remaining:
            next_jumps = jumps.toDF("file", "exit", "beyond")
            jumps = materialize(
                jumps.join(next_jumps, ["file", "exit"]).selectExpr(
                    "file", "offset", "beyond AS exit"
                )
            )
        release(*previous_dfs)
    return reachable


def _read_split(file: str, offset: int, stop: int, strict: bool) -> Iterator[dict]:
    with _open_input_file(file) as source:
        reader = WarcReader(source)
        while offset < min(stop, reader.size):
            record = reader.record_at(offset)
            if record is None:
                if strict:
                    raise ValueError(
                        f"no whole WARC record starts at byte {offset} of {file}"
                    )
                yield {"file": file, "offset": offset, "record_type": "damaged"}
                return
            yield {"file": file, "offset": offset, **_extract_record_fields(record)}
            offset = record.end


def _extract_record_fields(record: WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": record.block.partition(BLANK_LINE)[2] if is_http else record.block,
    }


def _encode_page_record(page: dict, warc_date: str, gzip_level: int | None) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": escape_uri(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(headers, http if is_revisit else http + payload, gzip_level)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID so that a revisit can reference a record written by another task."""
    return f"<urn:uuid:{UUID(bytes=sha256(f'{page_id} {digest}'.encode()).digest()[:16], version=5)}>"


def _write_archive(
    output_dir: str, filename: str, records: Iterator[bytes]
) -> pa.RecordBatch:
    fs, fs_path = _resolve_arrow_path(output_dir)
    fs.create_dir(fs_path)
    temp_path = f"{fs_path}/.{filename}.{uuid4().hex}"
    n_records = 0
    n_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        for record in records:
            n_records, n_bytes = n_records + 1, n_bytes + sink.write(record)
    # Don't overwrite another task attempt's file: the records are the same, but a reader may depend on their order.
    if fs.get_file_info(f"{fs_path}/{filename}").type == FileType.NotFound:
        fs.move(temp_path, f"{fs_path}/{filename}")
    else:
        fs.delete_file(temp_path)
    return pa.record_batch(
        {
            "file": [f"{output_dir}/{filename}"],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
        }
    )


def _iter_column_pairs(
    batches: Iterator[pa.RecordBatch], first_col: str, second_col: str
) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(batch[first_col].to_pylist(), batch[second_col].to_pylist())


def _open_input_file(file: str) -> pa.NativeFile:
    fs, fs_path = _resolve_arrow_path(file)
    return fs.open_input_file(fs_path)


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path for PyArrow by percent-encoding it and mapping ``s3a`` to ``s3``."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
