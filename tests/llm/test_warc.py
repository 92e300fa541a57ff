"""Tests that WARC archives round-trip at any split size and that records embedded in payloads are not emitted."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from alarmweave.llm.queries import archived_pages
from alarmweave.llm.queries_sql import ARCHIVED_PAGES
from alarmweave.llm.warc import read_warc, write_warc
from alarmweave.llm.warc_format import encode_record
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import documents, generate_text, run_duckdb_query

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)


def resource(
    block: bytes, gzip_level: int | None = None, url: str = "urn:real"
) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Target-URI": url}, block, gzip_level
    )


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes"), [(None, 150), (0, 331), (None, 1 << 20)]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, gzip_level, split_bytes):
    # Embed fake records. Gzip level 0 stores them uncompressed; the truncated one ends where its enclosing record does.
    fake_record = resource(b"forged " * 9, gzip_level, "urn:forged")
    unterminated_record = b"WARC/1.1\r\nContent-Length: 9999999\r\n\r\n"
    blocks = [
        b"",
        fake_record * 4,
        b"\r\n\r\n" + fake_record[:-4],
        unterminated_record,
        bytes(range(256)),
    ]
    (tmp_path / "a b%20.warc").write_bytes(
        b"".join(resource(block, gzip_level) for block in blocks)
    )
    (tmp_path / "second.warc").write_bytes(resource(b"alone", gzip_level))
    (tmp_path / "empty.warc").touch()
    records = read_warc(spark, str(tmp_path), split_bytes)
    assert_rows_equal(
        records.select("url", "payload"),
        [("urn:real", block) for block in [*blocks, b"alone"]],
    )


def test_corrupt_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    # Deliberately corrupt the archive by truncating the second record.
    record = resource(b"x" * 100)
    (tmp_path / "cut.warc").write_bytes(record + record[:-30] + record)
    with pytest.raises(PythonException, match=f"byte {len(record)}"):
        read_warc(spark, str(tmp_path)).collect()
    records = read_warc(spark, str(tmp_path), split_bytes=len(record), strict=False)
    assert_rows_equal(
        records.select("offset", "record_type"),
        [(0, "resource"), (len(record), "damaged")],
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_writes_response_and_revisit_records(spark, tmp_path, gzip_level):
    html = "<p>é</p>" * 20
    output_dir = tmp_path / "crawl"
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: forged", html),
        (2, None, html),
        (3, "urn:long" * 900, None),
    ]
    archives = write_warc(
        documents(spark, rows, PAGES_SCHEMA),
        str(output_dir),
        CAPTURED_AT,
        gzip_level=gzip_level,
    )
    assert sum(archive.n_records for archive in archives.collect()) == 3
    archive_bytes = b"".join(
        path.read_bytes() for path in output_dir.glob("part-*.warc*")
    )
    assert (gzip.decompress(archive_bytes) if gzip_level else archive_bytes).count(
        b"\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    ) == 3

    columns = (
        F.col("headers")["page-id"],
        "record_type",
        "url",
        "payload",
        "record_id",
        "refers_to",
    )
    first, second, third = collect_sorted_rows(
        read_warc(spark, str(output_dir)).select(*columns)
    )
    assert first[1:4] == (
        "response",
        "http://a.example/x%20y%0D%0AWARC-Type:%20forged",
        html.encode(),
    )
    assert (*second[1:4], second[5]) == ("revisit", "about:blank", b"", first[4])
    assert third[1:4] == ("response", rows[2][1], b"")
    with pytest.raises(FileExistsError):
        write_warc(documents(spark, rows, PAGES_SCHEMA), str(output_dir), CAPTURED_AT)


def test_query_matches_reference_sql_on_duplicates_and_edge_cases(spark, folder_with):
    rng = Random(15)
    hot_html = generate_text(rng, 50)
    embedded_record = resource(b"inner " * 30).decode()
    htmls = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        embedded_record,
        generate_text(rng, 200_000),
    ] * 2 + [hot_html] * 1100
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[3],
        rows[20],
        (4, None, hot_html),
        (None, None, hot_html),
        (None, "", "y" * 200),
        (None, "", "y" * 200),
    ]
    pages = documents(spark, rows, PAGES_SCHEMA)
    assert_rows_equal(
        archived_pages(spark, folder_with(pages=pages)),
        run_duckdb_query(ARCHIVED_PAGES, pages=pages),
    )
    assert archived_pages(
        spark, folder_with(pages=documents(spark, [], PAGES_SCHEMA))
    ).isEmpty()
