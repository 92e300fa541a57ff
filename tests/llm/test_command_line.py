"""Tests for the CLI commands, each of which writes its result to a new directory."""

from __future__ import annotations

import pytest

from alarmweave.llm.__main__ import main
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents


def test_query_writes_output_and_refuses_to_overwrite(spark, folder_with, tmp_path):
    args = [
        "packed_pieces",
        folder_with(documents=documents(spark, [(1, "two words")])),
        str(tmp_path / "out"),
    ]
    main(args)
    assert_rows_equal(
        spark.read.parquet(args[-1]).select("doc_id", "length", "offset"), [(1, 3, 0)]
    )
    with pytest.raises(FileExistsError):
        main(args)


def test_scan_licenses_uses_custom_templates(spark, folder_with, tmp_path):
    # Synthetic license text.
    license_text = "Everyone may polish these widgets on Tuesdays.\n\nNobody may sell a polished widget."
    (tmp_path / "LicenseRef-Widget-1.0.txt").write_text(license_text)
    rows = [
        (1, "a", "LICENSE", license_text),
        (2, "a", "src/x.c", ""),
        (3, "b", "y.c", "Released under the MIT License."),
    ]
    data_dir = folder_with(
        files=documents(
            spark, rows, "doc_id bigint, repo string, path string, text string"
        )
    )
    main(
        [
            "scan_licenses",
            f"{data_dir}/files.parquet",
            f"{tmp_path}/out",
            "--templates",
            str(tmp_path),
        ]
    )
    result = spark.read.parquet(f"{tmp_path}/out").select("doc_id", "license")
    assert_rows_equal(
        result, [(1, "LicenseRef-Widget-1.0"), (2, "LicenseRef-Widget-1.0"), (3, "MIT")]
    )


def test_add_line_batch_deduplicates_against_earlier_batches(
    spark, folder_with, tmp_path
):
    footer = "f" * 40
    batches = {
        "monday": [(doc_id, footer) for doc_id in range(4)],
        "tuesday": [(9, f"news\n{footer}")],
    }
    data_dir = folder_with(
        **{
            name: documents(spark, rows).select("doc_id", "text")
            for name, rows in batches.items()
        }
    )
    for name in batches:
        options = ["--index", f"{tmp_path}/index", "--batch", name]
        main(
            [
                "add_line_batch",
                f"{data_dir}/{name}.parquet",
                f"{tmp_path}/{name}",
                *options,
            ]
        )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/tuesday"), [(9, "news", 2, 1)])


def test_pages_round_trip_through_warc(spark, folder_with, tmp_path):
    data_dir = folder_with(
        pages=documents(
            spark, [(1, "urn:a", "<p>")], "page_id bigint, url string, html string"
        )
    )
    main(
        [
            "write_warc",
            f"{data_dir}/pages.parquet",
            f"{tmp_path}/crawl",
            "--captured-at",
            "2020-01-02T04:04:05+01:00",
        ]
    )
    main(["read_warc", f"{tmp_path}/crawl", f"{tmp_path}/records"])
    records = spark.read.parquet(f"{tmp_path}/records").selectExpr(
        "url", "payload", "headers['warc-date']"
    )
    assert_rows_equal(records, [("urn:a", b"<p>", "2020-01-02T03:04:05Z")])
