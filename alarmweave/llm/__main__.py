"""The corpus operators on the command line: ``python -m alarmweave.llm COMMAND INPUT OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from alarmweave import files
from alarmweave.cli.arguments import get_docstring_summary
from alarmweave.llm import queries
from alarmweave.llm.license_templates import TEMPLATES, load_templates
from alarmweave.llm.licenses import scan_licenses
from alarmweave.llm.line_dedup import LineIndex
from alarmweave.llm.warc import read_warc, write_warc
from alarmweave.session import build_session

QUERIES = (
    queries.document_languages,
    queries.deduplicated_lines,
    queries.simhash_duplicates,
    queries.spot_signature_duplicates,
    queries.deduplicated_passages,
    queries.embedding_duplicates,
    queries.piece_round_trip,
    queries.packed_pieces,
    queries.archived_pages,
)


def main(argv: list[str] | None = None) -> None:
    """Run one command. Each refuses an output folder that exists."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.command)
    files.require_path_absent(spark, args.output)
    args.action(spark, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m alarmweave.llm",
        description="Apply a corpus operator to a whole table.",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def new_command(
        name: str, action: Callable, reads: str, documented: object = None
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=get_docstring_summary(documented or action)
        )
        command.add_argument("input", help=reads)
        command.add_argument("output", help="folder to create")
        command.set_defaults(action=action)
        return command

    for query in QUERIES:
        new_command(
            query.__name__, _run_query, "folder of Parquet tables", query
        ).set_defaults(query=query)

    command = new_command(
        "scan_licenses", _scan_licenses, "Parquet table of doc_id, repo, path and text"
    )
    command.add_argument(
        "--templates",
        help="local folder of further licence texts, named <SPDX identifier>.txt",
    )

    command = new_command(
        "add_line_batch", _add_line_batch, "Parquet table of doc_id and text"
    )
    command.add_argument(
        "--index", required=True, help="folder that remembers the lines of all batches"
    )
    command.add_argument(
        "--batch",
        required=True,
        help="name of this batch; a known one is not counted again",
    )

    command = new_command(
        "write_warc", _write_warc, "Parquet table of page_id, url and html"
    )
    command.add_argument(
        "--captured-at",
        type=datetime.fromisoformat,
        help="the records' date (default: now)",
    )

    command = new_command("read_warc", _read_warc, "a WARC file or a folder of them")
    command.add_argument(
        "--lenient",
        action="store_true",
        help="report a damaged file in a row instead of failing",
    )
    return parser


def _run_query(spark: SparkSession, args: Namespace) -> None:
    args.query(spark, args.input).write.parquet(args.output)


def _scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """Each file's licence, from its own header or the nearest licence file above it."""
    templates = load_templates(args.templates) if args.templates else TEMPLATES
    scan_licenses(spark.read.parquet(args.input), templates).write.parquet(args.output)


def _add_line_batch(spark: SparkSession, args: Namespace) -> None:
    """Enter a batch of documents in a lasting line index, and write them without boilerplate lines."""
    LineIndex(spark, args.index).add(
        args.batch, spark.read.parquet(args.input)
    ).write.parquet(args.output)


def _write_warc(spark: SparkSession, args: Namespace) -> None:
    """Archive pages as WARC files, with revisit records for repeated payloads."""
    write_warc(
        spark.read.parquet(args.input),
        args.output,
        args.captured_at or datetime.now(UTC),
    )


def _read_warc(spark: SparkSession, args: Namespace) -> None:
    """Turn WARC files into a Parquet table of their records."""
    read_warc(spark, args.input, strict=not args.lenient).write.parquet(args.output)


if __name__ == "__main__":
    main()
