"""Command-line interface for export jobs, stored tables, streaming jobs and named queries."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from alarmweave.cli import jobs, queries, streams, tables
from alarmweave.cli.arguments import settings_from_args
from alarmweave.operators.validation import MalformedExportError


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with status 1 on malformed input or an output conflict, and 2 on a usage error."""
    parser = ArgumentParser(
        prog="alarmweave", description="Find the network elements that alarm together."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (jobs, tables, streams, queries):
        module.add_commands(subparsers.add_parser)
    args = parser.parse_args(argv)
    try:
        args.settings = settings_from_args(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("alarmweave").setLevel(logging.INFO)
    try:
        args.action(args)
    except (FileExistsError, MalformedExportError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
