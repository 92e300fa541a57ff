"""Commands that list and run the named queries."""

from __future__ import annotations

import sys
from argparse import Namespace

from alarmweave import files
from alarmweave.catalog import all_queries
from alarmweave.cli.arguments import CommandFactory, get_docstring_summary
from alarmweave.session import build_session


def add_commands(add_parser: CommandFactory) -> None:
    """Register the ``query`` and ``list`` commands."""
    parser = add_parser(
        "query", help="Run a named query and write its result as Parquet."
    )
    parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that 'list' shows",
    )
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output", help="folder to create")
    parser.set_defaults(action=_run_query)

    add_parser("list", help="Show the named queries.").set_defaults(
        action=_list_queries
    )


def _run_query(args: Namespace) -> None:
    spark = build_session(args.name)
    files.require_path_absent(spark, args.output)
    all_queries()[args.name](spark, args.data_dir).write.parquet(args.output)


def _list_queries(_: Namespace) -> None:
    sys.stdout.write(
        "".join(
            f"{name}: {get_docstring_summary(query_fn)}\n"
            for name, query_fn in all_queries().items()
        )
    )
