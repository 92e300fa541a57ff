"""Argument and help text utilities shared by the CLI commands."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime

from alarmweave.settings import DEFAULTS, BucketGrid, LinkRule, Settings

# Takes a command's name and help text, and returns its parser.
CommandFactory = Callable[..., ArgumentParser]


def add_setting_arguments(parser: ArgumentParser) -> None:
    """Add the options that configure the bucket grid and the link rule."""
    grid, rule = DEFAULTS.grid, DEFAULTS.rule
    group = parser.add_argument_group("settings")
    for flag, arg_type, default, help_text in (
        ("--anchor", datetime.fromisoformat, grid.anchor, "a time in bucket 0"),
        ("--bucket-minutes", int, grid.minutes, "width of a bucket"),
        (
            "--min-heads",
            int,
            rule.min_heads,
            "fewest run heads of an element that takes part",
        ),
        (
            "--max-heads",
            int,
            rule.max_heads,
            "most run heads of an element that takes part",
        ),
        (
            "--size-tolerance",
            float,
            rule.size_tolerance,
            "head counts must differ by less than this share",
        ),
        (
            "--threshold",
            float,
            rule.threshold,
            "the Jaccard coefficient must exceed this",
        ),
    ):
        group.add_argument(
            flag,
            type=arg_type,
            default=default,
            help=f"{help_text} (default: {default})",
        )
    group.add_argument(
        "--day-of-year",
        action="store_true",
        help="number buckets by day of year, ignoring the year",
    )


def settings_from_args(args: Namespace) -> Settings:
    """Build settings from the parsed arguments, or return the defaults if the command has no settings options."""
    if "threshold" not in args:
        return DEFAULTS
    return Settings(
        grid=BucketGrid(args.anchor, args.bucket_minutes, args.day_of_year),
        rule=LinkRule(
            args.min_heads, args.max_heads, args.size_tolerance, args.threshold
        ),
    )


def get_docstring_summary(obj: object) -> str:
    """Return the first line of an object's docstring."""
    return inspect.getdoc(obj).splitlines()[0]
