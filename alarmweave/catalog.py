"""Registry of named queries that the CLI can run. Each query takes a SparkSession and a data directory."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "plans", "stores", "streaming", "learning")
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register ``function`` in the catalog under its own name and return it unchanged."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, sorted by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"alarmweave.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))
