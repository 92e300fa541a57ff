"""Test that every query with a DuckDB reference statement returns exactly the same rows as that statement."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import alarmweave
from alarmweave.catalog import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(alarmweave.__path__, "alarmweave.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in QUERIES
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, odd_dir, name):
    n_rows = assert_matches_sql(
        QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir
    )
    assert n_rows > 0
