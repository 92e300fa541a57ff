"""Data directory fixtures for the corpus query tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def folder_with(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes DataFrames as Parquet tables in a new data directory."""

    def write_tables(**tables: DataFrame) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(f"{data_dir}/{name}.parquet")
        return str(data_dir)

    return write_tables
