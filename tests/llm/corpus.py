"""Builders for small test corpora. All texts, pages and vectors are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

TEXT_SCHEMA = "doc_id bigint, text string"
# Names of the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_column_0",
    "content",
    "lines",
    "dropped",
    "item",
    "node",
    "n_rows",
    "verdict",
    "copy",
    "a.b",
)

_SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "ve", "sha", "dor", "é", "ün", "pa", "zi"]
_STOP_WORDS = ["the", "of", "and", "a", "is"]


def generate_text(rng: Random, n_words: int) -> str:
    """Generate random pseudo-words mixed with occasional stop words."""

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        rng.choice(_STOP_WORDS) if rng.random() < 0.25 else generate_word()
        for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def generate_edge_case_texts(
    rng: Random, first_id: int = 9000
) -> list[tuple[int | None, str | None]]:
    """Generate rows with nulls, empty and very long texts, unusual characters, a duplicate row and a duplicate id."""
    duplicate_text = generate_text(rng, 80)
    texts = [
        None,
        "",
        " \t\n",
        "1234 !?",
        "Word",
        "two WORDS",
        "ÀÉ 告警 🔥\r\nx\x00y z",
        generate_text(rng, 70_000),
    ]
    return [
        *enumerate(texts, first_id),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-5, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names conflict with internal columns."""
    return with_conflicting_columns(make_df(spark, rows, schema).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_conflicting_columns(result: DataFrame) -> None:
    first_row = result.first().asDict()
    assert [first_row[name] for name in CONFLICTING_COLUMN_NAMES] == list(
        CONFLICTING_COLUMN_NAMES
    )


def min_reachable_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each node's connected component. ``edges`` are pairs of indices into ``ids``."""
    components: dict[int, set[int]] = {index: {index} for index in range(len(ids))}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components.values()
    ]


def run_duckdb_query(sql: str, **tables: DataFrame) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.execute(sql).fetchall()
