"""Tests for single-pass and batched line deduplication, which keeps each boilerplate line in only one document."""

from __future__ import annotations

import re
from random import Random

import pytest

from alarmweave.llm.line_dedup import LineIndex, LineRule, dedup_lines
from alarmweave.llm.queries import deduplicated_lines
from alarmweave.llm.queries_sql import DEDUPLICATED_LINES
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    documents,
    generate_edge_case_texts,
    generate_text,
    run_duckdb_query,
)

RULE = LineRule(min_chars=3, min_docs=2)


@pytest.mark.parametrize("n_batches", [1, 3])
def test_deduplicates_lines_at_length_and_frequency_thresholds(spark, n_batches):
    boilerplate = "é" + "a" * 39
    short = "é" * 39
    rare = "b" * 40
    accented = "É" + "a" * 39
    rows = [(i, f"{short}\n{boilerplate}\n{rare}") for i in range(1, 4)]
    rows += [
        (4, f" \té{'A' * 39}\r\n{rare}\n{rare}\n{accented}\n{short}\n"),
        (5, f"{boilerplate}\n{short}\n{boilerplate}"),
    ]
    rows += [(0, boilerplate), (6, None), (7, "")]
    cleaned = dedup_lines(documents(spark, rows), n_batches=n_batches)
    expected = [(i, f"{short}\n{rare}", 3, 1) for i in range(1, 4)]
    expected += [(4, f"{rare}\n{rare}\n{accented}\n{short}\n", 6, 1), (*rows[4], 3, 0)]
    expected += [(0, "", 1, 1), (6, None, 1, 0), (7, "", 1, 0)]
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert_preserves_conflicting_columns(cleaned)


def test_query_matches_reference_sql_without_python_udfs(spark, folder_with, capsys):
    rng = Random(5)
    line_pool = [generate_text(rng, rng.randint(4, 9)) for _ in range(400)]
    hot_line = generate_text(rng, 12)
    rows = [
        (i, "\n".join([*rng.choices(line_pool, k=rng.randint(0, 3)), hot_line]))
        for i in range(1100)
    ]
    rows += [
        *generate_edge_case_texts(rng),
        (None, hot_line),
        (3, hot_line),
        (1099, hot_line),
        (50, "\n".join(line_pool * 2)),
    ]
    docs = documents(spark, rows)
    result = deduplicated_lines(spark, folder_with(documents=docs))
    assert_rows_equal(
        result,
        run_duckdb_query(DEDUPLICATED_LINES, documents=docs.select("doc_id", "text")),
    )
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_index_supports_incremental_batches_compaction_and_reopening(spark, tmp_path):
    def add_batch(batch_id, rows):
        index = LineIndex(spark, str(tmp_path), RULE, n_buckets=2, fan_in=2)
        return index, index.add(batch_id, documents(spark, rows)).select(
            "doc_id", "text"
        )

    _, monday = add_batch("monday", [(1, "menu\nonce"), (2, "menu\nfooter")])
    assert_rows_equal(monday, [(1, "once"), (2, "menu\nfooter")])
    for _ in range(2):
        index, tuesday = add_batch("tuesday", [(3, "footer\nfresh\nmenu")])
        assert_rows_equal(tuesday, [(3, "fresh")])
    assert (index.batches, [run.level for run in index.runs]) == (
        ["monday", "tuesday"],
        [1],
    )
    assert len(index.obsolete_runs()) == 2
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), LineRule(), n_buckets=2)
