"""Tests for shuffle and intermediate data volume in hidden fault detection, using synthetic run head sets."""

from __future__ import annotations

from random import Random

from alarmweave.learning.hidden_faults import (
    _find_fault_memberships,
    _build_candidate_causes,
)
from tests.builders import make_head_set_df
from tests.comparing import assert_rows_equal


def test_head_sets_are_not_materialized_per_sketch(spark, stored_tables):
    rng = Random(16)
    faults = [set(rng.sample(range(0, 2016, 2), 20)) for _ in range(10)]
    head_sets = {
        f"{fault_id}_{member}": heads
        for fault_id, heads in enumerate(faults)
        for member in range(3)
    }
    causes_df = _build_candidate_causes(
        make_head_set_df(spark, head_sets), len(head_sets)
    )
    assert_rows_equal(
        causes_df.select("ne", "fault").distinct(),
        [(ne, f"{ne[:-1]}0") for ne in head_sets],
    )
    assert max(
        n_rows for schema, n_rows in stored_tables if "heads:array" in schema
    ) <= len(head_sets) + len(faults)


def test_memberships_are_exact_without_shuffling_exploded_heads(spark, capsys):
    rng = Random(17)
    head_sets, faults = (
        {str(n): set(rng.sample(range(-9, 60), n % 30 + 1)) for n in range(90)}
        for _ in range(2)
    )
    memberships_df = _find_fault_memberships(
        make_head_set_df(spark, head_sets),
        make_head_set_df(spark, faults),
        lambda n_heads, _, n_shared: 4 * n_shared > n_heads,
    )
    memberships_df.explain()
    assert "signature" not in capsys.readouterr().out
    pairs = [
        (ne, fault, len(head_sets[ne] & faults[fault]))
        for ne in head_sets
        for fault in faults
    ]
    expected = [
        (ne, fault, n)
        for ne, fault, n in pairs
        if 2 * n >= len(faults[fault]) and 4 * n > len(head_sets[ne])
    ]
    assert_rows_equal(memberships_df.select("a.ne", "b.ne", "n_shared"), expected)
