"""Tests for causal edge learning downstream of a high-volume hub, using synthetic alarms."""

from __future__ import annotations

from random import Random

from alarmweave.learning.code_causes import learn_causal_edges
from tests.builders import alarm, cleaned, make_df


def test_high_volume_hub_counts_are_exact_without_materializing_candidate_pairs(
    spark, stored_tables
):
    rng, onsets = Random(15), []
    leaves = [f"leaf{i}" for i in range(10)]
    for bucket in range(300):
        onsets += [
            ("hub", bucket, rng.randrange(600), f"noise{code}")
            for code in rng.sample(range(20), 8)
        ]
    for bucket in rng.sample(range(0, 600, 2), 60):
        onsets.append(("hub", bucket, 400, "power"))
        delays = rng.choices(
            [-601, -600, 0, 1, 100, 300, 600, 601],
            [1, 1, 1, 4, 4, 4, 4, 1],
            k=len(leaves),
        )
        onsets += [
            (leaf, *divmod(600 * bucket + 400 + delay, 600), "link")
            for leaf, delay in zip(leaves, delays)
        ]
    messages = [
        alarm("1_706", *time_parts, eqp_id=eqp_id, standard_alarm_id=code)
        for eqp_id, *time_parts, code in onsets
    ]
    equipment_df = make_df(
        spark, [(leaf, "300", "hub", None, None, None) for leaf in leaves], "equipment"
    )

    edges = {
        row[:3]: row
        for row in learn_causal_edges(
            cleaned(spark, messages), equipment_df, tolerance=0.02
        ).collect()
    }

    first_onsets = {
        (eqp_id, bucket, code): 600 * bucket + second
        for eqp_id, bucket, second, code in sorted(onsets)[::-1]
    }
    power_times, link_times = (
        [second for key, second in first_onsets.items() if key[2] == code]
        for code in ("power", "link")
    )
    edge = edges["power", "link", "uplink"]
    assert edge.n_preceded == sum(
        any(0 < link_ts - power_ts <= 600 for power_ts in power_times)
        for link_ts in link_times
    )
    assert edge.n_followed == sum(
        any(0 < power_ts - link_ts <= 600 for power_ts in power_times)
        for link_ts in link_times
    )
    assert max(n_rows for _, n_rows in stored_tables) <= len(onsets)
