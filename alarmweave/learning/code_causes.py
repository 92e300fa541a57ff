"""Learn causal edges between alarm codes, on the same equipment and from its uplink.

Alarms are modelled as a Hawkes process: a code's rate on a device is a background rate plus a fixed amount for
each code that started on that device, or on its uplink, within the last bucket width. Expectation-maximization
(EM) splits every onset among these competing causes. Two effects of a common cause often follow each other, but
their onsets are attributed to the common cause because it explains them better.

Unobserved causes, which raise no alarm themselves, are controlled for in two ways. First, two background terms,
both scaled by how often the device raises the code overall, absorb chattering alarms and alarm storms: one tracks
network-wide activity and the other the same code on other devices. Second, a latent local fault raises its codes in
no particular order, so an edge is reported only if the cause precedes the effect significantly more often than it
follows it.

Downstream of a busy hub nearly every code precedes every onset, so candidate causes are never exploded into rows.
They are packed once into arrays (see :mod:`~alarmweave.learning.claims`), which each iteration reads without a
shuffle. The model is broadcast: it has one value per edge, so its size depends on the number of codes, not alarms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.times import time_bin_index
from alarmweave.learning.claims import (
    BACKGROUND_SCOPES,
    SAME_EQUIPMENT_SCOPE,
    UPLINK_SCOPE,
    compute_expected_counts,
    decode_edge,
    encode_onset,
    build_candidate_blocks,
)
from alarmweave.operators.cleaning import coded, filter_alarms_with_equipment
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.scratch import materialize, materialize_with_count, scratch_scope
from alarmweave.settings import DEFAULTS, BucketGrid
from alarmweave.sources.tables import read_clean_alarms, read_table

EDGE_KEY_COLUMNS = ["cause_code", "effect_code", "scope"]
# Background rates per code and bucket are broadcast up to this many rows; larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 2_000_000

# Minimum attributed onsets to report an edge, as a count and as a fraction of the onsets its cause preceded.
MIN_TRIGGERED = 5
MIN_ATTRIBUTED_FRACTION = 1 / 3
# Standard deviations by which n_preceded must exceed n_followed in a sign test.
MIN_ORDER_DEVIATIONS = 3


def learn_causal_edges(
    alarms: DataFrame,
    equipment: DataFrame,
    tolerance: float = 0.002,
    max_iterations: int = 500,
    grid: BucketGrid = DEFAULTS.grid,
) -> DataFrame:
    """Learn edges from ``cause_code`` to ``effect_code``, each with a ``scope`` of ``same_equipment`` or ``uplink``.

    ``n_preceded`` and ``n_followed`` count the effect's onsets shortly preceded and followed by the cause, and
    ``n_triggered`` is the number attributed to it. ``strength`` is the number of onsets triggered per cause onset and
    exposed device. The fit converges when an iteration reassigns at most a ``tolerance`` fraction of the onsets to
    other edges, and raises ``RuntimeError`` if it does not converge within ``max_iterations``.
    """
    first_second = time_bin_index(F.min("event_ts"), 1).alias("second")
    uplinks = equipment.filter(F.col("uplink_id") != F.col("eqp_id")).select(
        "eqp_id", "uplink_id"
    )
    n_preceded = F.col("n_preceded")
    n_followed = F.col("n_followed")
    with scratch_scope(alarms.sparkSession) as persist_result:
        onsets, n_onsets = materialize_with_count(
            coded(filter_alarms_with_equipment(alarms))
            .groupBy("eqp_id", "bucket", "code")
            .agg(first_second)
        )
        counts = materialize(onsets.groupBy("bucket", "code").count())
        code_index = F.row_number().over(Window.orderBy("code")) - 1
        codes, n_codes = materialize_with_count(
            counts.select("code").distinct().withColumn("number", code_index)
        )
        neighbourhoods = _build_neighbourhoods(
            onsets, _compute_background_rates(counts, codes, n_onsets), n_codes, uplinks
        )
        blocks = materialize(
            build_candidate_blocks(neighbourhoods, n_codes, grid.seconds)
        )
        candidates = materialize(
            _build_candidate_edges(
                blocks, codes, n_codes, _compute_exposures(onsets, uplinks)
            )
        )
        return persist_result(
            _fit_edges(blocks, candidates, tolerance * n_onsets, max_iterations)
            .filter(~F.col("scope").isin(*BACKGROUND_SCOPES))
            .filter(
                F.col("n_triggered")
                >= F.greatest(
                    F.lit(MIN_TRIGGERED), MIN_ATTRIBUTED_FRACTION * n_preceded
                )
            )
            .filter(
                n_preceded - n_followed
                >= MIN_ORDER_DEVIATIONS * F.sqrt(n_preceded + n_followed)
            )
            .select(
                *EDGE_KEY_COLUMNS, "strength", "n_triggered", n_preceded, n_followed
            )
        )


def _build_candidate_edges(
    blocks: DataFrame, codes: DataFrame, n_codes: int, exposures: DataFrame
) -> DataFrame:
    """Return each ``edge`` that could explain an onset, with its codes, its counts and its cause's ``exposure``."""
    return (
        blocks.select(F.inline(F.arrays_zip("edges", "n_preceded", "n_followed")))
        .groupBy(F.col("edges").alias("edge"))
        .agg(
            F.sum("n_preceded").alias("n_preceded"),
            F.sum("n_followed").alias("n_followed"),
        )
        .filter(F.col("n_preceded") > 0)
        .withColumns(decode_edge(F.col("edge"), n_codes))
        .join(codes.toDF("cause_code", "cause"), "cause")
        .join(codes.toDF("effect_code", "effect"), "effect")
        .join(exposures, ["cause_code", "scope"])
    )


def _fit_edges(
    blocks: DataFrame, edges: DataFrame, abs_tolerance: float, max_iterations: int
) -> DataFrame:
    """Fit edge strengths by EM until an iteration reassigns at most ``abs_tolerance`` onsets."""
    model = edges.select("edge", "n_preceded", "exposure").toArrow().sort_by("edge")
    edge_ids, n_preceded, exposure = (column.to_numpy() for column in model.columns)
    counts = n_preceded / 2
    for _ in range(max_iterations):
        previous_counts = counts
        counts = compute_expected_counts(blocks, edge_ids, counts / exposure)
        if np.abs(counts - previous_counts).sum() / 2 <= abs_tolerance:
            triggered = edges.sparkSession.createDataFrame(
                pa.table({"edge": edge_ids, "n_triggered": counts})
            )
            return edges.join(triggered, "edge").withColumn(
                "strength", F.col("n_triggered") / F.col("exposure")
            )
    raise RuntimeError(
        f"the strengths of the edges did not settle in {max_iterations} passes"
    )


def _compute_background_rates(
    counts: DataFrame, codes: DataFrame, n_onsets: int
) -> DataFrame:
    """Return the code index (``number``) and each background term's share of onsets, per ``bucket`` and ``code``."""
    network_share = F.sum("count").over(Window.partitionBy("bucket")) / n_onsets
    code_share = (F.col("count") - 1) / F.sum("count").over(Window.partitionBy("code"))
    shares = counts.select("bucket", "code", network_share, code_share).toDF(
        "bucket", "code", *BACKGROUND_SCOPES
    )
    activity, n_rows = materialize_with_count(shares.join(codes, "code"))
    return F.broadcast(activity) if n_rows <= MAX_BROADCAST_ROWS else activity


def _build_neighbourhoods(
    onsets: DataFrame, activity: DataFrame, n_codes: int, uplinks: DataFrame
) -> DataFrame:
    """Collect the ``own`` onsets, their background rates and the encoded nearby onsets for each device and bucket.

    A bucket's array of nearby onsets holds each code at most three times. A device has at most one onset per code
    and bucket, so the data it shuffles to one task is bounded by the number of codes and buckets.
    """
    encoded_onset = encode_onset(F.col("second"), F.col("number"), n_codes).alias(
        "mark"
    )
    rates = (
        (F.col("n_of_code") * F.col(name)).alias(name) for name in BACKGROUND_SCOPES
    )
    uplink_flags = uplinks.select(
        F.col("uplink_id").alias("eqp_id"), F.lit(True).alias("is_uplink")
    ).distinct()
    window = Window.partitionBy("eqp_id").orderBy("bucket")
    bucket = F.col("bucket")
    bucket_onsets = materialize(
        onsets.repartition("eqp_id")
        .withColumn(
            "n_of_code", F.count("*").over(Window.partitionBy("eqp_id", "code"))
        )
        .join(activity, ["bucket", "code"])
        .groupBy("eqp_id", "bucket")
        .agg(F.collect_list(F.struct(encoded_onset, *rates)).alias("own"))
        .withColumn("cell", F.struct("bucket", F.col("own.mark").alias("marks")))
        .withColumns(
            {
                "previous": F.lag("cell").over(window),
                "next": F.lead("cell").over(window),
            }
        )
        .select("eqp_id", "bucket", "own", *_nearby_onset_arrays())
        .join(uplink_flags, "eqp_id", "left")
    )
    nearby_arrays = F.array("in_bucket_before", SAME_EQUIPMENT_SCOPE, "in_bucket_after")
    uplink_onsets = (
        bucket_onsets.filter("is_uplink")
        .select("eqp_id", bucket, F.posexplode(nearby_arrays).alias("step", "marks"))
        .filter(F.col("marks").isNotNull())
        .select(
            "eqp_id",
            (bucket + F.col("step") - 1).alias("bucket"),
            F.col("marks").alias(SAME_EQUIPMENT_SCOPE),
        )
    )
    local_onsets = bucket_onsets.select(
        "eqp_id", "bucket", "own", SAME_EQUIPMENT_SCOPE
    ).join(uplinks, "eqp_id", "left")
    return with_uplink_onsets(local_onsets, uplink_onsets)


def _nearby_onset_arrays() -> tuple[Column, Column, Column]:
    """Return arrays of encoded onsets near the previous, current and next bucket.

    An adjacent bucket's array is null if another row already covers that bucket, which avoids duplicates.
    """
    own, bucket = F.col("cell.marks"), F.col("bucket")
    prev_gap = bucket - F.col("previous.bucket")
    next_gap = F.col("next.bucket") - bucket

    def get_onsets(struct_name: str, is_near: Column) -> Column:
        return F.when(is_near, F.col(f"{struct_name}.marks")).otherwise(F.array())

    return (
        F.when(prev_gap.isNull() | (prev_gap > 2), own).alias("in_bucket_before"),
        F.concat(
            get_onsets("previous", prev_gap == 1),
            own,
            get_onsets("next", next_gap == 1),
        ).alias(SAME_EQUIPMENT_SCOPE),
        F.when(
            next_gap.isNull() | (next_gap > 1),
            F.concat(own, get_onsets("next", next_gap == 2)),
        ).alias("in_bucket_after"),
    )


def with_uplink_onsets(onsets: DataFrame, nearby: DataFrame) -> DataFrame:
    """Join each row of ``onsets`` to the ``nearby`` onsets for its bucket and ``uplink_id``.

    During an alarm storm all devices downstream of a hub share one join key, so hot keys are salted. Rows without
    an uplink bypass the join.
    """
    has_uplink = F.col("uplink_id").isNotNull()
    keyed_onsets = onsets.filter(has_uplink).withColumn(
        "place", F.concat_ws(":", "bucket", "uplink_id")
    )
    lookup = nearby.select(
        F.concat_ws(":", "bucket", "eqp_id").alias("place"),
        F.col(SAME_EQUIPMENT_SCOPE).alias(UPLINK_SCOPE),
    )
    summary = materialize(
        keyed_onsets.groupBy("place")
        .agg(F.count("*").alias("n_rows"))
        .join(lookup, "place", "left")
    )
    joined = join_summary_with_salting(
        keyed_onsets, summary, "place", spread=["eqp_id"]
    ).drop("place", "n_rows")
    return joined.unionByName(onsets.filter(~has_uplink), allowMissingColumns=True)


def _compute_exposures(onsets: DataFrame, uplinks: DataFrame) -> DataFrame:
    """Compute each code's exposure per scope: its onset count times the number of devices each onset can affect."""
    fan_out = uplinks.groupBy(F.col("uplink_id").alias("eqp_id")).agg(
        F.count("*").alias("n_below")
    )
    return (
        onsets.groupBy("eqp_id", F.col("code").alias("cause_code"))
        .count()
        .join(fan_out, "eqp_id", "left")
        .groupBy("cause_code")
        .agg(
            *(
                F.sum("count").alias(scope)
                for scope in (*BACKGROUND_SCOPES, SAME_EQUIPMENT_SCOPE)
            ),
            F.sum(F.col("count") * F.col("n_below")).alias(UPLINK_SCOPE),
        )
        .unpivot("cause_code", None, "scope", "exposure")
    )


@query
def code_causal_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the causal graph of alarm codes, controlling for common causes."""
    return learn_causal_edges(
        read_clean_alarms(spark, data_dir), read_table(spark, data_dir, "equipment")
    )
