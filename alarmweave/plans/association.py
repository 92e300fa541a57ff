"""Association analyses on the live feed: element-level, cross-equipment, equipment-level, lagged and containment."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.sets import ROUNDING_MARGIN
from alarmweave.operators.cleaning import filter_alarms_with_equipment
from alarmweave.operators.heads import banded, head_sets
from alarmweave.operators.links import (
    symmetrize_pairs,
    to_directed_pairs,
    ends,
    build_oriented_pairs,
    similar_pairs,
)
from alarmweave.operators.set_join import find_overlapping_pairs
from alarmweave.scratch import materialize, new_scratch_path
from alarmweave.settings import DEFAULTS, LinkRule
from alarmweave.sinks.folders import read_text, write_text
from alarmweave.sources.tables import read_clean_alarms


def write_pair_list(
    alarms: DataFrame, path: str, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Write the oriented pairs to ``path`` as tab-separated text, then read them back and return them."""
    pairs = build_oriented_pairs(head_sets(alarms, ["ne"]), rule)
    write_text(pairs, path)
    return read_text(alarms.sparkSession, path, pairs.schema)


@query
def ne_association_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all associated element pairs in the network, with the higher-numbered element first."""
    return write_pair_list(
        read_clean_alarms(spark, data_dir), new_scratch_path(spark, "pairs")
    )


def find_cross_equipment_pairs(
    alarms: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Return directed pairs of associated element ids that belong to different equipment."""
    pairs = similar_pairs(
        head_sets(filter_alarms_with_equipment(alarms), ["int_id", "eqp_id"]), rule
    )
    directed_pairs = to_directed_pairs(
        pairs.filter(F.col("a.eqp_id") != F.col("b.eqp_id")), rule
    )
    result_df = directed_pairs.select(
        "a.int_id", "a.eqp_id", "b.int_id", "b.eqp_id", "coef"
    )
    return result_df.toDF("id1", "eqp_id1", "id2", "eqp_id2", "coef")


@query
def cross_equipment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return associated elements on different equipment, which suggest shared transport or power."""
    return find_cross_equipment_pairs(read_clean_alarms(spark, data_dir))


def build_equipment_links(
    alarms: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Build equipment-level links, combining the alarms of all elements on each piece of equipment."""
    return similar_pairs(
        head_sets(filter_alarms_with_equipment(alarms), ["eqp_id"]), rule
    ).select(*ends("eqp_id", "eqp"), "coef")


@query
def equipment_level_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment pairs whose alarms start together."""
    return build_equipment_links(read_clean_alarms(spark, data_dir))


def build_lagged_links(
    alarms: DataFrame, lags: Sequence[int] = (1, 2, 3), rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Return pairs that link when the ``leader``'s heads (run starts) are shifted later by one of ``lags`` buckets."""
    sets_df = materialize(banded(head_sets(alarms, ["ne"]), rule))
    shifted_df = sets_df.withColumn(
        "lag_buckets", F.explode(F.lit(list(lags)))
    ).withColumn(
        "heads", F.transform("heads", lambda head: head + F.col("lag_buckets"))
    )
    return (
        similar_pairs(
            shifted_df, rule, others=sets_df.withColumn("lag_buckets", F.lit(0))
        )
        .select(
            F.col("a.ne").alias("leader"),
            F.col("b.ne").alias("follower"),
            "a.lag_buckets",
            "coef",
        )
        .filter(F.col("leader") != F.col("follower"))
    )


@query
def lagged_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return element pairs where one element's alarms lag the other's by ten to thirty minutes."""
    return build_lagged_links(read_clean_alarms(spark, data_dir))


def mine_containment_rules(
    alarms: DataFrame, min_confidence: float = 0.8, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Return pairs where the fraction of ``ne_if``'s heads shared with ``ne_then`` is at least ``min_confidence``.

    Only head sets within the size limits of ``rule`` are considered.
    """
    pairs = find_overlapping_pairs(
        banded(head_sets(alarms, ["ne"]), rule),
        least_overlap=F.lit(
            max(1, math.ceil(min_confidence * rule.min_heads - ROUNDING_MARGIN))
        ),
        wanted=lambda size_a, size_b, n_shared: n_shared / F.least(size_a, size_b)
        >= min_confidence,
    )
    return (
        symmetrize_pairs(pairs)
        .select("a.ne", "b.ne", "a.n_heads", "b.n_heads", "n_shared")
        .toDF("ne_if", "ne_then", "n_if", "n_then", "n_shared")
        .withColumn("confidence", F.col("n_shared") / F.col("n_if"))
        .filter(F.col("confidence") >= min_confidence)
    )


@query
def containment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules of the form "if element A starts alarming, so does B", regardless of relative head set size."""
    return mine_containment_rules(read_clean_alarms(spark, data_dir))
