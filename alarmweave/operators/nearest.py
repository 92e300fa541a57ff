"""Exact k-nearest-neighbour search over head sets, by Jaccard coefficient.

A neighbour may share as few as two or three heads, so a similarity join has no threshold to prune on. Instead, every
query set is scored against every block of sets in that block's partition, and only the top k per block are reshuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alarmweave.functions.sets import jaccard
from alarmweave.operators.frames import top_n_per_group
from alarmweave.operators.head_counts import BLOCK_SETS, count_shared_heads
from alarmweave.scratch import materialize


def find_nearest_sets(
    sets: DataFrame,
    query_ids: DataFrame,
    limit: int,
    min_shared: int,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Find the ``limit`` nearest neighbours of each ``ne`` in ``query_ids`` that share at least ``min_shared`` heads.

    Returns ``ne``, ``partner_no``, ``partner``, ``n_shared`` and ``coef``; ties are broken by ascending ``partner``.
    """
    eligible = materialize(
        sets.filter(F.col("n_heads") >= min_shared)
        .select(F.col("ne").alias("id"), "heads")
        .dropna()
    )
    queries = materialize(
        eligible.join(
            query_ids.select(F.col("ne").alias("id")).distinct(), "id", "left_semi"
        )
    )
    # Fetch one more than the limit, since each query set also matches itself.
    matches = count_shared_heads(
        queries.withColumn("least", F.lit(max(min_shared, 1))),
        eligible,
        limit + 1,
        block_sets,
    )
    coef = jaccard(F.col("n_shared"), F.col("seeker_heads"), F.col("partner_heads"))
    scored = matches.filter(F.col("seeker") != F.col("partner")).select(
        F.col("seeker").alias("ne"), "partner", "n_shared", coef.alias("coef")
    )
    ranked = top_n_per_group(
        scored, ["ne"], [F.desc("coef"), F.asc("partner")], limit, "partner_no"
    )
    return ranked.select("ne", "partner_no", "partner", "n_shared", "coef")
