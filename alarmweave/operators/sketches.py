"""MinHash for head sets: cheap candidate pair generation and fixed-size sketches.

The probability that two sets have the same ``k`` smallest hashes is roughly their Jaccard coefficient to the
power ``k`` (Broder, "On the Resemblance and Containment of Documents", 1997). Hashes use fixed seeds, so
results are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmweave.functions.sets import sizes_comparable
from alarmweave.operators.set_join import join_pair_rows
from alarmweave.operators.tiling import tiled_self_join
from alarmweave.scratch import materialize
from alarmweave.settings import LinkRule


def bottom_k_hashes(values: Column, k: int, seed: Column) -> Column:
    """Return the ``k`` smallest hashes of an array's elements in ascending order, or all if there are fewer."""
    return F.slice(
        F.sort_array(F.transform(values, lambda value: F.xxhash64(seed, value))), 1, k
    )


def estimate_jaccard(sketch_a: Column, sketch_b: Column, k: int) -> Column:
    """Estimate two sets' Jaccard coefficient from their ``k`` smallest hashes.

    The smallest hashes of the union are a uniform sample of it, so the standard error is at most
    ``0.5 / sqrt(k)``. The result is exact if the union has at most ``k`` elements.
    """
    union_sample = F.slice(F.sort_array(F.array_union(sketch_a, sketch_b)), 1, k)
    return F.size(
        F.array_intersect(union_sample, F.array_intersect(sketch_a, sketch_b))
    ) / F.size(union_sample)


def required_band_count(
    n_shared: int, union_size: int, band_size: int, recall: float
) -> int:
    """Return how many bands of ``band_size`` hashes achieve ``recall`` for a pair with this overlap and union size."""
    match_probability = math.comb(n_shared, band_size) / math.comb(
        union_size, band_size
    )
    return (
        1
        if match_probability == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-match_probability))
    )


def find_lsh_candidates(
    sets: DataFrame, values_col: str, band_size: int, n_bands: int, rule: LinkRule
) -> DataFrame:
    """Find pairs of comparable size whose ``band_size`` smallest hashes of ``values_col`` match in at least one band.

    Returns their rows as structs ``a`` and ``b``, with ``a.ne < b.ne``. ``sets`` is read several times.
    """
    signatures = sets.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(n_bands)))
    ).select(
        F.xxhash64(bottom_k_hashes(F.col(values_col), band_size, F.col("band"))).alias(
            "signature"
        ),
        "ne",
        "n_heads",
    )
    candidates = tiled_self_join(materialize(signatures), ["signature"], "ne")
    has_comparable_sizes = sizes_comparable(
        F.col("a.n_heads"), F.col("b.n_heads"), rule
    )
    return join_pair_rows(
        candidates.filter(has_comparable_sizes).select("a.ne", "b.ne"), sets, "ne"
    )
