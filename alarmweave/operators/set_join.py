"""Exact set similarity join on head set overlap, without an all-pairs comparison.

Sets are joined on their signatures (see :mod:`~alarmweave.operators.signatures`), with tiling for hot signatures.
Within that join, bitmap fingerprints give an upper bound on each candidate pair's overlap and prune nearly all false
positives (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2017).
Only the remaining pairs are shuffled again and verified against the full sets.

Single buckets are not selective enough to use as join keys. When two inputs must be matched on them, candidates come
from :mod:`~alarmweave.operators.head_counts`, which shuffles whole sets instead of one row per head.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.head_counts import count_shared_heads
from alarmweave.operators.signatures import (
    SignatureScheme,
    frequency_bound_at_rank,
    find_hot_buckets,
    choose_signature_length,
)
from alarmweave.operators.tiling import tiled_join, tiled_self_join
from alarmweave.scratch import materialize_with_metrics

# Tests a pair given both set sizes and their overlap. Must be monotonic: more overlap never makes a pair fail.
OverlapPredicate = Callable[[Column, Column, Column], Column]

# Each head sets the bit at its bucket number modulo a prime, so daily and hourly patterns spread over all bits.
FINGERPRINT_BITS = 251
FINGERPRINT_WORD_COLUMNS = tuple(f"_bits_{word}" for word in range(4))


def find_overlapping_pairs(
    sets: DataFrame,
    least_overlap: Column,
    wanted: OverlapPredicate,
    within: Sequence[str] = (),
    others: DataFrame | None = None,
    recall: float = 1.0,
    length: int | None = None,
) -> DataFrame:
    """Find the pairs of sets that satisfy ``wanted`` and meet the ``least_overlap`` of both sets.

    Args:
        sets: Rows with ``heads``, ``n_heads`` and any identifying columns. Sets should not be very large, as the
            number of signatures grows polynomially with set size.
        least_overlap: The minimum number of heads (1 or more) that each set must share with a match.
        wanted: Predicate on both set sizes and the overlap.
        within: Columns that must be equal for both sets.
        others: Sets with the same schema. If given, ``a`` comes from ``sets`` and ``b`` from ``others``; otherwise
            each unordered pair of ``sets`` appears once, with ``a < b``.
        recall: Approximate probability of finding the least similar pairs. Values below 1 make the join cheaper.
        length: Buckets per signature, chosen from the data by default. Only affects performance.

    Returns:
        The two rows as structs ``a`` and ``b``, and ``n_shared``.
    """
    all_sets = sets.withColumn("_is_other", F.lit(False))
    if others is not None:
        all_sets = all_sets.unionByName(others.withColumn("_is_other", F.lit(True)))
    all_sets, metrics = materialize_with_metrics(
        all_sets.withColumns(
            {
                "_id": F.monotonically_increasing_id(),
                "_least": least_overlap,
                **fingerprint(),
            }
        ),
        n_sets=F.count("*"),
        guaranteed=F.coalesce(F.min("_least"), F.lit(1)),
    )
    hot_buckets = find_hot_buckets(all_sets)
    length = length or choose_signature_length(
        metrics["n_sets"], frequency_bound_at_rank(hot_buckets)
    )
    scheme = SignatureScheme(
        metrics["guaranteed"], min(length, metrics["guaranteed"]), hot_buckets, recall
    )

    def build_signatures(is_other: bool) -> DataFrame:
        side = scheme.sign(
            all_sets.filter(F.col("_is_other") == is_other), F.col("_least"), within
        )
        return side.select(
            "signature", "_id", "n_heads", "_least", *FINGERPRINT_WORD_COLUMNS
        )

    def is_match(overlap: Column) -> Column:
        return wanted(F.col("a.n_heads"), F.col("b.n_heads"), overlap) & (
            overlap >= F.greatest("a._least", "b._least")
        )

    def prune_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.filter(is_match(_overlap_upper_bound())).select("a._id", "b._id")

    a, b = (F.struct(*(f"{side}.{name}" for name in sets.columns)) for side in "ab")
    if others is None:
        candidates = prune_pairs(
            tiled_self_join(
                build_signatures(False),
                ["signature"],
                "_id",
                max_crowd=scheme.max_crowd,
            )
        )
        a, b = F.least(a, b), F.greatest(a, b)
    elif scheme.length == 1 and not within:
        candidates = _find_candidates_by_count(all_sets, wanted)
    else:
        candidates = prune_pairs(
            tiled_join(
                build_signatures(False),
                build_signatures(True),
                ["signature"],
                max_crowd=scheme.max_crowd,
            )
        )

    scored_pairs = with_non_inlined_columns(
        join_pair_rows(
            candidates, all_sets.select("_id", "_least", *sets.columns), "_id"
        ),
        n_shared=F.size(F.array_intersect("a.heads", "b.heads")),
    )
    # Signatures are hashes and can collide, so verify the group columns as well as the heads.
    for name in within:
        scored_pairs = scored_pairs.filter(F.col(f"a.{name}") == F.col(f"b.{name}"))
    return scored_pairs.filter(is_match(F.col("n_shared"))).select(
        a.alias("a"), b.alias("b"), "n_shared"
    )


def join_pair_rows(id_pairs: DataFrame, df: DataFrame, id_col: str) -> DataFrame:
    """Join each distinct ID pair to its two rows in ``df``, returned as structs ``a`` and ``b``."""
    by_id = df.select(id_col, F.struct(*df.columns))
    distinct_pairs = id_pairs.toDF("id_a", "id_b").distinct()
    return (
        distinct_pairs.join(by_id.toDF("id_a", "a"), "id_a")
        .join(by_id.toDF("id_b", "b"), "id_b")
        .select("a", "b")
    )


def fingerprint(n_bits: int = FINGERPRINT_BITS) -> dict[str, Column]:
    """Return an ``n_bits``-wide bitmap of ``heads`` as 64-bit words keyed by column name. Each head sets one bit."""
    bit = f"pmod(head, {n_bits})"
    return {
        f"_bits_{word}": F.expr(
            f"aggregate(heads, 0L, (lit, head) -> if({bit} >> 6 = {word}, lit | shiftleft(1L, {bit}), lit))"
        )
        for word in range(-(-n_bits // 64))
    }


def _find_candidates_by_count(
    all_sets: DataFrame, wanted: OverlapPredicate
) -> DataFrame:
    """Return the (set, other set) ID pairs that satisfy ``wanted`` and meet the other set's minimum overlap."""
    df = all_sets.select(
        F.col("_id").alias("id"), "heads", F.col("_least").alias("least"), "_is_other"
    )
    overlap_counts = count_shared_heads(
        df.filter(F.col("_is_other")), df.filter(~F.col("_is_other"))
    )
    is_match = wanted(F.col("partner_heads"), F.col("seeker_heads"), F.col("n_shared"))
    return overlap_counts.filter(is_match).select("partner", "seeker")


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap: a bit set in only one fingerprint implies a head unique to that set."""

    def build_bound_sql(side: str, other: str) -> str:
        unshared_bits = " + ".join(
            f"bit_count({side}.{word} & ~{other}.{word})"
            for word in FINGERPRINT_WORD_COLUMNS
        )
        return f"{side}.n_heads - ({unshared_bits})"

    return F.expr(f"least({build_bound_sql('a', 'b')}, {build_bound_sql('b', 'a')})")
