"""Signatures: join keys that overlapping head sets are guaranteed to share and unrelated sets rarely do.

There are only a few thousand buckets, so any two elements of a large network are quite likely to share one, and
during an alarm storm a third of the network does. Joining on single buckets is therefore quadratic. A signature is a
combination of several buckets, chosen in two steps that produce no false negatives:

1. Prefix filtering. Every matching pair shares at least ``guaranteed`` buckets. Sort all buckets in a global order
   with hot buckets last; the pair's first ``guaranteed`` common buckets then lie in a prefix of both sets.
2. Partitioning. Assign the buckets to ``(guaranteed - 1) // (length - 1)`` groups (``hands``). By the pigeonhole
   principle, one group holds ``length`` of those common buckets, so each set only needs to emit the combinations of
   ``length`` prefix buckets from the same group. The hottest buckets are assigned to different groups and never
   appear in the same signature.

The steps follow Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006) and Wang et
al., "Local Similarity Search for Unstructured Text" (2016).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_BUCKETS = 32
# Longer signatures produce more rows. They are worthwhile once about this many sets would share a hot shorter one.
TARGET_SETS_PER_SIGNATURE = 1500
SIGNATURE_LENGTHS = (2, 3, 4)


def find_hot_buckets(sets: DataFrame, limit: int = MAX_HOT_BUCKETS) -> dict[int, int]:
    """Return the ``limit`` most frequent head buckets with their counts, in descending order of count."""
    counts = sets.select(F.explode("heads").alias("bucket")).groupBy("bucket").count()
    return dict(counts.orderBy(F.desc("count"), "bucket").take(limit))


def frequency_bound_at_rank(
    hot_buckets: Mapping[int, int], rank: int = MAX_HOT_BUCKETS
) -> int:
    """Return an upper bound on the number of sets containing the ``rank``-th most frequent bucket (1-based)."""
    return min(list(hot_buckets.values())[:rank], default=0)


def ordered_tokens(hot_buckets: Iterable[int]) -> Column:
    """Map ``heads`` to distinct integer tokens in the global order: by hash, then ``hot_buckets``, hottest last."""
    hot_list = ", ".join(map(str, hot_buckets)) or "null"
    token_sql = f"if(head in ({hot_list}), {2**32} - array_position(array({hot_list}), head), hash(head))"
    return F.expr(f"sort_array(transform(heads, head -> {token_sql}))")


def choose_signature_length(n_sets: int, bucket_frequency: int) -> int:
    """Choose the shortest selective signature length, given a hot bucket in ``bucket_frequency`` of ``n_sets`` sets."""
    fraction = bucket_frequency / max(n_sets, 1)
    selective = (
        length
        for length in SIGNATURE_LENGTHS
        if n_sets * fraction**length <= TARGET_SETS_PER_SIGNATURE
    )
    return next(selective, SIGNATURE_LENGTHS[-1])


@dataclass(frozen=True)
class SignatureScheme:
    """Signature generation parameters for one join; ``crowded`` is the result of :func:`find_hot_buckets`.

    Most pairs share many more signatures than the one that is guaranteed. With ``recall`` below 1, sets keep only
    the signatures with the lowest hashes, just enough to find the least similar pair with about that probability.
    """

    guaranteed: int
    length: int
    crowded: Mapping[int, int]
    recall: float = 1.0

    @property
    def hands(self) -> int:
        return (self.guaranteed - 1) // (self.length - 1) if self.length > 1 else 1

    @property
    def max_crowd(self) -> int:
        """Upper bound on sets per signature, from its rarest bucket, which partitioning keeps out of the top ranks."""
        return frequency_bound_at_rank(self.crowded, self.hands * (self.length - 1) + 1)

    def sign(
        self, sets: DataFrame, min_overlap: Column, within: Sequence[str]
    ) -> DataFrame:
        """Explode each set to one row per ``signature``, a hash of a bucket combination and the ``within`` columns."""
        prefix_length = F.greatest(
            F.col("n_heads") - min_overlap + self.guaranteed, F.lit(0)
        )
        token_cols = [f"_pick_{i}" for i in range(self.length)]
        df = sets.withColumn(
            "_leading", F.slice(ordered_tokens(self.crowded), 1, prefix_length)
        )
        # Use explode_outer: with explode, Spark would sort each set a second time just to check that it is non-empty.
        df = df.withColumn(token_cols[0], F.explode_outer("_leading"))
        for previous_col, token_col in pairwise(token_cols):
            delta = F.col(token_col) - F.col(previous_col)
            df = df.withColumn(token_col, F.explode_outer("_leading")).filter(
                (delta > 0) & (delta % self.hands == 0)
            )
        signatures = df.select(
            *sets.columns, F.xxhash64(*within, *token_cols).alias("signature")
        )
        if self.recall == 1:
            return signatures
        n_common = self._shared_signatures(
            min_overlap * prefix_length / F.col("n_heads")
        )
        return signatures.filter(
            F.abs(F.col("signature") / 2.0**63) * n_common <= -math.log1p(-self.recall)
        )

    def _shared_signatures(self, expected_buckets: Column) -> Column:
        """Conservatively estimate the number of signatures formed by ``expected_buckets`` common prefix buckets.

        Pairs with fewer buckets than expected lose more recall than those with more gain, and the effect grows with
        signature length. Subtracting half a bucket per signature position compensates for this.
        """
        n_buckets = expected_buckets - self.length / 2
        combinations = math.prod((n_buckets - i) / (i + 1) for i in range(self.length))
        return combinations / self.hands ** (self.length - 1)
