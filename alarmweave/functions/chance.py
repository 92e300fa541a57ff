"""Hypergeometric significance test for the overlap between two sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log10_choose(n: Column, k: Column) -> Column:
    """Return the base-10 logarithm of the binomial coefficient, for ``0 <= k <= n``."""
    log_sum = F.aggregate(
        F.sequence(F.lit(1), k),
        F.lit(0.0),
        lambda acc, i: acc + F.log10((n - k + i) / i),
    )
    return F.when(k > 0, log_sum).otherwise(0.0)


def log10_overlap_p_value(
    overlap: Column, size_a: Column, size_b: Column, population_size: int
) -> Column:
    """Return log10 of the probability that two random subsets of a population share at least ``overlap`` items.

    This is the upper tail of the hypergeometric distribution. To avoid underflow, the first term is
    computed in log space and the remaining terms are summed relative to it.
    """
    log_first_term = (
        log10_choose(size_a, overlap)
        + log10_choose(population_size - size_a, size_b - overlap)
        - log10_choose(F.lit(population_size), size_b)
    )

    def next_term_ratio(k: Column) -> Column:
        return (
            (size_a - k)
            / (k + 1)
            * (size_b - k)
            / (population_size - size_a - size_b + k + 1)
        )

    tail_overlaps = F.sequence(F.least(size_a, size_b), overlap, F.lit(-1))
    scaled_tail_sum = F.aggregate(
        tail_overlaps, F.lit(0.0), lambda acc, k: 1 + next_term_ratio(k) * acc
    )
    return log_first_term + F.log10(scaled_tail_sum)
