"""Expressions over sets of buckets and their sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alarmweave.settings import LinkRule

# Candidate pruning bounds are relaxed by this margin, so floating-point error never drops a valid pair.
ROUNDING_MARGIN = 1e-9


def run_heads(buckets: Column) -> Column:
    """Return the first bucket of each consecutive run, in input order: [1, 2, 3, 7, 8, 10] gives [1, 7, 10]."""
    return F.array_except(buckets, F.transform(buckets, lambda bucket: bucket + 1))


def jaccard(overlap: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the Jaccard coefficient from the sizes of two sets and of their intersection."""
    return overlap / (size_a + size_b - overlap)


def in_band(n_heads: Column, rule: LinkRule) -> Column:
    """Check whether the head count is between the rule's minimum and maximum, inclusive."""
    return n_heads.between(rule.min_heads, rule.max_heads)


def within_size_tolerance(
    reference_size: Column, other_size: Column, rule: LinkRule
) -> Column:
    """Check whether the size difference, relative to ``reference_size``, is below the tolerance.

    The check is asymmetric: by default, 16 accepts 13 (3/16), but 13 does not accept 16 (3/13).
    """
    return F.abs(reference_size - other_size) / reference_size < rule.size_tolerance


def sizes_comparable(size_a: Column, size_b: Column, rule: LinkRule) -> Column:
    """Check whether two sizes are within tolerance in at least one direction."""
    return F.abs(size_a - size_b) / F.greatest(size_a, size_b) < rule.size_tolerance


def min_comparable_size(n_heads: Column, rule: LinkRule) -> Column:
    """Return a lower bound on the size of any in-band set comparable to a set of size ``n_heads``."""
    return F.greatest(
        _min_int_above(n_heads * (1 - rule.size_tolerance)), F.lit(rule.min_heads)
    )


def min_link_overlap(n_heads: Column, rule: LinkRule) -> Column:
    """Return a lower bound on the overlap between a set of size ``n_heads`` and any set it links to."""
    min_size_sum = n_heads + min_comparable_size(n_heads, rule)
    min_union_size = F.greatest(min_size_sum / (1 + rule.threshold), n_heads)
    return F.greatest(_min_int_above(min_union_size * rule.threshold), F.lit(1))


def _min_int_above(bound: Column) -> Column:
    return (F.floor(bound - ROUNDING_MARGIN) + 1).cast("int")


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
