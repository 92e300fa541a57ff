"""Links: pairs of members whose alarms start in largely the same buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmweave.functions.keys import element_number
from alarmweave.functions.sets import (
    within_size_tolerance,
    sizes_comparable,
    jaccard,
    min_link_overlap,
)
from alarmweave.operators.heads import banded, head_sets
from alarmweave.operators.set_join import find_overlapping_pairs
from alarmweave.operators.tiling import tiled_join
from alarmweave.settings import DEFAULTS, LinkRule


def similar_pairs(
    sets: DataFrame,
    rule: LinkRule = DEFAULTS.rule,
    within: Sequence[str] = (),
    others: DataFrame | None = None,
    recall: float = 1.0,
) -> DataFrame:
    """Return the head set pairs that satisfy ``rule``, as structs ``a`` and ``b`` with ``n_shared`` and ``coef``.

    See :func:`~alarmweave.operators.set_join.find_overlapping_pairs` for the other arguments.
    """

    def is_link(size_a: Column, size_b: Column, n_shared: Column) -> Column:
        return sizes_comparable(size_a, size_b, rule) & (
            jaccard(n_shared, size_a, size_b) > rule.threshold
        )

    pairs = find_overlapping_pairs(
        banded(sets, rule),
        min_link_overlap(F.col("n_heads"), rule),
        is_link,
        within,
        None if others is None else banded(others, rule),
        recall,
    )
    return pairs.withColumn(
        "coef", jaccard(F.col("n_shared"), F.col("a.n_heads"), F.col("b.n_heads"))
    )


def ends(name: str, alias: str | None = None) -> tuple[Column, Column]:
    """Return the field ``name`` from both sides of a pair, as ``<alias>_a`` and ``<alias>_b``."""
    return F.col(f"a.{name}").alias(f"{alias or name}_a"), F.col(f"b.{name}").alias(
        f"{alias or name}_b"
    )


def build_element_links(alarms: DataFrame, rule: LinkRule = DEFAULTS.rule) -> DataFrame:
    """Build the network-wide links, one row per link, with ``ne_a < ne_b`` and ``coef``."""
    return similar_pairs(head_sets(alarms, ["ne"]), rule).select(*ends("ne"), "coef")


def symmetrize_pairs(
    pairs: DataFrame, left_col: str = "a", right_col: str = "b"
) -> DataFrame:
    """Return each pair in both directions: unchanged, and with ``left_col`` and ``right_col`` swapped."""
    directions = F.array(
        F.struct(left_col, right_col),
        F.struct(F.col(right_col).alias(left_col), F.col(left_col).alias(right_col)),
    )
    return pairs.select(
        F.inline(directions),
        *(name for name in pairs.columns if name not in (left_col, right_col)),
    )


def links_to_adjacency(links: DataFrame) -> DataFrame:
    """Convert links to adjacency rows (``ne``, ``partner``), one per direction."""
    return symmetrize_pairs(
        links.withColumnsRenamed({"ne_a": "ne", "ne_b": "partner"}), "ne", "partner"
    )


def to_directed_pairs(pairs: DataFrame, rule: LinkRule = DEFAULTS.rule) -> DataFrame:
    """Expand :func:`similar_pairs` output to the directed pairs where ``b`` is within the size tolerance of ``a``."""
    return symmetrize_pairs(pairs).filter(
        within_size_tolerance(F.col("a.n_heads"), F.col("b.n_heads"), rule)
    )


def build_oriented_pairs(sets: DataFrame, rule: LinkRule = DEFAULTS.rule) -> DataFrame:
    """Return linked elements as ``ne_left``, ``ne_right`` and ``coef``, with the higher element number on the left.

    A directed pair is swapped unless its first element has the higher number. Equal numbers and
    non-numeric names therefore produce one row for each direction that passes the size check.
    """
    ne_a, ne_b = F.col("a.ne"), F.col("b.ne")
    is_descending = element_number(ne_a) > element_number(ne_b)
    return (
        to_directed_pairs(similar_pairs(sets, rule), rule)
        .select(
            F.when(is_descending, ne_a).otherwise(ne_b).alias("ne_left"),
            F.when(is_descending, ne_b).otherwise(ne_a).alias("ne_right"),
            "coef",
        )
        .distinct()
    )


def score_comparable_pairs(
    sets: DataFrame, within: Sequence[str], rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Score all pairs of similarly sized, in-band sets within each group, including pairs with no overlap.

    There is no similarity threshold to prune on, so set size is part of the join key: each set is only
    joined to sets of a comparable size, which keeps the cost proportional to the output. Returns structs
    ``a < b`` and ``coef``.
    """
    members = banded(sets, rule).select(
        *within, "n_heads", F.struct(*sets.columns).alias("member")
    )
    comparable_sizes = F.filter(
        F.sequence(F.lit(rule.min_heads), "n_heads"),
        lambda size: sizes_comparable(F.col("n_heads"), size, rule),
    )
    larger = F.col("a.member")
    smaller = F.col("b.member")
    n_shared = F.size(F.array_intersect(larger.heads, smaller.heads))
    return (
        tiled_join(
            members.withColumn("n_heads", F.explode(comparable_sizes)),
            members,
            [*within, "n_heads"],
        )
        .filter((larger.n_heads > smaller.n_heads) | (larger > smaller))
        .select(
            F.least(larger, smaller).alias("a"),
            F.greatest(larger, smaller).alias("b"),
            jaccard(n_shared, larger.n_heads, smaller.n_heads).alias("coef"),
        )
    )
