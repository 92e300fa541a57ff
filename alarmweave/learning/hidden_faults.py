"""Factorize the element-by-bucket matrix of alarm starts (heads) into overlapping latent faults.

A network has about as many faults as it has groups of elements, and each affects few elements and few
buckets, so a fixed low-rank factorization would capture only the alarm storms. Here the factors are sparse
and their number grows with the network:

1. Each community of similar elements yields a candidate fault, active in the buckets that most members share.
2. An element qualifies for a fault if it has heads in at least half of those buckets and the overlap is significant.
3. Expectation-maximization (EM) splits every head among its element's faults and a background term for noise and
   storms. This is non-negative matrix factorization under a Poisson likelihood, on the sparse support.

Elements are included regardless of head count. Step 1 links similar elements with MinHash, since community detection
needs only some of the links. Step 2 is an exact join on single buckets, so it finds every qualifying membership.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.functions.sets import jaccard
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.graph import propagate_labels
from alarmweave.operators.heads import head_sets
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.operators.set_join import (
    OverlapPredicate,
    fingerprint,
    find_overlapping_pairs,
)
from alarmweave.plans.confounders import remove_storm_buckets
from alarmweave.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    scratch_scope,
)
from alarmweave.sources.tables import read_clean_alarms

BACKGROUND_FAULT = "background"
# Two elements are similar if the Jaccard coefficient of their head sets exceeds this.
SIMILARITY_THRESHOLD = 1 / 3
# A fault is active in buckets where more than this fraction of its community starts alarming.
MIN_ACTIVE_FRACTION = 0.5
# An element qualifies for a fault only if its heads cover at least this fraction of the fault's buckets.
MIN_FAULT_COVERAGE = 0.5
# Sets are matched on their first one, two and three heads under each of this many random bucket permutations.
NUM_PERMUTATIONS = 24
MAX_SKETCH_LENGTH = 3
COMMUNITY_VOTES = 4
# The fingerprint is shuffled with every sketch, so it is sized to fit in one 64-bit word.
FINGERPRINT_BITS = 61


def estimate_fault_weights(
    alarms: DataFrame, tolerance: float = 0.002, max_iterations: int = 500
) -> DataFrame:
    """Estimate the number (``n_explained``) and fraction (``weight``) of heads explained, per ``ne`` and ``fault``.

    A fault is named after an element of its community, and is listed for an element only if it explains at least
    one whole head. Every element also has a ``background`` fault, so its weights sum to 1. The fit converges when
    the mean absolute change in responsibilities falls below ``tolerance``, and raises ``RuntimeError`` if it does
    not converge within ``max_iterations``.
    """
    with scratch_scope(alarms.sparkSession) as persist_result:
        sets, n_elements = materialize_with_count(head_sets(alarms, ["ne"]))
        candidates = _build_candidate_causes(
            remove_storm_buckets(sets, n_elements).filter(F.col("n_heads") > 0),
            n_elements,
        )
        explained = (
            _fit_responsibilities(candidates, tolerance, max_iterations)
            .groupBy("ne", "fault")
            .agg(F.sum("credit").alias("n"))
        )
        faults = (
            explained.filter(F.col("n") >= 1)
            .groupBy("ne")
            .agg(
                F.collect_list(F.struct("fault", "n")).alias("faults"),
                F.sum("n").alias("n_in_faults"),
            )
        )
        residual = F.greatest(
            F.col("n_heads") - F.zeroifnull("n_in_faults"), F.lit(0.0)
        )
        background = F.array(
            F.struct(F.lit(BACKGROUND_FAULT).alias("fault"), residual.alias("n"))
        )
        return persist_result(
            sets.join(faults, "ne", "left")
            .select(
                "ne",
                "n_heads",
                F.inline(F.coalesce(F.concat("faults", background), background)),
            )
            .select(
                "ne",
                "fault",
                (F.col("n") / F.col("n_heads")).alias("weight"),
                F.col("n").alias("n_explained"),
            )
        )


def _build_candidate_causes(sets: DataFrame, n_elements: int) -> DataFrame:
    """Return one row per element, head and candidate fault, with the bucket's share of all heads."""
    sets, totals = materialize_with_metrics(sets, n_heads=F.sum("n_heads"))
    bucket_shares, metrics = materialize_with_metrics(
        sets.select(F.explode("heads").alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") / totals["n_heads"]).alias("bucket_share"),
        ),
        n_busy_buckets=F.expr(
            "percentile(bucket, 0.75, n_rows) - percentile(bucket, 0.25, n_rows) + 1"
        ),
    )

    # The null model spreads heads uniformly over their interquartile range of buckets, which allows for daily
    # seasonality and outlier dates. By the Chernoff bound, fewer than one element in the network is then expected
    # to reach a significant overlap by chance.
    def is_significant(size_a: Column, size_b: Column, overlap: Column) -> Column:
        expected = size_a * (size_b / metrics["n_busy_buckets"])
        chernoff_exponent = overlap * F.log(overlap / expected) - overlap + expected
        return (overlap > expected) & (chernoff_exponent > math.log(max(n_elements, 1)))

    def is_similar(size_a: Column, size_b: Column, overlap: Column) -> Column:
        return is_significant(size_a, size_b, overlap) & (
            jaccard(overlap, size_a, size_b) > SIMILARITY_THRESHOLD
        )

    faults = _build_candidate_faults(sets, _find_sketch_matches(sets, is_similar))
    candidates = (
        _find_fault_memberships(sets, faults, is_significant)
        .select("a.ne", "a.n_heads", "b.ne", F.array_intersect("a.heads", "b.heads"))
        .toDF("ne", "n_heads", "fault", "both")
        .select("ne", "n_heads", "fault", F.explode("both").alias("bucket"))
    )
    return join_summary_with_salting(
        candidates, bucket_shares, "bucket", spread=["ne"]
    ).drop("n_rows")


def _find_fault_memberships(
    sets: DataFrame, faults: DataFrame, is_significant: OverlapPredicate
) -> DataFrame:
    """Return distinct pairs of element ``a`` and fault ``b`` with sufficient coverage and a significant overlap.

    A head set of any size may cover a small fault, so longer signatures would miss matches. When joining on single
    buckets, the sets are shuffled whole and their shared heads are counted block by block.
    """
    elements = sets.select("ne", "heads", "n_heads", F.lit(1).alias("least"))
    faults = faults.withColumn(
        "least", F.ceil(MIN_FAULT_COVERAGE * F.col("n_heads")).cast("int")
    )
    return find_overlapping_pairs(
        elements, F.col("least"), is_significant, others=faults, length=1
    )


def _compute_sketches(sets: DataFrame) -> DataFrame:
    """Return ``ne``, ``n_heads`` and fingerprint ``bits`` per ``sketch``, a hashed prefix of the permuted head set."""

    def compute_min_hashes(seed: Column) -> Column:
        return F.slice(
            F.sort_array(F.transform("heads", lambda head: F.xxhash64(seed, head))),
            1,
            MAX_SKETCH_LENGTH,
        )

    def hash_prefixes(hashes: Column) -> Column:
        return F.array(
            *(
                F.xxhash64(F.slice(hashes, 1, length + 1))
                for length in range(MAX_SKETCH_LENGTH)
            )
        )

    min_hashes = F.transform(
        F.sequence(F.lit(1), F.lit(NUM_PERMUTATIONS)), compute_min_hashes
    )
    sketches = F.array_distinct(F.flatten(F.transform(min_hashes, hash_prefixes)))
    (bits,) = fingerprint(FINGERPRINT_BITS).values()
    return sets.withColumn("bits", bits).select(
        "ne", "n_heads", "bits", F.explode_outer(sketches).alias("sketch")
    )


def _find_sketch_matches(sets: DataFrame, predicate: OverlapPredicate) -> DataFrame:
    """Pair each set ``a`` with its sketches' representative sets ``b`` where the overlap satisfies ``predicate``.

    Self-pairs are excluded. A set has dozens of sketches, so its heads are not shuffled with them. They are joined
    back afterwards, for the distinct pairs that pass the fingerprint prefilter. Sketches cannot be hot keys, because
    all sets with the same sketch share a non-storm bucket.
    """
    window = (
        Window.partitionBy("sketch")
        .orderBy(F.xxhash64("sketch", "ne"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sizes = F.col("n_heads"), F.col("host.n_heads")
    max_overlap = F.expr(
        "least(n_heads - bit_count(bits & ~host.bits), host.n_heads - bit_count(host.bits & ~bits))"
    )
    representatives = (
        _compute_sketches(sets)
        .repartition("sketch")
        .withColumn("host", F.first(F.struct("ne", "n_heads", "bits")).over(window))
        .filter((F.col("ne") != F.col("host.ne")) & predicate(*sizes, max_overlap))
        .groupBy("ne")
        .agg(F.collect_set("host.ne").alias("hosts"))
    )
    set_lookup = sets.select("ne", F.struct("ne", "heads", "n_heads"))
    candidate_pairs = (
        representatives.join(set_lookup.toDF("ne", "a"), "ne")
        .select("a", F.explode("hosts").alias("host"))
        .join(set_lookup.toDF("host", "b"), "host")
    )
    overlaps = with_non_inlined_columns(
        candidate_pairs, n_shared=F.size(F.array_intersect("a.heads", "b.heads"))
    )
    return overlaps.filter(
        predicate(F.col("a.n_heads"), F.col("b.n_heads"), F.col("n_shared"))
    )


def _build_candidate_faults(sets: DataFrame, similar_pairs: DataFrame) -> DataFrame:
    """Build one candidate fault per community, with the same schema as a head set."""
    links = (
        similar_pairs.select(F.least("a.ne", "b.ne"), F.greatest("a.ne", "b.ne"))
        .toDF("ne_a", "ne_b")
        .distinct()
    )
    # Append a null bucket to every member so that the same aggregation also yields the community size.
    return (
        propagate_labels(materialize(links), COMMUNITY_VOTES)
        .join(sets, "ne")
        .select(
            "label",
            F.explode(F.array_append("heads", F.lit(None).cast("int"))).alias("bucket"),
        )
        .groupBy("label", "bucket")
        .count()
        .withColumn("n_members", F.max("count").over(Window.partitionBy("label")))
        .filter(
            F.col("bucket").isNotNull()
            & (F.col("count") > MIN_ACTIVE_FRACTION * F.col("n_members"))
        )
        .groupBy(F.col("label").alias("ne"))
        .agg(
            F.sort_array(F.collect_list("bucket")).alias("heads"),
            F.count("*").cast("int").alias("n_heads"),
        )
    )


def _fit_responsibilities(
    candidates: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Run EM to estimate each candidate fault's responsibility (``credit``) for each head."""
    candidates = materialize(
        candidates.withColumn(
            "credit", 1 / (F.count("*").over(Window.partitionBy("ne", "bucket")) + 1)
        )
    )
    for _ in range(max_iterations):
        previous = candidates
        candidates, metrics = materialize_with_metrics(
            _update_responsibilities(candidates), moved=F.zeroifnull(F.avg("moved"))
        )
        release(previous)
        if metrics["moved"] < tolerance:
            return candidates
    raise RuntimeError(f"the fault weights did not settle in {max_iterations} passes")


def _update_responsibilities(candidates: DataFrame) -> DataFrame:
    """Run one EM iteration: refit both factors (M-step), then recompute each head's responsibilities (E-step)."""
    activity = (
        candidates.groupBy("fault", "bucket")
        .agg(F.sum("credit").alias("credited"))
        .withColumn(
            "activity",
            F.try_divide(
                "credited", F.sum("credited").over(Window.partitionBy("fault"))
            ),
        )
    )
    residual = F.greatest(
        F.col("n_heads") - F.sum("credit").over(Window.partitionBy("ne")), F.lit(0.0)
    )
    responsibility = F.zeroifnull(F.try_divide("expected", "total"))
    return (
        candidates.join(activity, ["fault", "bucket"])
        .withColumn("background", residual * F.col("bucket_share"))
        .withColumn(
            "expected",
            F.sum("credit").over(Window.partitionBy("ne", "fault")) * F.col("activity"),
        )
        .withColumn(
            "total",
            F.col("background")
            + F.sum("expected").over(Window.partitionBy("ne", "bucket")),
        )
        .withColumns(
            {"credit": responsibility, "moved": F.abs(responsibility - F.col("credit"))}
        )
        .select("ne", "n_heads", "fault", "bucket", "bucket_share", "credit", "moved")
    )


@query
def latent_fault_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's weights on the latent faults that explain its alarm starts."""
    return estimate_fault_weights(read_clean_alarms(spark, data_dir))
