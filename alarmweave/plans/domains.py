"""Graph analyses of element links: fault domains, their structure and likely root causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.operators import graph
from alarmweave.operators.heads import build_detailed_head_sets
from alarmweave.operators.links import build_element_links, ends, similar_pairs
from alarmweave.plans.evidence import compute_lead_lag
from alarmweave.scratch import materialize
from alarmweave.settings import DEFAULTS, LinkRule
from alarmweave.sources.tables import read_clean_alarms, read_table


def _materialize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(build_element_links(read_clean_alarms(spark, data_dir)))


def find_fault_domains(links: DataFrame) -> DataFrame:
    """Return each linked element with its connected ``component`` and that component's member and link counts."""
    members = materialize(
        graph.connected_components(links).join(graph.degrees(links), "ne")
    )
    component_sizes = members.groupBy("component").agg(
        F.count("*").alias("n_members"),
        F.shiftright(F.sum("n_partners"), 1).alias("n_links"),
    )
    return members.join(materialize(component_sizes), "component").select(
        "ne", "component", "n_members", "n_links"
    )


@query
def association_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fault domains, the connected components of the link graph."""
    return find_fault_domains(_materialize_links(spark, data_dir))


def find_domain_episodes(
    alarms: DataFrame, rule: LinkRule = DEFAULTS.rule
) -> DataFrame:
    """Return buckets where more than half of a fault domain's members start alarming, with the first to alarm."""
    sets_df = materialize(
        build_detailed_head_sets(alarms, rule, time=F.min("event_ts"))
    )
    domains = find_fault_domains(
        materialize(similar_pairs(sets_df, rule).select(*ends("ne")))
    )
    return (
        domains.join(sets_df, "ne")
        .select("component", "n_members", "ne", F.inline("starts"))
        .groupBy("component", "bucket", "n_members")
        .agg(
            F.count("*").alias("n_starting"),
            F.min("time").alias("first_time"),
            F.min_by("ne", F.struct("time", "ne")).alias("first_ne"),
        )
        .filter(2 * F.col("n_starting") > F.col("n_members"))
    )


@query
def fault_domain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domain-wide fault episodes, so that one ticket can replace the members' individual alarms."""
    return find_domain_episodes(read_clean_alarms(spark, data_dir))


def compute_cohesion_metrics(links: DataFrame) -> DataFrame:
    """Compute ``n_partners``, ``n_triangles`` and ``core_number`` for each linked element."""
    return graph.triangle_counts(links).join(graph.core_numbers(links), "ne")


@query
def association_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return core numbers and triangle counts, which distinguish dense fault groups from sparse chains."""
    return compute_cohesion_metrics(_materialize_links(spark, data_dir))


@query
def association_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum spanning forest of the links: a minimal rule set that keeps each fault domain connected."""
    return graph.spanning_forest(
        _materialize_links(spark, data_dir), rank=-F.col("coef")
    )


def detect_communities(links: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Assign each linked element a ``community`` by label propagation, and add the community size."""
    labels = graph.propagate_labels(links, n_iterations).withColumnRenamed(
        "label", "community"
    )
    community_sizes = labels.groupBy("community").agg(F.count("*").alias("n_members"))
    return labels.join(materialize(community_sizes), "community").select(
        "ne", "community", "n_members"
    )


@query
def association_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split large fault domains into densely linked communities."""
    return detect_communities(_materialize_links(spark, data_dir))


def rank_root_causes(
    lead_lag_df: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank with each link directed to the element that more often alarms first, or both ways on a tie."""
    edges_to_a = lead_lag_df.filter(F.col("n_a_first") >= F.col("n_b_first")).select(
        "ne_b", "ne_a"
    )
    edges_to_b = lead_lag_df.filter(F.col("n_b_first") >= F.col("n_a_first")).select(
        "ne_a", "ne_b"
    )
    return graph.page_rank(
        edges_to_a.union(edges_to_b).toDF("source", "target"), n_iterations, damping
    )


@query
def root_cause_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank likely root causes by PageRank over links directed to the element that alarms first."""
    return rank_root_causes(
        materialize(compute_lead_lag(read_clean_alarms(spark, data_dir)))
    )


@query
def requested_impact_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all elements reachable through links from each operator-requested element, with hop counts."""
    sources = read_table(spark, data_dir, "pair_requests").select(
        F.col("ne_1").alias("source_ne")
    )
    return graph.hop_counts(_materialize_links(spark, data_dir), sources)
