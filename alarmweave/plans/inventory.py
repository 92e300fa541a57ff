"""Queries that reconcile alarms and links with the element and equipment inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.operators.cleaning import (
    has_excluded_class,
    filter_alarms_with_equipment,
)
from alarmweave.operators.graph import upstream_paths
from alarmweave.operators.links import build_element_links
from alarmweave.operators.ordering import find_streaks
from alarmweave.scratch import materialize
from alarmweave.settings import DEFAULTS, Cleaning
from alarmweave.sources.tables import read_clean_alarms, read_table


def reconcile_inventory(
    alarms: DataFrame, elements: DataFrame, cleaning: Cleaning = DEFAULTS.cleaning
) -> DataFrame:
    """Label each element in the alarms or inventory as ``unlisted``, ``silent``, ``other_equipment`` or ``ok``."""
    observation = F.when(
        F.col("eqp_id") != "", F.struct("event_ts", "msg_id", "eqp_id")
    )
    observed = alarms.groupBy("ne").agg(
        F.max(observation)["eqp_id"].alias("seen_eqp_id"),
        F.count_distinct("alarm_id").alias("n_alarms"),
    )
    inventory = elements.filter(~has_excluded_class(cleaning)).select(
        "ne", F.col("eqp_id").alias("listed_eqp_id"), F.lit(True).alias("is_listed")
    )
    status = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("n_alarms").isNull(), "silent")
        .when(F.col("listed_eqp_id") != F.col("seen_eqp_id"), "other_equipment")
        .otherwise("ok")
    )
    joined = observed.join(inventory, "ne", "full")
    return joined.select(
        "ne", status.alias("status"), "listed_eqp_id", "seen_eqp_id", "n_alarms"
    ).fillna(0)


@query
def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag elements that are missing from the inventory, have no alarms, or report from different equipment."""
    return reconcile_inventory(
        read_clean_alarms(spark, data_dir),
        read_table(spark, data_dir, "network_elements"),
    )


def build_equipment_history(alarms: DataFrame) -> DataFrame:
    """Derive each element's equipment assignment history (SCD Type 2) from its alarms."""
    messages = (
        filter_alarms_with_equipment(alarms)
        .select("ne", "event_ts", "msg_id", "eqp_id")
        .distinct()
    )
    return find_streaks(messages, "ne", ["event_ts", "msg_id"], "eqp_id").select(
        "ne",
        F.col("streak_no").cast("int").alias("stay_no"),
        "eqp_id",
        F.col("start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("n_rows").alias("n_messages"),
    )


@query
def element_rehoming_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's equipment history; rehoming splits its alarms across groups in within-equipment jobs."""
    return build_equipment_history(read_clean_alarms(spark, data_dir))


def with_topology_relation(
    links: DataFrame, elements: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Enrich each link with its endpoints' equipment and their closest ``relation`` in the inventory."""
    inventory = elements.select("ne", "eqp_id").join(equipment, "eqp_id")
    topology = inventory.select("ne", F.struct("eqp_id", "uplink_id", "site"))
    a, b = F.col("a"), F.col("b")
    relation = (
        F.when(a.isNull() | b.isNull(), "unknown")
        .when(a.eqp_id == b.eqp_id, "same_equipment")
        .when((a.uplink_id == b.eqp_id) | (b.uplink_id == a.eqp_id), "uplink")
        .when(a.site == b.site, "same_site")
        .otherwise("unrelated")
    )
    enriched = links.join(topology.toDF("ne_a", "a"), "ne_a", "left").join(
        topology.toDF("ne_b", "b"), "ne_b", "left"
    )
    return enriched.select(
        *links.columns,
        a.eqp_id.alias("eqp_a"),
        b.eqp_id.alias("eqp_b"),
        relation.alias("relation"),
    )


def _load_links_with_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_topology_relation(
        build_element_links(read_clean_alarms(spark, data_dir)),
        read_table(spark, data_dir, "network_elements"),
        read_table(spark, data_dir, "equipment"),
    )


@query
def pair_topology_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify links by topology relation to distinguish known neighbours from unrecorded dependencies."""
    return _load_links_with_topology(spark, data_dir).drop("eqp_a", "eqp_b")


def find_missing_relations(topology_links: DataFrame) -> DataFrame:
    """Return linked equipment pairs that are unrelated in the inventory, with link count and coefficient statistics."""
    return (
        topology_links.filter(F.col("relation") == "unrelated")
        .groupBy(
            F.least("eqp_a", "eqp_b").alias("eqp_a"),
            F.greatest("eqp_a", "eqp_b").alias("eqp_b"),
        )
        .agg(
            F.count("*").alias("n_links"),
            F.avg("coef").alias("mean_coef"),
            F.max("coef").alias("max_coef"),
        )
    )


@query
def unrecorded_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List equipment pairs that fail together but have no recorded relation, for inventory review."""
    return find_missing_relations(_load_links_with_topology(spark, data_dir))


def find_nearest_common_upstream(
    links: DataFrame, elements: DataFrame, equipment: DataFrame
) -> DataFrame:
    """For each link, find the equipment on both endpoints' uplink paths with the fewest total hops.

    Paths are joined per equipment pair. Most paths share upstream IDs, so that key alone would cause join fan-out.
    """
    eqp_lookup = elements.select("ne", "eqp_id")
    enriched = materialize(
        links.join(eqp_lookup.toDF("ne_a", "eqp_a"), "ne_a", "left").join(
            eqp_lookup.toDF("ne_b", "eqp_b"), "ne_b", "left"
        )
    )
    paths = upstream_paths(
        equipment.select("eqp_id", "uplink_id").toDF("node", "parent")
    )
    route = F.struct(
        F.col("hops_a") + F.col("hops_b"), "upstream_id", "hops_a", "hops_b"
    )
    nearest_ancestors = materialize(
        enriched.select("eqp_a", "eqp_b")
        .distinct()
        .join(paths.toDF("eqp_a", "upstream_id", "hops_a"), "eqp_a")
        .join(paths.toDF("eqp_b", "upstream_id", "hops_b"), ["eqp_b", "upstream_id"])
        .groupBy("eqp_a", "eqp_b")
        .agg(F.min(route).alias("route"))
    )
    links_with_routes = enriched.join(nearest_ancestors, ["eqp_a", "eqp_b"], "left")
    return links_with_routes.select(
        "ne_a", "ne_b", "route.upstream_id", "route.hops_a", "route.hops_b"
    )


@query
def pair_common_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest equipment upstream of both endpoints of each link, for root cause analysis."""
    return find_nearest_common_upstream(
        build_element_links(read_clean_alarms(spark, data_dir)),
        read_table(spark, data_dir, "network_elements"),
        read_table(spark, data_dir, "equipment"),
    )
