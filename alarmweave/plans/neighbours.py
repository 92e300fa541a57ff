"""Top-k nearest-neighbour queries for network elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.operators.frames import top_n_per_group
from alarmweave.operators.graph import degrees
from alarmweave.operators.heads import head_sets
from alarmweave.operators.links import build_element_links, links_to_adjacency
from alarmweave.operators.nearest import find_nearest_sets
from alarmweave.scratch import materialize
from alarmweave.sources.tables import read_clean_alarms, read_table


def get_top_partners(links: DataFrame, limit: int = 5) -> DataFrame:
    """Return each linked element's ``limit`` strongest links, with its total partner count."""
    ranked = top_n_per_group(
        links_to_adjacency(links),
        ["ne"],
        [F.desc("coef"), F.asc("partner")],
        limit,
        "partner_no",
    )
    return ranked.join(degrees(links), "ne").select(
        "ne", "partner_no", "partner", "coef", "n_partners"
    )


@query
def ne_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's five most strongly associated partners."""
    return get_top_partners(
        materialize(build_element_links(read_clean_alarms(spark, data_dir)))
    )


@query
def requested_nearest_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each requested element's ten nearest neighbours by head set similarity, ignoring the size band."""
    requested = read_table(spark, data_dir, "pair_requests").select(
        F.col("ne_1").alias("ne")
    )
    return find_nearest_sets(
        head_sets(read_clean_alarms(spark, data_dir), ["ne"]),
        requested,
        limit=10,
        min_shared=3,
    )
