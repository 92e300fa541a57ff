"""Alarm code embeddings, learned from code co-occurrence on the same element.

A code's vector holds its positive pointwise mutual information (PPMI) with every context code. This is the matrix
that skip-gram training factorizes (Levy and Goldberg, "Neural Word Embedding as Implicit Matrix Factorization", 2014),
but computing it takes one counting pass over the alarms instead of many, and is deterministic. Vectors are stored
sparsely as (code, context) rows, so the same method works for any number of codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.operators.cleaning import clean_alarms, coded
from alarmweave.operators.links import symmetrize_pairs
from alarmweave.operators.tiling import tiled_self_join
from alarmweave.plans.codes import build_run_sequences
from alarmweave.scratch import materialize, materialize_with_metrics
from alarmweave.sources.tables import read_table

# Weight of a context code in the previous or next run, relative to one in the same run.
NEIGHBOUR_RUN_WEIGHT = 0.25


def context_counts(alarms: DataFrame) -> DataFrame:
    """Return the co-occurrence count ``n`` and total ``weight`` per ``code`` and ``context``, excluding self-pairs."""

    def add_weight(codes: Column | str, weight: float) -> Column:
        code_array = F.coalesce(codes, F.array().cast("array<string>"))
        return F.transform(
            code_array,
            lambda code: F.struct(code.alias("context"), F.lit(weight).alias("weight")),
        )

    window = Window.partitionBy("ne").orderBy("head_bucket")
    neighbours = {
        "before": F.lag("codes").over(window),
        "after": F.lead("codes").over(window),
    }
    contexts = F.concat(
        add_weight("codes", 1.0),
        *(add_weight(name, NEIGHBOUR_RUN_WEIGHT) for name in neighbours),
    )
    return (
        build_run_sequences(alarms)
        .withColumns(neighbours)
        .select("codes", F.inline(contexts))
        .withColumn("code", F.explode("codes"))
        .filter(F.col("code") != F.col("context"))
        .groupBy("code", "context")
        .agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    )


def embed_codes(alarms: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Return each code's sparse unit vector (``contexts`` and their values in ``vector``) and its nearest neighbour.

    ``codes`` lists the codes to return and defaults to those in ``alarms``. A code with no positive-PMI context
    uses itself as its only context and has a null ``nearest_code``.
    """
    counts, metrics = materialize_with_metrics(
        context_counts(alarms), total=F.sum("weight")
    )
    by_code = Window.partitionBy("code")
    pmi = F.col("association")
    code_total, context_total = (
        F.sum("weight").over(Window.partitionBy(name)) for name in ("code", "context")
    )
    entries = materialize(
        counts.withColumn(
            "association",
            F.log(F.col("weight") / code_total * metrics["total"] / context_total),
        )
        .filter(pmi > 0)
        .select(
            "code",
            "context",
            (pmi / F.sqrt(F.sum(pmi**2).over(by_code))).alias("value"),
        )
    )
    vectors = entries.groupBy("code").agg(
        F.sort_array(F.collect_list(F.struct("context", "value"))).alias("entries")
    )
    return (
        (coded(alarms) if codes is None else codes)
        .select("code")
        .distinct()
        .join(counts.groupBy("code").agg(F.sum("n").alias("n")), "code", "left")
        .join(vectors, "code", "left")
        .join(_nearest_codes(entries), "code", "left")
        .select(
            "code",
            F.zeroifnull("n").alias("n_contexts"),
            F.coalesce("entries.context", F.array("code")).alias("contexts"),
            F.coalesce("entries.value", F.lit([1.0])).alias("vector"),
            "nearest_code",
            "similarity",
        )
    )


def _nearest_codes(entries: DataFrame) -> DataFrame:
    """Find each code's nearest neighbour by cosine similarity, using a self-join on shared contexts."""
    scores = (
        tiled_self_join(entries, ["context"], "code")
        .groupBy("a.code", F.col("b.code").alias("other"))
        .agg(
            F.round(F.sum(F.col("a.value") * F.col("b.value")), 12).alias("similarity")
        )
    )
    nearest = F.min_by("other", F.struct(-F.col("similarity"), "other")).alias(
        "nearest_code"
    )
    return (
        symmetrize_pairs(scores, "code", "other")
        .groupBy("code")
        .agg(nearest, F.max("similarity").alias("similarity"))
    )


@query
def alarm_code_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alarm code's embedding and its most similar code."""
    raw_alarms = read_table(spark, data_dir, "alarms")
    return embed_codes(
        clean_alarms(raw_alarms),
        coded(raw_alarms).select(F.col("standard_alarm_id").alias("code")),
    )
