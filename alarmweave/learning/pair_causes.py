"""Train a classifier on operator reviews to predict whether two elements share a cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.learning.logistic import area_under_roc, fit_logistic_regression
from alarmweave.learning.quality import log_metric
from alarmweave.plans.confounders import build_storm_free_head_sets
from alarmweave.scratch import materialize
from alarmweave.sources.tables import read_clean_alarms, read_table

# Reviews whose id is divisible by this are held out for evaluation.
HOLD_OUT_EVERY = 5
MAX_LAG_BUCKETS = 3


def pair_features() -> dict[str, Column]:
    """Return symmetric feature expressions for two element profiles aliased ``a`` and ``b``."""

    def count_overlap(lag: int) -> Column:
        return F.array_size(
            F.array_intersect(
                F.transform("a.heads", lambda head: head + lag), "b.heads"
            )
        )

    smaller_size = F.least("a.n_heads", "b.n_heads") + 1
    larger_size = F.greatest("a.n_heads", "b.n_heads") + 1
    overlap = count_overlap(0)
    lagged_overlap = F.greatest(
        *(
            count_overlap(lag) + count_overlap(lag + 1)
            for lag in range(-MAX_LAG_BUCKETS, MAX_LAG_BUCKETS)
        )
    )
    features = {
        "log_shared": F.log1p(overlap),
        "share_of_smaller": overlap / smaller_size,
        "share_of_larger": overlap / larger_size,
        "log_delayed": F.log1p(lagged_overlap),
        "delayed_share": lagged_overlap / smaller_size,
        "log_smaller": F.log(smaller_size),
        "log_larger": F.log(larger_size),
        "both_alarm": F.col("a.heads").isNotNull() & F.col("b.heads").isNotNull(),
        "same_equipment": F.col("a.eqp_id") == F.col("b.eqp_id"),
        "same_class": F.col("a.object_class") == F.col("b.object_class"),
    }
    return {
        name: F.coalesce(feature.cast("double"), F.lit(0.0))
        for name, feature in features.items()
    }


def score_reviews(
    alarms: DataFrame, reviews: DataFrame, elements: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return scores for all reviews outside the training set, and the held-out ROC AUC.

    The features compare the two elements' heads outside storms, with and without a lag, and their
    inventory attributes. A pair is still scored if an element has no alarms or no inventory row.
    """
    profiles = materialize(
        build_storm_free_head_sets(alarms).join(
            elements.select("ne", "eqp_id", "object_class"), "ne", "full"
        )
    )
    features = pair_features()
    features_df = materialize(
        reviews.join(profiles.alias("a"), F.col("ne_a") == F.col("a.ne"), "left")
        .join(profiles.alias("b"), F.col("ne_b") == F.col("b.ne"), "left")
        .select(
            "review_id",
            "same_cause",
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    is_labelled = F.col("same_cause").isNotNull()
    is_train = is_labelled & (F.col("review_id") % HOLD_OUT_EVERY != 0)
    probability = fit_logistic_regression(
        features_df.filter(is_train), list(features), "same_cause"
    )
    scored_df = features_df.filter(~is_train).withColumns(
        {"held_out": is_labelled, "score": probability}
    )
    return scored_df.select("review_id", "held_out", "score"), area_under_roc(
        scored_df, "score", "same_cause"
    )


@query
def pair_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict common-cause probabilities for unlabelled and held-out reviews instead of using a fixed threshold."""
    scores, auc = score_reviews(
        read_clean_alarms(spark, data_dir),
        read_table(spark, data_dir, "pair_reviews"),
        read_table(spark, data_dir, "network_elements"),
    )
    log_metric(
        "common-cause model", "area under the ROC curve on held-out reviews", auc
    )
    return scores
