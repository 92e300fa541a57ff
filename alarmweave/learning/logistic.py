"""Logistic regression over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmweave.scratch import materialize_with_metrics

RIDGE_PENALTY = 0.003


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model on ``feature_cols`` and return an expression for the probability that ``label_col`` is true.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    train_df, counts = materialize_with_metrics(
        train_df.select(*feature_cols, F.col(label_col).cast("double").alias("label")),
        n=F.count("*"),
        positive=F.count_if(F.col("label") == 1),
    )
    if counts["positive"] in (0, counts["n"]):
        return F.lit((counts["positive"] + 1) / (counts["n"] + 2))
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(assembled)
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients.toArray(), feature_cols)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def area_under_roc(
    scored_df: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Return the ROC AUC of ``score_col`` on the labelled rows, or None unless both classes are present."""
    labelled_df = scored_df.filter(F.col(label_col).isNotNull()).select(
        score_col, F.col(label_col).cast("double").alias("label")
    )
    labelled_df, label_range = materialize_with_metrics(
        labelled_df, low=F.min("label"), high=F.max("label")
    )
    if label_range["low"] == label_range["high"]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
        labelled_df
    )
