"""Predict from its history whether an element will alarm on the next day."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.learning.logistic import area_under_roc, fit_logistic_regression
from alarmweave.learning.quality import log_metric
from alarmweave.operators.cleaning import is_raised_before, raised_on
from alarmweave.scratch import materialize
from alarmweave.sources.tables import read_clean_alarms

FORECAST_DATE = date(2014, 11, 16)
# Days below this fraction of the peak daily count of alarming elements are treated as pre-feed or outage days.
MIN_COVERAGE_FRACTION = 0.2


def predict_alarm_risk(
    alarms: DataFrame, day: date, training_days: int = 5
) -> DataFrame:
    """Return ``n_active_days`` and the ``risk`` of an alarm on ``day`` for each element seen before that day.

    Features cover an element's full history. Training uses one snapshot for each of the last ``training_days``,
    built from the history before that day, so each element contributes at most that many labelled rows.
    """
    snapshots = materialize(build_feature_snapshots(alarms, day, training_days))
    feature_cols = snapshots.drop(
        "ne", "target_age", "n_active_days", "alarmed"
    ).columns
    risk = fit_logistic_regression(
        snapshots.filter(F.col("target_age") > 0), feature_cols, "alarmed"
    )
    return snapshots.filter(F.col("target_age") == 0).select(
        "ne", "n_active_days", risk.alias("risk")
    )


def build_feature_snapshots(
    alarms: DataFrame, day: date, training_days: int
) -> DataFrame:
    """Build each element's features and ``alarmed`` label as of ``day`` (``target_age`` 0) and each training day."""
    hour_bitmask = F.bit_or(F.expr("shiftleft(1, hour(event_ts))"))
    daily_activity = materialize(
        alarms.filter(is_raised_before(day))
        .withColumn("age", F.date_diff(F.lit(day), F.col("event_ts").cast("date")))
        .groupBy("ne", "age")
        .agg(
            F.bit_count(hour_bitmask).alias("n_hours"),
            F.max(F.hour("event_ts")).alias("last_hour"),
        )
    )
    features = _feature_aggregates(_get_covered_day_offsets(daily_activity))
    return (
        daily_activity.repartition("ne")
        .withColumn("target_age", F.explode(F.sequence(F.lit(0), F.lit(training_days))))
        .groupBy("ne", "target_age")
        .agg(
            F.count_if(F.col("age") > F.col("target_age"))
            .cast("int")
            .alias("n_active_days"),
            F.bool_or(F.col("age") == F.col("target_age")).alias("alarmed"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
        .filter(F.col("n_active_days") > 0)
    )


def compute_forecast_auc(
    forecast: DataFrame, alarms: DataFrame, day: date
) -> float | None:
    """Return the ROC AUC of a forecast for ``day``. Requires that day's alarms to be available."""
    positive_labels = (
        alarms.filter(raised_on(day))
        .select("ne", F.lit(True).alias("alarmed"))
        .distinct()
    )
    return area_under_roc(
        forecast.join(positive_labels, "ne", "left").fillna(False), "risk", "alarmed"
    )


def _get_covered_day_offsets(daily_activity: DataFrame) -> list[int]:
    """Return the offsets of days the feed covers, so gaps do not dilute rates. Collects at most one row per day."""
    daily_counts = daily_activity.groupBy("age").count()
    peak_count = daily_counts.agg(F.max("count")).scalar()
    return [
        day_offset
        for day_offset, _ in daily_counts.filter(
            F.col("count") >= MIN_COVERAGE_FRACTION * peak_count
        ).collect()
    ]


def _feature_aggregates(covered_offsets: list[int]) -> dict[str, Column]:
    """Return per-element feature aggregates that use only days before the target day."""

    def in_lookback(day_offset: Column, lookback_days: float = math.inf) -> Column:
        return (day_offset - F.col("target_age")).between(1, lookback_days)

    def average_per_day(value: Column, lookback_days: float = math.inf) -> Column:
        n_covered_days = F.size(
            F.filter(
                F.lit(covered_offsets).cast("array<int>"),
                lambda day_offset: in_lookback(day_offset, lookback_days),
            )
        )
        is_included = in_lookback(F.col("age"), lookback_days) & F.col("age").isin(
            covered_offsets
        )
        return F.sum(F.when(is_included, value).otherwise(0)) / F.greatest(
            n_covered_days, F.lit(1)
        )

    return {
        "active_share": average_per_day(F.lit(1)),
        "log_uncovered_days": F.log1p(
            F.count_if(in_lookback(F.col("age")) & ~F.col("age").isin(covered_offsets))
        ),
        "log_hours": F.log(average_per_day(F.col("n_hours")) + 0.1),
        "log_recent_hours": F.log1p(average_per_day(F.col("n_hours"), 3)),
        "alarmed_day_before": F.bool_or(in_lookback(F.col("age"), 1)),
        "alarmed_hour_before": F.bool_or(
            in_lookback(F.col("age"), 1) & (F.col("last_hour") == 23)
        ),
    }


@query
def next_day_alarm_risk(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DATE
) -> DataFrame:
    """Predict each element's alarm risk for the feed's last day, training on the preceding days."""
    alarms = read_clean_alarms(spark, data_dir)
    forecast = predict_alarm_risk(alarms, day)
    log_metric(
        "alarm risk",
        f"area under the ROC curve on {day}",
        compute_forecast_auc(forecast, alarms, day),
    )
    return forecast
