"""Predict the standard code of an alarm from the vendor's message text.

The model is a decision list (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994): each
feature maps to its most frequent code, and the most reliable matching rule gives the prediction. Training
and inference use only aggregations and joins, and the model size does not depend on the number of codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.catalog import query
from alarmweave.learning.quality import log_metric
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.scratch import materialize, materialize_with_metrics
from alarmweave.sources.tables import read_table

# Messages whose alarm id is divisible by this are held out for evaluation.
HOLD_OUT_EVERY = 5
TEXT_FEATURE_COLUMNS = ("title", "alarm_text", "maker", "object_class")
# A rule's reliability is hits / (occurrences + smoothing). Full titles get less smoothing because one
# occurrence of a title is much stronger evidence than one occurrence of a word.
TITLE_SMOOTHING = 0.1
FRAGMENT_SMOOTHING = 5.0
STEM_LENGTH = 4


def predict_codes(
    messages: DataFrame, alarm_codes: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return predicted codes for all messages outside the training set, and the held-out accuracy."""
    code_lookup = alarm_codes.select(
        "standard_alarm_id", F.col("standard_alarm_id").alias("code")
    )
    unique_messages = messages.select(
        "msg_id", "alarm_id", "standard_alarm_id", *TEXT_FEATURE_COLUMNS
    ).distinct()
    unique_messages = materialize(
        unique_messages.join(code_lookup, "standard_alarm_id", "left")
    )
    is_labelled = F.col("code").isNotNull()
    is_train = is_labelled & (F.col("alarm_id") % HOLD_OUT_EVERY != 0)
    inference_df = unique_messages.filter(~is_train).withColumn(
        "wording", F.md5(F.to_json(F.struct(*TEXT_FEATURE_COLUMNS)))
    )
    rules = materialize(_learn_rules(unique_messages.filter(is_train)))
    most_frequent_code = (
        unique_messages.filter(is_train)
        .groupBy("code")
        .count()
        .agg(F.max(F.struct("count", "code"))["code"])
    )
    text_predictions = materialize(
        _apply_rules(
            rules, inference_df.select("wording", *TEXT_FEATURE_COLUMNS).distinct()
        )
    )
    predictions, metrics = materialize_with_metrics(
        inference_df.join(text_predictions, "wording", "left").select(
            "msg_id",
            "code",
            F.coalesce("predicted_code", F.lit(most_frequent_code.first()[0])).alias(
                "predicted_code"
            ),
        ),
        accuracy=F.avg((F.col("predicted_code") == F.col("code")).cast("double")),
    )
    return (
        predictions.select("msg_id", is_labelled.alias("held_out"), "predicted_code"),
        metrics["accuracy"],
    )


def _learn_rules(train_df: DataFrame) -> DataFrame:
    """Return the most frequent ``code`` for each feature (``clue``), with its smoothed precision."""
    reliability = F.col("best.hits") / (F.col("occurrences") + F.col("doubt"))
    return (
        _explode_features(train_df.groupBy(*TEXT_FEATURE_COLUMNS, "code").count())
        .groupBy("clue", "doubt", "code")
        .agg(F.sum("count").alias("hits"))
        .groupBy("clue", "doubt")
        .agg(
            F.max(F.struct("hits", "code")).alias("best"),
            F.sum("hits").alias("occurrences"),
        )
        .select(
            "clue",
            "best.code",
            reliability.alias("reliability"),
            F.col("occurrences").alias("n_rows"),
        )
    )


def _apply_rules(rules: DataFrame, texts: DataFrame) -> DataFrame:
    """Predict a code per ``wording``, a digest that avoids copying long text into every feature row."""
    rule_priority = F.struct("is_wording", "reliability", "code")
    matched = join_summary_with_salting(
        _explode_features(texts), rules, "clue", spread=["wording"]
    )
    return matched.groupBy("wording").agg(
        F.max(rule_priority)["code"].alias("predicted_code")
    )


def _explode_features(texts: DataFrame) -> DataFrame:
    """Explode each message text into one row per hashed feature (``clue``).

    The source feature (vendor and object class) is a fallback, used only when no text feature matches a rule.
    """

    def build_feature(
        kind: str, smoothing: float, *parts: Column | str, is_text: bool = True
    ) -> Column:
        fields = {
            "clue": F.xxhash64(F.lit(kind), *parts),
            "doubt": F.lit(smoothing),
            "is_wording": F.lit(is_text),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # Use sorted word prefixes so that titles still match when vendors abbreviate or reorder words.
    stems = F.sort_array(
        F.transform("title_words", lambda word: F.left(word, F.lit(STEM_LENGTH)))
    )
    features = F.concat(
        F.array(
            build_feature("title", TITLE_SMOOTHING, "title_words"),
            build_feature("title stems", TITLE_SMOOTHING, stems),
            build_feature(
                "title on class", FRAGMENT_SMOOTHING, "title_words", "object_class"
            ),
            build_feature(
                "source", FRAGMENT_SMOOTHING, "maker", "object_class", is_text=False
            ),
        ),
        F.transform(
            F.array_distinct("title_words"),
            lambda word: build_feature("title word", FRAGMENT_SMOOTHING, word),
        ),
        F.transform(
            F.array_distinct(_tokenize("alarm_text")),
            lambda word: build_feature("text word", FRAGMENT_SMOOTHING, word),
        ),
    )
    return texts.withColumn("title_words", _tokenize("title")).select(
        "*", F.inline(features)
    )


def _tokenize(col_name: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(col_name, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


@query
def missing_code_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing alarm codes to fill gaps in the code series."""
    messages = read_table(spark, data_dir, "alarms")
    alarm_codes = read_table(spark, data_dir, "alarm_codes")
    predictions, accuracy = predict_codes(messages, alarm_codes)
    log_metric("code prediction", "accuracy on held-out messages", accuracy)
    return predictions
