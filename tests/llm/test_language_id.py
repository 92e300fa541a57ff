"""Tests for language identification on held-out documents, using word lookup with an n-gram fallback."""

from __future__ import annotations

import math
import pickle
import zlib
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from alarmweave.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from alarmweave.llm.queries import document_languages, is_held_out
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    documents,
    generate_edge_case_texts,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two synthetic languages. "zzzz" is a word of the first, but its n-grams suggest the second."""
    rows = [
        (1, "abba both zzzz tie", "aa"),
        (2, "zzzzz both both tie", "zz"),
        (3, None, "no"),
        (None, "x", None),
    ]
    return fit_language_model(documents(spark, rows, LABELLED_SCHEMA))


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, folder_with
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = dict(collect_sorted_rows(docs.select("doc_id", "lang")))
    predictions = collect_sorted_rows(document_languages(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    ]
    correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert sum(correct) / len(correct) >= 0.97
    assert all(0 <= score <= 1 for *_, score in predictions)

    mislabelled = docs.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    ).repartition(5)
    assert_rows_equal(
        document_languages(spark, folder_with(documents=mislabelled)), predictions
    )


def test_known_words_take_precedence_over_ngrams(spark, model):
    texts = ["ZZZZ", "zzzzzz", "qqabbqq", "qbq", "both", "tie", "告警"]
    docs = documents(spark, enumerate(texts))
    predictions = collect_sorted_rows(
        identify_languages(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert model.languages == ["aa", "zz"]
    assert [lang for _, lang, _ in predictions] == [
        "aa",
        "zz",
        "aa",
        "aa",
        "zz",
        "aa",
        "aa",
    ]
    assert [score for *_, score in predictions[4:]] == pytest.approx(
        [2 / 3, 1 / 2, 1 / 2]
    )


@pytest.mark.parametrize("n_languages", [176, 2000])
def test_model_retains_rare_words_and_stays_small_with_many_languages(
    spark, n_languages
):
    # The first two synthetic languages share an alphabet, so only whole words distinguish them.
    words = ["".join(letters) for letters in product("abcd", repeat=5)]
    Random(9).shuffle(words)
    rows = [(0, " ".join(words[:512]), "aa"), (1, " ".join(words[512:]), "bb")]
    rows += [(i, "xyz", f"rare{i}") for i in range(2, n_languages)]
    model = fit_language_model(documents(spark, rows, LABELLED_SCHEMA))
    predictions = identify_languages(
        documents(spark, enumerate(words)), model
    ).collect()
    assert sum(
        row.lang_pred == ("aa" if row.doc_id < 512 else "bb") for row in predictions
    ) == len(words)
    assert len(pickle.dumps(model)) < 1000 * n_languages


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = generate_edge_case_texts(Random(8))
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    predictions = identify_languages(
        documents(spark, rows).withColumn("Score", F.lit("replaced")), model
    )
    assert_rows_equal(
        predictions.filter(F.col("lang_pred") != "und").select("doc_id", "text"),
        rows_with_letters,
    )
    assert all(
        math.isfinite(row.score) and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions.collect()
    )
    filtered = filter_by_language_score(documents(spark, rows), model)
    assert_rows_equal(filtered.select("doc_id", "text"), rows_with_letters)
    assert_preserves_conflicting_columns(filtered)


def test_filters_low_confidence_texts_unless_model_is_empty(spark, model):
    docs = documents(spark, [(1, "abba"), (2, "tie"), (3, "42")])
    assert_rows_equal(
        filter_by_language_score(docs, model, min_score=0.9).select("doc_id"), [(1,)]
    )
    empty_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 3,
    )
    assert_rows_equal(
        filter_by_language_score(docs, empty_model).select("doc_id"), [(1,), (2,)]
    )
