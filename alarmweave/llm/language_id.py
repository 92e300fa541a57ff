"""Language identification by word-based backoff (Jauhiainen et al., "HeLI, a Word-Based Backoff Method", 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest character n-grams, backing off to shorter n-grams until at least one is
in the vocabulary. The predicted language is the one with the highest total score over all words in the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alarmweave.llm.rows import wrap_with_key, wrap_documents, unwrap_documents
from alarmweave.llm.runtime import limit_arrow_batch_size, share
from alarmweave.llm.segments import SegmentMapper, build_word_split_table
from alarmweave.operators.frames import with_non_inlined_columns

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
# Natural log frequency assigned to a feature that is not in a language's vocabulary.
UNSEEN_SCORE = -16.0
# Maximum length, in characters, of a whole-word feature.
MAX_WORD_LENGTH = 48

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_WHOLE_WORD_ORDER = 0


class LanguageModel:
    """Per-language log frequencies of words (``order`` 0) and character n-grams of each order.

    Each language stores scores only for its own features, so model size is linear in the number of languages.
    """

    def __init__(self, frequencies: pa.Table) -> None:
        langs, orders, features = (
            frequencies[name].to_pylist() for name in ("lang", "order", "feature")
        )
        self.languages: list[str] = sorted(set(langs))
        self._rows: list[dict[str, int]] = [{} for _ in range(MAX_NGRAM_ORDER + 1)]
        vocabulary = sorted(set(zip(orders, features)))
        for row, (order, feature) in enumerate(vocabulary, start=1):
            self._rows[order][feature] = row
        # Row 0 is reserved for words with no known features, not even a single character.
        self._n_rows = len(vocabulary) + 1
        rows = np.array(
            [self._rows[order][feature] for order, feature in zip(orders, features)],
            np.int32,
        )
        scores = frequencies["log_frequency"].to_numpy().astype(np.float32)
        indices_by_lang: dict[str, list[int]] = defaultdict(list)
        for index, lang in enumerate(langs):
            indices_by_lang[lang].append(index)
        self._scores = [
            (rows[indices_by_lang[lang]], scores[indices_by_lang[lang]])
            for lang in self.languages
        ]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred``, ``score`` and ``n_words`` for each text."""
        results, segment_ids, offsets = self._mapper(texts)
        by_segment = np.frombuffer(b"".join(results), np.float32).reshape(
            -1, len(self.languages) + 1
        )
        text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        n_words, *sums = (
            np.bincount(text_ids, column[segment_ids], len(texts))
            for column in by_segment.T.astype(float)
        )
        best_lang = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_words = n_words > 0
            totals = np.stack(sums, axis=1)[has_words]
            best_lang[has_words] = totals.argmax(axis=1)
            # Words in a text are not independent, so their combined weight grows only with sqrt(n_words).
            logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
                n_words[has_words, None]
            )
            score[has_words] = 1 / np.exp(logits).sum(axis=1)
        fields = [
            pa.array([*self.languages, UNDETERMINED]).take(best_lang),
            score,
            n_words.astype(np.int64),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "n_words"])

    @cached_property
    def _mapper(self) -> SegmentMapper:
        return SegmentMapper(build_word_split_table(), self._score_segments)

    def _score_segments(self, segments: list[str]) -> list[bytes]:
        """Return each segment's word count and total score per language, packed as float32 bytes."""
        words = [_tokenize(segment) for segment in segments]
        features = [
            self._backoff(word) for segment_words in words for word in segment_words
        ]
        n_words = np.fromiter(map(len, words), int)
        n_features = np.fromiter(map(len, features), int)
        rows = np.array(
            [row for word_features in features for row in word_features], int
        )
        segment_ids = np.repeat(
            np.repeat(np.arange(len(segments)), n_words), n_features
        )
        weights = np.repeat(1 / n_features, n_features)
        sums = (
            np.bincount(segment_ids, scores * weights, len(segments))
            for scores in self._scores_at(rows)
        )
        packed = np.stack([n_words, *sums], axis=1).astype(np.float32)
        return packed.view(f"V{packed.itemsize * packed.shape[1]}").ravel().tolist()

    def _scores_at(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the scores of the given feature ``rows`` for each language."""
        dense_scores = np.full(self._n_rows, UNSEEN_SCORE, np.float32)
        for lang_rows, scores in self._scores:
            dense_scores[lang_rows] = scores
            yield dense_scores[rows]
            dense_scores[lang_rows] = UNSEEN_SCORE

    def _backoff(self, word: str) -> list[int]:
        """Return the row indices of the most specific in-vocabulary features of ``word``."""
        if row := self._rows[_WHOLE_WORD_ORDER].get(word):
            return [row]
        for order in range(MAX_NGRAM_ORDER, 0, -1):
            if rows := list(
                filter(None, map(self._rows[order].get, _char_ngrams(word, order)))
            ):
                return rows
        return [0]


def fit_language_model(
    labelled_df: DataFrame, docs_per_language: int = 2500, max_features: int = 10_000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    A language with more than ``docs_per_language`` rows is downsampled to that expected size using a hash of ``doc_id``
    and ``text``. The model keeps each language's ``max_features`` most frequent words and n-grams of each order,
    regardless of the number of languages. Ties are broken lexicographically. Empty input produces a model with no
    languages.
    """
    spark = labelled_df.sparkSession
    limit_arrow_batch_size(spark)
    sample_key = (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw")
    train_df = labelled_df.select("lang", "text", sample_key).filter(
        F.col("lang").isNotNull()
    )
    doc_counts = train_df.groupBy("lang").count().collect()
    sample_rates = F.map_from_arrays(
        F.lit([lang for lang, _ in doc_counts]).cast("array<string>"),
        F.lit([docs_per_language / n_docs for _, n_docs in doc_counts]).cast(
            "array<double>"
        ),
    )
    window = Window.partitionBy("lang", "order")
    frequencies = (
        train_df.filter(
            F.col("text").isNotNull() & (F.col("draw") <= sample_rates[F.col("lang")])
        )
        .mapInArrow(_count_features, "lang string, order int, feature string, n long")
        .groupBy("lang", "order", "feature")
        .agg(F.sum("n").alias("n"))
        .withColumn("log_frequency", F.log(F.col("n") / F.sum("n").over(window)))
        .withColumn("rank", F.row_number().over(window.orderBy(F.desc("n"), "feature")))
        .filter(F.col("rank") <= max_features)
    )
    return LanguageModel(
        frequencies.select("lang", "order", "feature", "log_frequency").toArrow()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``n_words``, computed only from each row's full text.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model has no languages.
    Ties go to the first language in alphabetical order. Rows are scored independently, without a shuffle. Existing
    columns with these three names are overwritten; other columns pass through.
    """
    shared_model = share(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double, n_words long")
    def predict(texts: pa.Array) -> pa.Array:
        return shared_model.value.predict(texts)

    scored_df = with_non_inlined_columns(wrap_with_key(docs), verdict=predict("text"))
    return unwrap_documents(
        scored_df,
        docs,
        **{name: F.col("verdict")[name] for name in ("lang_pred", "score", "n_words")},
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text contains a letter and has a language score of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, the score threshold is not applied.
    """
    is_identified = (F.col("n_words") > 0) & (
        F.col("score") >= (min_score if model.languages else 0)
    )
    return unwrap_documents(
        identify_languages(wrap_documents(docs), model).filter(is_identified), docs
    )


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _char_ngrams(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_counts_by_lang: dict[str, Counter[str]] = defaultdict(Counter)
        for lang, text in zip(
            batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
        ):
            word_counts_by_lang[lang].update(_tokenize(text.decode(errors="replace")))
        for lang, word_counts in word_counts_by_lang.items():
            yield _counts_to_batch(
                lang,
                _WHOLE_WORD_ORDER,
                {
                    word: n
                    for word, n in word_counts.items()
                    if len(word) <= MAX_WORD_LENGTH
                },
            )
            for order in range(1, MAX_NGRAM_ORDER + 1):
                ngram_counts: dict[str, int] = defaultdict(int)
                for word, n in word_counts.items():
                    for ngram in _char_ngrams(word, order):
                        ngram_counts[ngram] += n
                yield _counts_to_batch(lang, order, ngram_counts)


def _counts_to_batch(lang: str, order: int, counts: dict[str, int]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(counts)),
            "order": np.full(len(counts), order, np.int32),
            "feature": pa.array(list(counts), pa.string()),
            "n": pa.array(list(counts.values()), pa.int64()),
        }
    )
