"""Convert raw documents to packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last preserve
their input columns and keep ``n_chars`` in sync with the text. Handling of nulls, empty texts and duplicate rows
is documented on the operator that each stage calls. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.llm.language_id import fit_language_model, filter_by_language_score
from alarmweave.llm.line_dedup import dedup_lines
from alarmweave.llm.packing import chunk_documents, pack
from alarmweave.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, is_held_out
from alarmweave.llm.rows import wrap_documents, unwrap_documents
from alarmweave.llm.simhash import SimHashRule, drop_near_duplicates
from alarmweave.llm.suffix_dedup import remove_repeats
from alarmweave.llm.tables import read_corpus_table, get_tokenizer_path
from alarmweave.scratch import release, scratch_scope
from alarmweave.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low language score, using a model trained on the corpus's own labels."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last of them. No rows are dropped."""
    return _recompute_char_counts(
        unwrap_documents(dedup_lines(wrap_documents(docs)), docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, Hamming distance of at most three)."""
    return drop_near_duplicates(docs, SimHashRule(shingle_words=3, max_distance=3))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated substring of 200 bytes or more. No rows are dropped."""
    return _recompute_char_counts(remove_repeats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 1024-token sequence."""
    chunks = chunk_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as persist_result:
            result = persist_result(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
