"""Queries that run each corpus operator on a full table in a data directory and return easily comparable results."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmweave.llm.embedding_dedup import embedding_components
from alarmweave.llm.language_id import fit_language_model, identify_languages
from alarmweave.llm.line_dedup import dedup_lines
from alarmweave.llm.packing import chunk_documents, pack
from alarmweave.llm.piece_codec import PieceCodec
from alarmweave.llm.rows import text_or_empty
from alarmweave.llm.runtime import workspace
from alarmweave.llm.simhash import simhash_components
from alarmweave.llm.spotsig_matcher import spot_signature_classes
from alarmweave.llm.suffix_dedup import mark_repeats
from alarmweave.llm.tables import read_corpus_table, get_tokenizer_path
from alarmweave.llm.warc import PAGE_ID_HEADER, read_warc, write_warc
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.scratch import materialize, new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
PIECE_MODEL = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents excluded from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 1024-token sequences and the CRC-32 of its token ids."""
    pieces = chunk_documents(
        _read_texts(spark, data_dir),
        get_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its connected component and whether it is retained."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL))
    encoded = with_non_inlined_columns(
        _read_texts(spark, data_dir), coded=codec.encode_checked("text")
    )
    return encoded.select(
        "doc_id",
        "coded.ids",
        F.array_size("coded.ids").alias("n_tokens"),
        "coded.round_trip",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and the SHA-256 of the remaining text."""
    cleaned = dedup_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its connected component at Hamming distance <= 3."""
    components = simhash_components(_read_texts(spark, data_dir))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document are in duplicate 200-byte substrings, and the SHA-256 of the rest."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return mark_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def spot_signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on spot signatures with Jaccard similarity >= 0.8."""
    return spot_signature_classes(_read_texts(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and summarize the records read back, resolving revisits to their original payloads."""
    with workspace(spark) as persist_result:
        archive_dir = new_scratch_path(spark, "archives")
        write_warc(
            read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
        )
        records = materialize(
            read_warc(spark, archive_dir).select(
                F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
                "record_type",
                F.coalesce("refers_to", "record_id").alias("response_id"),
                F.length("payload").cast("long").alias("payload_bytes"),
                F.sha2("payload", 256).alias("payload_digest"),
            )
        )
        is_response = F.col("record_type") == "response"
        response = F.max(
            F.when(is_response, F.struct("page_id", "payload_bytes", "payload_digest"))
        ).alias("response")
        responses = materialize(
            records.groupBy("response_id").agg(response, F.count("*").alias("n_rows"))
        )
        return persist_result(
            join_summary_with_salting(
                records, responses, "response_id", spread=["page_id"]
            ).select(
                "page_id",
                "response.payload_bytes",
                "response.payload_digest",
                "record_type",
                F.when(~is_response, F.col("response.page_id")).alias("refers_to"),
            )
        )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
