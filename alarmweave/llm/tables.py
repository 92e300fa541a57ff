"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id, embedding) or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
