"""Helpers for passing arbitrary input columns through operators, with support for null and duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def passthrough_aliases(df: DataFrame) -> list[str]:
    """Return positional aliases for the columns of ``df`` to avoid name collisions with intermediate columns."""
    return [f"_column_{i}" for i in range(len(df.columns))]


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Add a ``key`` column and rename every input column except ``text`` to its passthrough alias.

    The key is a struct of ``doc_id`` and a hash of the text. It is never null, is deterministic across task retries,
    and distinguishes different texts that share an id.
    """
    aliases = _wrapped_column_names(docs)
    # Use nullable fields to match keys read back from storage, so joining with them needs no cast or extra shuffle.
    key_type = (
        StructType()
        .add("doc_id", docs.schema["doc_id"].dataType)
        .add("text_hash", "long")
    )
    key = F.struct(aliases[docs.columns.index("doc_id")], F.xxhash64("text")).cast(
        key_type
    )
    return docs.toDF(*aliases).withColumn("key", key)


def unwrap_documents(
    wrapped_docs: DataFrame, docs: DataFrame, **result_cols: Column
) -> DataFrame:
    """Restore the columns of ``docs`` and apply ``result_cols``, replacing ``text`` in place and appending the rest."""
    new_cols = [name for name in result_cols if name != "text"]
    renames = {
        alias: name
        for alias, name in zip(_wrapped_column_names(docs), docs.columns)
        if name.lower() not in new_cols
    }
    return (
        wrapped_docs.withColumns(result_cols)
        .select(*renames, *new_cols)
        .toDF(*renames.values(), *new_cols)
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Alias the input columns so an operator's output cannot overwrite them. Reverse with :func:`unwrap_documents`."""
    return wrap_with_key(docs).withColumn("doc_id", F.col("key.doc_id")).drop("key")


def _wrapped_column_names(docs: DataFrame) -> list[str]:
    return [
        "text" if name == "text" else alias
        for name, alias in zip(docs.columns, passthrough_aliases(docs))
    ]


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(col_name, F.lit(""))


def content_digest(content: Column | str) -> Column:
    """Return the first 128 bits of the content's SHA-256 hash, for use as a grouping or join key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))
