"""Encode whole texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from alarmweave.llm.arrays import to_binary_array
from alarmweave.llm.runtime import share
from alarmweave.llm.segments import SegmentMapper, build_split_table

ID_BYTES = 4
_SEGMENTS_PER_CALL = 256


def token_ids(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Tokenize ``text`` into a binary value of little-endian uint32 token ids. Null is treated as empty text.

    No special tokens are added. The vocabulary file is read on the driver and broadcast, so executors need no copy.
    """
    encoder = share(spark, _Encoder(Path(tokenizer_path).read_text(encoding="utf-8")))

    @F.arrow_udf("binary")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return to_binary_array(*encoder.value.mapper(texts).concatenated())

    return encode_udf(text)


class _Encoder:
    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def mapper(self) -> SegmentMapper:
        return SegmentMapper(_build_safe_split_table(self._tokenizer), self._encode)

    def _encode(self, segments: list[str]) -> Iterator[bytes]:
        for batch in batched(segments, _SEGMENTS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4").tobytes()
            bounds = ID_BYTES * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            yield from (ids[start:end] for start, end in pairwise(bounds.tolist()))


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a table of byte pairs that the byte-level pre-tokenizer always splits. Other tokenizers get no splits."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or is_context_sensitive
        or tokenizer.normalizer is not None
    ):
        return build_split_table([], [])
    # U+3000 is the highest whitespace code point.
    whitespace_end_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    split_table = build_split_table(set(range(256)) - whitespace_end_bytes, b" \n")
    split_table |= build_split_table(
        (byte for byte in range(128) if chr(byte).isalnum()), b".,;:!?"
    )
    for token in added_tokens:
        for pair in pairwise(token.content.encode()):
            split_table[pair] = False
    return split_table
