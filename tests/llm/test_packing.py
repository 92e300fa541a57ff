"""Tests that sequence packing places every token exactly once, without gaps, in a near-minimal number of bins."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from alarmweave.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack,
)
from alarmweave.llm.queries import PACKING_TOKENIZER, packed_pieces
from alarmweave.llm.tables import get_tokenizer_path
from alarmweave.llm.tokens import token_ids
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_preserves_conflicting_columns,
    documents,
    generate_edge_case_texts,
    generate_text,
)

FRAGMENTS = [
    *" \n\t 　 \x85.,!?'é告🔥1a",
    "  ",
    "'s",
    "'ll",
    "word",
    "42",
    "<|endoftext|>",
    "\r\n",
]


def encode_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def count_gapless_sequences(chunks, capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_whole_text_encoding(spark, name):
    rng = Random(6)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=i % 40))) for i in range(2000)]
    expected = [
        (doc_id, encode_ids(tokenizer.encode(text, add_special_tokens=False).ids))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        documents(spark, rows).select(
            "doc_id", token_ids(spark, "text", get_tokenizer_path(name))
        ),
        expected,
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bin_ids, offsets = best_fit([7, 6, 5, 4, 3, 3, 0], 10)
    assert (list(bin_ids), list(offsets)) == (
        [0, 1, 2, 1, 0, 2, 0],
        [0, 0, 0, 6, 7, 5, 10],
    )


def test_query_packs_all_chunks_of_regular_and_edge_case_rows(spark, folder_with):
    rng = Random(7)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    texts = [generate_text(rng, int(rng.expovariate(1 / 150))) for _ in range(400)]
    rows = [
        *enumerate(texts + [" a" * count for count in (1022, 1023, 1024, 2047)]),
        *generate_edge_case_texts(rng),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -1024))])
        ):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(encode_ids(ids[start:end])),
                )
            )
    packed = packed_pieces(spark, folder_with(documents=documents(spark, rows)))
    assert_rows_equal(packed.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed.collect(), 1024)
        <= math.ceil(sum(row[3] for row in expected) / 1024) + 1
    )


def test_merges_underfull_bins_across_tree_levels(spark):
    rows = [(i, 10) for i in range(48)] + [(i, 600) for i in range(16)]
    packed = pack(
        documents(spark, rows, "doc_id bigint, length int"),
        PackingConfig(1000, group_items=8, fan_in=2),
    )
    assert count_gapless_sequences(packed.collect(), 1000) == 16
    assert_rows_equal(packed.select("doc_id", "length"), rows)
    assert_preserves_conflicting_columns(packed)
    packed_small = pack(
        documents(spark, rows[:48], "doc_id bigint, length int"),
        PackingConfig(1000, group_items=8, fan_in=3),
    )
    assert count_gapless_sequences(packed_small.collect(), 1000) == 1


def test_invalid_lengths_get_null_offsets(spark):
    rows = [(1, None), (2, -1), (3, 11), (4, 10), (5, 0)]
    packed = pack(
        documents(spark, rows, "doc_id bigint, length int"), PackingConfig(10)
    )
    assert_rows_equal(
        packed.select("doc_id", "offset"),
        [(1, None), (2, None), (3, None), (4, 0), (5, 0)],
    )


def test_sequences_decode_to_original_documents(spark):
    path = get_tokenizer_path(PACKING_TOKENIZER)
    chunks = chunk_documents(
        documents(spark, [(1, "short"), (2, "a somewhat longer text")]), path, end_id=0
    )
    (sequence,) = assemble_sequences(pack(chunks)).collect()
    assert (
        Tokenizer.from_file(path).decode(np.frombuffer(sequence.ids, "<u4"))
        == "a somewhat longer text!short!"
    )
    assert (sequence.doc_ids, sequence.offsets) == ([2, 1], [0, 5])
