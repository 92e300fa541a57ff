"""Tests that streaming Viterbi encoding matches SentencePiece, uses bounded memory and round-trips."""

from __future__ import annotations

import struct
from itertools import cycle, islice
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from alarmweave.llm.piece_codec import UNKNOWN_TEXT, BatchCoder, PieceCodec
from alarmweave.llm.piece_model import PieceKind
from alarmweave.llm.queries import PIECE_MODEL, piece_round_trip
from alarmweave.llm.tables import get_tokenizer_path
from alarmweave.llm.viterbi import StreamingViterbi
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import documents, generate_edge_case_texts


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def coder() -> BatchCoder:
    return BatchCoder(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


def make_unigram_model(
    scores: dict[str, float], kind: PieceKind = PieceKind.NORMAL
) -> bytes:
    """Build a serialized SentencePiece unigram model from synthetic pieces and scores."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, kind: PieceKind) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    return encode_piece("<unk>", 0, PieceKind.UNKNOWN) + b"".join(
        encode_piece(text, score, kind) for text, score in scores.items()
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n=-aeinrst告▁", max_size=80), max_size=10))
def test_encode_matches_sentencepiece_on_arbitrary_text(coder, library, texts):
    assert coder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_on_concatenated_pieces(coder, library):
    rng = Random(9)
    texts = [
        library.decode(rng.choices(range(259, 32_000), k=30)).replace(" ", "", 10)
        for _ in range(500)
    ]
    texts += [char * count for char in " =a" for count in (15, 16, 17, 33, 5000)]
    ids = coder.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert coder.decode(ids).to_pylist() == texts


def test_unigram_model_selects_most_likely_segmentation():
    rng = Random(10)
    pieces = [
        *"▁abc",
        *("".join(rng.choices("▁abc", k=rng.randint(2, 6))) for _ in range(150)),
    ]
    # Multiples of 1/64 sum exactly, even in SentencePiece's single-precision arithmetic.
    model_proto = make_unigram_model(
        {piece: -rng.randint(64, 900) / 64 for piece in pieces}
    )
    texts = ["".join(rng.choices("aabbcc x", k=length)) for length in range(300)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    coder = BatchCoder(model_proto)
    ids = coder.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert coder.decode(ids).to_pylist()[1:] == reference.decode(ids.to_pylist()[1:])


@pytest.mark.parametrize("is_bpe", [False, True])
def test_emits_pieces_incrementally_from_unbounded_stream(is_bpe):
    viterbi = StreamingViterbi(
        {"a": -3, "b": -3, "c": -3, "ab": -1, "abc": -2, "ca": -5}, is_bpe
    )
    consumed = []
    stream = (consumed.append(char) or char for char in cycle("abc"))
    assert list(islice(viterbi.segment(stream), 1000)) == ["abc"] * 1000
    assert len(consumed) <= 3000 + 4 * 3


def test_decode_handles_null_special_and_invalid_ids(coder):
    id_lists = pa.array(
        [None, [], [1, 264, 2], [None], [-1], [32_000], [258]], pa.list_(pa.int32())
    )
    assert coder.decode(id_lists).to_pylist() == [
        None,
        "",
        "a",
        *[UNKNOWN_TEXT.lstrip()] * 3,
        "�",
    ]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        BatchCoder(make_unigram_model({"<tag>": 0}, PieceKind.USER_DEFINED))


def test_literal_space_marker_decodes_to_space_and_fails_round_trip_check(spark):
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL))
    docs = documents(spark, [(1, "a b"), (2, "a▁b"), (3, None)])
    decoded = docs.select(
        "doc_id",
        codec.decode(codec.encode("text")),
        codec.encode_checked("text")["round_trip"],
    )
    assert_rows_equal(decoded, [(1, "a b", True), (2, "a b", False), (3, None, True)])


def test_query_round_trips_sample_and_edge_case_rows(
    spark, sample_dir, folder_with, library
):
    sample = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    rows = [*sample, *generate_edge_case_texts(Random(11))]
    encoded = [
        (doc_id, None if text is None else library.encode(text))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, None if ids is None else len(ids), True)
        for doc_id, ids in encoded
    ]
    assert_rows_equal(
        piece_round_trip(spark, folder_with(documents=documents(spark, rows))), expected
    )
    assert piece_round_trip(
        spark, folder_with(documents=documents(spark, []))
    ).isEmpty()
