"""Column functions for SentencePiece encoding (using streaming Viterbi, see :mod:`viterbi`) and decoding.

Token ids match those of the SentencePiece library, which is used only to apply the model's normalization rules. Rows
are processed independently with no shuffle, so document ids, duplicate rows and other columns have no effect.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from alarmweave.llm.arrays import to_binary_array, flatten_bytes
from alarmweave.llm.piece_model import SPACE_MARKER, PieceKind, Piece, PieceModel
from alarmweave.llm.runtime import share
from alarmweave.llm.segments import SegmentMapper, build_split_table
from alarmweave.llm.viterbi import StreamingViterbi

# The text SentencePiece emits when decoding the unknown token.
UNKNOWN_TEXT = " ⁇ "


class PieceCodec:
    """Encodes and decodes columns using a SentencePiece model that is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self._coder = share(spark, BatchCoder(Path(model_path).read_bytes()))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null stays null; empty text yields an empty array."""
        coder = self._coder

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return coder.value.encode(texts)

        return encode_pieces(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to normalized text, replacing the space marker U+2581 with a space. Null stays null.

        Control tokens are skipped, null or out-of-vocabulary ids are treated as the unknown token, and invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        coder = self._coder

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return coder.value.decode(id_lists)

        return decode_pieces(ids)

    def encode_checked(self, text: Column | str) -> Column:
        """Encode and decode in one UDF. Return a struct of ``ids`` and ``round_trip`` (whether the text is restored)."""
        coder = self._coder

        @F.arrow_udf("ids array<int>, round_trip boolean")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = coder.value.encode(texts)
            round_trip_ok = pc.equal(coder.value.decode(ids), texts).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, round_trip_ok], ["ids", "round_trip"]
            )

        return encode_and_decode(text)


class BatchCoder:
    """Encodes and decodes Arrow batches. Lookup tables are built lazily, once per worker."""

    def __init__(self, model_file: bytes) -> None:
        self._model_file = model_file
        self._adds_space = PieceModel.parse(model_file).adds_space

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = map(
            self._normalizer.normalize,
            texts.cast(pa.binary()).fill_null(b"").to_pylist(),
        )
        unescaped = pa.array(
            [text.replace(SPACE_MARKER.encode(), b" ") for text in normalized],
            pa.large_binary(),
        )
        data, offsets = self._mapper(unescaped).concatenated()
        ids, offsets = data.view("<i4"), offsets // 4
        # Collapse consecutive unknown tokens within each text into one.
        repeated_indices = (
            np.flatnonzero(
                (ids[1:] == self._unknown_id) & (ids[:-1] == self._unknown_id)
            )
            + 1
        )
        repeated_indices = np.setdiff1d(repeated_indices, offsets)
        offsets = (offsets - np.searchsorted(repeated_indices, offsets)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.delete(ids, repeated_indices), mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._pieces)), ids, self._unknown_id)
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        bounds = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        rows = zip(
            to_binary_array(data, offsets[bounds]).to_pylist(),
            id_lists.is_valid().to_pylist(),
        )
        prefix = b" " if self._adds_space else b""
        texts = [
            text.removeprefix(prefix).decode(errors="replace") if is_valid else None
            for text, is_valid in rows
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _pieces(self) -> list[Piece]:
        return PieceModel.parse(self._model_file).pieces

    @cached_property
    def _unknown_id(self) -> int:
        return [piece.kind for piece in self._pieces].index(PieceKind.UNKNOWN)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model_file)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(map(_piece_to_bytes, self._pieces), pa.large_binary())

    @cached_property
    def _mapper(self) -> SegmentMapper:
        model = PieceModel.parse(self._model_file)
        piece_ids = {
            piece: piece_id.to_bytes(4, "little")
            for piece_id, piece in enumerate(model.pieces)
        }
        text_ids = {
            piece.text: piece_ids[piece]
            for piece in piece_ids
            if piece.kind == PieceKind.NORMAL
        }
        byte_ids = {
            _piece_to_bytes(piece)[0]: piece_ids[piece]
            for piece in piece_ids
            if piece.kind == PieceKind.BYTE
        }
        unknown_id_bytes = self._unknown_id.to_bytes(4, "little")
        viterbi = StreamingViterbi(
            {p.text: p.score for p in piece_ids if p.kind == PieceKind.NORMAL},
            model.is_bpe,
        )

        def encode_fallback(char: str) -> bytes:
            return (
                b"".join(byte_ids[byte] for byte in char.encode())
                if byte_ids
                else unknown_id_bytes
            )

        def encode_segments(segments: list[str]) -> list[bytes]:
            paths = map(viterbi.segment, segments)
            return [
                b"".join(
                    [text_ids.get(piece) or encode_fallback(piece) for piece in path]
                )
                for path in paths
            ]

        # All Viterbi paths converge between two characters that are never adjacent in a piece, so splitting there is safe.
        split_table = build_split_table(range(256), [*range(0x80), *range(0xC0, 0x100)])
        for pair in {pair for text in text_ids for pair in pairwise(text.encode())}:
            split_table[pair] = False
        return SegmentMapper(split_table, encode_segments)


def _piece_to_bytes(piece: Piece) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
    return (
        {PieceKind.CONTROL: "", PieceKind.UNKNOWN: UNKNOWN_TEXT}
        .get(piece.kind, piece.text)
        .encode()
    )
