"""Parse the vocabulary and options from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

SPACE_MARKER = "▁"

# Field numbers from the SentencePiece protobuf schema, grouped by message.
_MODEL_PIECE, _MODEL_TRAINER, _MODEL_NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_MODEL_TYPE, _TRAINER_SPACE_AS_SUFFIX = 3, 24
_NORMALIZER_DUMMY_PREFIX = 3
# Model type enum values.
_UNIGRAM, _BPE = 1, 2


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Space markers in ``text`` are replaced with plain spaces."""

    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. A piece's token id is its index in ``pieces``."""

    pieces: list[Piece]
    is_bpe: bool
    adds_space: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model, rejecting options that could produce different ids than SentencePiece."""
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            _piece(value)
            for field_number, value in fields
            if field_number == _MODEL_PIECE
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(n, b"")))
            for n in (_MODEL_TRAINER, _MODEL_NORMALIZER)
        )
        model_type = trainer.get(_TRAINER_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_TRAINER_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that put spaces before words are supported"
            )
        if any(
            piece.kind in (PieceKind.USER_DEFINED, PieceKind.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            pieces,
            model_type == _BPE,
            bool(normalizer.get(_NORMALIZER_DUMMY_PREFIX, True)),
        )


def _piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode().replace(SPACE_MARKER, " "),
        score,
        PieceKind(fields.get(_PIECE_KIND, 1)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += length
            yield field_number, message[offset - length : offset]
