"""Encoding, parsing and framing of WARC records (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

# Magic bytes of uncompressed and gzipped records, and the terminator of a record's headers and content block.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 24

_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_CONTROL_OR_SPACE = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 1 << 20
_INITIAL_READ_BYTES = 4096


class WarcRecord(NamedTuple):
    """A parsed record. ``headers`` has lowercase keys; ``end`` is the file offset where the next record must start."""

    headers: dict[str, str]
    block: bytes
    end: int


def encode_record(
    headers: Mapping[str, object | None], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting None-valued headers. Compress it as one gzip member unless the level is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join((header, BLANK_LINE, block, BLANK_LINE))
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FRAMING)
    )


def escape_uri(uri: str) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return _CONTROL_OR_SPACE.sub(lambda match: f"%{ord(match[0]):02X}", uri)


class WarcReader:
    """Buffered random-access reader for the records of an open WARC file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self.size = file, file.size()
        self._buffer, self._buffer_start = b"", 0
        self._is_gzip = (
            self.size >= len(GZIP_MAGIC)
            and file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        )

    def candidates(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """Yield the offset and end of each well-formed record starting in a byte range, even inside a payload."""
        magic = GZIP_MAGIC if self._is_gzip else PLAIN_MAGIC
        for match in re.finditer(
            re.escape(magic), self._read(start, stop - start + len(magic) - 1)
        ):
            offset = start + match.start()
            if frame := (
                self._member_at(offset) if self._is_gzip else self._plain_at(offset)
            ):
                yield offset, frame[1]

    def record_at(self, offset: int) -> WarcRecord | None:
        """Return the record at ``offset``, or None if no complete record starts there."""
        frame = self._member_at(offset) if self._is_gzip else self._plain_at(offset)
        if frame is None:
            return None
        content, end = frame
        header, _, body = (
            content if self._is_gzip else self._read(offset, end - offset)
        ).partition(BLANK_LINE)
        lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
        fields = (line.partition(":") for line in lines)
        return WarcRecord(
            {name.lower(): value.strip(" \t") for name, _, value in fields},
            body[: -len(BLANK_LINE)],
            end,
        )

    def _plain_at(self, offset: int) -> tuple[bytes, int] | None:
        """Return the leading bytes and end offset of an uncompressed record, skipping over its content block."""
        read_size = _INITIAL_READ_BYTES
        while (
            _VERSION_LINE.match(prefix := self._read(offset, read_size))
            and BLANK_LINE not in prefix
        ):
            if len(prefix) < read_size or read_size >= MAX_HEADER_BYTES:
                return None
            read_size *= 4
        length = _parse_record_length(prefix)
        if (
            length is None
            or self._read(offset + length - len(BLANK_LINE), len(BLANK_LINE))
            != BLANK_LINE
        ):
            return None
        return prefix, offset + length

    def _member_at(self, offset: int) -> tuple[bytes, int] | None:
        """Return the decompressed content and end offset of a gzip member if it contains exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_FRAMING)
        content = bytearray()
        length = None
        while not decompressor.eof:
            chunk = self._read(offset, _INITIAL_READ_BYTES)
            offset += len(chunk)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            length = length or _parse_record_length(content)
            if not chunk or len(content) > (length or MAX_HEADER_BYTES):
                return None
        is_record = len(content) == length and content.endswith(BLANK_LINE)
        return (
            (bytes(content), offset - len(decompressor.unused_data))
            if is_record
            else None
        )

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if count <= 0:
            return b""
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - count
        ):
            self._buffer = self._file.read_at(
                min(max(count, _BUFFER_BYTES), self.size - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + count
        ]


def _parse_record_length(prefix: bytes | bytearray) -> int | None:
    """Return a record's total length from its leading bytes, or None if the headers are incomplete or invalid."""
    if not _VERSION_LINE.match(prefix) or (header_end := prefix.find(BLANK_LINE)) < 0:
        return None
    length_match = _CONTENT_LENGTH.search(prefix, 0, header_end + 2)
    return (
        header_end + int(length_match[1]) + 2 * len(BLANK_LINE)
        if length_match
        else None
    )
