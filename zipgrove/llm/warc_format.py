"""Serialize and parse WARC records (ISO 28500) in Zstandard files, per the IIPC specification.

A file may begin with a skippable frame that holds a dictionary. Each record is a separate frame.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Magic numbers for Zstandard frames, the dictionary frame and skippable frames.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + i) for i in range(16)}

# From RFC 8878: field sizes in bytes, the content checksum flag and the RLE block type.
_MAX_FRAME_HEADER = 18
_BLOCK_HEADER = 3
_CHECKSUM = 4
_CHECKSUM_FLAG = 0b100
_RUN_LENGTH_BLOCK = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"

_READ_CHUNK_BYTES = 1 << 20
# Decompress in small chunks, since a few compressed bytes can expand to a very large output.
_DECOMPRESS_CHUNK_BYTES = 1 << 12


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


@dataclass
class WarcRecord:
    """A record parsed from one frame, with lowercase header names.

    For a corrupt frame, only `offset` and `error` are set.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_text = f"{_VERSIONS[-1]}\r\n{fields}Content-Length: {len(block)}"
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its headers and payload (the block without any HTTP header)."""
    header_bytes, separator, body = data.partition(_BLANK_LINE)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS or not separator:
        raise CorruptArchiveError("no WARC header")
    matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise CorruptArchiveError("malformed header line")
    headers = {match[1].lower(): match[2].strip(" \t") for match in matches}
    if missing := [name for name in _MANDATORY_FIELDS if not headers.get(name)]:
        raise CorruptArchiveError(f"missing {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise CorruptArchiveError("no blank line after the block")
    if (headers["content-length"].lstrip("0") or "0") != str(len(block)):
        raise CorruptArchiveError(
            f"content-length {headers['content-length']} for {len(block)} bytes"
        )

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    is_complete = headers.keys().isdisjoint(["warc-truncated", "warc-segment-number"])
    if headers["warc-type"] != "revisit" and is_complete:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _encode_base32(digest):
            raise CorruptArchiveError(f"wrong {header_name}")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


class ArchiveReader:
    """Stream records from a file or byte range, resuming at the next frame after corruption."""

    def __init__(self, file: BinaryIO, max_record_bytes: int):
        self._file = file
        self._size = file.seek(0, os.SEEK_END)
        self._max_record_bytes = max_record_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        self._buffer, self._buffered_from = b"", 0

    def __iter__(self) -> Iterator[WarcRecord]:
        return self.between(0, self._size)

    def between(self, offset: int, end: int) -> Iterator[WarcRecord]:
        """Yield records from the frame at `offset` through the last one starting before `end`."""
        if offset:
            self._load_dictionary()
        while offset < end and (magic := self._bytes(offset, 4)):
            next_offset = None
            try:
                if magic in _SKIPPABLE_MAGICS:
                    next_offset = self._skippable_frame(offset, magic)
                else:
                    content, next_offset = self._frame(offset)
                    yield WarcRecord(offset, *parse_record(content))
            except (CorruptArchiveError, zstandard.ZstdError) as exc:
                yield WarcRecord(offset, error=str(exc))
            offset = next_offset or self._next_frame(offset + 1)

    def crossing(self, start: int, end: int) -> tuple[int, int]:
        """Return the offsets of a byte range's first record and of the first record after the range.

        The first offset is only a candidate, since a payload can contain a nested archive, and the
        second is derived from it. The frames in between are skipped without being decompressed.
        """
        self._load_dictionary()
        offset = entry_offset = self._next_record(start) if start else 0
        while offset < min(end, self._size):
            offset = self._frame_end(offset)
        return entry_offset, self._next_record(offset)

    def _load_dictionary(self) -> None:
        """Load the dictionary, if any. Errors are left for the first split's reader to report."""
        if self._bytes(0, 4) == _DICTIONARY_MAGIC:
            with suppress(CorruptArchiveError, zstandard.ZstdError):
                self._skippable_frame(0, _DICTIONARY_MAGIC)

    def _bytes(self, offset: int, count: int) -> bytes:
        """Return up to `count` bytes at `offset`, buffering file reads in large chunks."""
        if (count := min(count, self._size - offset)) <= 0:
            return b""
        start = offset - self._buffered_from
        if start < 0 or start + count > len(self._buffer):
            self._file.seek(offset)
            self._buffer, self._buffered_from = (
                self._file.read(max(count, _READ_CHUNK_BYTES)),
                offset,
            )
            start = 0
        return self._buffer[start : start + count]

    def _skippable_frame(self, offset: int, magic: bytes) -> int:
        """Return the end offset of a skippable frame, loading the dictionary if it holds one."""
        size = int.from_bytes(self._bytes(offset + 4, 4), "little")
        if (
            size > self._max_record_bytes
            or len(self._bytes(offset, 8 + size)) < 8 + size
        ):
            raise CorruptArchiveError("skippable frame is cut off or too large")
        if offset == 0 and magic == _DICTIONARY_MAGIC:
            content = self._bytes(8, size)
            if content.startswith(_FRAME_MAGIC):
                content, _ = self._frame(8)
            self._decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        return offset + 8 + size

    def _frame(self, offset: int) -> tuple[bytes, int]:
        """Decompress the frame at `offset` and return its content and end offset."""
        decoder = self._decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not (compressed := self._bytes(offset, _DECOMPRESS_CHUNK_BYTES)):
                raise CorruptArchiveError("frame is cut off")
            content += decoder.decompress(compressed)
            offset += len(compressed)
            if len(content) > self._max_record_bytes:
                raise CorruptArchiveError(
                    f"record of over {self._max_record_bytes} bytes"
                )
        return bytes(content), offset - len(decoder.unused_data)

    def _frame_end(self, offset: int) -> int:
        """Compute a frame's end offset from the sizes in its frame and block headers."""
        header = self._bytes(offset, _MAX_FRAME_HEADER)
        if header[:4] in _SKIPPABLE_MAGICS:
            return offset + 8 + int.from_bytes(header[4:8], "little")
        if header[:4] != _FRAME_MAGIC or len(header) < _MAX_FRAME_HEADER:
            return self._next_frame(offset + 1)
        offset = offset + zstandard.frame_header_size(header)
        is_last = False
        while offset < self._size and not is_last:
            block_header = int.from_bytes(self._bytes(offset, _BLOCK_HEADER), "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            offset += _BLOCK_HEADER + (
                1 if block_type == _RUN_LENGTH_BLOCK else block_size
            )
        return offset + (_CHECKSUM if header[4] & _CHECKSUM_FLAG else 0)

    def _next_record(self, offset: int) -> int:
        """Return the offset of the first valid record at or after `offset`, or the file size."""
        while (offset := self._next_frame(offset)) < self._size:
            with suppress(CorruptArchiveError, zstandard.ZstdError):
                parse_record(self._frame(offset)[0])
                return offset
            offset += 1
        return self._size

    def _next_frame(self, offset: int) -> int:
        while len(chunk := self._bytes(offset, _DECOMPRESS_CHUNK_BYTES)) >= len(
            _FRAME_MAGIC
        ):
            if (index := chunk.find(_FRAME_MAGIC)) >= 0:
                return offset + index
            offset += len(chunk) - len(_FRAME_MAGIC) + 1
        return offset + len(chunk)
