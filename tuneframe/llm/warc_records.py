"""Encode and decode WARC records in Zstandard frames, following the IIPC's "Zstandard Compression for WARC Files".

An archive may begin with a skippable frame containing an optionally compressed dictionary. Each record is stored in
its own frame, so it can be read independently. Other skippable frames are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

RESPONSE, REVISIT = "response", "revisit"

_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    RESPONSE: ("warc-target-uri",),
    REVISIT: ("warc-target-uri", "warc-profile"),
}

_DICTIONARY_BYTES = 64 << 10
_READ_BYTES, _FEED_BYTES = 1 << 20, 2 << 10


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is corrupt."""


@dataclass(frozen=True)
class Record:
    """A validated WARC record. Header names are lowercase; `http` holds the block's HTTP headers, if any."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None and adding `Content-Length`."""
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join(
        [_VERSIONS[-1], *header_lines, f"Content-Length: {len(block)}"]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def decode_record(raw: bytes) -> Record:
    """Parse a WARC record, validating its version, required headers, length, trailing CRLFs and SHA-1 digests."""
    raw_headers, _, remainder = raw.partition(_BLANK_LINE)
    version, headers, has_malformed_line = _fields(raw_headers)
    if version not in _VERSIONS:
        raise ArchiveError("the record does not begin with a WARC version")
    if has_malformed_line:
        raise ArchiveError("a header line has no colon")
    for name in _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if not headers.get(name):
            raise ArchiveError(f"the header {name} is missing")
    block = remainder[: -len(_BLANK_LINE)]
    if not remainder.endswith(_BLANK_LINE) or parse_int64(
        headers["content-length"]
    ) != len(block):
        raise ArchiveError("the block is not as long as content-length says")

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        _, http_headers, _ = _fields(raw_http_headers)
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != REVISIT and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing or invalid."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the archive's dictionary frame and record compressor.

    If there are too few samples to train on, return empty bytes and a compressor without a dictionary.
    """
    size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 16)
    try:
        dictionary = zstandard.train_dictionary(
            size, list(samples), k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    dictionary_frame = (
        struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )


class FrameReader:
    """Streams the decompressed frames of an archive. `offset` is the byte offset of the current frame."""

    def __init__(self, stream: BinaryIO, max_frame_bytes: int):
        self.offset = 0
        self._stream = stream
        self._max_bytes = max_frame_bytes
        self._position, self._buffer = 0, memoryview(b"")

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while header := bytes(self._peek(8)):
                self.offset = self._position
                magic, size = struct.unpack("<II", header.ljust(8, b"\0"))
                if header.startswith(_FRAME_MAGIC):
                    yield self._decompress(decompressor)
                elif magic & ~0xF != _SKIPPABLE_MAGIC:
                    raise ArchiveError("no Zstandard frame begins here")
                elif magic == _DICTIONARY_MAGIC and not self.offset:
                    decompressor = zstandard.ZstdDecompressor(self._dictionary(size))
                else:
                    self._take(8 + size)
        except zstandard.ZstdError as error:
            raise ArchiveError(f"the frame cannot be decompressed: {error}") from error

    def _dictionary(self, size: int) -> zstandard.ZstdCompressionDict:
        self._take(8)
        if size < 4 or self._peek(4) != _FRAME_MAGIC:
            return zstandard.ZstdCompressionDict(self._take(size))
        content = self._decompress(zstandard.ZstdDecompressor())
        if self._position != 8 + size:
            raise ArchiveError("the dictionary is not as long as its frame says")
        return zstandard.ZstdCompressionDict(content)

    def _decompress(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        """Decompress one frame in small chunks to limit how much it can expand between size checks."""
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            chunk = self._peek(_FEED_BYTES)
            if not chunk:
                raise ArchiveError("the archive ends inside a frame")
            content += decoder.decompress(chunk)
            self._check_size(len(content))
            self._advance(len(chunk) - len(decoder.unused_data))
        return bytes(content)

    def _take(self, size: int) -> bytes:
        self._check_size(size)
        content = bytes(self._peek(size))
        if len(content) < size:
            raise ArchiveError("the archive ends inside a frame")
        self._advance(size)
        return content

    def _peek(self, size: int) -> memoryview:
        while len(self._buffer) < size and (
            chunk := self._stream.read(max(size, _READ_BYTES))
        ):
            self._buffer = memoryview(bytes(self._buffer) + chunk)
        return self._buffer[:size]

    def _advance(self, size: int) -> None:
        self._position, self._buffer = self._position + size, self._buffer[size:]

    def _check_size(self, size: int) -> None:
        if size > self._max_bytes:
            raise ArchiveError(f"the frame holds more than {self._max_bytes} bytes")


def _fields(raw_headers: bytes) -> tuple[str, dict[str, str], bool]:
    """Parse a header section, returning the start line, the headers, and whether any header line lacks a colon."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields = [line.partition(":") for line in lines]
    headers = {
        name.lower(): value.strip(" \t") for name, colon, value in fields if colon
    }
    return start_line, headers, not all(colon for _, colon, _ in fields)


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected_digest = headers.get(name, "").lower().partition(":")
    if algorithm == "sha1":
        digest = hashlib.sha1(content).digest()
        if expected_digest not in (
            base64.b32encode(digest).decode().lower(),
            digest.hex(),
        ):
            raise ArchiveError(f"the content does not have its {name}")
