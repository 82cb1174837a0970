"""Tests for WARC round trips and for hand-built and corrupted archives. All pages and archives are synthetic."""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from tests.llm.support import random_text
from tuneframe.llm.warc import read_archives, write_archives
from tuneframe.llm.warc_records import ArchiveError, FrameReader, decode_record

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
NOW = datetime(2026, 3, 1, tzinfo=UTC)
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2026-03-01T00:00:00Z\r\n"
    b"WARC-Target-URI:\r\n http://example.org/\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def expected_record(page_id, html, refers_to):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if refers_to is None:
        return page_id, "response", payload, len(payload), digest, None
    return page_id, "revisit", None, len(payload), digest, refers_to


def read_archive_records(spark, folder):
    columns = [
        "page_id",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
        "refers_to",
    ]
    return read_archives(spark, str(folder)).select(*columns)


def test_reads_archive_with_uncompressed_dictionary_and_extension_frames():
    dictionary = zstandard.train_dictionary(
        1000, [RECORD + random_text(20, i).encode() for i in range(200)]
    )
    compressed = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    archive = (
        make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
        + compressed
        + make_skippable_frame(0x184D2A50, b"index")
        + compressed
    )
    records = list(map(decode_record, FrameReader(io.BytesIO(archive), 10_000)))
    assert [(r.headers["warc-target-uri"], r.payload) for r in records] == [
        ("http://example.org/", b"hello")
    ] * 2
    with pytest.raises(ArchiveError, match="cannot be decompressed"):
        list(FrameReader(io.BytesIO(compressed), 10_000))
    with pytest.raises(ArchiveError, match="more than 1000 bytes"):
        list(FrameReader(io.BytesIO(zstandard.compress(bytes(10**7))), 1000))


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"HTTP/1.1", "WARC version"),
        (b"WARC-Date:", b"Date:", "warc-date is missing"),
        (b"Content-Length", b"stray\r\nContent-Length", "no colon"),
        (b"resource", b"revisit", "warc-profile is missing"),
        (b"Length: 5", b"Length: 4", "not as long"),
        (b"Length: 5", b"Length: five", "not as long"),
        (b"hello\r\n\r\n", b"hello\n\n\n\n", "not as long"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "not as long"),
        (b"hello", b"jello", "warc-block-digest"),
    ],
)
def test_rejects_invalid_records(old, new, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        decode_record(RECORD.replace(old, new))
