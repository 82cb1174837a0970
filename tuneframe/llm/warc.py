"""Read and write `.warc.zst` archives, streaming each archive in a single task.

Spark has no streaming access to binary files, so tasks open them through `pyarrow.fs`: a folder may be on a shared
mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneframe.llm import warc_records
from tuneframe.llm.frames import coalesce_to_empty
from tuneframe.llm.warc_records import RESPONSE, REVISIT, ArchiveError, parse_int64
from tuneframe.operators.distribution import lookup_join, choose_partition_count
from tuneframe.session import ship_package
from tuneframe.sources import storage
from tuneframe.sources.scratch import stage

SUFFIX = ".warc.zst"
RECORDS_SCHEMA = (
    "archive STRING, offset BIGINT, record_type STRING, record_id STRING, date STRING, url STRING, page_id BIGINT, "
    "payload BINARY, payload_bytes BIGINT, payload_digest STRING, refers_to_record STRING, refers_to BIGINT, "
    "error STRING"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_RECORD_OVERHEAD = 400
_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    level: int = 3,
) -> DataFrame:
    """Write one record per `page_id, url, html` row to a new or empty folder and return `archive, n_records`.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated across archives:
    the row with the smallest `page_id` becomes a response record and the others become revisit records referring to it.
    Each archive holds up to roughly `archive_bytes` before compression. It is renamed to its final path only once
    complete, and a retried task rewrites the same archive.

    Null HTML becomes an empty payload, a null URL is written as `about:blank`, and whitespace and control characters in
    a URL are percent-encoded. Null ids sort last. Duplicate rows each get a record, the later ones as revisits. Other
    columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    ship_package(spark)
    fs, folder_path = storage.resolve_hadoop_path(spark, folder)
    fs.mkdirs(folder_path)

    page_id = F.col("page_id").cast("long").alias("page_id")
    url = coalesce_to_empty("url").alias("url")
    df = pages.select(
        page_id, url, coalesce_to_empty("html").cast("binary").alias("payload")
    )
    df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    df = df.withColumn(
        "key", F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    digest_index = stage(
        df.select("key", "digest", "page_id", F.length("payload").alias("size"))
    )
    n_bytes = (
        digest_index.agg(F.sum(F.col("size").cast("long") + _RECORD_OVERHEAD)).first()[
            0
        ]
        or 0
    )
    n_archives = max(
        math.ceil(n_bytes / archive_bytes),
        min(choose_partition_count(pages), n_bytes // _SAMPLE_BYTES),
        1,
    )

    # Union in the revisit lookup so payloads are shuffled only once. Each lookup row sorts just before its page.
    revisit_lookup = _build_revisit_lookup(
        digest_index.where(F.col("size") >= min_revisit_bytes)
    )
    partitioned = (
        df.drop("digest")
        .unionByName(revisit_lookup, allowMissingColumns=True)
        .repartition(n_archives, "key")
    )
    write_partition = partial(
        _write_archive,
        folder=fs.makeQualified(folder_path).toString(),
        date=captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        min_revisit_bytes=min_revisit_bytes,
        level=level,
    )
    sorted_df = partitioned.sortWithinPartitions("key", F.isnull("original"))
    return stage(
        sorted_df.mapInArrow(write_partition, "archive STRING, n_records BIGINT")
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the `.warc.zst` files in a folder recursively, returning one `RECORDS_SCHEMA` row per record.

    `payload_bytes` and `payload_digest`, an unprefixed SHA-1, describe the full payload. A revisit record has both but
    no `payload`, and `refers_to_record` identifies its response record. `page_id` and `refers_to` come from custom
    headers added by `write_archives`, and are null in other archives.

    Corrupt data fails the job with the archive path and offset. If `strict` is false, it yields a row with `error` set
    instead: reading continues after an invalid record, but a corrupt frame skips the rest of the archive. An empty
    file yields no rows.
    """
    ship_package(spark)
    file_reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    spark_schema = StructType.fromDDL(RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in _iter_rows(batches):
            rows = _read_archive(file_row["path"], strict, max_record_bytes)
            while batch_rows := _take_until_size(
                rows,
                _BATCH_BYTES,
                lambda row: len(row.get("payload") or b"") + _RECORD_OVERHEAD,
            ):
                yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        file_reader.load(storage.escape_glob(folder))
        .select("path")
        .mapInArrow(read_partition, spark_schema)
    )


def _build_revisit_lookup(digest_index: DataFrame) -> DataFrame:
    """Map each revisit's `key` to the key (`original`) and page id (`original_id`) of its response record."""
    first_page = F.min(F.struct(F.isnull("page_id").alias("no_id"), "page_id", "key"))
    originals = (
        digest_index.groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    revisits = lookup_join(digest_index, originals, "digest", salt_by="key").where(
        F.col("key") != F.col("first.key")
    )
    return revisits.select(
        "key",
        F.col("first.key").alias("original"),
        F.col("first.page_id").alias("original_id"),
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    min_revisit_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    records = _encode_pages(_iter_rows(batches), date, min_revisit_bytes)
    samples = _take_until_size(records, _SAMPLE_BYTES, len)
    if not samples:
        return
    dictionary_frame, compressor = warc_records.start_archive(samples, level)
    archive = storage.child_path(
        folder, f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    )
    fs, path = storage.resolve_arrow_path(archive)
    _, temp_path = storage.resolve_arrow_path(
        storage.child_path(folder, f"_{uuid.uuid4().hex}.open")
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        stream.write(dictionary_frame)
        for n_records, record in enumerate(chain(samples, records), 1):
            stream.write(compressor.compress(record))
    fs.move(temp_path, path)
    yield pa.record_batch({"archive": [archive], "n_records": [n_records]})


def _encode_pages(
    rows: Iterable[dict], date: str, min_revisit_bytes: int
) -> Iterator[bytes]:
    key = original = None
    occurrence = 0
    for row in rows:
        if row["key"] != key:
            key, original, occurrence = row["key"], None, 0
        if row["original"]:
            original = (row["original"], row["original_id"])
            continue
        yield _encode_page(row, _make_record_id(key, occurrence), date, original)
        occurrence += 1
        if len(row["payload"]) >= min_revisit_bytes:
            original = original or (key, row["page_id"])


def _encode_page(
    page: dict, record_id: str, date: str, original: tuple[bytes, int] | None
) -> bytes:
    payload = page["payload"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
        )
        or _PLACEHOLDER_URL,
        "WARC-Payload-Digest": warc_records.sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return warc_records.encode_record(headers, http_headers.encode() + payload)
    key, page_id = original
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(key, 0),
        "Refers-To-Page-ID": page_id,
    }
    return warc_records.encode_record(headers, http_headers.encode())


def _make_record_id(key: bytes, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.UUID(bytes=key), str(occurrence)).urn}>"


def _read_archive(archive: str, strict: bool, max_record_bytes: int) -> Iterator[dict]:
    fs, path = storage.resolve_arrow_path(archive)
    with fs.open_input_stream(path, compression=None) as stream:
        frames = warc_records.FrameReader(stream, max_record_bytes)
        for row in _iter_records_or_errors(frames):
            if strict and "error" in row:
                raise ArchiveError(f"{archive} at byte {frames.offset}: {row['error']}")
            yield {"archive": archive, "offset": frames.offset, **row}


def _iter_records_or_errors(frames: warc_records.FrameReader) -> Iterator[dict]:
    def decode_frame(frame: bytes) -> dict:
        try:
            return _record_to_row(warc_records.decode_record(frame))
        except ArchiveError as error:
            return {"error": str(error)}

    try:
        yield from map(decode_frame, frames)
    except ArchiveError as error:
        yield {"error": str(error)}


def _record_to_row(record: warc_records.Record) -> dict:
    headers = record.headers
    if headers["warc-type"] == REVISIT:
        payload = None
        size = parse_int64(record.http.get("content-length"))
        digest = headers.get("warc-payload-digest")
    else:
        payload = record.payload
        size = len(record.payload)
        digest = warc_records.sha1_digest(record.payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int64(headers.get("page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to": parse_int64(headers.get("refers-to-page-id")),
    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _take_until_size(items: Iterator, limit: int, size) -> list:
    """Consume and return items until their total size reaches `limit` or the iterator is exhausted."""
    batch = []
    for item in items:
        batch.append(item)
        limit -= size(item)
        if limit <= 0:
            break
    return batch
