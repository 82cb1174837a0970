"""Read whole objects as `path, length, content` rows from an object store or an upload history table.

Spark's file sources ignore names starting with `_` or `.`, skip empty files and keep the file listing on the
driver. To avoid this, tasks list and read the store directly through `pyarrow.fs`.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.operators.distribution import (
    broadcast_if_small,
    names,
    get_shuffle_partitions,
)
from tuneframe.session import ship_package
from tuneframe.sources import storage
from tuneframe.sources.scratch import stage
from tuneframe.sources.tables import create_local_table

JSON_GLOB = "*.json"

_TASK_BYTES = 64 << 20
_OPENING_BYTES = 256 << 10
_BATCH_BYTES = 8 << 20
_LISTING_SCHEMA = "path STRING, length BIGINT, modified_ns BIGINT, is_folder BOOLEAN, is_named BOOLEAN"


def scan_objects(
    spark: SparkSession, locations: str | Sequence[str], pattern: str = JSON_GLOB
) -> DataFrame:
    """Read every object at or under `locations` whose name matches `pattern`, including empty and hidden files.

    All locations must be in the same store, and `path` is relative to their deepest common folder. A missing location
    raises an error. Each object is a single value, limited to 2 GB; use `parse_store` for larger corpus files.
    """
    matching = list_objects(spark, names(locations)).filter(
        name_matches(F.col("path"), pattern)
    )
    return read_ranges(
        matching.select("path", "length"), find_common_folder(spark, names(locations))
    )


def list_objects(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Recursively list files as `path, length, modified_ns`; `is_named` flags files given directly in `locations`.

    Folders at the same depth are listed in parallel on the executors.
    """
    ship_package(spark)
    root = find_common_folder(spark, locations)
    paths = [
        (_qualify_path(spark, location).rstrip("/")[len(root) + 1 :],)
        for location in locations
    ]
    pending = create_local_table(spark, paths, "path STRING")
    n_pending = len(paths)
    listings = []
    while n_pending:
        repartitioned = pending.repartition(
            min(n_pending, get_shuffle_partitions(pending)), "path"
        )
        listings.append(
            stage(
                repartitioned.mapInArrow(
                    lambda batches: _list_entries(root, batches), _LISTING_SCHEMA
                )
            )
        )
        pending = listings[-1].filter("is_folder").select("path")
        n_pending = pending.count()
    files_by_path = (
        reduce(DataFrame.union, listings).filter("NOT is_folder").groupBy("path")
    )
    return files_by_path.agg(
        *(F.max(name).alias(name) for name in ("length", "modified_ns", "is_named"))
    )


def read_ranges(ranges: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Add a `content` column with `length` bytes of each file under `root`, from offset `start` if present."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = storage.resolve_arrow_path(root)
        for batch in batches:
            for chunk in _split_batch_by_bytes(batch):
                contents = []
                for row in chunk.to_pylist():
                    with fs.open_input_file(f"{folder}/{row[path_col]}") as file:
                        contents.append(
                            file.read_at(row["length"], row.get("start", 0))
                        )
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    schema = ranges.withColumn("content", F.lit(b"")).schema
    return repartition_by_bytes(ranges).mapInArrow(read_batches, schema)


def repartition_by_bytes(ranges: DataFrame) -> DataFrame:
    """Repartition based on the total bytes to read (`length`), which Spark's size estimates do not account for."""
    ranges, parallelism = (
        stage(ranges),
        ranges.sparkSession.sparkContext.defaultParallelism,
    )
    n_ranges, cost_bytes = ranges.agg(
        F.count("*"), F.sum(F.col("length") + _OPENING_BYTES)
    ).first()
    return ranges.repartition(
        max(math.ceil((cost_bytes or 1) / _TASK_BYTES), min(n_ranges, parallelism)),
        *ranges.columns,
    )


def get_current_objects(uploads: DataFrame, pattern: str = JSON_GLOB) -> DataFrame:
    """Return the latest upload for each object key whose name matches `pattern`.

    The latest uploads are selected by id alone, so file contents never pass through an aggregation.
    """
    matching = uploads.filter(name_matches(F.col("object_key"), pattern))
    latest_ids = (
        matching.groupBy("object_key")
        .agg(F.max("upload_id").alias("upload_id"))
        .select("upload_id")
    )
    return matching.join(
        broadcast_if_small(latest_ids), "upload_id", "left_semi"
    ).select(
        F.col("object_key").alias("path"),
        F.octet_length("file_bytes").cast("long").alias("length"),
        F.col("file_bytes").alias("content"),
    )


def name_matches(key: Column, pattern: str = JSON_GLOB) -> Column:
    """Check whether an object key's basename matches a case-sensitive glob with `*` and `?` wildcards."""
    like_pattern = (
        re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%").replace("?", "_")
    )
    return F.substring_index(key, "/", -1).like(like_pattern)


def find_common_folder(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return the deepest common folder of `locations`, with its URI scheme and no trailing slash."""
    folders = []
    for path in locations:
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"source {path} does not exist")
        qualified_path = _qualify_path(spark, path).rstrip("/")
        folders.append(
            qualified_path.rpartition("/")[0]
            if storage.is_file(spark, path)
            else qualified_path
        )
    return os.path.commonprefix([f"{folder}/" for folder in folders]).rpartition("/")[0]


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = storage.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _list_entries(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield listing entries for each path: the immediate children of a folder, or the file itself."""
    fs, folder = storage.resolve_arrow_path(root)
    for batch in batches:
        for path in batch["path"].to_pylist():
            path_info = fs.get_file_info(f"{folder}/{path}")
            file_infos = (
                [path_info]
                if path_info.is_file
                else fs.get_file_info(FileSelector(path_info.path))
            )
            entries = [
                {
                    "path": (
                        path
                        if path_info.is_file
                        else f"{path}/{entry.base_name}".lstrip("/")
                    ),
                    "length": entry.size or 0,
                    "modified_ns": entry.mtime_ns or 0,
                    "is_folder": not entry.is_file,
                    "is_named": path_info.is_file,
                }
                for entry in file_infos
                if entry.type in (FileType.File, FileType.Directory)
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)


def _split_batch_by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of `batch`, ending each once its total `length` reaches `_BATCH_BYTES`."""
    start = chunk_bytes = 0
    for end, length in enumerate(batch["length"].to_pylist(), 1):
        chunk_bytes += length
        if chunk_bytes >= _BATCH_BYTES or end == len(batch):
            yield batch[start:end]
            start, chunk_bytes = end, 0
