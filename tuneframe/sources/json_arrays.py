"""Parse corpus files that each contain a single JSON array of records.

Spark reads such a file in a single task, and one file can make up much of a corpus. Large files are therefore split
at record boundaries (see `json_cuts`), and the parts are parsed in parallel as standalone arrays. File size does not
affect the resulting rows or status. A record is never split and must fit in a single task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.functions import strict_json
from tuneframe.functions.binding import let
from tuneframe.operators.distribution import (
    lookup_join,
    choose_partition_count,
    with_expensive_column,
)
from tuneframe.session import ship_package
from tuneframe.settings import RecordKeys
from tuneframe.sources import objects, storage
from tuneframe.sources.json_cuts import FilePart, plan_parts, summarise_block
from tuneframe.sources.objects import JSON_GLOB, name_matches
from tuneframe.sources.scratch import stage

STATUS_OK = "ok"
MIN_RECORDS_TO_SPLIT = 2
PART_BYTES = 4 << 20

# Part statuses, from most to least severe. A file takes the most severe status among its parts.
_STATUSES = ["bad_encoding", "malformed", "not_array", STATUS_OK]
_PART_COLUMNS = (
    "status",
    "first_ordinal",
    "n_records",
    "n_complete",
    "first_has_keys",
    "records",
)


def parse_files(
    files: DataFrame, keys: RecordKeys = RecordKeys(), with_records: bool = True
) -> DataFrame:
    """Parse `content` and stage one row per file part. The remaining input columns identify the file.

    Parsing is all-or-nothing per file. A file whose `status` is not 'ok' yields a single row with no records and
    status 'bad_encoding' (invalid UTF-8), 'malformed' (not exactly one strict JSON value) or 'not_array'. Pass the
    result to `explode_records` and `describe_files`; the latter does not need the `records` column.
    """
    key_cols = [name for name in files.columns if name != "content"]
    content = F.col("content")
    is_large = F.length(content) > PART_BYTES
    routed = files.withColumns(
        {"large": F.when(is_large, content), "content": F.when(~is_large, content)}
    )
    flagged = routed.selectExpr(
        "*", "large IS NOT NULL AS is_large", "0L AS first_ordinal"
    )
    first_pass = _stage_parsed(flagged, keys, with_records)
    small_files = first_pass.filter("NOT is_large").drop("large", "is_large")
    large_files = first_pass.filter("is_large")
    if large_files.isEmpty():
        return small_files

    ship_package(files.sparkSession)
    schema = flagged.select(*key_cols, "first_ordinal", content).schema
    raw_parts = large_files.select(*key_cols, "large").mapInArrow(
        partial(_split_contents, size=PART_BYTES), schema
    )
    repartitioned = raw_parts.repartition(
        choose_partition_count(large_files, PART_BYTES), *key_cols, "first_ordinal"
    )
    return small_files.unionByName(
        _resolve_file_status(_stage_parsed(repartitioned, keys, with_records), key_cols)
    )


def parse_store(
    spark: SparkSession, locations: Sequence[str], keys: RecordKeys = RecordKeys()
) -> DataFrame:
    """Parse the files from `list_corpus_files` into the `parse_files` format, keyed by `object_key`.

    Tasks read their byte ranges directly, first to find split points and then to parse, so no content is shuffled.
    """
    root = objects.find_common_folder(spark, locations)
    files = stage(
        list_corpus_files(spark, locations).select(
            F.col("path").alias("object_key"), "length"
        )
    )
    is_large = F.col("length") > PART_BYTES
    small_ranges = files.filter(~is_large).selectExpr(
        "object_key", "0L", "length", "''", "''", "0L"
    )
    ranges = objects.read_ranges(
        _split_files(files.filter(is_large), root).union(small_ranges),
        root,
        "object_key",
    )
    content_expr = "concat(binary(opening), content, binary(closing)) AS content"
    raw_parts = ranges.selectExpr(
        "object_key",
        "first_ordinal",
        "opening || closing != '' AS is_cut",
        content_expr,
    )
    parts = _stage_parsed(raw_parts, keys, with_records=True)
    whole_files, split_parts = (
        parts.filter(F.col("is_cut") == is_split).drop("is_cut")
        for is_split in (False, True)
    )
    return whole_files.unionByName(_resolve_file_status(split_parts, ["object_key"]))


def list_corpus_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return `list_objects` rows for explicitly listed files of any name and `.json` files under listed folders."""
    return objects.list_objects(spark, locations).filter(
        F.col("is_named") | name_matches(F.col("path"))
    )


def parse_objects(
    found: DataFrame, keys: RecordKeys = RecordKeys(), with_records: bool = True
) -> DataFrame:
    """Apply `parse_files` to rows from `scan_objects` or `get_current_objects`, keyed by `object_key`."""
    return parse_files(
        found.select(F.col("path").alias("object_key"), "content"), keys, with_records
    )


def parse_uploads(
    uploads: DataFrame, keys: RecordKeys = RecordKeys(), pattern: str = JSON_GLOB
) -> DataFrame:
    """Apply `parse_files` keyed by `upload_id, object_key`. Uploads not matching `pattern` get status 'wrong_name'."""
    matches_pattern = name_matches(F.col("object_key"), pattern)
    content = F.when(matches_pattern, F.col("file_bytes")).otherwise(F.lit(b""))
    parts = parse_files(
        uploads.select("upload_id", "object_key", content.alias("content")), keys
    )
    return parts.withColumn(
        "status", F.when(matches_pattern, F.col("status")).otherwise("wrong_name")
    )


def explode_records(parts: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record: `ordinal, question, answer`, plus `body` if incomplete."""
    exploded = parts.select("*", F.posexplode("records").alias("place", "record"))
    return exploded.select(
        *_file_key_columns(parts),
        F.expr("first_ordinal + place AS ordinal"),
        "record.*",
    )


def describe_files(parts: DataFrame, min_records: int = 0) -> DataFrame:
    """Return each parsed file's `status`, `n_records`, `n_complete` and whether its first record has both keys.

    A readable file with fewer than `min_records` elements gets status 'too_small'.
    """
    n_records = F.sum("n_records")
    return parts.groupBy(*_file_key_columns(parts)).agg(
        F.when(n_records < min_records, "too_small")
        .otherwise(F.first("status"))
        .alias("status"),
        n_records.alias("n_records"),
        F.sum("n_complete").alias("n_complete"),
        F.min_by("first_has_keys", "first_ordinal").alias("first_has_keys"),
    )


def get_unreadable_files(parts: DataFrame) -> DataFrame:
    """Return the key columns and `status` of files rejected during parsing."""
    return parts.filter(F.col("status") != STATUS_OK).select(
        *_file_key_columns(parts), "status"
    )


def _file_key_columns(parts: DataFrame) -> list[str]:
    return [name for name in parts.columns if name not in _PART_COLUMNS]


def _split_contents(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split each file in the binary `large` column into one row per part, with `first_ordinal` and `content`."""
    for batch in batches:
        for row_idx, content in enumerate(batch["large"]):
            file, key_row = pa.BufferReader(content.as_buffer()), batch[
                row_idx : row_idx + 1
            ].drop_columns("large")
            blocks = (
                (start, min(size, file.size() - start))
                for start in range(0, file.size(), size)
            )
            for part in plan_parts(summarise_block(file, *block) for block in blocks):
                part_content = (
                    part.opening.encode()
                    + file.read_at(part.length, part.start)
                    + part.closing.encode()
                )
                part_row = key_row.append_column(
                    "first_ordinal", pa.array([part.first_ordinal])
                )
                yield part_row.append_column("content", pa.array([part_content]))


def _split_files(files: DataFrame, root: str) -> DataFrame:
    """Compute part byte ranges for stored files. One task scans a file's summaries, about 200 bytes per block."""

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = storage.resolve_arrow_path(root)
        for batch in batches:
            summaries = []
            for block in batch.to_pylist():
                with fs.open_input_file(f"{folder}/{block['object_key']}") as file:
                    summaries.append(
                        json.dumps(
                            summarise_block(file, block["start"], block["length"])
                        )
                    )
            yield batch.append_column("summary", pa.array(summaries, pa.string()))

    def plan_file_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for key, file_blocks in groupby(blocks, lambda block: block["object_key"]):
            parts = list(
                plan_parts(json.loads(block["summary"]) for block in file_blocks)
            )
            yield pa.record_batch(
                [[key] * len(parts), *map(list, zip(*parts))],
                ["object_key", *FilePart._fields],
            )

    blocks = files.selectExpr(
        "*", f"explode(sequence(0L, length - 1, {PART_BYTES})) AS start"
    )
    blocks = blocks.selectExpr(
        "object_key", "start", f"least(length - start, {PART_BYTES}) AS length"
    )
    range_schema = "object_key STRING, start BIGINT, length BIGINT"
    summaries = objects.repartition_by_bytes(blocks).mapInArrow(
        summarise_blocks, f"{range_schema}, summary STRING"
    )
    ordered = summaries.repartition("object_key").sortWithinPartitions(
        "object_key", "start"
    )
    return ordered.mapInArrow(
        plan_file_parts,
        f"{range_schema}, opening STRING, closing STRING, first_ordinal BIGINT",
    )


def _resolve_file_status(parts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the parts of fully valid files and collapse each invalid file to one row with its most severe status."""
    has_extra_comma = (F.count("*") > 1) & F.bool_or(F.col("n_records") == 0)
    worst_status = F.min_by(
        "status", F.array_position(F.lit(_STATUSES), F.col("status"))
    )
    status = F.when(
        (worst_status == STATUS_OK) & has_extra_comma, "malformed"
    ).otherwise(worst_status)
    failed = stage(
        parts.groupBy(*key_cols)
        .agg(status.alias("fault"))
        .filter(F.col("fault") != STATUS_OK)
    )
    valid = (
        lookup_join(parts, failed, key_cols, salt_by="first_ordinal", how="left")
        .filter(F.isnull("fault"))
        .drop("fault")
    )
    return valid.unionByName(
        failed.withColumnRenamed("fault", "status"), allowMissingColumns=True
    )


def _stage_parsed(
    raw_parts: DataFrame, keys: RecordKeys, with_records: bool
) -> DataFrame:
    parts = _parse_arrays(raw_parts, keys)
    return stage(parts if with_records else parts.drop("records"))


def _parse_arrays(raw_parts: DataFrame, keys: RecordKeys) -> DataFrame:
    """Parse `content` as a JSON array and replace it with the part's records, status and summary columns."""

    def parse_record(element: Column) -> Column:
        return let(
            """named_struct(
                'question', v.fields[0],
                'answer', v.fields[1],
                'body', IF(v.fields[0] IS NULL OR v.fields[1] IS NULL, v.element, NULL)
            )""",
            fields=strict_json.extract_fields(element, keys.names),
            element=element,
        )

    text = F.col("content").cast("string")
    # A null body marks a complete record, which has already been parsed and needs no further validation.
    is_array = F.forall(
        F.col("records.body"), lambda body: F.isnull(body) | strict_json.is_valid(body)
    )
    status = (
        F.when(~F.is_valid_utf8(text), "bad_encoding")
        .when(is_array, STATUS_OK)
        .when(strict_json.is_valid(text), "not_array")
        .otherwise("malformed")
    )
    records = F.transform(strict_json.elements(text), parse_record)
    first_keys = F.coalesce(
        strict_json.members(F.expr("records[0].body"))["key"], F.array()
    )
    first_has_keys = F.expr("records[0].body IS NULL") | (
        F.size(F.array_except(F.lit([*keys.names]), first_keys)) == 0
    )
    return (
        with_expensive_column(
            with_expensive_column(raw_parts, "records", records), "status", status
        )
        .withColumn("records", F.when(F.col("status") == STATUS_OK, F.col("records")))
        .drop("content")
        .select(
            "*",
            F.expr("array_size(records) AS n_records"),
            F.expr(
                "array_size(filter(records.body, body -> body IS NULL)) AS n_complete"
            ),
            F.when(F.array_size("records") > 0, first_has_keys).alias("first_has_keys"),
        )
    )
