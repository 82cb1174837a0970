"""JSON Lines I/O: ordered writes, strict parsing and line-numbered reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tuneframe.functions import strict_json
from tuneframe.operators.distribution import (
    Columns,
    broadcast_if_small,
    names,
    choose_ordered_file_count,
)
from tuneframe.operators.running import with_offset
from tuneframe.sources import storage
from tuneframe.sources.scratch import stage

EXAMPLE_SCHEMA = "text STRING"


def write_jsonl(
    df: DataFrame,
    path: str,
    columns: Columns = "text",
    order_by: Sequence[Column | str] = (),
) -> None:
    """Write one UTF-8 JSON object per row to a folder of files, overwriting any previous output.

    With `order_by`, the rows are globally sorted when the files are read in filename order.
    """
    if order_by:
        df = df.repartitionByRange(
            choose_ordered_file_count(df), *order_by
        ).sortWithinPartitions(*order_by)
    storage.safe_overwrite_writer(df.select(*names(columns)), path).json(
        path, compression="none", ignoreNullFields=False
    )


def read_jsonl(
    spark: SparkSession, path: str, schema: str = EXAMPLE_SCHEMA
) -> DataFrame:
    """Read one row per non-blank line. Fail on any line that is not a strict JSON object matching `schema`."""
    record = strict_json.parse(F.col("value"), StructType.fromDDL(schema))["value"]
    parse_error = F.raise_error(
        F.concat(F.lit("malformed JSONL line in "), "_metadata.file_path")
    )
    lines = _read_text(spark, path).filter(~strict_json.is_blank(F.col("value")))
    return lines.select(F.inline(F.array(F.coalesce(record, parse_error))))


def read_splits(
    spark: SparkSession, inputs: Mapping[str, str], schema: str = EXAMPLE_SCHEMA
) -> DataFrame:
    """Read and union named JSONL inputs, storing each input's name in the `split` column."""
    splits = (
        read_jsonl(spark, path, schema).select(F.lit(name).alias("split"), "*")
        for name, path in inputs.items()
    )
    return reduce(DataFrame.unionByName, splits)


def read_lines(
    spark: SparkSession,
    inputs: Mapping[str, str],
    dataset: str = "default",
    each_from_zero: bool = False,
) -> DataFrame:
    """Read named text inputs into the `channel_lines` schema: `line_id, dataset, channel, line`.

    `line_id` is a zero-based index across the inputs and their files, both ordered by name. Each scan task reads its
    file block sequentially, so ids are derived from a first pass that counts lines per block, without sorting or
    copying the lines. With `each_from_zero`, numbering restarts for each input.
    """
    scans = (
        _read_text(spark, path).select(
            F.lit(name).alias("channel"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").cast("binary").alias("line"),
        )
        for name, path in inputs.items()
    )
    lines = _pin_partitions(reduce(DataFrame.union, scans))
    block_keys = ["channel", "file", "block"]
    block_stats = lines.groupBy(*block_keys).agg(
        F.count("*").alias("n_lines"), F.min("serial").alias("first_serial")
    )
    ordered = stage(
        block_stats.orderBy(*block_keys).withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    offsets = stage(
        with_offset(
            ordered,
            "channel" if each_from_zero else (),
            "place",
            F.col("n_lines"),
            "first_id",
        )
    )
    return lines.join(broadcast_if_small(offsets), block_keys).select(
        (F.col("serial") - F.col("first_serial") + F.col("first_id")).alias("line_id"),
        F.lit(dataset).alias("dataset"),
        "channel",
        F.col("line").cast("string").alias("line"),
    )


def _pin_partitions(scan: DataFrame) -> DataFrame:
    """Pin the scan's partitioning, which Spark would otherwise recompute from the available cores on each use."""
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.javaRDD(), scan._jdf.schema()),
        spark,
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(
        storage.escape_glob(path), lineSep="\n", recursiveFileLookup=True
    )
