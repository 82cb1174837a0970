"""Partitioning and skew handling: size-checked broadcasts, salted joins and repartitioning for expensive work."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import ceil_div
from tuneframe.sources.scratch import stage

# Up to this size, recomputing a DataFrame is faster than materializing it.
RECOMPUTE_BYTES = 4 << 20

ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 100_000

# On-disk bytes per task: Spark's scan split size, and the minimum that justifies a task for expensive per-row work.
SCAN_TASK_BYTES = 128 << 20
SMALL_TASK_BYTES = 256 << 10

# Part files are numbered with five digits; beyond that, file name order would no longer match row order.
MAX_ORDERED_FILES = 100_000
_SAMPLES_PER_RANGE, _MAX_SAMPLES = 60, 1_000_000

Columns = str | Sequence[str]


def names(columns: Columns) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored tables."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_partition_count(df: DataFrame, bytes_per_partition: int = 8 << 20) -> int:
    """Choose a partition count from the input size, for shuffles that Spark cannot size adaptively.

    The count is capped at the session's shuffle partitions and is otherwise at least one per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(df),
        max(cores, estimate_size_bytes(df) // bytes_per_partition),
    )


def choose_ordered_file_count(df: DataFrame) -> int:
    """Choose the number of range partitions, capped so that the output file names sort in row order."""
    return min(choose_partition_count(df), MAX_ORDERED_FILES)


def range_partition_id(
    df: DataFrame, major: Column, minor: Column, n_ranges: int
) -> Column:
    """Return each row's partition id among roughly equal-sized ranges of the integer key `(major, minor)`.

    `repartitionByRange` reads every column to sample its bounds. This reads only the key, and collects a bounded
    sample of it.
    """
    key = F.struct(major.cast("long").alias("major"), minor.cast("long").alias("minor"))
    sample_modulus = max(
        df.count() // min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES), 1
    )
    sample = sorted(
        row[0]
        for row in df.filter(F.pmod(F.xxhash64(key), sample_modulus) == 0)
        .select(key)
        .collect()
    )
    split_points = [
        sample[i * len(sample) // n_ranges].asDict()
        for i in range(1, n_ranges)
        if sample
    ]
    bounds = F.from_json(
        F.lit(json.dumps(split_points)), "ARRAY<STRUCT<major: BIGINT, minor: BIGINT>>"
    )
    # Binary search: advance by each decreasing power of two if the key is at or above the bound at that offset.
    strides = F.lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(
            key >= F.get(bounds, acc + stride - 1), acc + stride
        ).otherwise(acc),
    )


def repartition_if_small(
    df: DataFrame, key: Columns, size_reference: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work. Large inputs are returned unchanged.

    A streaming DataFrame has no size estimate, so pass a table of comparable size as `size_reference`.
    """
    table = df if size_reference is None else size_reference
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(table)
    n_partitions = min(cores, math.ceil(size_bytes / SMALL_TASK_BYTES))
    if size_bytes >= cores * SCAN_TASK_BYTES or n_partitions <= max(
        len(table.inputFiles()), 1
    ):
        return df
    return df.repartition(n_partitions, *names(key))


def repartition_for_inference(df: DataFrame, key: Columns) -> DataFrame:
    """Repartition into many small tasks, since Spark's byte-based task sizing ignores inference cost."""
    return df.repartition(choose_partition_count(df, SMALL_TASK_BYTES), *names(key))


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Stage a DataFrame that several branches of a plan will read, unless it is cheaper to recompute."""
    return df if estimate_size_bytes(df) <= RECOMPUTE_BYTES else stage(df)


def with_expensive_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, without later filters re-evaluating it.

    Spark pushes filters below projections and repeats the computation for every reference to the column.
    A generator blocks this predicate pushdown, so the value is exploded from a single-element array.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive projected columns, blocking predicate pushdown so they are not recomputed."""
    return with_expensive_column(df, "_kept", condition).filter("_kept").drop("_kept")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small, to avoid shuffling the other side of a join."""
    table, is_small = _check_broadcastable(table)
    return F.broadcast(table) if is_small else table


def lookup_join(
    df: DataFrame, table: DataFrame, on: Columns, salt_by: Columns, how: str = "inner"
) -> DataFrame:
    """Inner or left join a large, possibly skewed DataFrame to a lookup table with one row per join key.

    A small table is broadcast. Otherwise each hot key is salted with a hash of the `salt_by` columns into
    buckets of about `ROWS_PER_SALT` rows, and its lookup row is replicated for each bucket. At most
    `MAX_SALTED_KEYS` keys are salted; the rest are joined unsalted, and each of them accounts for less than
    `1 / MAX_SALTED_KEYS` of the rows.
    """
    on = names(on)
    table, is_small = _check_broadcastable(table)
    if is_small:
        return df.join(F.broadcast(table), on, how)

    salt_counts = df.groupBy(*on).agg(
        ceil_div(F.count("*"), ROWS_PER_SALT).alias("_parts")
    )
    hot_keys = F.broadcast(
        stage(
            salt_counts.filter(F.col("_parts") > 1)
            .orderBy(F.desc("_parts"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    if hot_keys.isEmpty():
        return df.join(table, on, how)

    n_salts = F.coalesce("_parts", F.lit(1))
    salted = df.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*names(salt_by)), n_salts)
    )
    replicated = table.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _check_broadcastable(table: DataFrame) -> tuple[DataFrame, bool]:
    """The table, and whether it is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Spark takes an aggregate to be about as large as its input, and learns better only after shuffling both sides
    of the join. Staging the table tells its real size beforehand.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    is_materialized = table._jdf.queryExecution().optimizedPlan().children().isEmpty()
    if not is_materialized and 0 <= threshold < estimate_size_bytes(table):
        table = stage(table)
    return table, estimate_size_bytes(table) <= threshold
