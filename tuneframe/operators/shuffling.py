"""Deterministic shuffles and exact train/eval splits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneframe.functions.numeric import int_div
from tuneframe.functions.seeded import HASH_BITS, seeded_hash
from tuneframe.operators.distribution import (
    Columns,
    broadcast_if_small,
    names,
    choose_ordered_file_count,
    get_shuffle_partitions,
)
from tuneframe.operators.running import with_offset
from tuneframe.settings import EVAL, EVAL_SIZE, SEED, TRAIN

_BUCKETS_PER_PARTITION = 16
_MAX_BUCKET_BITS = 22


def seeded_shuffle(
    df: DataFrame,
    key: Columns,
    seed: Column | int = SEED,
    group: Columns = (),
    total: str | None = None,
) -> DataFrame:
    """Add `pos`, a random permutation 0..n-1 of each group that depends only on the seed and the keys.

    `key` must be unique within a group, and `total` optionally names a column for n. Rows are ordered by a
    seeded hash of their key. Hashes are uniform, so one level of bucketing splits even the largest group evenly;
    the bucket count does not affect the result.
    """
    hashed = df.withColumn("_hash", seeded_hash(seed, names(key)))
    return with_offset(
        hashed,
        group,
        ["_hash", *names(key)],
        F.lit(1),
        "pos",
        total,
        [_bucket_shift(df)],
    ).drop("_hash")


def shuffle_array(items: Column | str, key: str, seed: Column | int = SEED) -> Column:
    """Shuffle an array of structs into the order `seeded_shuffle` produces for the same `key` values."""
    hashed = F.transform(
        items,
        lambda item: F.struct(
            seeded_hash(seed, [item[key]]).alias("hash"), item.alias("item")
        ),
    )
    return F.sort_array(hashed)["item"]


def seeded_shuffle_head(
    df: DataFrame,
    key: Columns,
    limit: int,
    seed: Column | int = SEED,
    group: Columns = (),
    total: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows of each group in `seeded_shuffle` order.

    Bucket sizes are counted first, so only buckets that overlap the first `limit` positions are shuffled.
    """
    bucket_keys = [*names(group), "_bucket"]
    hashed = df.withColumn("_hash", seeded_hash(seed, names(key)))
    bucketed = hashed.withColumn("_bucket", F.shiftright("_hash", _bucket_shift(df)))
    bucket_offsets = with_offset(
        bucketed.groupBy(*bucket_keys).count(),
        group,
        "_bucket",
        F.col("count"),
        "_start",
        total,
        (),
    )
    head_buckets = broadcast_if_small(
        bucket_offsets.filter(F.col("_start") < limit).drop("count")
    )
    pos = (
        F.col("_start")
        + F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy("_hash", *names(key))
        )
        - 1
    )
    indexed = bucketed.join(head_buckets, bucket_keys).withColumn("pos", pos)
    return indexed.filter(F.col("pos") < limit).drop("_hash", "_bucket", "_start")


def arrange_for_write(df: DataFrame, key: Columns, seed: int = SEED) -> DataFrame:
    """Range-partition and sort by seeded hash, so each group is written in `pos` order with groups randomly interleaved.

    Hashes are uniform, so equal-width ranges are balanced and no sampling pass is needed to find their bounds.
    """
    n_files = choose_ordered_file_count(df)
    partition_id = int_div("_hash", 2**HASH_BITS // n_files + 1).cast("int")
    hashed = df.withColumn("_hash", seeded_hash(seed, names(key)))
    return (
        hashed.repartitionById(n_files, partition_id)
        .sortWithinPartitions("_hash", *names(key))
        .drop("_hash")
    )


def train_eval_split(
    df: DataFrame,
    key: Columns,
    eval_size: float = EVAL_SIZE,
    seed: int = SEED,
    group: Columns = (),
    require_train: bool = True,
) -> DataFrame:
    """Add `pos` and `split`, holding out the first `ceil(eval_size * n)` rows of each shuffled group for eval.

    Unlike `randomSplit`, split sizes are exact and assignments do not depend on partitioning. With
    `require_train`, a group with an empty train split raises an error.
    """
    if not 0 < eval_size < 1:
        raise ValueError(f"eval_size must lie between 0 and 1, got {eval_size!r}")
    # Use Decimal: in floating point, 0.07 * 100 exceeds 7 and would hold out an extra row.
    n_eval = F.ceil(F.col("_n") * F.lit(Decimal(str(eval_size))))
    split = F.when(F.col("pos") < n_eval, EVAL).otherwise(TRAIN)
    if require_train:
        split = F.when(n_eval < F.col("_n"), split).otherwise(
            F.raise_error("the train split would be empty")
        )
    return (
        seeded_shuffle(df, key, seed, group, total="_n")
        .withColumn("split", split)
        .drop("_n")
    )


def _bucket_shift(df: DataFrame) -> int:
    """Return the number of bits to right-shift a hash by to get its bucket ID."""
    return HASH_BITS - min(
        (get_shuffle_partitions(df) * _BUCKETS_PER_PARTITION).bit_length(),
        _MAX_BUCKET_BITS,
    )
