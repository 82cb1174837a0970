"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike `rand()`, these values do not depend on partitioning or row order, so they are stable across task
retries. They are based on MD5, so any other engine can reproduce a split or a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
_MANTISSA_BITS = 52


def seeded_hash(seed: Column | int, key_cols: Sequence[Column | str]) -> Column:
    """Return a uniform integer in [0, 2^60) from the leading bits of `md5("seed:key1:key2...")`."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *key_cols))
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("long")


def seeded_uniform(seed: Column | int, key_cols: Sequence[Column | str]) -> Column:
    """Return a uniform double in [0, 1)."""
    return F.shiftright(
        seeded_hash(seed, key_cols), HASH_BITS - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)
