"""Grouped aggregations with a grand total row."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def rollup_with_total(df: DataFrame, group_col: str) -> GroupedData:
    """Group like `rollup(group_col)`, but emit the grand total row (null `group_col`) even for empty input.

    An all-null placeholder row guarantees the total, so aggregates must count a column rather than `*`.
    """
    exploded_df = df.withColumn(group_col, F.explode(F.array(group_col, F.lit(None))))
    return exploded_df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    ).groupBy(group_col)
