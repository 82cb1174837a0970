"""Skew-resistant row numbers, running totals and lagged values within groups of any size.

`Window.partitionBy(group).orderBy(order)` sorts each group in a single task, which fails when one run or
dataset dominates the table. This module splits each group into chunks by the high bits of an integer sort key.
A window runs within each chunk, and the aggregate of the preceding chunks is joined from a table with one
summary row per chunk. The summaries are processed recursively, so every window partition has a bounded size.

The input is shuffled once and read twice; stage it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneframe.operators.distribution import (
    SCAN_TASK_BYTES,
    Columns,
    estimate_size_bytes,
    names,
)

# Bits of the 64-bit sort key covered by each chunking level. The top level covers the remaining 18.
ID_LEVELS = (12, 16, 18)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of `value` over the preceding rows of a group; null if there are none.

    `in_window` aggregates ordered rows and `in_summary` unordered ones; `combine` merges an earlier and a later
    partial result. `total` optionally names a second column for the aggregate over the whole group.
    """

    name: str
    value: Column
    in_window: Callable[[Column], Column]
    in_summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    total: str | None = None


def running_sum(name: str, value: Column, total: str | None = None) -> RunningAggregate:
    return RunningAggregate(
        name, value, F.sum, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x), total
    )


def running_min(name: str, value: Column) -> RunningAggregate:
    return RunningAggregate(name, value, F.min, F.min, F.least)


def running_last(
    name: str, order: str, columns: Columns, where: Column | None = None
) -> RunningAggregate:
    """Build an aggregate for a struct of `order` and `columns` from the last preceding row (matching `where`, if given)."""
    fields = [order, *names(columns)]

    # Aggregate per field so Spark can hash-aggregate numeric values; a whole struct would force a sort aggregate.
    def aggregate_latest(row: Column) -> Column:
        latest = F.struct(
            *(F.max_by(row[field], row[order]).alias(field) for field in fields)
        )
        return F.when(F.count(row[order]) > 0, latest)

    value = F.struct(*fields) if where is None else F.when(where, F.struct(*fields))
    last_non_null = partial(F.last, ignorenulls=True)
    return RunningAggregate(
        name, value, last_non_null, aggregate_latest, lambda acc, x: F.coalesce(x, acc)
    )


def with_running_aggregates(
    df: DataFrame,
    group: Columns,
    order: Columns,
    *aggregates: RunningAggregate,
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Add a column for each aggregate, computed over the preceding rows of the group.

    The first column of `order` must be an integer with few duplicates per group; any further columns are
    tiebreakers. Neither that integer nor the group columns may be null.
    """
    group, order = names(group), names(order)
    if levels is None:
        # If the input fits in one scan task, its summaries also fit in one task, however sparse the sort key is.
        levels = (
            ID_LEVELS[:1] if estimate_size_bytes(df) <= SCAN_TASK_BYTES else ID_LEVELS
        )
    if not levels:
        group_window = Window.partitionBy(*group)
        totals = {
            agg.total: agg.in_window(agg.value).over(group_window)
            for agg in aggregates
            if agg.total
        }
        return df.withColumns(_build_window_columns(group, order, aggregates) | totals)

    chunk_col = f"_chunk{len(levels)}"
    keys = [*group, chunk_col]
    keys_not_null = reduce(
        and_, (F.col(name).isNotNull() for name in [*group, order[0]])
    )
    null_key_error = F.raise_error(
        f"cannot order rows with a null among {[*group, order[0]]}"
    )
    chunked = df.withColumn(
        chunk_col,
        F.when(keys_not_null, F.shiftright(order[0], levels[0])).otherwise(
            null_key_error
        ),
    )

    summaries = chunked.groupBy(*keys).agg(
        *(agg.in_summary(agg.value).alias(agg.name) for agg in aggregates)
    )
    prefix_aggs = [
        replace(agg, name=f"_carry{agg.name}", value=F.col(agg.name))
        for agg in aggregates
    ]
    chunk_prefixes = with_running_aggregates(
        summaries, group, chunk_col, *prefix_aggs, levels=levels[1:]
    )
    combined = {
        agg.name: agg.combine(F.col(prefix.name), F.col(agg.name))
        for agg, prefix in zip(aggregates, prefix_aggs)
    }
    return (
        chunked.withColumns(_build_window_columns(keys, order, aggregates))
        # Force a sort-merge join, as the window has already sorted the rows. Spark's size estimate ignores
        # exploded rows, so it might otherwise broadcast a summary table with nearly as many rows as the input.
        .join(chunk_prefixes.drop(*combined).hint("merge"), keys, "left")
        .withColumns(combined)
        .drop(chunk_col, *(prefix.name for prefix in prefix_aggs))
    )


def with_offset(
    df: DataFrame,
    group: Columns,
    order: Columns,
    size: Column,
    name: str,
    total: str | None = None,
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Add the exclusive cumulative sum of `size` within each group, starting at 0."""
    summed = with_running_aggregates(
        df, group, order, running_sum(name, size, total), levels=levels
    )
    return summed.withColumn(name, F.coalesce(name, F.lit(0)))


def with_position(
    df: DataFrame, group: Columns, order: Columns, total: str | None = None
) -> DataFrame:
    """Add `pos`, the zero-based row number within each group, and optionally the group size."""
    return with_offset(df, group, order, F.lit(1), "pos", total)


def with_previous(
    df: DataFrame, group: Columns, order: str, columns: Columns = ()
) -> DataFrame:
    """Add `previous`, a struct of `order` and `columns` from the preceding row; null on a group's first row."""
    return with_running_aggregates(
        df, group, order, running_last("previous", order, columns)
    )


def _build_window_columns(
    keys: list[str], order: list[str], aggregates: Sequence[RunningAggregate]
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        agg.name: agg.in_window(agg.value).over(preceding_window) for agg in aggregates
    }
