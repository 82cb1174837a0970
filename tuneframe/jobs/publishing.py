"""Publish prepared lines to the storage location that training jobs read from."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.jobs.support import format_rows
from tuneframe.operators.channels import INPUT_KEY
from tuneframe.operators.distribution import (
    broadcast_if_small,
    range_partition_id,
    choose_ordered_file_count,
)
from tuneframe.sources.scratch import stage

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"
_SLUG_LENGTH = 40


class PublishError(RuntimeError):
    """Raised when splits fail to write or reconcile. The message lists the first few; `splits` contains them all."""

    def __init__(self, message: str, splits: DataFrame) -> None:
        self.splits = splits.select("split.*")
        super().__init__(
            f"{message}: {', '.join(format_rows(self.splits, '{dataset}/{channel}'))}"
        )


def publish_splits(lines: DataFrame, prefix: str) -> DataFrame:
    """Write raw lines in `line_id` order to `<prefix>/dataset=<dataset>/channel=<channel>/`.

    Dynamic partition overwrite replaces republished splits and preserves the others under the prefix. Large
    splits are written by multiple tasks, with file names preserving the order. Returns `dataset, channel, n_lines,
    n_bytes, n_files` for the published files, after reconciling their line and byte counts with the source.

    Long or unsafe names, such as non-ASCII ones, use `<slug>~<md5>` as the partition value.
    """
    totals = lines.groupBy(*INPUT_KEY).agg(
        F.count("*").alias("sent_lines"),
        F.sum(F.octet_length("line") + 1).alias("sent_bytes"),
        F.sum(
            F.octet_length("line") - F.octet_length(F.replace("line", F.lit("\n")))
        ).alias("inner_breaks"),
    )
    source_stats = stage(_with_partition_columns(totals))
    _write_with_bisection(_with_partition_columns(lines), source_stats, prefix)

    joined_stats = source_stats.join(
        _get_published_stats(prefix, source_stats.select(*INPUT_KEY)), INPUT_KEY, "left"
    )
    report = stage(
        joined_stats.withColumn("n_lines", F.col("line_feeds") - F.col("inner_breaks"))
    )
    mismatched = report.filter(
        "NOT (n_lines <=> sent_lines AND n_bytes <=> sent_bytes)"
    )
    if not mismatched.isEmpty():
        raise PublishError(
            f"what lies under {prefix} differs from what was sent", mismatched
        )
    return report.select("split.*", "n_lines", "n_bytes", "n_files")


def _write_with_bisection(
    lines: DataFrame, source_stats: DataFrame, prefix: str, depth: int = 0
) -> None:
    """Write all splits in one job. On failure, recursively bisect and retry to isolate the failing split."""
    n_files = choose_ordered_file_count(lines)
    partition_id = range_partition_id(
        lines, F.xxhash64("split"), F.col("line_id"), n_files
    )
    ordered = lines.repartitionById(n_files, partition_id).sortWithinPartitions(
        *INPUT_KEY, "line_id"
    )
    writer = (
        ordered.select(*INPUT_KEY, "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    try:
        writer.partitionBy(*INPUT_KEY).text(prefix, compression="none", lineSep="\n")
        return
    except (Py4JJavaError, PySparkException) as error:
        if source_stats.count() <= 1:
            raise PublishError(
                f"could not publish to {prefix}", source_stats
            ) from error
    for bucket in (0, 1):
        in_bucket = F.pmod(F.xxhash64("split", F.lit(depth)), 2) == bucket
        if not source_stats.filter(in_bucket).isEmpty():
            _write_with_bisection(
                lines.filter(in_bucket),
                source_stats.filter(in_bucket),
                prefix,
                depth + 1,
            )


def _get_published_stats(prefix: str, partitions: DataFrame) -> DataFrame:
    """Return line, byte and file counts for the given partitions."""
    reader = partitions.sparkSession.read.schema(
        "value STRING, dataset STRING, channel STRING"
    )
    return (
        reader.text(prefix, lineSep="\n")
        .select(*INPUT_KEY, "_metadata.file_name", "_metadata.file_size")
        # Spark only applies dynamic partition pruning if the broadcast side has a filter.
        .join(
            broadcast_if_small(partitions.filter(F.col("dataset") != "")),
            INPUT_KEY,
            "left_semi",
        )
        .groupBy(*INPUT_KEY, "file_name", "file_size")
        .count()
        .groupBy(*INPUT_KEY)
        .agg(
            F.sum("count").alias("line_feeds"),
            F.sum("file_size").alias("n_bytes"),
            F.count("*").alias("n_files"),
        )
    )


def _with_partition_columns(df: DataFrame) -> DataFrame:
    """Sanitize `dataset` and `channel` for use as partition values, keeping the originals in the `split` struct."""
    return df.withColumn("split", F.struct(*INPUT_KEY)).withColumns(
        {name: _safe_folder_name(F.col(name)) for name in INPUT_KEY}
    )


def _safe_folder_name(name: Column) -> Column:
    slug = F.regexp_replace(F.left(name, F.lit(_SLUG_LENGTH)), "[^A-Za-z0-9]+", "-")
    return F.when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(
        F.concat(slug, F.lit("~"), F.md5(name))
    )
