"""Assign examples to micro-batches, optimizer steps and epochs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneframe.functions.numeric import ceil_div, int_div, is_multiple
from tuneframe.functions.token_arrays import IGNORE_INDEX
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators.distribution import (
    Columns,
    lookup_join,
    names,
    choose_ordered_file_count,
)
from tuneframe.operators.running import with_position
from tuneframe.operators.shuffling import seeded_shuffle_head, seeded_shuffle
from tuneframe.operators.tokens import causal_labels, pad_batches, pad_to, tokenize_head
from tuneframe.settings import BatchSettings, Intervals, require_positive
from tuneframe.sources.scratch import stage

EVAL_BATCH_SIZE = 8


def with_batch_and_step(
    df: DataFrame, settings: BatchSettings, position_col: str = "pos"
) -> DataFrame:
    """Add a 0-based `batch` and a 1-based `step` from a 0-based row position. Partial batches and steps are kept."""
    return df.withColumns(
        {
            "batch": int_div(position_col, settings.batch_size),
            "step": int_div(position_col, settings.step_size) + 1,
        }
    )


def pad_in_order(
    encoded: DataFrame,
    order_col: str,
    batch_size: int,
    pad_id: int,
    group: Columns = (),
    side: str = "right",
) -> DataFrame:
    """Assign a `batch` within each group by ascending `order_col`, a unique integer, and pad like `pad_batches`.

    The rows are staged, and batches and widths are computed from keys and lengths, so token ids are shuffled once.
    """
    require_positive(batch_size=batch_size)
    join_keys = [*names(group), order_col]
    staged = stage(encoded.withColumn("_length", F.array_size("input_ids")))
    batches = with_position(
        staged.select(*join_keys, "_length"), group, order_col
    ).withColumn("batch", int_div("pos", batch_size))
    width = F.max("_length").over(Window.partitionBy(*names(group), "batch"))
    batched = staged.drop("_length").join(
        batches.select(*join_keys, "batch", width.alias("width")), join_keys
    )
    return pad_to(batched, F.col("width"), pad_id, side)


def pad_sorted_batches(
    batched: DataFrame, group: Columns, pad_id: int, n_files: int
) -> DataFrame:
    """Right-pad and label batched rows, range-partitioned and sorted for writing by group, `batch` and `pos`."""
    batch_keys = [*names(group), "batch"]
    padded = pad_batches(
        batched.repartitionByRange(n_files, *batch_keys), batch_keys, pad_id
    )
    return causal_labels(padded.sortWithinPartitions(*batch_keys, "pos"))


def summarize_batches(batches: DataFrame, group: Columns) -> DataFrame:
    """Return each stored batch's `step`, `line_ids` and `width`, and the count and sum of its non-ignored labels."""
    labels = F.array_remove("labels", IGNORE_INDEX)
    label_sum = F.aggregate(
        labels, F.lit(0).cast("long"), lambda total, label: total + label
    )
    return batches.groupBy(*names(group), "batch", "step").agg(
        F.sort_array(F.collect_list(F.struct("pos", "line_id")))["line_id"].alias(
            "line_ids"
        ),
        F.max(F.size("labels")).cast("long").alias("width"),
        F.sum(F.size(labels)).alias("n_tokens"),
        F.sum(label_sum).alias("label_sum"),
    )


def assign_batches(
    df: DataFrame, key: Columns, settings: BatchSettings, group: Columns = ()
) -> DataFrame:
    """Return the rows a run consumes from each group, with `epoch, pos, batch, step` and the run's `n_steps`.

    Each epoch is reshuffled with seed `seed + epoch`, and no step spans two epochs. If `max_steps` is set,
    enough epochs are generated to reach it. The `key` and `group` columns must not contain nulls.
    """
    group = names(group)
    epoch_rows = _with_epoch_count(df, key, settings, group).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_epochs") - 1))
    )
    seed = settings.seed + F.col("epoch")
    epoch_keys = [*group, "epoch"]
    steps_per_epoch = ceil_div("_n", settings.step_size)
    if settings.max_steps > 0:
        shuffled = seeded_shuffle_head(
            epoch_rows,
            key,
            settings.max_steps * settings.step_size,
            seed,
            epoch_keys,
            "_n",
        )
        n_steps = F.lit(settings.max_steps)
    else:
        shuffled = seeded_shuffle(epoch_rows, key, seed, epoch_keys, "_n")
        n_steps = steps_per_epoch * settings.epochs
    batched = with_batch_and_step(shuffled, settings).withColumns(
        {
            "step": F.col("epoch") * steps_per_epoch + F.col("step"),
            "n_steps": n_steps.cast("long"),
        }
    )
    return limit_steps(batched, settings.max_steps, settings.epochs).drop(
        "_n", "_epochs"
    )


def limit_steps(df: DataFrame, max_steps: int = -1, epochs: int = 1) -> DataFrame:
    """Keep rows up to `max_steps` if it is positive; otherwise keep the first `epochs` epochs."""
    return df.filter(
        F.col("step") <= max_steps if max_steps > 0 else F.col("epoch") < epochs
    )


def encode_steps(
    examples: DataFrame, key: Columns, tokenizer: Tokenizer, settings: BatchSettings
) -> DataFrame:
    """Apply `assign_batches` and replace `text` with truncated `input_ids`, minimizing tokenization.

    With a step limit, only rows within it are tokenized; otherwise each example is tokenized once for all epochs.
    """

    def encode(df: DataFrame) -> DataFrame:
        return tokenize_head(df, tokenizer, settings.max_length).drop("text")

    texts = examples.select(*names(key), "text")
    if settings.max_steps > 0:
        return encode(assign_batches(texts, key, settings))
    return assign_batches(encode(texts), key, settings)


def build_training_batches(
    examples: DataFrame,
    key: Columns,
    tokenizer: Tokenizer,
    settings: BatchSettings = BatchSettings(),
) -> DataFrame:
    """Build shuffled, tokenized, truncated, right-padded and labelled micro-batches from a `text` column.

    The number of steps is known, so rows are partitioned directly by step range. This single shuffle
    serves both padding and writing in step order.
    """
    encoded = encode_steps(examples, key, tokenizer, settings)
    n_shards = choose_ordered_file_count(examples)
    shard = int_div((F.col("step") - 1) * n_shards, "n_steps").cast("int")
    sharded = encoded.withColumn("_shard", shard).repartitionById(n_shards, "_shard")
    batch_keys = ["_shard", "step", "batch"]
    padded = pad_batches(
        sharded.sortWithinPartitions(*batch_keys, "pos"),
        batch_keys,
        tokenizer.padding_id,
    )
    return causal_labels(padded.sortWithinPartitions(*batch_keys, "pos")).select(
        *names(key),
        "epoch",
        "pos",
        "batch",
        "step",
        F.least("n_tokens", F.lit(settings.max_length)).alias("n_tokens"),
        "truncated",
        "input_ids",
        "attention_mask",
        "labels",
    )


def build_eval_batches(
    examples: DataFrame,
    order_col: str,
    tokenizer: Tokenizer,
    group: Columns = (),
    batch_size: int = EVAL_BATCH_SIZE,
    max_length: int = BatchSettings.max_length,
) -> DataFrame:
    """Build right-padded, labelled batches from each group's `text`, unshuffled and in ascending `order_col` order."""
    encoded = tokenize_head(examples, tokenizer, max_length).select(
        order_col, *names(group), "input_ids"
    )
    padded = pad_in_order(encoded, order_col, batch_size, tokenizer.padding_id, group)
    return causal_labels(padded).select(
        order_col, *names(group), "batch", "input_ids", "attention_mask", "labels"
    )


def build_step_manifest(
    lengths: DataFrame,
    order_col: str,
    settings: BatchSettings = BatchSettings(),
    intervals: Intervals = Intervals(),
) -> DataFrame:
    """Return counts and log/eval/save flags for each optimizer step of a single pass over rows with `n_tokens`."""
    settings.require_single_pass()
    steps = with_batch_and_step(
        with_position(lengths, (), order_col), settings
    ).groupBy("step")
    return steps.agg(
        F.count("*").alias("n_examples"),
        ceil_div(F.count("*"), settings.batch_size).alias("n_batches"),
        F.sum(F.least("n_tokens", F.lit(settings.max_length))).alias("n_tokens"),
    ).withColumns(
        {
            "does_log": is_multiple("step", intervals.logging_steps),
            "does_eval": is_multiple("step", intervals.eval_steps),
            "does_save": is_multiple("step", intervals.save_steps),
        }
    )


def _with_epoch_count(
    df: DataFrame, key: Columns, settings: BatchSettings, group: list[str]
) -> DataFrame:
    def epochs_to_reach_limit(n_rows: Column) -> Column:
        return ceil_div(settings.max_steps, ceil_div(n_rows, settings.step_size)).alias(
            "_epochs"
        )

    if settings.max_steps <= 0:
        return df.withColumn("_epochs", F.lit(settings.epochs))
    if not group:
        return df.select("*", epochs_to_reach_limit(F.lit(max(df.count(), 1))))
    return lookup_join(
        df,
        df.groupBy(*group).agg(epochs_to_reach_limit(F.count("*"))),
        group,
        salt_by=key,
    )
