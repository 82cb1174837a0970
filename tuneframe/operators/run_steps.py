"""Plan the optimizer steps of each training run from its settings.

`token_counts` has `dataset, line_id, n_tokens` for every training example, and `train_log` is the raw log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import ceil_div, int_div, positive_or_null, round_down
from tuneframe.operators.distribution import MAX_ORDERED_FILES, lookup_join
from tuneframe.operators.running import with_offset
from tuneframe.operators.shuffling import seeded_shuffle, shuffle_array
from tuneframe.settings import SEED
from tuneframe.sources.scratch import stage

# Number of examples per page of a shuffled epoch, per chunk of steps (stored as one row), and per task.
_PAGE_SIZE = 256
_CHUNK_SIZE = 4096
_EXAMPLES_PER_TASK = 1 << 21

# Datasets with up to this many examples are shuffled as a single array; larger ones are distributed across tasks.
_MAX_EXAMPLES_PER_ARRAY = 1 << 18


def with_run_sizes(
    runs: DataFrame, token_counts: DataFrame, train_log: DataFrame
) -> DataFrame:
    """Add `n_train`, `checkpoint_step`, and either `n_steps` or the `reason` the run cannot be planned."""
    train_counts = token_counts.groupBy("dataset").agg(F.count("*").alias("n_train"))
    last_steps = train_log.groupBy("run_id").agg(F.max("step").alias("last_step"))
    reason = F.coalesce(
        *(
            F.when(F.col(name) <= 0, f"no_{name}")
            for name in ("batch_size", "grad_accum", "max_seq_length")
        ),
        F.when(F.isnull("dataset"), "no_dataset"),
        F.when(F.isnull("n_train"), "no_train_examples"),
        F.when(F.greatest("max_steps", "num_epochs") <= 0, "no_steps_or_epochs"),
    )
    n_steps = F.coalesce(
        positive_or_null("max_steps"), F.col("num_epochs") * _steps_per_epoch()
    )
    sized_runs = lookup_join(
        runs, train_counts, "dataset", salt_by="run_id", how="left"
    ).join(last_steps, "run_id", "left")
    return sized_runs.withColumns(
        {
            "checkpoint_step": F.zeroifnull(
                round_down("last_step", positive_or_null("save_steps"))
            ),
            "n_steps": F.when(reason.isNull(), n_steps),
            "reason": reason,
        }
    )


def plan_steps(
    sized_runs: DataFrame, token_counts: DataFrame, seed: int = SEED
) -> DataFrame:
    """Expand the output of `with_run_sizes` to one row per step, with its `epoch`, examples and `after_checkpoint`.

    Each epoch of a dataset is shuffled once, in the same order as `assign_batches`, and shared by all runs on that
    dataset. A step reads its `line_ids` from offset `first_pos` of the shuffled epoch; `n_tokens` sums their token
    counts, each capped at the run's `max_seq_length`. The output is globally sorted by run and step.

    A plan can be thousands of times larger than its inputs, so the task count is based on the number of planned
    examples. Steps are joined and sorted in chunks, which are exploded to one row per step only at the end.
    """
    valid_runs = sized_runs.filter(F.isnotnull("n_steps"))
    total_examples = (
        valid_runs.agg(F.sum(F.col("n_steps") * _capped_batch_size())).first()[0] or 0
    )
    cores = sized_runs.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(max(cores, total_examples // _EXAMPLES_PER_TASK), MAX_ORDERED_FILES)
    pages = _build_shuffled_pages(valid_runs, token_counts, seed, n_tasks)
    chunks = _join_chunk_examples(
        _build_step_chunks(valid_runs, total_examples, n_tasks), pages, n_tasks
    )

    example_offset = F.col("skipped")
    step_index = F.col("done") + int_div(example_offset, _effective_batch_size())
    batch_offsets = F.sequence(
        F.lit(0).cast("long"),
        F.col("end_pos") - F.col("first_pos") - 1,
        _effective_batch_size(),
    )
    n_tokens = F.aggregate(
        "lengths",
        F.lit(0).cast("long"),
        lambda acc, n: acc + F.least(n, "max_seq_length"),
    )
    return (
        chunks.sortWithinPartitions("run_id", "done")
        .withColumn("skipped", F.explode(batch_offsets))
        # Slice in a generator, separately from the sum; otherwise Spark would copy the whole chunk for every step.
        .select(
            "*",
            F.inline(
                F.array(
                    F.struct(
                        *_slice_example_arrays(example_offset, _capped_batch_size())
                    )
                )
            ),
        )
        .select(
            "run_id",
            (step_index + 1).alias("step"),
            "epoch",
            (F.col("first_pos") + example_offset).alias("first_pos"),
            "line_ids",
            ceil_div(F.array_size("line_ids").cast("long"), "batch_size").alias(
                "n_batches"
            ),
            n_tokens.alias("n_tokens"),
            (step_index >= F.col("checkpoint_step")).alias("after_checkpoint"),
        )
    )


def remaining_steps(plan: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Return the planned steps of each interrupted run, starting at its `next_epoch` and `next_pos`."""
    joined = lookup_join(
        plan,
        resume_points.select("run_id", "next_epoch", "next_pos"),
        "run_id",
        salt_by="step",
    )
    return joined.filter(
        "epoch > next_epoch OR epoch = next_epoch AND first_pos >= next_pos"
    ).select(plan.columns)


def _build_step_chunks(
    valid_runs: DataFrame, total_examples: int, n_tasks: int
) -> DataFrame:
    """Split each `epoch` of a run into chunks of steps that start after step `done` and span [`first_pos`, `end_pos`).

    `part` range-partitions the chunks by run and step into `n_tasks` partitions with similar example counts.
    """
    n_steps = F.col("n_steps")
    steps_per_epoch = _steps_per_epoch()
    step_offset = F.col("skipped")
    keyed_runs = valid_runs.withColumn("order", F.coalesce("run_id", F.lit(-(2**63))))
    run_offsets = with_offset(
        keyed_runs, (), "order", n_steps * _capped_batch_size(), "listed_before"
    )
    epochs = _explode_range(
        run_offsets,
        "run_id",
        ceil_div(n_steps, steps_per_epoch),
        "epoch",
        _epochs_per_array(),
        n_tasks,
    )

    steps_per_chunk = ceil_div(_CHUNK_SIZE, _effective_batch_size())
    epoch_start = F.col("epoch") * steps_per_epoch
    steps_in_epoch = F.least(steps_per_epoch, n_steps - epoch_start)
    chunk_start = epoch_start + step_offset
    return epochs.withColumn(
        "skipped",
        F.explode(
            F.sequence(F.lit(0).cast("long"), steps_in_epoch - 1, steps_per_chunk)
        ),
    ).select(
        int_div(
            F.col("listed_before") + chunk_start * _capped_batch_size(),
            total_examples // n_tasks + 1,
        )
        .cast("int")
        .alias("part"),
        "run_id",
        chunk_start.alias("done"),
        "epoch",
        (step_offset * _effective_batch_size()).alias("first_pos"),
        F.least(
            F.least(step_offset + steps_per_chunk, steps_in_epoch)
            * _effective_batch_size(),
            "n_train",
        ).alias("end_pos"),
        *(
            "dataset",
            "n_train",
            "batch_size",
            "grad_accum",
            "max_seq_length",
            "checkpoint_step",
        ),
    )


def _join_chunk_examples(
    chunks: DataFrame, pages: DataFrame, n_tasks: int
) -> DataFrame:
    """Add `held_line_ids` and `held_lengths` to each chunk and repartition by `part`."""
    page_index = F.explode(
        F.sequence(
            int_div("first_pos", _PAGE_SIZE), int_div(F.col("end_pos") - 1, _PAGE_SIZE)
        )
    )
    slice_offset = F.greatest(F.col("first_pos") - F.col("page") * _PAGE_SIZE, F.lit(0))
    slice_length = (
        F.least(F.col("end_pos") - F.col("page") * _PAGE_SIZE, F.lit(_PAGE_SIZE))
        - slice_offset
    )
    return (
        chunks.withColumn("page", page_index)
        # Force a sort-merge join: Spark's size estimates ignore exploded rows, so it could broadcast either side.
        .join(pages.hint("merge"), ["dataset", "epoch", "page"])
        .select(
            *chunks.columns,
            F.struct("page", *_slice_example_arrays(slice_offset, slice_length)).alias(
                "piece"
            ),
        )
        .repartitionById(n_tasks, "part")
        .groupBy(*chunks.columns)
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .withColumns(
            {
                f"held_{name}": F.flatten(f"pieces.{name}")
                for name in ("line_ids", "lengths")
            }
        )
        .drop("pieces")
    )


def _build_shuffled_pages(
    valid_runs: DataFrame, token_counts: DataFrame, seed: int, n_tasks: int
) -> DataFrame:
    """Shuffle each `dataset` once per planned `epoch` and return `held_line_ids` and `held_lengths` per `page`."""
    n_epochs = F.col("n_epochs")
    epoch_seed = seed + F.col("epoch")
    fits_array = F.col("n_train") <= _MAX_EXAMPLES_PER_ARRAY
    epoch_counts = valid_runs.groupBy("dataset", "n_train").agg(
        F.max(ceil_div("n_steps", _steps_per_epoch())).alias("n_epochs")
    )
    examples = lookup_join(token_counts, epoch_counts, "dataset", salt_by="line_id")

    arrays = examples.filter(fits_array).groupBy(*epoch_counts.columns)
    arrays = arrays.agg(F.collect_list(F.struct("line_id", "n_tokens")).alias("held"))
    small_dataset_pages = (
        _explode_range(
            arrays, "dataset", n_epochs, "epoch", _epochs_per_array(), n_tasks
        )
        .withColumn("held", shuffle_array("held", "line_id", epoch_seed))
        .withColumn(
            "page",
            F.explode(
                F.sequence(
                    F.lit(0).cast("long"), int_div(F.col("n_train") - 1, _PAGE_SIZE)
                )
            ),
        )
        .select(
            "dataset",
            "epoch",
            "page",
            F.slice(
                "held", F.col("page").cast("int") * _PAGE_SIZE + 1, _PAGE_SIZE
            ).alias("held"),
        )
    )

    epoch_examples = _explode_range(
        examples.filter(~fits_array),
        "line_id",
        n_epochs,
        "epoch",
        F.lit(_CHUNK_SIZE),
        n_tasks,
    )
    shuffled = seeded_shuffle(
        epoch_examples, "line_id", epoch_seed, ["dataset", "epoch"]
    )
    large_dataset_pages = shuffled.groupBy(
        "dataset", "epoch", int_div("pos", _PAGE_SIZE).alias("page")
    ).agg(
        F.sort_array(F.collect_list(F.struct("pos", "line_id", "n_tokens"))).alias(
            "held"
        )
    )
    array_exprs = (
        "held.line_id AS held_line_ids",
        "CAST(held.n_tokens AS ARRAY<INT>) AS held_lengths",
    )
    small_dataset_pages, large_dataset_pages = (
        pages.selectExpr("dataset", "epoch", "page", *array_exprs)
        for pages in (small_dataset_pages, large_dataset_pages)
    )
    return small_dataset_pages.union(large_dataset_pages)


def _explode_range(
    df: DataFrame,
    key: str,
    n: Column,
    output_col: str,
    block_size: Column,
    n_tasks: int,
) -> DataFrame:
    """Explode each row over the range [0, `n`), distributed across tasks in blocks. `n` must be positive."""
    block_start = F.col("_first")
    blocks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0).cast("long"), n - 1, block_size))
    )
    repartitioned = blocks.repartition(n_tasks, key, block_start)
    return repartitioned.withColumn(
        output_col,
        F.explode(F.sequence(block_start, F.least(block_start + block_size, n) - 1)),
    ).drop("_first")


def _slice_example_arrays(offset: Column, n: Column) -> list[Column]:
    start = offset.cast("int") + 1
    length = n.cast("int")
    return [
        F.slice(f"held_{name}", start, length).alias(name)
        for name in ("line_ids", "lengths")
    ]


def _epochs_per_array() -> Column:
    return ceil_div(_MAX_EXAMPLES_PER_ARRAY, "n_train")


def _capped_batch_size() -> Column:
    return F.least(_effective_batch_size(), "n_train")


def _effective_batch_size() -> Column:
    return F.col("batch_size").cast("long") * F.col("grad_accum")


def _steps_per_epoch() -> Column:
    return ceil_div("n_train", positive_or_null(_effective_batch_size()))
