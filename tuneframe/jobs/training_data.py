"""Jobs that write tokenized tables and batches for a trainer to consume directly.

Batch tables are stored as Parquet. Reading their files in name order yields the rows in step order.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneframe.jobs.loading import parse_and_quarantine_lines
from tuneframe.jobs.support import log_rows
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators import batching, channels, packing, run_steps, tokens
from tuneframe.operators.distribution import lookup_join, choose_ordered_file_count
from tuneframe.operators.running import with_position
from tuneframe.operators.shuffling import seeded_shuffle
from tuneframe.settings import EVAL, SEED, TRAIN, BatchSettings
from tuneframe.sources import storage
from tuneframe.sources.scratch import scratch_scope, stage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredBatches:
    """A saved batch table and the number of input lines that were quarantined."""

    batches: DataFrame
    n_set_aside: int


@dataclass(frozen=True)
class TrainerInputs:
    """Train and eval batches, plus `dataset, n_train, n_eval` for datasets skipped because a channel is empty."""

    train: StoredBatches
    eval: StoredBatches
    incomplete: DataFrame


@dataclass(frozen=True)
class RunPlans:
    """The planned steps for all runs, plus `run_id, reason` for runs that could not be planned."""

    steps: DataFrame
    unplanned: DataFrame


def write_tokenized(lines: DataFrame, path: str, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each line without truncation and write `line_id, input_ids, n_tokens`. Invalid examples get nulls."""
    tokenized = tokens.tokenize(
        channels.parse_lines(lines).select("line_id", "text"), tokenizer
    )
    return storage.save_table(tokenized.drop("text"), path)


@scratch_scope()
def write_training_batches(
    lines: DataFrame,
    output: str,
    tokenizer: Tokenizer,
    settings: BatchSettings = BatchSettings(),
) -> StoredBatches:
    """Write the train channel as shuffled, padded and labelled micro-batches, combining all datasets."""
    train = parse_and_quarantine_lines(
        lines, TRAIN, storage.child_path(output, "set_aside")
    )
    batches = batching.build_training_batches(
        train.examples, "line_id", tokenizer, settings
    )
    return StoredBatches(
        storage.save_table(batches, storage.child_path(output, "batches")),
        train.n_set_aside,
    )


@scratch_scope()
def write_packed_batches(
    lines: DataFrame,
    output: str,
    tokenizer: Tokenizer,
    settings: BatchSettings = BatchSettings(),
) -> StoredBatches:
    """Write one epoch of each dataset's train channel as micro-batches of packed blocks.

    The table is sorted by dataset, so reads that filter on it can use file statistics for data skipping.
    """
    train = parse_and_quarantine_lines(
        lines, TRAIN, storage.child_path(output, "set_aside")
    )
    batches = packing.build_packed_batches(
        train.examples, "line_id", tokenizer, settings, group="dataset"
    )
    return StoredBatches(
        storage.save_table(batches, storage.child_path(output, "batches")),
        train.n_set_aside,
    )


@scratch_scope()
def write_trainer_inputs(
    lines: DataFrame,
    output: str,
    tokenizer: Tokenizer,
    settings: BatchSettings = BatchSettings(),
    eval_batch_size: int = batching.EVAL_BATCH_SIZE,
) -> TrainerInputs:
    """Write one epoch of each dataset to the `train` (shuffled) and `eval` (file order) tables.

    Both are sorted by dataset and batch. Datasets missing train or eval examples are listed in the `incomplete` table.
    """
    settings.require_single_pass()
    parsed = {
        name: parse_and_quarantine_lines(
            lines, name, storage.child_path(output, f"set_aside_{name}")
        )
        for name in (TRAIN, EVAL)
    }
    examples = parsed[TRAIN].examples.union(parsed[EVAL].examples)
    tokenized = tokens.tokenize_head(examples, tokenizer, settings.max_length)
    tokenized = stage(tokenized.select("line_id", *channels.INPUT_KEY, "input_ids"))

    sizes = tokenized.groupBy("dataset").agg(
        *(F.count_if(F.col("channel") == c).alias(f"n_{c}") for c in parsed)
    )
    is_complete = F.least("n_train", "n_eval") > 0
    incomplete = (
        lines.select("dataset")
        .distinct()
        .join(sizes, "dataset", "left")
        .fillna(0)
        .filter(~is_complete)
    )
    incomplete = storage.save_table(
        incomplete, storage.child_path(output, "incomplete")
    )
    log_rows(
        logger,
        logging.WARNING,
        incomplete,
        "skipped {dataset}: {n_train} train and {n_eval} eval examples",
    )
    eligible = lookup_join(
        tokenized,
        stage(sizes.filter(is_complete).select("dataset")),
        "dataset",
        salt_by="line_id",
    )

    def write_batches(name: str, batched: DataFrame) -> StoredBatches:
        batches = batching.pad_sorted_batches(
            batched,
            "dataset",
            tokenizer.padding_id,
            choose_ordered_file_count(tokenized),
        )
        return StoredBatches(
            storage.save_table(batches, storage.child_path(output, name)),
            parsed[name].n_set_aside,
        )

    train_examples = seeded_shuffle(
        eligible.filter(F.col("channel") == TRAIN), "line_id", settings.seed, "dataset"
    )
    eval_examples = with_position(
        eligible.filter(F.col("channel") == EVAL), "dataset", "line_id"
    )
    eval_examples = batching.with_batch_and_step(
        eval_examples, BatchSettings(eval_batch_size)
    )
    return TrainerInputs(
        write_batches(TRAIN, batching.with_batch_and_step(train_examples, settings)),
        write_batches(EVAL, eval_examples.withColumn("step", F.lit(None).cast("long"))),
        incomplete,
    )


@scratch_scope()
def write_run_plans(
    runs: DataFrame,
    lines: DataFrame,
    train_log: DataFrame,
    output: str,
    tokenizer: Tokenizer,
    seed: int = SEED,
) -> RunPlans:
    """Write the `steps` (sorted by run and step) and `unplanned` tables. Use `remaining_steps` to resume a run."""
    token_counts = tokens.count_tokens(channels.examples(lines, TRAIN), tokenizer)
    token_counts = stage(token_counts.select("dataset", "line_id", "n_tokens"))
    run_sizes = stage(run_steps.with_run_sizes(runs, token_counts, train_log))
    unplanned = run_sizes.filter(F.isnotnull("reason")).select("run_id", "reason")
    unplanned = storage.save_table(unplanned, storage.child_path(output, "unplanned"))
    log_rows(logger, logging.WARNING, unplanned, "run {run_id} gets no steps: {reason}")
    steps = run_steps.plan_steps(run_sizes, token_counts, seed)
    return RunPlans(
        storage.save_table(steps, storage.child_path(output, "steps")), unplanned
    )
