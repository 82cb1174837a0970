"""Queries that publish, validate, tokenize and batch the prepared lines that training jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.jobs import loading, publishing, training_data
from tuneframe.models.tokenizers import default_tokenizer
from tuneframe.operators import (
    batching,
    channels,
    inferred_fields,
    lengths,
    packing,
    records,
    tokens,
)
from tuneframe.operators.distribution import materialize_for_reuse
from tuneframe.plans import inputs
from tuneframe.settings import EVAL, TRAIN, BatchSettings
from tuneframe.sources.scratch import create_session_folder
from tuneframe.sources.tables import read_table


def publish_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every dataset's channels under one prefix and report the lines, bytes and files written."""
    return publishing.publish_splits(
        read_table(spark, sf_dir, "channel_lines"),
        create_session_folder(spark, "published"),
    )


def load_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each non-blank line's split, status and text, and whether its input channel can be loaded."""
    return loading.load_channels(spark, inputs.lines(spark, sf_dir)).lines


def load_inferred_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both channels with schema inference and return one row per non-null cell, with its inferred type."""
    loaded_channels = loading.load_inferred_fields(
        spark, inputs.lines(spark, sf_dir), create_session_folder(spark, "inputs")
    )
    train_df, eval_df = (
        inferred_fields.unpivot_non_null_cells(
            channel.table, channel.fields
        ).withColumn("channel", F.lit(name))
        for name, channel in loaded_channels.items()
    )
    return train_df.union(eval_df).select(
        "line_id", "feature", "channel", *train_df.columns[2:-1]
    )


def infer_channel_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each input channel's fields and JSON types from all of its lines."""
    return channels.infer_features(inputs.lines(spark, sf_dir))


def validate_channels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each dataset is ready for a training job, and which templates its texts use."""
    return channels.validate_channels(inputs.lines(spark, sf_dir))


def tokenize_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each line's text without truncation and write the ids as input for training jobs."""
    output_dir = create_session_folder(spark, "tokenized")
    return training_data.write_tokenized(
        inputs.lines(spark, sf_dir), output_dir, default_tokenizer()
    )


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each raw record's full training text and append EOS. The ids are null for incomplete records."""
    texts = records.format_inst(
        records.select_fields(inputs.records(spark, sf_dir))
    ).select("record_id", "text")
    return tokens.tokenize(texts, default_tokenizer(), add_eos=True).drop("text")


def truncate_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each example truncated to 1024 tokens, with its original length and a truncation flag."""
    encoded_df = tokens.tokenize(inputs.examples(spark, sf_dir), default_tokenizer())
    return tokens.truncate_tokens(encoded_df, 1024).select(
        "line_id", "input_ids", "n_tokens", "truncated"
    )


def pad_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build untruncated, right-padded batches of four per input channel, in file order, with attention masks."""
    return _build_padded_batches(spark, sf_dir).select(
        "line_id", "dataset", "channel", "batch", "input_ids", "attention_mask"
    )


def causal_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add causal LM labels to the same batches as `pad_batches`, masking only the padding."""
    return tokens.causal_labels(_build_padded_batches(spark, sf_dir)).select(
        "line_id", "input_ids", "labels"
    )


def build_training_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one epoch of the train channel as shuffled, truncated, padded and labelled micro-batches."""
    lines = inputs.lines(spark, sf_dir)
    output_dir = create_session_folder(spark, "batches")
    return training_data.write_training_batches(
        lines, output_dir, default_tokenizer()
    ).batches.drop("epoch")


def build_eval_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build padded, labelled batches of eight from each dataset's eval channel, in file order."""
    eval_df = inputs.examples(spark, sf_dir, EVAL)
    return batching.build_eval_batches(
        eval_df, "line_id", default_tokenizer(), group="dataset"
    )


def stage_trainer_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each dataset's train and eval batches and return one summary row per batch."""
    lines = inputs.lines(spark, sf_dir)
    output_dir = create_session_folder(spark, "batches")
    staged = training_data.write_trainer_inputs(lines, output_dir, default_tokenizer())
    return batching.summarize_batches(
        staged.train.batches.unionByName(staged.eval.batches), channels.INPUT_KEY
    )


def plan_run_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign examples to optimizer steps using each run's settings, flagging the steps after its last checkpoint."""
    tables = (
        inputs.runs(spark, sf_dir),
        inputs.lines(spark, sf_dir),
        read_table(spark, sf_dir, "train_points"),
    )
    return training_data.write_run_plans(
        *tables, create_session_folder(spark, "plans"), default_tokenizer()
    ).steps


def assign_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign all train examples to micro-batches of four, with four batches per step, over three reshuffled epochs."""
    settings = BatchSettings(batch_size=4, grad_accum=4, epochs=3)
    assignments = batching.assign_batches(
        _read_train_ids(spark, sf_dir), "line_id", settings
    )
    return assignments.select("epoch", "pos", "line_id", "batch", "step")


def limit_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the examples a 200-step run consumes per dataset. Small datasets repeat and large ones are truncated."""
    assignments = batching.assign_batches(
        _read_train_ids(spark, sf_dir),
        "line_id",
        BatchSettings(max_steps=200),
        "dataset",
    )
    return assignments.select("dataset", "epoch", "pos", "step", "line_id")


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all train examples into blocks of 2048 tokens, in file order."""
    encoded_df = tokens.tokenize(
        inputs.examples(spark, sf_dir, TRAIN), default_tokenizer()
    )
    return packing.pack_sequences(encoded_df, "line_id")


def build_packed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each dataset's train channel as labelled micro-batches of 512-token blocks, with EOS between examples."""
    lines = inputs.lines(spark, sf_dir)
    output_dir = create_session_folder(spark, "batches")
    return training_data.write_packed_batches(
        lines, output_dir, default_tokenizer()
    ).batches


def step_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each optimizer step of one epoch in file order, with its size and whether it logs, evaluates or saves."""
    return batching.build_step_manifest(
        materialize_for_reuse(inputs.example_lengths(spark, sf_dir, TRAIN)), "line_id"
    )


def truncation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each input channel would be truncated at sequence lengths of 512, 1024 and 2048."""
    return lengths.truncation_report(
        inputs.example_lengths(spark, sf_dir), channels.INPUT_KEY
    )


def padding_cost_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the padding overhead of each dataset's train channel at batch sizes 2, 4 and 8."""
    return lengths.padding_cost_report(
        materialize_for_reuse(inputs.example_lengths(spark, sf_dir, TRAIN)),
        "dataset",
        "line_id",
    )


def token_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quantiles of example length in tokens, per dataset and overall."""
    return lengths.token_length_quantiles(
        inputs.example_lengths(spark, sf_dir), "dataset"
    )


def estimate_token_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the training token count of each raw corpus without tokenizing all of it."""
    return lengths.estimate_token_budget(
        inputs.records(spark, sf_dir), default_tokenizer()
    )


def _read_train_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialize_for_reuse(
        inputs.examples(spark, sf_dir, TRAIN).select("line_id", "dataset")
    )


def _build_padded_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    tokenizer = default_tokenizer()
    encoded_df = tokens.tokenize(inputs.examples(spark, sf_dir), tokenizer).select(
        "line_id", *channels.INPUT_KEY, "input_ids"
    )
    return batching.pad_in_order(
        encoded_df, "line_id", 4, tokenizer.padding_id, group=channels.INPUT_KEY
    )
