"""Queries that score examples with a model and compare checkpoints by their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneframe.jobs import evaluation
from tuneframe.models.stand_ins import EchoGenerator, RepeatScorer
from tuneframe.models.tokenizers import default_tokenizer
from tuneframe.operators import checkpoints
from tuneframe.plans import inputs
from tuneframe.sources.scratch import create_session_folder
from tuneframe.sources.tables import read_table


def evaluate_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the `RepeatScorer` stub model on every eval channel."""
    lines = inputs.lines(spark, sf_dir)
    output_dir = create_session_folder(spark, "evaluation")
    return evaluation.evaluate_model(
        lines, output_dir, RepeatScorer, default_tokenizer()
    ).metrics


def evaluate_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the overlap between the `EchoGenerator` stub's answers and the expected eval answers, per dataset."""
    lines = inputs.lines(spark, sf_dir)
    output_dir = create_session_folder(spark, "evaluation")
    return evaluation.evaluate_answers(
        lines, output_dir, EchoGenerator, default_tokenizer()
    ).metrics


def score_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each example with the table model and write its target count, total loss and correct prediction count."""
    lines = inputs.lines(spark, sf_dir)
    output_dir = create_session_folder(spark, "scores")
    return evaluation.write_example_scores(
        lines, output_dir, inputs.table_model(spark, sf_dir), default_tokenizer()
    )


def next_token_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a bigram model's loss and accuracy on each eval channel, as a baseline for tuned models."""
    lines = inputs.lines(spark, sf_dir)
    model_path = create_session_folder(spark, "bigrams")
    return evaluation.evaluate_bigram_baseline(lines, model_path, default_tokenizer())


def eval_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute token-weighted loss and accuracy per checkpoint, separately for train and eval examples."""
    scores = read_table(spark, sf_dir, "example_scores")
    return checkpoints.metrics_by_channel(
        scores, read_table(spark, sf_dir, "channel_lines")
    )


def eval_metrics_by_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's final eval metrics by example length, in buckets of 128 target tokens."""
    return checkpoints.metrics_by_length(inputs.held_out_scores(spark, sf_dir))


def compare_to_base(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each tuned checkpoint with its base model on the same held-out examples."""
    scores = read_table(spark, sf_dir, "example_scores")
    return checkpoints.compare_to_base(
        scores, read_table(spark, sf_dir, "channel_lines")
    )


def hardest_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 held-out examples per dataset on which tuned models perform worst."""
    lines = read_table(spark, sf_dir, "channel_lines")
    return checkpoints.find_hardest_examples(
        inputs.held_out_scores(spark, sf_dir), lines
    )


def eval_loss_uncertainty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each checkpoint's evaluation loss and its bootstrap standard error."""
    return checkpoints.estimate_loss_uncertainty(inputs.held_out_scores(spark, sf_dir))
