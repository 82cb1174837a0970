"""Readers that load and preprocess the standard tables for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneframe.models.tokenizers import default_tokenizer
from tuneframe.operators import (
    channels,
    checkpoints,
    generation,
    logs,
    sampling,
    tokens,
)
from tuneframe.operators.distribution import repartition_if_small
from tuneframe.operators.table_model import TableModel
from tuneframe.sources.tables import read_table


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "source_files"), "upload_id")


def records(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "qa_records"), "record_id")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "channel_lines"), "line_id")


def examples(spark: SparkSession, folder: str, channel: str | None = None) -> DataFrame:
    return channels.examples(lines(spark, folder), channel)


def example_lengths(
    spark: SparkSession, folder: str, channel: str | None = None
) -> DataFrame:
    return tokens.count_tokens(examples(spark, folder, channel), default_tokenizer())


def questions(spark: SparkSession, folder: str) -> DataFrame:
    return generation.deduplicate_requests(
        read_table(spark, folder, "question_requests")
    )


def model_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "model_outputs"), "output_id")


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.filter_valid_candidates(
        read_table(spark, folder, "token_scores"), "group_id"
    )


def table_model(spark: SparkSession, folder: str) -> TableModel:
    return TableModel(read_table(spark, folder, "next_token_model"))


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = read_table(spark, folder, "example_scores")
    return checkpoints.filter_held_out_scores(
        scores, read_table(spark, folder, "channel_lines")
    )


def console_lines(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "console_lines"), "entry_id")


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tuning_runs")


def train_points(spark: SparkSession, folder: str) -> DataFrame:
    return logs.get_latest_points(read_table(spark, folder, "train_points"))


def eval_points(spark: SparkSession, folder: str) -> DataFrame:
    return logs.get_latest_points(read_table(spark, folder, "eval_points"))
