"""Queries that run a streaming job until all available input is processed, then return its results."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tuneframe.models.stand_ins import ReverseGenerator
from tuneframe.models.tokenizers import default_tokenizer
from tuneframe.operators.distribution import (
    choose_partition_count,
    repartition_if_small,
)
from tuneframe.plans import inputs
from tuneframe.sources.scratch import create_session_folder
from tuneframe.sources.tables import read_table, stream_table
from tuneframe.streaming.answers import AnswerGeneration
from tuneframe.streaming.base import StreamingJob
from tuneframe.streaming.intake import ExamplePreparation, FileIngestion, IntakeCounts
from tuneframe.streaming.monitoring import (
    CheckpointMetrics,
    OverfitAlerts,
    RunStatus,
    TrainingCurves,
)

Job = TypeVar("Job", bound=StreamingJob)

# Tables whose rows are expensive to parse, mapped to their repartition keys.
_JSON_TABLES = {"qa_records": "record_id", "source_files": "upload_id"}


def stream_prepare_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare training texts from all complete records."""
    return _run_streaming_job(
        ExamplePreparation, spark, sf_dir, ["qa_records"]
    ).examples()


def stream_ingest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the records from every readable upload."""
    return _run_streaming_job(FileIngestion, spark, sf_dir, ["source_files"]).records()


def stream_intake_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records loaded, kept and dropped per corpus and day."""
    return _run_streaming_job(IntakeCounts, spark, sf_dir, ["qa_records"]).counts()


def stream_generate_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate one answer per request with the `ReverseGenerator` stub model."""
    job = _run_streaming_job(
        AnswerGeneration,
        spark,
        sf_dir,
        ["question_requests"],
        ReverseGenerator,
        default_tokenizer(),
    )
    return job.answers().select("request_id", "asked_at", "answer")


def stream_run_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each run's latest step and loss, its progress and whether it diverged."""
    return _run_streaming_job(
        RunStatus, spark, sf_dir, ["train_points"], inputs.runs(spark, sf_dir)
    ).status()


def stream_rollup_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each run's training curve to one point per 100 steps."""
    return _run_streaming_job(TrainingCurves, spark, sf_dir, ["train_points"]).curves()


def stream_overfit_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the steps at which evaluation loss rose while training loss fell."""
    return _run_streaming_job(
        OverfitAlerts, spark, sf_dir, ["train_points", "eval_points"]
    ).alerts()


def stream_eval_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute token-weighted loss and accuracy per checkpoint."""
    return _run_streaming_job(
        CheckpointMetrics, spark, sf_dir, ["example_scores"]
    ).metrics()


def _run_streaming_job(
    kind: type[Job],
    spark: SparkSession,
    sf_dir: str,
    tables: list[str],
    *job_args: object,
) -> Job:
    """Run a streaming job over `tables` to completion and return it. The first table sets the partition count."""
    n_partitions = choose_partition_count(read_table(spark, sf_dir, tables[0]))
    job = kind(spark, create_session_folder(spark, "stream"), partitions=n_partitions)
    job.start(
        *(_stream(spark, sf_dir, name) for name in tables), *job_args
    ).awaitTermination()
    return job


def _stream(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    stream = stream_table(spark, sf_dir, name)
    return (
        repartition_if_small(
            stream, _JSON_TABLES[name], read_table(spark, sf_dir, name)
        )
        if name in _JSON_TABLES
        else stream
    )
