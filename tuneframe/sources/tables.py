"""Schemas and Parquet readers for the standard tables."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneframe.sources import storage

SCHEMAS = {
    # Corpus file uploads. `upload_id` is unique, and the highest id per key is the object's current version.
    "source_files": "upload_id BIGINT, object_key STRING, uploaded_at TIMESTAMP_NTZ, file_bytes BINARY",
    # Raw records. `record_id` is unique; `body` should be a JSON object, but this is not guaranteed.
    "qa_records": "record_id BIGINT, corpus STRING, created_at TIMESTAMP_NTZ, body STRING",
    # Chat turns. Only `conv_id` is guaranteed to be non-null.
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    # Lines of prepared JSONL files. `line_id` is unique and increases in file order; `channel` is 'train' or 'eval'.
    "channel_lines": "line_id BIGINT, dataset STRING, channel STRING, line STRING",
    # One row per training run with its settings. `dataset` and `runtime_s` may be null.
    "tuning_runs": (
        "run_id BIGINT, job_name STRING, dataset STRING, base_model STRING, started_at TIMESTAMP_NTZ, "
        "runtime_s DOUBLE, batch_size INT, grad_accum INT, max_steps BIGINT, num_epochs INT, peak_lr DOUBLE, "
        "warmup_ratio DECIMAL(3,2), scheduler STRING, max_grad_norm DOUBLE, logging_steps INT, "
        "eval_steps INT, save_steps INT, max_seq_length INT, lora_r INT, lora_alpha INT, lora_dropout DOUBLE"
    ),
    # Logged metrics. Rows with the same `entry_id` are duplicates; a resumed run logs steps again with higher ids.
    "train_points": (
        "entry_id BIGINT, run_id BIGINT, step BIGINT, logged_at TIMESTAMP_NTZ, "
        "loss DOUBLE, accuracy DOUBLE, learning_rate DOUBLE, grad_norm DOUBLE"
    ),
    "eval_points": (
        "entry_id BIGINT, run_id BIGINT, step BIGINT, logged_at TIMESTAMP_NTZ, "
        "eval_loss DOUBLE, eval_accuracy DOUBLE"
    ),
    # Console output, ordered by `entry_id`. Rows with the same id are duplicates.
    "console_lines": "entry_id BIGINT, run_id BIGINT, logged_at TIMESTAMP_NTZ, line STRING",
    # Scoring results. Rows with the same `run_id, step, line_id` are duplicates; step 0 is the base model.
    "example_scores": (
        "run_id BIGINT, step BIGINT, line_id BIGINT, scored_at TIMESTAMP_NTZ, "
        "n_targets INT, nll_sum DOUBLE, n_correct INT"
    ),
    # Inference requests. Rows with the same `request_id` are duplicates.
    "question_requests": "request_id BIGINT, asked_at TIMESTAMP_NTZ, question STRING",
    # Raw model outputs: `prompt_width` token ids for the padded prompt, followed by the generated token ids.
    "model_outputs": "output_id BIGINT, run_id BIGINT, prompt_width INT, output_ids ARRAY<INT>",
    # Raw logits of candidate next tokens; each group is one decoding position.
    "token_scores": "group_id BIGINT, token INT, score DOUBLE",
    # Weights of a small stub model, used by `TableModel`.
    "next_token_model": "context_slot INT, token INT, score DOUBLE",
    # Saved low-rank adapters for that model; `side` is 'slot' or 'token'.
    "adapter_weights": "run_id BIGINT, side STRING, idx INT, weights ARRAY<DOUBLE>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<folder>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.child_path(folder, f"{name}.parquet")
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the table `<folder>/<name>.parquet`, reading at most `files_per_batch` files per micro-batch."""
    path = storage.child_path(folder, f"{name}.parquet")
    if storage.is_file(spark, path):
        # The file stream source requires a folder or glob, so use a glob that matches only this file.
        path = storage.child_path(folder, f"{{{name}}}.parquet")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
