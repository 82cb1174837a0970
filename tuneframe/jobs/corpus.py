"""Resumable end-to-end pipeline from corpus files to tokenized training steps."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.functions.numeric import int_div
from tuneframe.jobs import preparation
from tuneframe.jobs.preparation import FILE_RECORD_KEY, FileSource, Recipe
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators import channels, tokens
from tuneframe.operators.distribution import names
from tuneframe.settings import TRAIN, BatchSettings
from tuneframe.sources import storage
from tuneframe.sources.json_arrays import list_corpus_files
from tuneframe.sources.jsonl import read_lines
from tuneframe.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)


def corpus_to_batches(
    spark: SparkSession,
    source: FileSource,
    output_dir: str,
    tokenizer: Tokenizer,
    recipe: Recipe = Recipe(),
    settings: BatchSettings = BatchSettings(),
) -> DataFrame:
    """Prepare all files as one corpus, publish both splits, then read them back and tokenize them.

    Writes the preparation outputs and a `tokenized` table to `output_dir`, and returns that table: `split, pos, step,
    text, input_ids`. A rerun skips stages already completed with the same settings and source. A DataFrame
    source is fingerprinted by content, and a path source by its file names, sizes and modification times.
    """
    settings.require_single_pass()
    tokenized_path = storage.child_path(output_dir, "tokenized")

    def prepare() -> None:
        qa_pairs = preparation.read_json_array(
            spark, source, storage.child_path(output_dir, "files"), recipe.keys
        )
        preparation.store_records(qa_pairs, FILE_RECORD_KEY, output_dir, recipe)

    def publish() -> None:
        preparation.publish_records(
            spark.read.parquet(storage.child_path(output_dir, "records")),
            FILE_RECORD_KEY,
            output_dir,
            recipe,
        )

    def tokenize() -> None:
        lines = read_lines(spark, recipe.split_paths(output_dir), each_from_zero=True)
        storage.save_table(
            _build_tokenized_steps(lines, tokenizer, settings), tokenized_path
        )

    fingerprint = _fingerprint_source(spark, source)
    _run_stages(
        spark,
        output_dir,
        [
            (prepare, (fingerprint, recipe)),
            (publish, recipe),
            (tokenize, (tokenizer, settings)),
        ],
    )
    return spark.read.parquet(tokenized_path)


@scratch_scope()
def _fingerprint_source(spark: SparkSession, source: FileSource) -> tuple:
    """Return the source's locations, file count and sum of file hashes."""
    if isinstance(source, DataFrame):
        locations = []
        files = source.select("upload_id", "object_key", "file_bytes")
    else:
        locations = names(source)
        files = list_corpus_files(
            spark, preparation.find_existing_locations(spark, source)
        )
    return (
        locations,
        *files.agg(
            F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38)"))
        ).first(),
    )


def _build_tokenized_steps(
    lines: DataFrame, tokenizer: Tokenizer, settings: BatchSettings
) -> DataFrame:
    """Tokenize published lines and assign each training example to a step.

    No sort is needed because published lines are already shuffled and numbered consecutively.
    """
    examples = channels.examples(lines).selectExpr(
        "channel AS split", "line_id AS pos", "text"
    )
    step = F.when(F.col("split") == TRAIN, int_div("pos", settings.step_size) + 1)
    encoded_df = tokens.tokenize_head(examples, tokenizer, settings.max_length)
    return encoded_df.select("split", "pos", step.alias("step"), "text", "input_ids")


def _run_stages(
    spark: SparkSession,
    output_dir: str,
    stages: list[tuple[Callable[[], None], object]],
) -> None:
    """Run the first stage without a completion marker matching its settings, and all subsequent stages.

    A stage's marker and all downstream markers are cleared before it runs, and its marker is written on success.
    This prevents partial output, or output derived from stale input, from being marked as complete.
    """
    marker_paths = [
        storage.child_path(output_dir, f"_finished_{stage_fn.__name__}")
        for stage_fn, _ in stages
    ]
    for index, (stage_fn, settings) in enumerate(stages):
        marker_content = f"{settings!r}\n".encode()
        if storage.read_bytes(spark, marker_paths[index]) == marker_content:
            logger.info("stage %s has finished before; skipping it", stage_fn.__name__)
            continue
        for marker_path in reversed(marker_paths[index:]):
            storage.write_bytes(spark, marker_path, b"")
        with scratch_scope():
            stage_fn()
        storage.write_bytes(spark, marker_paths[index], marker_content)
