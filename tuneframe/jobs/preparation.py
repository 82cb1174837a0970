"""Preparation jobs that convert raw records, corpus files or conversations to train and eval JSONL.

Each job writes the following to its output directory, overwriting existing outputs with the same names:

    train/, eval/   Shuffled JSONL with `text` as the only key
    records/        Parquet: every record with its `pos`, `split`, and `text` or `reason`
    rejected/       Parquet: rejected records with their `reason`
    files/          Parquet, for corpus files only: the processing status of each file
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.functions.templates import DIALOGUE, INSTRUCTION, Template
from tuneframe.jobs.support import format_rows, log_rows, run_concurrently
from tuneframe.operators.distribution import Columns, lookup_join, names
from tuneframe.operators.records import (
    pair_turns,
    prepare_examples,
    rejected_body,
    select_fields,
)
from tuneframe.operators.shuffling import arrange_for_write
from tuneframe.settings import EVAL, EVAL_SIZE, SEED, TRAIN, RecordKeys
from tuneframe.sources import json_arrays, storage
from tuneframe.sources.json_arrays import MIN_RECORDS_TO_SPLIT, STATUS_OK
from tuneframe.sources.jsonl import write_jsonl
from tuneframe.sources.objects import get_current_objects
from tuneframe.sources.scratch import scratch_scope, stage
from tuneframe.sources.tables import create_local_table

logger = logging.getLogger(__name__)

# Source of corpus files: a DataFrame of uploads, or one or more file or directory paths.
FileSource = DataFrame | str | Sequence[str]
FILE_RECORD_KEY = ["object_key", "ordinal"]


@dataclass(frozen=True)
class Recipe:
    """Configuration for rendering records as training text, splitting them and naming the two outputs.

    If `template` is not set, conversations use the Human/Assistant format and all other records use `[INST]`.
    """

    keys: RecordKeys = RecordKeys()
    template: Template | None = None
    eval_size: float = EVAL_SIZE
    seed: int = SEED
    train_name: str = TRAIN
    eval_name: str = EVAL

    def __post_init__(self) -> None:
        if not 0 < self.eval_size < 1:
            raise ValueError(
                f"eval_size must lie between 0 and 1, got {self.eval_size!r}"
            )
        output_dirs = [
            self.train_name,
            self.eval_name,
            "records",
            "rejected",
            "files",
            "tokenized",
        ]
        if len({storage.child_path("", name) for name in output_dirs}) < len(
            output_dirs
        ):
            raise ValueError(f"the outputs {output_dirs} need different names")

    def split_paths(self, output: str) -> dict[str, str]:
        """Return each split's JSONL path under the output directory."""
        return {
            TRAIN: storage.child_path(output, self.train_name),
            EVAL: storage.child_path(output, self.eval_name),
        }


@dataclass(frozen=True)
class SplitSize:
    """The number of records assigned to a split, and the number that were complete and written."""

    loaded: int = 0
    written: int = 0


@dataclass(frozen=True)
class PreparationResult:
    """The saved `records` table of a completed job and the size of each split."""

    records: DataFrame
    sizes: dict[str, SplitSize]


class UnreadableFilesError(ValueError):
    """Raised in strict mode when corpus files are missing or unreadable."""


@scratch_scope()
def prepare_sft(
    records: DataFrame,
    output: str,
    recipe: Recipe = Recipe(),
    key: Columns = "record_id",
) -> PreparationResult:
    """Prepare records with a JSON `body` as one corpus. Fails before writing if the train split would be empty."""
    min_records = math.ceil(1 / (1 - Fraction(str(recipe.eval_size))))
    if len(records.select(*names(key)).take(min_records)) < min_records:
        raise ValueError(
            f"with fewer than {min_records} records the train split would be empty"
        )
    pairs = select_fields(records.select(*names(key), "body"), recipe.keys).withColumn(
        "body", rejected_body()
    )
    return publish_records(
        store_records(pairs, key, output, recipe), key, output, recipe
    )


@scratch_scope()
def prepare_dialogue_sft(
    turns: DataFrame, output: str, recipe: Recipe = Recipe()
) -> PreparationResult:
    """Prepare conversations, creating one record from each user turn and its reply."""
    key = ["conv_id", "turn"]
    recipe = replace(recipe, template=recipe.template or DIALOGUE)
    return publish_records(
        store_records(stage(pair_turns(turns)), key, output, recipe),
        key,
        output,
        recipe,
    )


@scratch_scope()
def prepare_source_files(
    spark: SparkSession, source: FileSource, output: str, recipe: Recipe = Recipe()
) -> PreparationResult:
    """Prepare JSON array files with a train/eval split stratified by file.

    Files that are missing, unreadable or too small to split are reported and skipped. If none of the
    sources exist, the job fails without modifying existing output.
    """
    pairs = read_json_array(
        spark,
        source,
        storage.child_path(output, "files"),
        recipe.keys,
        MIN_RECORDS_TO_SPLIT,
    )
    records = store_records(pairs, FILE_RECORD_KEY, output, recipe, group="object_key")
    return publish_records(records, FILE_RECORD_KEY, output, recipe)


def read_json_array(
    spark: SparkSession,
    source: FileSource,
    report_path: str,
    keys: RecordKeys = RecordKeys(),
    min_records: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Return `object_key, ordinal, question, answer` for each array element in the source's readable files.

    Incomplete elements also retain their `body`. Writes one status row per file to `report_path` and logs
    files with problems. With `strict`, a missing or unreadable file raises an error.
    """
    parts, missing = _parse_source(spark, source, keys)
    file_summary = json_arrays.describe_files(parts, min_records).unionByName(
        missing, allowMissingColumns=True
    )
    report = storage.save_table(file_summary, report_path)
    failures = format_rows(
        report.filter(F.col("status") != STATUS_OK), "{object_key}: {status}"
    )
    if strict and failures:
        raise UnreadableFilesError("; ".join(failures))
    for failure in failures:
        logger.warning("skipped %s", failure)
    missing_keys = report.filter(~F.col("first_has_keys"))
    log_rows(
        logger,
        logging.WARNING,
        missing_keys,
        "the first record of {object_key} lacks the question or answer key",
    )
    if min_records:
        too_small = report.filter(F.col("n_records") < min_records).selectExpr(
            "object_key", "true AS too_small"
        )
        flagged = lookup_join(
            parts, too_small, "object_key", salt_by="first_ordinal", how="left"
        )
        parts = flagged.filter(F.isnull("too_small")).drop("too_small")
    return json_arrays.explode_records(parts)


def store_records(
    pairs: DataFrame, key: Columns, output: str, recipe: Recipe, group: Columns = ()
) -> DataFrame:
    """Split and render question/answer pairs, and write them to the `records` table."""
    prepared = prepare_examples(
        pairs, key, recipe.template or INSTRUCTION, recipe.eval_size, recipe.seed, group
    )
    return storage.save_table(prepared, storage.child_path(output, "records"))


def publish_records(
    records: DataFrame, key: Columns, output: str, recipe: Recipe
) -> PreparationResult:
    """Write both splits and the rejected records from a saved `records` table."""
    is_valid = F.isnull("reason")

    def write_split(split: str, path: str) -> None:
        write_jsonl(
            arrange_for_write(
                records.filter(is_valid & (F.col("split") == split)), key, recipe.seed
            ),
            path,
        )

    counts, *_ = run_concurrently(
        records.sparkSession,
        records.groupBy("split").agg(F.count("*"), F.count_if(is_valid)).collect,
        partial(
            storage.save_table,
            records.filter(~is_valid).drop("pos", "text"),
            storage.child_path(output, "rejected"),
        ),
        *(
            partial(write_split, split, path)
            for split, path in recipe.split_paths(output).items()
        ),
    )
    sizes = {TRAIN: SplitSize(), EVAL: SplitSize()} | {
        split: SplitSize(*totals) for split, *totals in counts
    }
    for split, size in sizes.items():
        level = logging.INFO if size.written == size.loaded > 0 else logging.WARNING
        logger.log(
            level,
            "%s: wrote %d of %d records to %s",
            split,
            size.written,
            size.loaded,
            output,
        )
    return PreparationResult(records, sizes)


def find_existing_locations(
    spark: SparkSession, locations: str | Sequence[str]
) -> list[str]:
    """Return the locations that exist, or raise `FileNotFoundError` if none do."""
    existing = sorted(
        {location for location in names(locations) if storage.exists(spark, location)}
    )
    if not existing:
        raise FileNotFoundError(f"none of the sources {names(locations)} exists")
    return existing


def _parse_source(
    spark: SparkSession, source: FileSource, keys: RecordKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed source files and a report row for each missing location."""
    if isinstance(source, DataFrame):
        parts, missing = (
            json_arrays.parse_objects(get_current_objects(source), keys),
            [],
        )
    else:
        existing = find_existing_locations(spark, source)
        missing = sorted(set(names(source)) - set(existing))
        parts = json_arrays.parse_store(spark, existing, keys)
    return parts, create_local_table(
        spark,
        [(path, "missing") for path in missing],
        "object_key STRING, status STRING",
    )
