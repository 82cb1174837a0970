"""Input stage for training and evaluation: load and validate named JSONL inputs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.functions import strict_json
from tuneframe.jobs.support import format_rows, log_rows
from tuneframe.operators import channels, inferred_fields
from tuneframe.operators.distribution import materialize_for_reuse
from tuneframe.settings import EVAL, TRAIN
from tuneframe.sources import storage
from tuneframe.sources.jsonl import EXAMPLE_SCHEMA, read_lines
from tuneframe.sources.scratch import scratch_scope, stage
from tuneframe.sources.tables import SCHEMAS, create_local_table

logger = logging.getLogger(__name__)


class UnloadableInputError(ValueError):
    """Raised in strict mode when an input is missing or malformed."""


@dataclass(frozen=True)
class LoadedChannels:
    """All non-blank lines, plus one summary row per input with its counts and validation result."""

    lines: DataFrame
    inputs: DataFrame


@dataclass(frozen=True)
class ParsedChannel:
    """A channel's valid examples and its quarantined line count."""

    examples: DataFrame
    n_set_aside: int


@dataclass(frozen=True)
class InferredInput:
    """An input saved as a table with one typed column per inferred field, plus its row and malformed line counts."""

    table: DataFrame
    fields: list[inferred_fields.InferredField]
    n_rows: int
    n_malformed: int


def read_inputs(
    spark: SparkSession,
    inputs: Mapping[str, str],
    strict: bool = False,
    dataset: str = "default",
) -> DataFrame:
    """Read lines from named JSONL files or directories. Missing inputs are skipped, or raise if `strict` is set."""
    existing = {
        name: path for name, path in inputs.items() if storage.exists(spark, path)
    }
    missing = ", ".join(
        f"{name} ({path})" for name, path in inputs.items() if name not in existing
    )
    if missing and strict:
        raise UnloadableInputError(f"missing input: {missing}")
    if missing:
        logger.warning("missing input: %s", missing)
    return (
        read_lines(spark, existing, dataset)
        if existing
        else create_local_table(spark, [], SCHEMAS["channel_lines"])
    )


def load_channels(
    spark: SparkSession, source: DataFrame | Mapping[str, str], strict: bool = False
) -> LoadedChannels:
    """Parse a DataFrame of lines or named JSONL paths, and log each input's schema and size.

    With `strict`, fail on the same conditions as a trainer: a malformed line, a path that does not exist, or
    a dataset in the DataFrame that is missing its train or eval channel.
    """
    is_dataframe = isinstance(source, DataFrame)
    lines = source if is_dataframe else read_inputs(spark, source, strict)
    summary = stage(channels.summarize_inputs(lines)).withColumn(
        "schema", F.lit(EXAMPLE_SCHEMA)
    )
    log_rows(
        logger,
        logging.INFO,
        summary,
        "{dataset}/{channel}: {n_examples} examples with schema {schema}",
    )

    errors = format_rows(
        summary.filter(~F.col("loadable")),
        "{dataset}/{channel} has {n_malformed} malformed lines",
    )
    if strict and is_dataframe:
        errors += format_rows(
            channels.find_missing_inputs(summary), "{dataset}/{channel} is missing"
        )
    if strict and errors:
        raise UnloadableInputError("; ".join(errors))
    for error in errors:
        logger.warning("%s", error)
    return LoadedChannels(channels.mark_loadable(lines, summary), summary)


@scratch_scope()
def load_inferred_fields(
    spark: SparkSession,
    source: DataFrame | Mapping[str, str],
    output: str,
    strict: bool = False,
) -> dict[str, InferredInput]:
    """Load a DataFrame's train and eval channels, or named JSONL paths, using schema inference.

    Each input is written to `<output>/<name>` and its malformed lines to `<output>/<name>_malformed`; blank lines
    are skipped. With `strict`, a missing path, malformed line or mixed-type field raises an error.
    """
    is_dataframe = isinstance(source, DataFrame)
    lines = source if is_dataframe else read_inputs(spark, source, strict)
    is_malformed, loaded = F.isnull("members"), {}
    for name in (TRAIN, EVAL) if is_dataframe else source:
        channel_lines = lines.filter(
            (F.col("channel") == name) & ~strict_json.is_blank(F.col("line"))
        )
        parsed = stage(
            inferred_fields.parse_json_fields(channel_lines).withColumn(
                "line", F.when(is_malformed, F.col("line"))
            )
        )
        fields, n_malformed = (
            inferred_fields.infer_fields(parsed),
            parsed.filter(is_malformed).count(),
        )
        mixed_fields = [field.name for field in fields if field.json_type == "mixed"]
        if strict and (n_malformed or mixed_fields):
            raise UnloadableInputError(
                f"{name} has {n_malformed} malformed lines and the mixed fields {mixed_fields}"
            )

        storage.save_table(
            parsed.filter(is_malformed).drop("members"),
            storage.child_path(output, f"{name}_malformed"),
        )
        typed = inferred_fields.build_typed_table(parsed.filter(~is_malformed), fields)
        table = storage.save_table(typed, storage.child_path(output, name))
        loaded[name] = InferredInput(table, fields, table.count(), n_malformed)
        types = {field.name: field.json_type for field in fields}
        logger.info(
            "%s: %d rows with fields %s; %d malformed lines",
            name,
            loaded[name].n_rows,
            types,
            n_malformed,
        )
    return loaded


def parse_and_quarantine_lines(
    lines: DataFrame, channel: str, quarantine_path: str
) -> ParsedChannel:
    """Parse one channel, writing lines that are not valid examples to a quarantine table with their `status`."""
    is_valid = F.col("status") == channels.OK
    parsed = channels.parse_lines(lines.filter(F.col("channel") == channel))
    parsed = materialize_for_reuse(
        parsed.withColumn("line", F.when(~is_valid, F.col("line")))
    )
    n_quarantined = storage.save_table(
        parsed.filter(~is_valid).drop("text"), quarantine_path
    ).count()
    if n_quarantined:
        logger.warning(
            "set aside %d %s lines that are no examples in %s",
            n_quarantined,
            channel,
            quarantine_path,
        )
    return ParsedChannel(parsed.filter(is_valid).drop("line", "status"), n_quarantined)
