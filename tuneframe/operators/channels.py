"""Parse and validate the JSONL inputs of training jobs.

The input has one row per line: `line_id, dataset, channel, line`. A line is an example if it is a strict
JSON object with a string `text` field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions import strict_json
from tuneframe.functions.templates import DIALOGUE, INSTRUCTION, Template
from tuneframe.operators.distribution import lookup_join, with_expensive_column
from tuneframe.settings import EVAL, TRAIN

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
NO_TEXT = "no_text"
INPUT_KEY = ["dataset", "channel"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `status` ('ok', 'blank', 'malformed' or 'no_text') and `text`, which is null unless the status is 'ok'."""
    line, fields = F.col("line"), F.col("_fields")
    status = (
        F.when(fields[0].isNotNull(), OK)
        .when(fields.isNotNull(), NO_TEXT)
        .when(strict_json.is_blank(line), BLANK)
        .otherwise(MALFORMED)
    )
    parsed = with_expensive_column(
        lines, "_fields", strict_json.extract_string_fields(line, ["text"])
    )
    return parsed.withColumns({"status": status, "text": fields[0]}).drop("_fields")


def examples(lines: DataFrame, channel: str | None = None) -> DataFrame:
    """Return the valid examples with `text` in place of `line`, optionally filtered to one channel."""
    if channel is not None:
        lines = lines.filter(F.col("channel") == channel)
    text = F.explode(strict_json.extract_string_fields(F.col("line"), ["text"]))
    return (
        lines.select("*", text.alias("text")).drop("line").filter(F.isnotnull("text"))
    )


def count_train_examples(lines: DataFrame) -> DataFrame:
    """Return `dataset, n_train` for each dataset with at least one training example."""
    return examples(lines, TRAIN).groupBy("dataset").agg(F.count("*").alias("n_train"))


def summarize_inputs(lines: DataFrame) -> DataFrame:
    """Count lines by status for each dataset and channel, and flag whether a trainer could load the input."""
    return (
        parse_lines(lines)
        .groupBy(*INPUT_KEY)
        .agg(
            _count_status(OK).alias("n_examples"),
            _count_status(NO_TEXT).alias("n_no_text"),
            _count_status(MALFORMED).alias("n_malformed"),
        )
        .withColumn("loadable", F.col("n_malformed") == 0)
    )


def find_missing_inputs(input_summary: DataFrame) -> DataFrame:
    """Return the train and eval channels missing from each dataset in the `summarize_inputs` output."""
    required = input_summary.select(
        "dataset", F.explode(F.lit([TRAIN, EVAL])).alias("channel")
    )
    return required.subtract(input_summary.select(*INPUT_KEY))


def mark_loadable(lines: DataFrame, input_summary: DataFrame) -> DataFrame:
    """Return the parsed non-blank lines with their `split` and the `loadable` flag from `summarize_inputs`."""
    parsed = parse_lines(lines).filter(F.col("status") != BLANK)
    return lookup_join(
        parsed,
        input_summary.select(*INPUT_KEY, "loadable"),
        INPUT_KEY,
        salt_by="line_id",
    ).select(
        "line_id",
        "dataset",
        F.col("channel").alias("split"),
        "status",
        "text",
        "loadable",
    )


def validate_channels(lines: DataFrame) -> DataFrame:
    """Report whether each dataset is ready for training, with example counts by channel and template."""
    text, channel = F.col("text"), F.col("channel")
    counts = (
        parse_lines(lines)
        .groupBy("dataset")
        .agg(
            F.count_if(text.isNotNull() & (channel == TRAIN)).alias("n_train"),
            F.count_if(text.isNotNull() & (channel == EVAL)).alias("n_eval"),
            _count_status(MALFORMED, NO_TEXT).alias("n_bad"),
            F.count_if(INSTRUCTION.matches(text)).alias("n_inst"),
            F.count_if(DIALOGUE.matches(text)).alias("n_dialogue"),
            F.count(text).alias("n_examples"),
        )
    )
    return counts.selectExpr(
        "dataset",
        "n_train",
        "n_eval",
        "n_bad",
        "n_bad = 0 AND n_train > 0 AND n_eval > 0 AS ready",
        "n_inst",
        "n_dialogue",
        "n_examples - n_inst - n_dialogue AS n_other",
    )


def infer_common_type(value_types: Column) -> Column:
    """Infer a field's JSON type from the distinct types of its non-null values.

    A mix of integers and floats widens to float. Any other mix is 'mixed' and would break a trainer's data loader.
    """
    return (
        F.when(F.size(value_types) == 0, "null")
        .when(F.size(value_types) == 1, value_types[0])
        .when(F.sort_array(value_types) == F.lit(["float", "integer"]), "float")
        .otherwise("mixed")
    )


def infer_features(lines: DataFrame) -> DataFrame:
    """Infer the JSON type of each top-level key per dataset and channel, using `infer_common_type`."""
    value_type = F.col("kind")
    json_type = infer_common_type(F.col("kinds"))
    return (
        lines.select(*INPUT_KEY, F.inline(strict_json.members(F.col("line"))))
        .select(
            *INPUT_KEY,
            F.col("key").alias("feature"),
            strict_json.value_type(F.col("value")).alias("kind"),
        )
        .groupBy(*INPUT_KEY, "feature")
        .agg(
            F.collect_set(F.when(value_type != "null", value_type)).alias("kinds"),
            F.count("*").alias("n_lines"),
            F.count_if(value_type == "null").alias("n_null"),
        )
        .select(
            *INPUT_KEY, "feature", json_type.alias("json_type"), "n_lines", "n_null"
        )
    )


def extract_held_out_questions(
    lines: DataFrame, template: Template = INSTRUCTION
) -> DataFrame:
    """Parse the eval examples that match the template into `question` and `expected`."""
    question, expected = template.parse(F.col("text"))
    matching = examples(lines, EVAL).filter(template.matches(F.col("text")))
    return matching.select(
        "line_id", "dataset", question.alias("question"), expected.alias("expected")
    )


def _count_status(*statuses: str) -> Column:
    return F.count_if(F.col("status").isin(*statuses))
