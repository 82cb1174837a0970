"""Parse, validate and format raw question/answer records as training texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions import strict_json
from tuneframe.functions.templates import DIALOGUE, INSTRUCTION, Template
from tuneframe.operators.distribution import (
    Columns,
    lookup_join,
    materialize_for_reuse,
    filter_without_pushdown,
)
from tuneframe.operators.running import with_previous
from tuneframe.operators.shuffling import train_eval_split
from tuneframe.operators.totals import rollup_with_total
from tuneframe.settings import EVAL, EVAL_SIZE, SEED, TRAIN, RecordKeys
from tuneframe.sources.scratch import stage


def select_fields(
    df: DataFrame, keys: RecordKeys = RecordKeys(), body: str | None = "body"
) -> DataFrame:
    """Add `question` and `answer`, extracted from the JSON text in column `body`.

    Strings are unescaped and other values keep their JSON text. A missing key, a JSON null or a body that is not a
    strict JSON object yields null. With `body=None`, the keys are treated as exact column names instead.
    """
    if body is None:
        question, answer = (
            df[df.columns.index(key)] if key in df.columns else F.lit(None)
            for key in keys.names
        )
        return df.withColumns(
            {"question": question.cast("string"), "answer": answer.cast("string")}
        )
    fields = F.col("_fields")
    parsed = df.withColumn(
        "_fields", strict_json.extract_fields(F.col(body), keys.names)
    )
    return parsed.withColumns({"question": fields[0], "answer": fields[1]}).drop(
        "_fields"
    )


def rejection_reason() -> Column:
    """Return the reason a record is rejected, or null if it is valid. Empty strings, 0 and false are valid values."""
    missing_question = F.col("question").isNull()
    missing_answer = F.col("answer").isNull()
    return (
        F.when(missing_question & missing_answer, "missing_both")
        .when(missing_question, "missing_question")
        .when(missing_answer, "missing_answer")
    )


def rejected_body() -> Column:
    """Return the `body` of a rejected record so its owner can fix it, or null for a valid record."""
    return F.when(F.isnull("question") | F.isnull("answer"), F.col("body"))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop records with a null `question` or `answer`."""
    return filter_without_pushdown(df, rejection_reason().isNull())


def rejected_records(df: DataFrame) -> DataFrame:
    """Return the records that `drop_incomplete` drops, each with its rejection `reason`."""
    return filter_without_pushdown(
        df.withColumn("reason", rejection_reason()), F.col("reason").isNotNull()
    )


def format_inst(df: DataFrame) -> DataFrame:
    """Add `text` in the `[INST]` format."""
    return df.withColumn("text", INSTRUCTION.render("question", "answer"))


def format_dialogue(df: DataFrame) -> DataFrame:
    """Add `text` in the Human/Assistant format."""
    return df.withColumn("text", DIALOGUE.render("question", "answer"))


def format_prompt(df: DataFrame, template: Template = INSTRUCTION) -> DataFrame:
    """Add `prompt`, the part of the training text that precedes the answer."""
    return df.withColumn("prompt", template.prompt("question"))


def prepare_examples(
    pairs: DataFrame,
    key: Columns,
    template: Template = INSTRUCTION,
    eval_size: float = EVAL_SIZE,
    seed: int = SEED,
    group: Columns = (),
) -> DataFrame:
    """Render and split the records, replacing `question` and `answer` with `pos`, `split`, `text` and `reason`.

    Incomplete records are included in the split and get a `reason` instead of a `text`, so fixing one
    record never moves another between train and eval.
    """
    rendered = pairs.withColumns(
        {"text": template.render("question", "answer"), "reason": rejection_reason()}
    )
    return train_eval_split(
        rendered.drop("question", "answer"),
        key,
        eval_size,
        seed,
        group,
        require_train=False,
    )


def pair_turns(turns: DataFrame) -> DataFrame:
    """Return `conv_id, turn, question, answer` per user turn; the answer is the next turn if it is the assistant's.

    Rows with a null `turn` are ignored. Turns are deduplicated by keeping the first by role and text, nulls last.
    """
    role, text = F.col("role"), F.col("text")
    nulls_last = F.struct(
        role.isNull().alias("no_role"), role, text.isNull().alias("no_text"), text
    )
    deduplicated = materialize_for_reuse(
        turns.filter(F.col("turn").isNotNull())
        .groupBy("conv_id", "turn")
        .agg(F.min(nulls_last).alias("kept"))
        .select("conv_id", "turn", "kept.role", "kept.text")
    )
    reversed_turns = deduplicated.select(
        "conv_id",
        "turn",
        F.bitwise_not("turn").alias("countdown"),
        (role == "user").alias("asks"),
        F.when(role == "user", text).alias("question"),
        F.when(role == "assistant", text).alias("answer"),
    )
    return (
        with_previous(reversed_turns, "conv_id", "countdown", "answer")
        .filter("asks")
        .select("conv_id", "turn", "question", "previous.answer")
    )


def check_keys(
    records: DataFrame,
    required: Sequence[str] = RecordKeys().names,
    by: str = "corpus",
    body: str = "body",
) -> DataFrame:
    """Count the records in which each top-level JSON key is populated, null or missing, per `by` group.

    Required keys are listed even if no record has them.
    """
    key_entries = F.transform(
        strict_json.members(F.col(body)),
        lambda member: F.struct(
            member.key.alias("key_name"), (member.value == "null").alias("is_null")
        ),
    )
    # Emit one sentinel entry with a null key per record, so the same pass also counts the records.
    sentinel = F.array(
        F.struct(
            F.lit(None).cast("string").alias("key_name"), F.lit(False).alias("is_null")
        )
    )
    counts = stage(
        records.select(
            by, F.inline(F.concat(sentinel, F.coalesce(key_entries, F.array())))
        )
        .groupBy(by, "key_name")
        .agg(
            F.count_if(~F.col("is_null")).alias("n_filled"),
            F.count_if("is_null").alias("n_null"),
        )
    )
    record_counts = counts.filter(F.col("key_name").isNull()).select(
        by, F.col("n_filled").alias("n_records")
    )
    required_keys = record_counts.select(
        by,
        F.explode(F.lit(sorted(set(required))).cast("array<string>")).alias("key_name"),
    )
    key_counts = (
        counts.dropna(subset="key_name")
        .join(required_keys, [by, "key_name"], "full")
        .fillna(0)
    )
    return lookup_join(key_counts, record_counts, by, salt_by="key_name").select(
        by,
        "key_name",
        F.col("key_name").isin(list(required)).alias("required"),
        "n_filled",
        "n_null",
        (F.col("n_records") - F.col("n_filled") - F.col("n_null")).alias("n_absent"),
    )


def split_summary(prepared: DataFrame, by: str = "corpus") -> DataFrame:
    """Count loaded, kept and dropped records in a train/eval split, per `by` group plus a total with a null group.

    `prepared` must have `split` and `reason`, as produced by `prepare_examples`.
    """
    is_valid = F.isnotnull("split") & F.isnull("reason")
    in_train = F.col("split") == TRAIN
    in_eval = F.col("split") == EVAL
    return rollup_with_total(prepared, by).agg(
        F.count("split").alias("n_loaded"),
        F.count_if(is_valid).alias("n_kept"),
        F.count("reason").alias("n_dropped"),
        F.count_if(in_train).alias("train_loaded"),
        F.count_if(in_eval).alias("eval_loaded"),
        F.count_if(in_train & is_valid).alias("train_kept"),
        F.count_if(in_eval & is_valid).alias("eval_kept"),
    )
