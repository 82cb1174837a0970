"""Model evaluation jobs over prepared examples."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.templates import TEMPLATES
from tuneframe.jobs.loading import parse_and_quarantine_lines
from tuneframe.models.interfaces import Generator, Scorer
from tuneframe.models.tokenizers import VOCABULARY_SIZE, Tokenizer
from tuneframe.operators import channels, overlap, scoring
from tuneframe.operators.batching import EVAL_BATCH_SIZE
from tuneframe.operators.distribution import (
    repartition_for_inference,
    materialize_for_reuse,
)
from tuneframe.operators.generation import generate_answers
from tuneframe.operators.table_model import TableModel, score_with_table
from tuneframe.operators.tokens import tokenize_head
from tuneframe.settings import EVAL, TRAIN, BatchSettings, GenerationSettings
from tuneframe.sources import storage
from tuneframe.sources.scratch import scratch_scope

SCORING_MAX_LENGTH = 2048


@dataclass(frozen=True)
class EvaluationResult:
    """The `<output_dir>/metrics` table and the number of lines quarantined in `<output_dir>/set_aside`."""

    metrics: DataFrame
    n_set_aside: int


@scratch_scope()
def evaluate_model(
    lines: DataFrame,
    output_dir: str,
    model_factory: Callable[[], Scorer],
    tokenizer: Tokenizer,
    max_length: int = BatchSettings.max_length,
    batch_size: int = EVAL_BATCH_SIZE,
) -> EvaluationResult:
    """Evaluate the model on each dataset's eval channel and write per-dataset loss and accuracy."""
    eval_data = parse_and_quarantine_lines(
        lines, EVAL, storage.child_path(output_dir, "set_aside")
    )
    encoded_df = repartition_for_inference(
        _encode_examples(eval_data.examples, tokenizer, max_length), "line_id"
    )
    scores = scoring.score_examples(
        encoded_df, model_factory, tokenizer.padding_id, batch_size
    )
    metrics = storage.save_table(
        scoring.eval_metrics(scores, "dataset"),
        storage.child_path(output_dir, "metrics"),
    )
    return EvaluationResult(metrics, eval_data.n_set_aside)


@scratch_scope()
def evaluate_answers(
    lines: DataFrame,
    output_dir: str,
    model_factory: Callable[[], Generator],
    tokenizer: Tokenizer,
    settings: GenerationSettings = GenerationSettings(),
) -> EvaluationResult:
    """Generate answers for each eval channel and write per-dataset mean ROUGE scores against the expected answers.

    The `answers` table contains each question with its generated answer, expected answer and scores. Lines that are
    not valid examples or do not match the template are quarantined.
    """
    template = TEMPLATES[settings.template]
    text = F.col("text")
    parsed_df = materialize_for_reuse(
        channels.parse_lines(lines.filter(F.col("channel") == EVAL))
    )
    matches_template = F.coalesce(template.matches(text), F.lit(False))
    quarantined_df = (
        parsed_df.filter(~matches_template)
        .replace(channels.OK, "other_form", "status")
        .drop("text")
    )
    n_quarantined = storage.save_table(
        quarantined_df, storage.child_path(output_dir, "set_aside")
    ).count()

    question, expected = template.parse(text)
    questions = parsed_df.filter(matches_template).select(
        "line_id", "dataset", question.alias("question"), expected.alias("expected")
    )
    scored_df = overlap.score_overlap(
        generate_answers(questions, "line_id", model_factory, tokenizer, settings)
    )
    answers = storage.save_table(scored_df, storage.child_path(output_dir, "answers"))
    mean_scores = (F.avg(name).alias(name) for name in overlap.ROUGE_COLUMNS)
    metrics = answers.groupBy("dataset").agg(
        F.count("*").alias("n_answers"), *mean_scores
    )
    return EvaluationResult(
        storage.save_table(metrics, storage.child_path(output_dir, "metrics")),
        n_quarantined,
    )


def write_example_scores(
    lines: DataFrame,
    path: str,
    model: TableModel,
    tokenizer: Tokenizer,
    max_length: int = SCORING_MAX_LENGTH,
) -> DataFrame:
    """Score examples from all channels with a table model and write `line_id, n_targets, nll_sum, n_correct`."""
    encoded_df = _encode_examples(channels.examples(lines), tokenizer, max_length)
    return storage.save_table(score_with_table(encoded_df, "line_id", model), path)


def evaluate_bigram_baseline(
    lines: DataFrame,
    model_path: str,
    tokenizer: Tokenizer,
    max_length: int = BatchSettings.max_length,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Fit a bigram model on all train channels, save it and return its metrics on each eval channel."""
    train_df, eval_df = (
        _encode_examples(channels.examples(lines, channel), tokenizer, max_length)
        for channel in (TRAIN, EVAL)
    )
    model = storage.save_table(scoring.fit_bigram_model(train_df), model_path)
    return scoring.evaluate_bigram_model(
        eval_df, model, "dataset", vocabulary_size=vocabulary_size
    )


def _encode_examples(
    examples: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    return tokenize_head(examples, tokenizer, max_length).select(
        "line_id", "dataset", "input_ids"
    )
