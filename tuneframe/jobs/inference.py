"""Batch inference over a table of questions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tuneframe.models.interfaces import Generator
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators.adapters import answer_with_adapters
from tuneframe.operators.generation import (
    PROMPTS_PER_BATCH,
    deduplicate_requests,
    generate_answers,
)
from tuneframe.operators.table_model import TableModel
from tuneframe.settings import GenerationSettings
from tuneframe.sources import storage
from tuneframe.sources.scratch import scratch_scope


def write_answers(
    requests: DataFrame,
    path: str,
    model_factory: Callable[[], Generator],
    tokenizer: Tokenizer,
    settings: GenerationSettings = GenerationSettings(),
    batch_size: int = PROMPTS_PER_BATCH,
) -> DataFrame:
    """Generate answers and overwrite `path` with `request_id, question, prompt_tokens, new_tokens, answer`."""
    questions = deduplicate_requests(requests)
    answers = generate_answers(
        questions, "request_id", model_factory, tokenizer, settings, batch_size
    )
    return storage.save_table(answers, path)


@scratch_scope()
def write_tuned_answers(
    requests: DataFrame,
    path: str,
    model: TableModel,
    adapters: DataFrame,
    runs: DataFrame,
    tokenizer: Tokenizer,
    settings: GenerationSettings = GenerationSettings(),
) -> DataFrame:
    """Answer every question with each run's saved adapter and overwrite `path` with the results."""
    answers = answer_with_adapters(
        deduplicate_requests(requests), model, adapters, runs, tokenizer, settings
    )
    return storage.save_table(answers, path)
