"""Streaming inference that generates answers for incoming questions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tuneframe.models.interfaces import Generator
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators.generation import PROMPTS_PER_BATCH, generate_answers
from tuneframe.settings import GenerationSettings
from tuneframe.streaming.base import StreamingJob, deduplicate_within_batches


class AnswerGeneration(StreamingJob):
    """Append one answer per request. Requests are deduplicated before inference, keeping only their ids in state."""

    def start(
        self,
        requests: DataFrame,
        model_factory: Callable[[], Generator],
        tokenizer: Tokenizer,
        settings: GenerationSettings = GenerationSettings(),
        batch_size: int = PROMPTS_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query on a stream with columns `request_id, asked_at, question`."""
        deduped = deduplicate_within_batches(
            requests.select("request_id", "asked_at", "question")
        ).dropDuplicates(["request_id"])
        answers = generate_answers(
            deduped, "request_id", model_factory, tokenizer, settings, batch_size
        )
        return self._start(
            answers,
            lambda batch, batch_id: self._append(batch, "answers", batch_id),
            "append",
        )

    def answers(self) -> DataFrame:
        return self._appended(
            "answers",
            "request_id BIGINT, asked_at TIMESTAMP_NTZ, question STRING, "
            "prompt_tokens BIGINT, new_tokens BIGINT, answer STRING",
        )
