"""Settings shared across operators and jobs, validated on construction."""

from __future__ import annotations

from dataclasses import dataclass

from tuneframe.functions.templates import TEMPLATES

SEED = 42
EVAL_SIZE = 0.1
TRAIN = "train"
EVAL = "eval"

# Tolerance for comparing cumulative probability mass to top_p, so rounding errors cannot shift the nucleus cutoff.
MASS_TOLERANCE = 1e-9


def require_positive(**values: float) -> None:
    """Raise `ValueError` naming the first value that is not positive."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value!r}")


@dataclass(frozen=True)
class RecordKeys:
    """Case-sensitive JSON keys for the question and answer fields of a raw record."""

    question: str = "Question"
    answer: str = "Response"

    @property
    def names(self) -> tuple[str, str]:
        return self.question, self.answer


@dataclass(frozen=True)
class BatchSettings:
    """Settings for grouping examples into micro-batches and optimizer steps.

    A positive `max_steps` overrides `epochs`: the data is repeated or truncated to fill exactly that many steps.
    """

    batch_size: int = 2
    grad_accum: int = 4
    max_length: int = 512
    epochs: int = 1
    max_steps: int = -1
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(
            batch_size=self.batch_size,
            grad_accum=self.grad_accum,
            max_length=self.max_length,
        )
        if self.max_steps <= 0:
            require_positive(epochs=self.epochs)

    @property
    def step_size(self) -> int:
        """Number of examples per optimizer step."""
        return self.batch_size * self.grad_accum

    def require_single_pass(self) -> None:
        """Raise `ValueError` if `epochs` or `max_steps` conflicts with a single ordered pass over the data."""
        if self.epochs != 1 or self.max_steps > 0:
            raise ValueError(
                "this takes its rows once and in order, so epochs and max_steps do not apply"
            )


@dataclass(frozen=True)
class Intervals:
    """Logging, evaluation and checkpoint intervals in optimizer steps; 0 disables the action."""

    logging_steps: int = 10
    eval_steps: int = 50
    save_steps: int = 100


@dataclass(frozen=True)
class GenerationSettings:
    """Prompt template, token limits and sampling parameters for text generation."""

    max_length: int = 1024
    max_new_tokens: int = 200
    temperature: float = 0.7
    top_k: int = 50
    top_p: float = 0.9
    seed: int = SEED
    template: str = "inst"

    def __post_init__(self) -> None:
        require_positive(
            max_length=self.max_length,
            max_new_tokens=self.max_new_tokens,
            temperature=self.temperature,
            top_k=self.top_k,
        )
        if not 0 < self.top_p <= 1:
            raise ValueError(f"top_p must lie in (0, 1], got {self.top_p!r}")
        if self.template not in TEMPLATES:
            raise ValueError(
                f"template must be one of {tuple(TEMPLATES)}, got {self.template!r}"
            )
