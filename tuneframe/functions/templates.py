"""Prompt templates for training and inference.

Input is not trimmed or escaped, and a null question or answer produces a null result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A prompt template with the format `{opening}{question}{separator}{answer}{closing}`."""

    opening: str
    separator: str
    closing: str

    def render(self, question: Column | str, answer: Column | str) -> Column:
        """Render a question and answer as training text."""
        return F.concat(
            F.lit(self.opening),
            question,
            F.lit(self.separator),
            answer,
            F.lit(self.closing),
        )

    def prompt(self, question: Column | str) -> Column:
        """Render the text before the answer. The trailing space is omitted as it belongs to the answer's first token."""
        return F.concat(
            F.lit(self.opening), question, F.lit(self.separator.rstrip(" "))
        )

    def matches(self, text: Column) -> Column:
        """Return whether the entire text matches this template."""
        has_delimiters = text.startswith(self.opening) & text.endswith(self.closing)
        return has_delimiters & self._inner(text).contains(self.separator)

    def parse(self, text: Column) -> tuple[Column, Column]:
        """Split matching text into question and answer at the first separator."""
        body = self._inner(text)
        separator_pos = F.instr(body, self.separator)
        return F.left(body, separator_pos - 1), F.substr(
            body, separator_pos + len(self.separator)
        )

    def _inner(self, text: Column) -> Column:
        delimiters_length = len(self.opening) + len(self.closing)
        return F.substring(
            text, len(self.opening) + 1, F.length(text) - delimiters_length
        )


# Delimiters for the two supported training formats.
INSTRUCTION = Template("<s>[INST] ", " [/INST] ", " </s>")
DIALOGUE = Template("### Human: ", "\n### Assistant: ", "")

TEMPLATES = {"inst": INSTRUCTION, "dialogue": DIALOGUE}
