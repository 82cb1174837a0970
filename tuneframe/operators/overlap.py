"""ROUGE (Lin, 2004): unigram, bigram and longest common subsequence (LCS) overlap with reference answers."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneframe.session import ship_package

ROUGE_COLUMNS = ("rouge_1", "rouge_2", "rouge_l")

# Matches a sequence of ASCII letters and digits, or a single CJK ideograph.
_WORD_PATTERN = re.compile("[A-Za-z0-9]+|[\u4e00-\u9fff]")


def score_overlap(answers: DataFrame) -> DataFrame:
    """Add `ROUGE_COLUMNS`: case-insensitive F1 of `answer` against `expected`, or 0 if either has no n-grams."""

    @F.arrow_udf(", ".join(f"{name} DOUBLE" for name in ROUGE_COLUMNS))
    def score(predictions: pa.Array, references: pa.Array) -> pa.Array:
        scores = map(_rouge_scores, predictions.to_pylist(), references.to_pylist())
        return pa.array(
            scores, pa.struct([(name, pa.float64()) for name in ROUGE_COLUMNS])
        )

    ship_package(answers.sparkSession)
    return answers.withColumn("_scores", score("answer", "expected")).select(
        *answers.columns, "_scores.*"
    )


def _rouge_scores(
    answer: str | None, expected: str | None
) -> tuple[float, float, float]:
    prediction, reference = (
        [word.lower() for word in _WORD_PATTERN.findall(text or "")]
        for text in (answer, expected)
    )
    rouge_l = (
        2
        * _lcs_length(prediction, reference)
        / max(len(prediction) + len(reference), 1)
    )
    return (
        _f1(Counter(prediction), Counter(reference)),
        _f1(Counter(pairwise(prediction)), Counter(pairwise(reference))),
        rouge_l,
    )


def _f1(prediction: Counter, reference: Counter) -> float:
    return (
        2
        * (prediction & reference).total()
        / max(prediction.total() + reference.total(), 1)
    )


def _lcs_length(first: list[str], second: list[str]) -> int:
    """Return the LCS length using the bit-parallel algorithm, with a DP row in one integer (Hyyrö, 2004)."""
    position_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = row & position_masks.get(word, 0)
        row = (row + matched | row - matched) & full_mask
    return len(first) - row.bit_count()
