"""PII detection and redaction using validated regex matches, plus a trained tagger for what the regexes miss."""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneframe.llm.frames import coalesce_to_empty
from tuneframe.llm.shape_tagger import ShapeTagger, Span
from tuneframe.llm.texts import map_texts, to_python_strings

_SPANS_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, learned: BOOLEAN>>"
)


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# Maps each kind to (prefilter characters, regex, validator). A text must contain one of the prefilter characters.
# A match only counts if its capture group matched; otherwise it just skips that run, which keeps the scan linear.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        bool,
    ),
    "ip": ("0123456789", re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]+)?"), _is_ip),
    "card": ("0123456789", re.compile(r"([0-9](?:[ -]?[0-9])+)"), _is_card),
    "phone": ("+", re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def train_tagger(
    examples: DataFrame, max_examples: int = 10_000, max_chars: int = 2_000_000
) -> ShapeTagger:
    """Train a tagger on rows of `text` and `spans`, an array of `kind, start, end` with code point offsets.

    Samples up to `max_examples` rows by hash. Examples should be sentences or paragraphs: raises `ValueError` if the
    sample exceeds `max_chars` in total. Null `spans` marks a negative example, and spans with null fields are
    ignored. A tagger trained without any spans predicts none.
    """
    normalized = examples.select(coalesce_to_empty("text").alias("text"), "spans")
    sample = normalized.orderBy(F.xxhash64("text", "spans")).limit(max_examples)
    if (sample.agg(F.sum(F.length("text"))).first()[0] or 0) > max_chars:
        raise ValueError(
            f"the examples exceed {max_chars} characters; lower max_examples or raise max_chars"
        )
    rows = sample.collect()
    spans = [
        [Span(span.kind, span.start, span.end) for span in row.spans or () if span]
        for row in rows
    ]
    return ShapeTagger.train(
        [row.text for row in rows],
        [[s for s in row_spans if None not in s] for row_spans in spans],
    )


def find_personal_data(documents: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Detect PII and return `doc_id` and `spans`, an array of `kind, start, end, learned`, for each row.

    Regexes match email addresses, IP addresses, Luhn-valid card numbers and international phone numbers. Tagger spans
    not contained in a regex match are added with `learned` set. Offsets are in code points and `end` is exclusive.
    Spans are sorted by kind (`PATTERN_KINDS` first, then other kinds by name), then by start.

    Null or empty texts have no spans, duplicate rows are preserved, and extra columns are ignored.
    """
    return map_texts(
        documents,
        lambda texts: {"spans": _find_spans(to_python_strings(texts), tagger)},
        _SPANS_SCHEMA,
    )


def redact_personal_data(documents: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Return `doc_id` and `text`, with each span detected by `find_personal_data` replaced by `<KIND>`.

    Overlapping spans are merged and take the kind of the first. Null texts become empty strings.
    """
    return map_texts(documents, partial(_redact_texts, tagger=tagger), "text STRING")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches of each kind, excluding those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in _PATTERNS.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]


def _find_spans(texts: list[str], tagger: ShapeTagger) -> list[list[tuple]]:
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys([*PATTERN_KINDS, *tagger.kinds]))
    }
    spans_per_text = []
    for text, tagger_spans in zip(texts, tagger.tag(texts)):
        spans, max_pattern_end = [], 0
        candidates = [(*span, False) for span in pattern_spans(text)] + [
            (*span, True) for span in tagger_spans
        ]
        for kind, start, end, from_tagger in sorted(
            candidates, key=lambda span: (span[1], span[3])
        ):
            if not from_tagger:
                max_pattern_end = max(max_pattern_end, end)
            if not from_tagger or end > max_pattern_end:
                spans.append((kind, start, end, from_tagger))
        spans_per_text.append(
            sorted(spans, key=lambda span: (kind_order[span[0]], *span[1:]))
        )
    return spans_per_text


def _redact_texts(texts: pa.Array, tagger: ShapeTagger) -> dict:
    originals, redacted = to_python_strings(texts), []
    for text, spans in zip(originals, _find_spans(originals, tagger)):
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        redacted.append("".join(parts) + text[cursor:])
    return {"text": redacted}
