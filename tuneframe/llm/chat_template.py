"""The chat template: turn markers, reversible escaping, and parsing of formatted conversations.

    <s>[SYS] system [/SYS][INST] user [/INST] assistant </s>[ROLE] name [TEXT] any other role [/ROLE]

A question/answer pair renders exactly as in the instruction template. Markers within a text are escaped by adding a
backslash after the first character, as in `[\\INST]`, even if backslashes are already there. Other text is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSISTANT = "assistant"
BOS_TOKEN = "<s>"

# Opening and closing delimiters for each built-in role, and the markers for custom roles.
_ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    ASSISTANT: (" ", " </s>"),
}
_ROLE = "[ROLE] "
_TEXT = " [TEXT] "
_ROLE_END = " [/ROLE]"

_MARKER_START = r"(<(?=\\*+/?s>)|\[(?=\\*+/?(?:INST|SYS|ROLE|TEXT)\]))"
_TURN_END = r"</s>|\[/(?:INST|SYS|ROLE)\]"
_TURN = rf"(?:[^<\[]++|(?!{_TURN_END})[<\[])*+(?:{_TURN_END})"


def escape(text: Column) -> Column:
    """Escape template markers in the text. Skips the regex in the common case of text without brackets."""
    may_contain_marker = text.contains("<") | text.contains("[")
    return F.when(
        may_contain_marker, F.regexp_replace(text, _MARKER_START, r"$1\\")
    ).otherwise(text)


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return F.when(
        text.contains("\\"), F.regexp_replace(text, _MARKER_START + r"\\", "$1")
    ).otherwise(text)


def opening(role: Column) -> Column:
    """Return the opening delimiter for a turn with the given role."""
    role_cases = [
        F.when(role == name, prefix) for name, (prefix, _) in _ROLE_DELIMITERS.items()
    ]
    return F.coalesce(*role_cases, F.concat(F.lit(_ROLE), escape(role), F.lit(_TEXT)))


def closing(role: Column) -> Column:
    """Return the closing delimiter for a turn with the given role."""
    return F.coalesce(
        *(
            F.when(role == name, suffix)
            for name, (_, suffix) in _ROLE_DELIMITERS.items()
        ),
        F.lit(_ROLE_END),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the `role` and unescaped `text` of each turn."""
    raw_turns = F.regexp_extract_all(
        F.substr(formatted, F.lit(len(BOS_TOKEN) + 1)), F.lit(_TURN), 0
    )
    return F.transform(raw_turns, _parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract the unescaped text covered by each span of a loss mask."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            loss_mask,
            lambda span: unescape(
                F.substring(encoded, span["first_byte"] + 1, span["n_bytes"]).cast(
                    "string"
                )
            ),
        )

    # Wrap the text in a single-element array so it is encoded once rather than once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _parse_turn(piece: Column) -> Column:
    def strip_delimiters(prefix: str, suffix: str) -> Column:
        return F.substring(
            piece, len(prefix) + 1, F.length(piece) - len(prefix) - len(suffix)
        )

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    role_cases = [
        F.when(
            piece.endswith(suffix),
            build_turn(F.lit(name), strip_delimiters(prefix, suffix)),
        )
        for name, (prefix, suffix) in _ROLE_DELIMITERS.items()
    ]
    custom_turn = strip_delimiters(_ROLE, _ROLE_END)
    return F.coalesce(
        *role_cases,
        build_turn(
            unescape(F.substring_index(custom_turn, _TEXT, 1)),
            F.substring_index(custom_turn, _TEXT, -1),
        ),
    )
