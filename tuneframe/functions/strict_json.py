"""Strict (RFC 8259) JSON parsing with Spark's built-in functions.

A trainer's loader rejects input that `from_json` accepts: single quotes, NaN, and trailing content after
the first value. `from_json` also normalizes non-string values (`1.50` becomes `1.5`) and cannot distinguish `7` from
`"7"`. These expressions handle those cases inside the JVM, with no limit on nesting depth or on the length
of strings, numbers and keys.

Keys are case-sensitive, and duplicate keys resolve to the last value. An escaped unpaired surrogate is valid JSON
but has no UTF-8 encoding; it is read as `?`.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from tuneframe.functions.binding import let_sql, let

_VALUE, _ENVELOPE, _CORRUPT = (
    f"tuneframe_{suffix}" for suffix in ("value", "envelope", "corrupt")
)
# Randomized per process so that input cannot forge the end of its envelope.
_END_MARKER = secrets.token_hex(16)
_NO_LIMIT = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
    "columnNameOfCorruptRecord": _CORRUPT,
}

# These patterns only locate value boundaries. Validation is left to `from_json`.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_THROUGH_NEXT_BRACKET = rf'\G(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'
_SCALAR_OR_OPENING = rf"(?:{_STRING}|[-+.\w]++|[\[{{])"
_ELEMENT_LIST = (
    rf"{_SCALAR_OR_OPENING}(?:{_WHITESPACE},{_WHITESPACE}{_SCALAR_OR_OPENING})*+"
)
_ARRAY_OUTLINE = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_ELEMENT_LIST})?{_WHITESPACE}\]\z"

# The parser's 50,000-character key limit is not configurable, so valid keys that might reach it are renamed.
_LONG_KEY_LENGTH = 20_000
_VALID_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_UP_TO_LONG_KEY = rf'\G((?:[^"]++|{_STRING}(?!{_WHITESPACE}:)|"(?:[^"\\]|\\.){{0,{_LONG_KEY_LENGTH}}}+")*+){_VALID_STRING}'


def _with_outline_sql(body: str) -> str:
    """Wrap the SQL `body` with `pieces` and `outline` bindings for `v.text`, an array or object of any depth.

    `pieces` is the text split after every bracket outside a string. Within the outermost brackets, a nested value ends
    at the k-th closing bracket if it precedes the next opening bracket. `outline` has an entry for each such value
    plus one for the end of the text: `lead` is the top-level text up to and including the bracket, and `rest` is the
    remainder of the nested value.
    """
    inner_indices = "slice(sequence(0, size(pieces)), 2, greatest(size(pieces) - 2, 0))"
    is_opening = "(endswith(pieces[n], '[') OR endswith(pieces[n], '{'))"
    outline = """zip_with(
        filter(brackets[0], (n, k) -> coalesce(n > get(brackets[1], k - 1), true)),
        filter(brackets[1], (n, k) -> coalesce(n < get(brackets[0], k + 1), true)),
        (m, n) -> named_struct('lead', pieces[m], 'rest', array_join(slice(pieces, m + 2, greatest(n - m, 0)), ''))
    ) || array(named_struct('lead', try_element_at(pieces, -1), 'rest', ''))"""
    return let_sql(
        body,
        pieces=f"regexp_extract_all(v.text, r'{_THROUGH_NEXT_BRACKET}', 0)",
        brackets=f"array(filter({inner_indices}, n -> {is_opening}), filter({inner_indices}, n -> NOT {is_opening}))",
        outline=outline,
    )


# The raw JSON text of each direct child, built from `outline`. For an object, keys and values alternate.
_CHILDREN_SQL = "flatten(transform(outline, entry -> {}))".format(
    let_sql(
        "transform(found, (child, k) -> IF(k = size(found) - 1, child || entry.rest, child))",
        found=f"regexp_extract_all(entry.lead, r'{_SCALAR_OR_OPENING}', 0)",
    )
)


def parse(text: Column, schema: DataType) -> Column:
    """Parse the text into `struct<value>`. Return null unless it is exactly one strict JSON value matching the schema."""
    return _parse_strict(text, schema, result="named_struct('value', {value})")


def is_valid(text: Column) -> Column:
    """Return whether the text is exactly one strict JSON value."""
    return F.isnotnull(_parse_strict(text, StringType(), result="true", when=True))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only JSON whitespace."""
    return _first_non_whitespace(text) == ""


def value_type(text: Column) -> Column:
    """Return the type of a valid JSON value: string, object, array, boolean, null, float or integer."""
    return let(
        """CASE v.first
            WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE IF(v.text RLIKE '[.eE]', 'float', 'integer') END""",
        first=_first_non_whitespace(text),
        text=text,
    )


def unquote_value(text: Column) -> Column:
    """Unquote a valid JSON value: unescape strings, convert `null` to null and leave other values unchanged."""
    unescaped = _unescape_strings_sql("array(v.text)")
    return let(
        f"IF(startswith(v.text, '\"'), {unescaped}[0], IF(v.text = 'null', NULL, v.text))",
        text=text,
    )


def elements(text: Column) -> Column:
    """Return the raw text of each JSON array element, or null if the text is not structured as an array.

    The elements are not validated, since callers parse them anyway. The array is valid if all its elements are.
    """
    is_array = (
        f"(get(pieces, 0) || array_join(outline.lead, '')) RLIKE r'{_ARRAY_OUTLINE}'"
    )
    reconstructed = "get(pieces, 0) || array_join(transform(outline, entry -> entry.lead || entry.rest), '', '?')"
    is_complete = rf"{reconstructed} = trim(TRAILING ' \t\r\n' FROM v.text)"
    return let(
        _with_outline_sql(f"IF({is_array} AND {is_complete}, {_CHILDREN_SQL}, NULL)"),
        text=text,
    )


def members(text: Column) -> Column:
    """Return an object's deduplicated top-level keys and raw JSON values as `array<struct<key, value>>`.

    Return null if the text is not a strict JSON object.
    """
    is_last_occurrence = "NOT array_contains(slice(keys, i + 2, size(keys)), pair.key)"
    deduplicated = let_sql(
        f"IF(size(array_distinct(keys)) = size(keys), pairs, filter(pairs, (pair, i) -> {is_last_occurrence}))",
        children=_with_outline_sql(_CHILDREN_SQL),
        keys=_unescape_strings_sql("filter(children, (child, k) -> k % 2 = 0)"),
        pairs="transform(keys, (key, k) -> named_struct('key', key, 'value', children[2 * k + 1]))",
    )
    return let(
        deduplicated,
        text=F.when((_first_non_whitespace(text) == "{") & is_valid(text), text),
    )


def extract_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract the values of the given top-level keys as an array, with strings unescaped and other values as raw JSON.

    An entry is null if its key is missing or its value is null. The array is null if the text is not a strict JSON object.
    """
    return _fields(
        text, keys, if_no_string="trim(BOTH '[]' FROM to_json(array(child)))"
    )


def extract_string_fields(text: Column, keys: Sequence[str]) -> Column:
    """Like `extract_fields`, but return null for non-string values."""
    return _fields(text, keys, if_no_string="'null'")


def _unescape_strings_sql(array_sql: str) -> str:
    """Build SQL that unescapes an array of JSON string literals."""
    return f"from_json('[' || array_join({array_sql}, ',') || ']', 'ARRAY<STRING>', map('maxStringLen', '{_NO_LIMIT}'))"


def _first_non_whitespace(text: Column) -> Column:
    """Return the first non-whitespace character, or '' if there is none."""
    return let(
        r"IF(left(v.text, 1) > ' ', left(v.text, 1), regexp_extract(v.text, '[^ \t\r\n]', 0))",
        text=text,
    )


def _parse_strict(
    text: Column,
    schema: DataType,
    result: str,
    when: Column | bool = False,
    substitute_sql: str = "'0'",
) -> Column:
    """Evaluate the SQL `result` on the parsed value. Return null unless the text is exactly one strict JSON value.

    The text is parsed inside an envelope object that ends with a marker key. Trailing content after the first value
    then causes a syntax error, a missing marker or an extra key.

    For rows where `when` is true, the value is parsed from the JSON that `substitute_sql` derives from `v.text`.
    The original text is only validated, by embedding it as both an object member's value and the content of an array:
    only a single JSON value is valid in both positions.
    """

    def replace_long_keys(json_sql: str) -> str:
        return (
            f"""regexp_replace({json_sql}, r'{_UP_TO_LONG_KEY}', '$1"{_END_MARKER}"')"""
        )

    input_sql = f"IF(octet_length(v.text) > {_LONG_KEY_LENGTH}, {replace_long_keys('v.text')}, v.text)"
    prefix = f'"{_ENVELOPE}":{{"{_VALUE}":'
    suffix = f',"{_END_MARKER}":null}}}}'
    envelope = f"""try_validate_utf8(IF(
        v.stands_in,
        concat('{{"":', {input_sql}, ',"":[', {input_sql}, '],{prefix}', {replace_long_keys(substitute_sql)}, '{suffix}'),
        concat('{{{prefix}', {input_sql}, '{suffix}')
    ))"""
    fields = [
        StructField(_ENVELOPE, MapType(StringType(), schema)),
        StructField(_CORRUPT, StringType()),
    ]
    return let(
        f"""CASE WHEN v.parsed.{_CORRUPT} IS NULL AND map_keys(v.parsed.{_ENVELOPE}) = array('{_VALUE}', '{_END_MARKER}')
            THEN {result.format(value=f"v.parsed.{_ENVELOPE}['{_VALUE}']")} END""",
        parsed=F.from_json(
            let(envelope, text=text, stands_in=F.lit(when)),
            StructType(fields),
            _STRICT_OPTIONS,
        ),
    )


def _fields(text: Column, keys: Sequence[str], if_no_string: str) -> Column:
    """Return the values of `keys` as an array, or null if the text is not a strict JSON object.

    The parser normalizes non-string values and fails on very deeply nested ones. If parsing fails or returns a value
    that may have been a non-string, the row is reparsed with each non-string `child` replaced by the SQL `if_no_string`.
    """
    member_sql = f"""CASE
        WHEN k % 2 = 0 THEN IF(k = 0, pieces[0], ',') || child || ':'
        WHEN startswith(child, '"') OR child = 'null' THEN child
        ELSE {if_no_string} END"""
    substitute_sql = _with_outline_sql(
        f"array_join(transform({_CHILDREN_SQL}, (child, k) -> {member_sql}), '') || '}}'"
    )

    # Spark resolves field names case-insensitively, so the fields are renamed by position.
    unique_keys = list(dict.fromkeys(keys))
    schema = StructType([StructField(key, StringType()) for key in unique_keys])
    positional_fields = ", ".join(f"f{i}: STRING" for i in range(len(unique_keys)))
    values_sql = ", ".join(
        f"CAST({{value}} AS STRUCT<{positional_fields}>).f{unique_keys.index(key)}"
        for key in keys
    )

    def may_be_non_string(value: Column) -> Column:
        return F.contains(
            F.lit('-0123456789[{"'), F.left(value, F.lit(1))
        ) | value.isin("true", "false")

    def parse_if_unresolved(acc: Column, is_retry: Column) -> Column:
        is_resolved = F.array_size(F.filter(acc, may_be_non_string)) == 0
        parsed = _parse_strict(
            text,
            schema,
            f"IF({{value}} IS NULL, NULL, array({values_sql}))",
            is_retry,
            substitute_sql,
        )
        return F.when(is_resolved, acc).otherwise(parsed)

    return F.aggregate(
        F.expr("array(false, true)"),
        F.expr("CAST(NULL AS ARRAY<STRING>)"),
        parse_if_unresolved,
    )
