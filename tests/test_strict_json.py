"""Tests for strict JSON parsing, using Python's parser as the reference. Malformed documents are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tuneframe.functions import strict_json

json_scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
values = st.recursive(
    json_scalars,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=6,
)
json_objects = st.dictionaries(
    st.sampled_from(["a", "A"]) | st.text(), values, max_size=4
)


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


def test_extract_fields_preserves_formatting_and_uses_last_duplicate_key(spark):
    cases = {
        '{"a": 1.50}': "1.50",
        '{"a": -0}': "-0",
        '{"a": 1E999 }': "1E999",
        '{"a": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"a": [1,  2, "\\u00e9]"]}': '[1,  2, "\\u00e9]"]',
        '{"b": {"a": 1}, "a": { "a" : {} }, "c": "\\"a\\": 3"}': '{ "a" : {} }',
        '{"a": false}': "false",
        '{"a": "null"}': "null",
        '{"a": "1.50\\n"}': "1.50\n",
        '{"a": ""}': "",
        '{"\\u0061": 2.0}': "2.0",
        '{"a": "first", "a": 2.10}': "2.10",
        '{"a": 1, "a": "2"}': "2",
        '{"a": "first", "a": null}': None,
        '{"A": "other case"}': None,
        '{"a ": "other key"}': None,
        '\t{"a": "spaced"}\r\n': "spaced",
    }
    assert apply_to_texts(
        spark, lambda text: strict_json.extract_fields(text, ["a"])[0], cases
    ) == list(cases.values())


def test_malformed_or_non_object_json_returns_null(spark):
    suffixes = [
        "x",
        "{}",
        ",",
        "}",
        "}}",
        "]",
        ', "b": 1',
        '}, "b": {"c": 1',
        "\x0c",
        "\x00",
        "// note",
    ]
    texts = [
        valid_json + suffix
        for valid_json in ('{"a": "v"}', '{"a": 1}')
        for suffix in suffixes
    ] + ['[{"a": 1}, 2]']
    invalid_values = [
        "NaN",
        "-Infinity",
        "01",
        "1.",
        "+1",
        "tru",
        '"\\q"',
        '"\t"',
        "[1 2]",
    ]
    texts += ['{"a": "v", "b": %s}' % value for value in invalid_values]
    texts += [
        None,
        "",
        "null",
        "7",
        '"a"',
        "{'a': 'v'}",
        '{a: "v"}',
        '{"a": "v",}',
        '[{"a": "v"}]',
        '\ufeff{"a": "v"}',
    ]
    texts += ['{"a": [1 2], "b": 1}', json.dumps('{"a": "v"}')]
    assert apply_to_texts(
        spark, lambda text: strict_json.extract_fields(text, ["a"]), texts
    ) == [None] * len(texts)
    assert apply_to_texts(spark, strict_json.members, texts) == [None] * len(texts)


def test_extract_string_fields_returns_only_json_strings(spark):
    literals = ["7", "true", "[1]", "{}", "-1.5", "1e999"]
    texts = ['{"a": %s}' % text for text in literals] + [
        json.dumps({"a": text}) for text in literals
    ]
    assert (
        apply_to_texts(
            spark, lambda text: strict_json.extract_string_fields(text, ["a"])[0], texts
        )
        == [None] * 6 + literals
    )


@pytest.mark.parametrize(
    "keys",
    [
        ["q", "Q"],
        ["same", "same"],
        ["a.b", "it's `odd` \\ ${x}"],
        ["é🩺", '"', "\\", ""],
    ],
)
def test_extract_fields_supports_arbitrary_key_names(spark, keys):
    record = {key: f"{i} of {key}" for i, key in enumerate(keys)}
    records = [record, *({key: 1.5} for key in keys)]
    texts = [
        json.dumps(obj, ensure_ascii=ascii_only).replace("1.5", "1.50")
        for obj in records
        for ascii_only in (True, False)
    ]
    expected = [
        [record[key] for key in keys],
        *(
            ["1.50" if key == present_key else None for key in keys]
            for present_key in keys
        ),
    ]
    actual = apply_to_texts(
        spark, lambda text: strict_json.extract_fields(text, keys), texts
    )
    assert actual[::2] == actual[1::2] == expected


def test_members_deduplicates_keys_keeping_last_value(spark):
    (actual,) = apply_to_texts(
        spark,
        strict_json.members,
        ['{"a": 1, "\\u00e9": [{"b": 2}], "a": null, "": ""}'],
    )
    assert sorted(map(tuple, actual)) == [
        ("", '""'),
        ("a", "null"),
        ("é", '[{"b": 2}]'),
    ]


def test_parses_deeply_nested_and_oversized_records(spark):
    extreme_values = [
        "[" * 130 + "]" * 130,
        '{"a":[' * 20_000 + "]}" * 20_000,
        "9" * 1001,
        "0." + "1" * 5000,
    ]
    extreme_values += [
        json.dumps({key: 1}) for key in ("k" * 60_000, "🩺" * 30_000, '"' * 70_000)
    ]
    texts = ['{"b": %s, "a": 1.50}' % value for value in extreme_values] + [
        '{"%s": 1, "a": 1.50}' % ("🩺" * 30_000)
    ]
    assert apply_to_texts(
        spark, lambda text: strict_json.extract_fields(text, ["a", "b"]), texts
    ) == [["1.50", value] for value in [*extreme_values, None]]
    assert apply_to_texts(
        spark, strict_json.elements, [f"[{', '.join(texts)}, 1]"]
    ) == [[*texts, "1"]]
    assert dict(apply_to_texts(spark, strict_json.members, texts[-1:])[0]) == {
        "🩺" * 30_000: "1",
        "a": "1.50",
    }
    malformed = [
        texts[1].replace("[]", "[}"),
        texts[4].replace("kk", "k\t", 1),
        texts[2].replace("9", "0", 1),
    ]
    assert (
        apply_to_texts(spark, strict_json.is_valid, texts + malformed)
        == [True] * len(texts) + [False] * 3
    )


def test_is_valid_rejects_injected_envelope_terminator(spark):
    assert apply_to_texts(
        spark, strict_json.is_valid, ['{"a": "v"},"tuneframe_end":null}} junk']
    ) == [False]


def test_lone_surrogate_is_replaced_with_question_mark(spark):
    text = r'{"a": "\ud83d \ud83e\ude7a"}'
    assert apply_to_texts(
        spark, lambda text: strict_json.extract_fields(text, ["a"]), [text]
    ) == [["? 🩺"]]


def test_long_values_are_not_truncated(spark):
    value = '1 "quoted" \\ line\n' * 1_200_000
    text = json.dumps([{"a": value}, list(range(100_000))])
    (actual,) = apply_to_texts(
        spark,
        lambda t: strict_json.extract_fields(strict_json.elements(t)[0], ["a"])[0],
        [text],
    )
    assert actual == value


def mutate_json(text):
    rng = random.Random(0)
    spans = [(rng.randrange(len(text) + 1), rng.randrange(3)) for _ in range(4000)]
    return [
        text[:offset]
        + rng.choice(["", *'{}[],:"\\ \x0c0e.-'])
        + text[offset + length :]
        for offset, length in spans
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(json_objects, min_size=20, max_size=30),
    st.sampled_from([None, 2]),
    st.booleans(),
)
def test_elements_and_members_round_trip(spark, records, indent, ascii_only):
    text = json.dumps(records, indent=indent, ensure_ascii=ascii_only)
    (actual,) = apply_to_texts(
        spark,
        lambda t: F.transform(strict_json.elements(t), strict_json.members),
        [text],
    )
    assert [
        {key: json.loads(value) for key, value in members} for members in actual
    ] == records
