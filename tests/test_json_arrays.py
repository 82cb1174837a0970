"""Tests that JSON array files yield the same rows and status for any split points. Malformed files are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from tuneframe.sources.json_cuts import plan_parts, summarise_block


def split_json_array(content, size):
    reader = pa.BufferReader(content)
    summaries = [
        summarise_block(reader, offset, min(size, len(content) - offset))
        for offset in range(0, len(content), size)
    ]
    return [
        f"{prefix}{content[start : start + length].decode()}{suffix}"
        for start, length, prefix, suffix, _ in plan_parts(summaries)
    ]


@pytest.mark.parametrize("form", ["%s", '{"data": %s}', "[%s", '["%s]'])
def test_part_size_is_bounded_relative_to_block_size(form):
    text = form % json.dumps([{"Question": "a, b", "Response": [1, 2]}] * 500)
    assert max(map(len, split_json_array(text.encode(), 200))) < 450


def make_corpus_files():
    records = [
        {"Question": f'{i}, {{"Question": é\\', "Response": "r"} for i in range(40)
    ]
    valid_json = json.dumps(records, ensure_ascii=False)
    oversized_fields = [
        {"meta": json.loads("[" * 130 + "]" * 130)},
        {"meta": 10**1001},
        {"k" * 60_000: 1},
    ]
    texts = {
        "small": json.dumps(records[:2]),
        "_com pact+%41[1]": json.dumps(
            records, separators=(",", ":"), ensure_ascii=False
        ),
        ".indented": json.dumps(records, indent=2) + "\n" * 500,
        "nested alike": json.dumps(
            [{"Question": f"q{i}", "refs": [{"Question": 1}] * 30} for i in range(9)]
        ),
        "other first key": json.dumps(
            [{"Response": "r", "Question": "first"}, *records]
        ),
        "long first record": json.dumps([{"Question": "long, " * 500}, *records]),
        "extremes": json.dumps(
            [record | field for record, field in zip(records, oversized_fields)]
        ),
        "roomy": "[" + " " * 900 + "]",
        "wrapped": json.dumps({"data": records}),
        "cut off": valid_json[:-9],
        "leading comma": "[" + " " * 420 + "," + valid_json[1:],
        "trailing comma": valid_json[:-1] + " " * 900 + ",]",
        "closed early": f"{valid_json}, {valid_json[1:]}",
        "marked": "\ufeff" + valid_json,
        "empty": "",
    }
    files = {f"{name}.json": text.encode() for name, text in texts.items()}
    return files | {"latin.json": valid_json.encode()[:-3] + b'\xe9"}]'}
