"""Tests for train/eval batches, run plans, inferred fields and answer overlap against pure-Python references."""

import json
import re
from collections import Counter
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest
from tuneframe.jobs import loading
from tuneframe.operators.runs import resume_points


def test_schema_inference_maps_each_key_to_distinct_column(spark, tmp_path):
    # The second line is intentionally malformed.
    lines = [
        '{"text": "a", "Text": 1, "line_id": true, "": null, "a.b": 9223372036854775807}',
        '{"te',
        "",
    ]
    lines += ['{"text": 1.50, "Text": 9223372036854775808, "a.b": -0, "a`b": [1, 2]}']
    (tmp_path / "in").write_text("\n".join(lines))
    source = {"train": str(tmp_path / "in")}
    output = str(tmp_path / "out")
    loaded = loading.load_inferred_fields(spark, source, output)["train"]
    rows = loaded.table.orderBy("line_id").collect()
    assert {
        field.name: (field.json_type, [row[field.column] for row in rows])
        for field in loaded.fields
    } == {
        "text": ("mixed", ["a", "1.50"]),
        "Text": ("float", [1.0, 2.0**63]),
        "line_id": ("boolean", [True, None]),
        "": ("null", [None, None]),
        "a.b": ("integer", [2**63 - 1, 0]),
        "a`b": ("array", [None, "[1, 2]"]),
    }
    assert (rows[0].text, loaded.n_rows, loaded.n_malformed) == ("a", 2, 1)
    with pytest.raises(
        loading.UnloadableInputError,
        match=r"1 malformed lines and the mixed fields \['text'\]",
    ):
        loading.load_inferred_fields(spark, source, output, strict=True)


def overlap_f1_scores(answer, reference):
    answer_tokens, ref_tokens = (
        [w.lower() for w in re.findall("[0-9A-Za-z]+|[\u4e00-\u9fff]", t)]
        for t in (answer, reference)
    )
    lcs_row = [0] * (len(answer_tokens) + 1)
    for ref_token in ref_tokens:
        prev_row = list(lcs_row)
        for i, answer_token in enumerate(answer_tokens):
            lcs_row[i + 1] = (
                prev_row[i] + 1
                if ref_token == answer_token
                else max(lcs_row[i], prev_row[i + 1])
            )
    sequence_pairs = [
        (answer_tokens, ref_tokens),
        (list(pairwise(answer_tokens)), list(pairwise(ref_tokens))),
        (answer_tokens, ref_tokens),
    ]
    match_counts = [
        (Counter(a) & Counter(b)).total() for a, b in sequence_pairs[:2]
    ] + lcs_row[-1:]
    return [
        2 * n / (len(a + b) or 1) for n, (a, b) in zip(match_counts, sequence_pairs)
    ]
