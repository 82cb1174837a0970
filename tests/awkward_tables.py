"""Generate small versions of the standard tables, covering the edge cases their schemas allow.

All texts, chat turns, log lines and malformed files are synthetic. IDs span the full 64-bit range,
and every table has one hot key to simulate skew.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tuneframe.sources.tables import SCHEMAS

TEXTS = [
    "",
    " ",
    "null",
    "7",
    "What helps a sore throat?",
    "line one\nline two\r\n\ttabbed  ",
    'quotes " and \\ backslashes, {braces} and [brackets]',
    "déjà vu 漢字 🩺\u2028\u00a0\u0085",
    "a stray [/INST] marker </s> and <|endoftext|>",
    "It's 100% certain; they'll say 3.5 mg.",
]
LONG_TEXT = "a rather long sentence, 漢 and more. " * 220
NON_OBJECT_LINES = [
    "",
    " \t\r",
    "null",
    "12",
    '"text"',
    "{",
    '{"text": "cut',
    "{'text': 'a'}",
    '[{"text": "a"}]',
]
MALFORMED_OBJECT_LINES = [
    '{"text": "a", "Question": "q", "Response": "r"}' + ending
    for ending in ("{}", " x", ",", "}")
] + [
    '{"text": "a", "Question": "q", "Response": NaN}',
    '{"text": "a", "Question": "q", "Response": "r",}',
]
DATASETS = [
    "hot",
    "hot",
    "hot",
    "Hot",
    "",
    "a/b=c é%41",
    "__HIVE_DEFAULT_PARTITION__",
    "007",
]
HOT_RUN_ID = 10


def write_table(path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _generate_ids(rng, count: int) -> list[int]:
    """Generate ascending IDs in clusters that cross chunk boundaries, separated by gaps of varying magnitude."""
    ids = [-(2**62) - 3]
    while len(ids) < count:
        ids.append(
            ids[-1] + rng.choice([1, 1, 1, 2, 3000, 2**27, 2**45, 2**64 // count])
        )
    return ids


def _random_timestamp(rng) -> datetime:
    return datetime(2026, 3, 1) + timedelta(
        microseconds=rng.randrange(3 * 86_400 * 10**6)
    )


def _with_duplicates(rng, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_json_record(rng) -> str:
    values = [*TEXTS, *TEXTS, None, 0, False, 2.5, ["a", "]"], {"Question": "nested"}]
    keys = ["Question", "Response"] * 9 + [
        "question",
        "Response ",
        "instruction",
        "output",
        "meta.topic",
        "é",
        "",
    ]
    record = {key: rng.choice(values) for key in rng.sample(keys, rng.randrange(7))}
    return json.dumps(record, separators=(",", ":"), ensure_ascii=rng.random() < 0.5)


def _generate_qa_records(rng) -> list[tuple]:
    long_record = json.dumps({"Question": "Why?", "Response": LONG_TEXT})
    bodies = [
        None,
        long_record,
        *NON_OBJECT_LINES,
        *MALFORMED_OBJECT_LINES,
        *(f" {_random_json_record(rng)}\n" for _ in range(150)),
    ]
    rows = [
        (
            record_id,
            rng.choice(DATASETS),
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
            body,
        )
        for record_id, body in zip(_generate_ids(rng, len(bodies)), bodies)
    ]
    return [*rows, (2**63 - 1, "one broken record", _random_timestamp(rng), "{")]


def _generate_source_files(rng) -> list[tuple]:
    def make_json_array(n_records: int, *leading_elements: str) -> bytes:
        return (
            "[\n "
            + " ,\n ".join(
                [
                    *leading_elements,
                    *(_random_json_record(rng) for _ in range(n_records)),
                ]
            )
            + "]\n"
        ).encode()

    quoted_record = json.dumps('{"Question": "q", "Response": "r"}')
    edge_cases = [
        b"",
        b"[]",
        make_json_array(1),
        make_json_array(3)[:-4],
        b"\xef\xbb\xbf" + make_json_array(2),
        b'["\xe9", "a"]',
        make_json_array(2) + b"[]",
    ]
    edge_cases += [b'{"data": []}', b"null", b"[1, 2,]", b"[NaN, 1]", b"{}\n{}\n"]
    files = [(f"raw/broken-{i}.json", content) for i, content in enumerate(edge_cases)]
    files += [
        (f"raw/skipped{suffix}", make_json_array(3))
        for suffix in (".JSON", ".json.bak", ".txt", ".json\n", "json")
    ]
    files += [
        ("raw/é big.json", make_json_array(90)),
        ("raw/mixed.json", make_json_array(9, quoted_record, "null", "[]", "3")),
    ]
    files += [
        ("raw/often.json", make_json_array(n_records))
        for n_records in (5, 12, 3, 7, 11, 2)
    ]
    for i, replacement in enumerate((b"[]", b"[", make_json_array(1))):
        files += [
            (f"raw/replaced-{i}.json", make_json_array(6)),
            (f"raw/replaced-{i}.json", replacement),
        ]
    return [
        (upload_id, key, _random_timestamp(rng), content)
        for upload_id, (key, content) in zip(_generate_ids(rng, len(files)), files)
    ]


def _generate_conversations(rng) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "User", None]
    turns = [(1, turn) for turn in _generate_ids(rng, 60)]
    turns += [(rng.randrange(2, 12), rng.choice([None, *range(8)])) for _ in range(120)]
    return [
        (conv_id, turn, rng.choice(roles), rng.choice([None, *TEXTS]))
        for conv_id, turn in turns
    ]


def _generate_channel_lines(rng) -> list[tuple]:
    templates = ["<s>[INST] {} [/INST] {} </s>"] * 3 + [
        "### Human: {}\n### Assistant: {}",
        "{}{}",
    ]
    texts = [
        rng.choice(templates).format(rng.choice(TEXTS), rng.choice(TEXTS))
        for _ in range(130)
    ]
    texts += ["", "a", "<s>[INST] [/INST] </s>", "<s>[INST] q [/INST] a </s>\n"] * 2
    texts += [f"<s>[INST] {LONG_TEXT} [/INST] a </s>"] * 2
    extra_fields = [
        {},
        {},
        {"weight": 1},
        {"weight": 0.5},
        {"weight": None},
        {"tag": []},
        {"tag": {}},
        {"ok": True},
    ]
    lines = [
        json.dumps(
            {"text": text, **rng.choice(extra_fields)}, ensure_ascii=rng.random() < 0.5
        )
        for text in texts
    ]
    lines += [
        *NON_OBJECT_LINES,
        *MALFORMED_OBJECT_LINES,
        "{}",
        '{"text": 4}',
        '{"text": null}',
        '{"Text": "a"}',
        "\n",
    ]
    rows = [
        (rng.choice(DATASETS), channel, line)
        for channel, line in zip(cycle(["train", "eval"]), lines)
    ]
    rows += [
        ("blank", "train", ""),
        ("empty", "train", '{"text": ""}'),
        ("empty", "eval", '{"text": ""}'),
    ]
    return [
        (line_id, *row)
        for line_id, row in zip(
            _generate_ids(rng, len(rows)), rng.sample(rows, len(rows))
        )
    ]


def _generate_console_lines(rng) -> list[tuple]:
    timestamp = "2026-03-01 02:42:34,716"
    levels = ["INFO", "WARNING", "ERROR", "CRITICAL", "FATAL"]
    lines = [f"{timestamp} - main - {level} - a - ERROR - b " for level in levels]
    lines += [
        f"{timestamp} - two words - ERROR - c",
        f"{timestamp} - m - ERROR - ",
        f"{timestamp} - m - ERROR - 5%|\nmore",
    ]
    lines += [
        "",
        "  File 'job.py'",
        "ValueError: made up",
        f" {timestamp} - m - ERROR - indented",
    ] * 5
    lines += [
        "{'loss': 1.5, 'lr': 3.3e-05}",
        " 5%|#| 1/20{'loss': nan, 'a_1': -inf, 'b': 1E999}",
        "{'a': 1, 'a': -2}",
    ]
    lines += ["{}", "{'loss': 1.5} ", "{'loss': 1.5}\n", "{'loss':1}"]
    lines += ["{'a': 1, 'b': 'x'}", "{'a': {'b': 2}", "9%| bar"]
    return [
        (entry_id, rng.choice([1, 1, 2, 3]), _random_timestamp(rng), rng.choice(lines))
        for entry_id in _generate_ids(rng, 400)
    ]


def _generate_question_requests(rng) -> list[tuple]:
    questions = [None, LONG_TEXT, *TEXTS * 4]
    return [
        (request_id, _random_timestamp(rng), text)
        for request_id, text in zip(_generate_ids(rng, len(questions)), questions)
    ]
