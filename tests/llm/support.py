"""Helpers for generating synthetic text and inspecting query plans in the corpus tests."""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "Two WORDS"]
EDGE_CASE_TEXTS += ["déjà\u00a0vu 漢字 🩺 İ ẞ\u2028x\x1cy\x85z", "a\n\n\na\n"]


def random_text(n_words: int, seed: object) -> str:
    """Generate reproducible random words, giving a different text for each seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
