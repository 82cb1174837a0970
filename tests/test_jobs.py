"""Tests for batch job output, reporting and validation. All records, chat turns and malformed files are synthetic."""

import json
import logging
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from tuneframe.jobs import corpus
from tuneframe.jobs.preparation import Recipe
from tuneframe.operators.generation import deduplicate_requests

NOW = datetime(2026, 3, 1)


@pytest.fixture
def store(tmp_path):
    """Create a directory of corpus files whose records use the keys `q` and `a`."""
    folder = tmp_path / "store"
    folder.mkdir()
    files = {
        "good.json": json.dumps([{"q": f"good {i}", "a": i} for i in range(25)]),
        "gaps.json": json.dumps([{"q": "unanswered"}, {"q": "gaps", "a": "yes"}, 7]),
        "single.json": json.dumps([{"q": "single", "a": "yes"}]),
        "cut.json": '[{"q": "cut", "a": "yes"}, {"q"',
        "empty.json": "",
        "notes, old.txt": json.dumps([{"q": "named", "a": "yes"}]),
    }
    for name, content in files.items():
        (folder / name).write_text(content)
    return str(folder)


@pytest.mark.parametrize(
    "options", [{"train_name": "eval"}, {"eval_name": ".."}, {"train_name": "records"}]
)
def test_recipe_rejects_output_name_collisions_and_path_traversal(options):
    with pytest.raises(ValueError):
        Recipe(**options)
