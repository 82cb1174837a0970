"""Tests for file I/O, scratch space and stored tables. Malformed files are synthetic."""

import json
import os
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from tuneframe.sources import jsonl, storage
from tuneframe.sources.objects import scan_objects
from tuneframe.sources.scratch import scratch_scope, create_session_folder, stage
from tuneframe.sources.stored_table import StoredTable


def test_save_table_overwrites_only_spark_output(spark, tmp_path):
    for _ in range(2):
        storage.save_table(spark.range(1), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            storage.save_table(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    with pytest.raises(ValueError):
        storage.child_path(str(tmp_path), "..")


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_file_path(df):
        return urlsplit(df.inputFiles()[0]).path

    unscoped_path = get_first_file_path(stage(spark.range(3)))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        scoped_path = get_first_file_path(stage(spark.range(3)))
        assert os.path.exists(scoped_path)
        raise ZeroDivisionError
    assert scoped_path.startswith(
        urlsplit(spark.conf.get("spark.checkpoint.dir", "/")).path
    )
    assert os.path.exists(unscoped_path) and not os.path.exists(scoped_path)


def test_session_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_session_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), "id BIGINT, value STRING", "id")
    stored_table.append(spark.range(20).selectExpr("id", "'old' AS value"))
    return stored_table


def test_small_upsert_writes_incrementally_and_preserves_existing_files(
    spark, tmp_path, table
):
    def list_part_files():
        return {(path, path.stat().st_size) for path in tmp_path.glob("*/part-*")}

    table.append(spark.range(20, 50_000).selectExpr("id", "md5(string(id)) AS value"))
    before = list_part_files()
    table.append(spark.range(0, 50_000, 500).selectExpr("id", "string(NULL) AS value"))
    assert (
        before < list_part_files()
        and sum(size for _, size in list_part_files() - before)
        < sum(size for _, size in before) / 100
    )
    assert table.read().selectExpr("count(*)", "count(value)").first() == (
        50_000,
        49_900,
    )
