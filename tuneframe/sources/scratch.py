"""Stage intermediate tables in the cluster's shared checkpoint folder.

A staged table survives executor loss, is computed only once, and supports column pruning on read.
Each scratch folder gets a unique random name, and only those folders are deleted:
when the enclosing `scratch_scope` exits, or otherwise when the application ends.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tuneframe.sources import storage

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that is deleted when the application ends."""
    path = storage.child_path(
        _get_scratch_root(spark), f"tuneframe-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = storage.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch Parquet table and return a DataFrame that reads from it."""
    path = create_session_folder(df.sparkSession, "stage")
    staged_folders = _scoped_folders.get()
    if staged_folders is not None:
        staged_folders.append(storage.resolve_hadoop_path(df.sparkSession, path))
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged within the `with` block or decorated function on exit."""
    staged_folders: list = []
    token = _scoped_folders.set(staged_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for fs, hadoop_path in staged_folders:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
