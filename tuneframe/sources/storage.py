"""Helpers for small files, marker files and output folders on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the entries created by a complete or partial Spark write, including checksum files.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-\d{5}.*|_SUCCESS|\._SUCCESS\.crc|_temporary"
)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Convert a qualified Hadoop path to a PyArrow file system and path, as Python workers cannot use Hadoop APIs."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.S
    ).groups("")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path or '/')}"
    )


def child_path(folder: str, name: str) -> str:
    """Join `folder` and `name`, raising `ValueError` if the result would not be a direct child of `folder`."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not the name of a file or folder")
    return f"{folder.rstrip('/')}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, limit: int = 2**31 - 1) -> bytes | None:
    """Read up to `limit` bytes from the start of a file, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising `FileExistsError` if `path` contains anything but Spark output.

    Overwriting clears the target, so this check guards against data loss from a mistyped path.
    """
    unexpected_names = [
        name
        for name in list_names(df.sparkSession, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]!r}, which no Spark job wrote; not replacing it"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous one, and return a DataFrame that reads from it."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
