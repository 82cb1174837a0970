"""Helpers to create a Spark session and make this package importable in its Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tuneframe.sources import storage
from tuneframe.sources.scratch import create_session_folder

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "tuneframe-workers.zip"
_ship_lock = threading.Lock()


def get_session(
    app_name: str = "tuneframe", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session using the `spark-submit` master, or in local mode if `local_cores` is set."""
    builder = (
        SparkSession.builder.appName(app_name).config(
            "spark.sql.session.timeZone", "UTC"
        )
        # Recording the Python call site of every column expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.ui.enabled", False)
            .config("spark.ui.showConsoleProgress", False)
        )
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application.

    Skipped if the package was imported from an archive, which means `--py-files` has already distributed it.
    """
    with _ship_lock:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            archive_path = storage.child_path(
                create_session_folder(spark, "code"), _ARCHIVE_NAME
            )
            storage.write_bytes(spark, archive_path, _zip_package())
            spark.sparkContext.addPyFile(archive_path)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
