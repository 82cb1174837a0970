"""Tables maintained by incremental loads.

Each row is versioned by its source upload or log entry id, and the highest id takes precedence. Loads are therefore
idempotent: they can overlap, arrive out of order or be retried after a crash without changing the final table.
"""

from __future__ import annotations

import logging
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.functions.templates import INSTRUCTION, Template
from tuneframe.jobs.support import log_rows
from tuneframe.operators.distribution import broadcast_if_small, lookup_join
from tuneframe.operators.logs import (
    EVAL_METRICS,
    POINT_KEY,
    TRAIN_METRICS,
    union_logs,
    latest_of_each_log,
)
from tuneframe.operators.records import drop_incomplete
from tuneframe.settings import RecordKeys, require_positive
from tuneframe.sources import json_arrays, storage
from tuneframe.sources.scratch import scratch_scope
from tuneframe.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

UPLOAD_KEY = ["object_key", "upload_id"]


class ExampleStore:
    """Training examples from the latest readable upload of each corpus file.

    Each file also has a marker row with a null ordinal. It records the upload even if it was empty,
    so a late-arriving older upload cannot restore stale examples.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: RecordKeys = RecordKeys(),
        template: Template = INSTRUCTION,
    ) -> None:
        path = storage.child_path(folder, "examples")
        schema = "object_key STRING, ordinal LONG, upload_id LONG, text STRING"
        self._table = StoredTable(
            spark, path, schema, ["object_key", "ordinal"], _filter_to_latest_uploads
        )
        self._unusable_path = storage.child_path(folder, "unusable")
        self._keys = keys
        self._template = template

    def examples(self) -> DataFrame:
        """Return `object_key, ordinal, upload_id, text` for every complete record."""
        return self._table.read().filter(F.isnotnull("ordinal"))

    def unusable_uploads(self) -> DataFrame:
        """Return `upload_id, object_key, status` for unreadable uploads. Requires at least one prior load."""
        return self._table.spark.read.parquet(self._unusable_path).distinct()

    @scratch_scope()
    def load(self, uploads: DataFrame) -> None:
        """Merge uploads into the table. Only uploads newer than the stored version for their key are parsed."""
        stored_uploads = _get_latest_uploads(self._table.history()).withColumnRenamed(
            "upload_id", "stored_id"
        )
        joined_df = lookup_join(
            uploads, stored_uploads, "object_key", salt_by="upload_id", how="left"
        )
        parsed_df = json_arrays.parse_uploads(
            joined_df.filter("stored_id IS NULL OR upload_id > stored_id"), self._keys
        )

        unreadable_df = json_arrays.get_unreadable_files(parsed_df)
        unreadable_df.write.mode("append").parquet(self._unusable_path)
        log_rows(
            logger,
            logging.WARNING,
            unreadable_df,
            "upload {upload_id} of {object_key} is unusable: {status}",
        )

        valid_df = parsed_df.filter(F.col("status") == json_arrays.STATUS_OK)
        latest_uploads = broadcast_if_small(
            valid_df.groupBy("object_key").agg(F.max("upload_id").alias("upload_id"))
        )
        records = drop_incomplete(
            json_arrays.explode_records(
                valid_df.join(latest_uploads, UPLOAD_KEY, "left_semi")
            )
        )
        examples = records.select(
            *UPLOAD_KEY,
            "ordinal",
            self._template.render("question", "answer").alias("text"),
        )
        if not valid_df.isEmpty():
            self._table.append(
                examples.unionByName(latest_uploads, allowMissingColumns=True)
            )


def _get_latest_uploads(history: DataFrame) -> DataFrame:
    return (
        history.filter(F.isnull("ordinal"))
        .groupBy("object_key")
        .agg(F.max("upload_id").alias("upload_id"))
    )


def _filter_to_latest_uploads(history: DataFrame) -> DataFrame:
    return lookup_join(
        history, _get_latest_uploads(history), UPLOAD_KEY, salt_by="ordinal"
    )


class MetricStore:
    """The latest training metrics and latest evaluation metrics, with one row per run and step."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        id_fields = (
            f"{name} BIGINT" for name in [*POINT_KEY, "train_entry", "eval_entry"]
        )
        schema = ", ".join(
            [*id_fields, *(f"{name} DOUBLE" for name in TRAIN_METRICS + EVAL_METRICS)]
        )
        self._table = StoredTable(spark, path, schema, POINT_KEY, latest_of_each_log)

    def metrics(self) -> DataFrame:
        """Return `run_id, step` and all metrics as logged, including NaN and infinite values."""
        return self._table.read().select(*POINT_KEY, *TRAIN_METRICS, *EVAL_METRICS)

    def load(self, train_log: DataFrame, eval_log: DataFrame) -> None:
        """Upsert the logged metrics by run and step."""
        self._table.append(latest_of_each_log(union_logs(train_log, eval_log)))


def build_backfill_filters(
    history: DataFrame, time_col: str, n_loads: int
) -> list[Column]:
    """Build filters that split `history` into loads of equal duration. Every possible timestamp matches exactly one."""
    require_positive(n_loads=n_loads)
    min_ts, max_ts = (
        ts or datetime.min
        for ts in history.agg(F.min(time_col), F.max(time_col)).first()
    )
    boundaries = (min_ts + (max_ts - min_ts) * i / n_loads for i in range(1, n_loads))
    boundary_filters = [
        F.lit(True),
        *(F.col(time_col) >= boundary.isoformat() for boundary in boundaries),
        F.lit(False),
    ]
    return [start & ~end for start, end in pairwise(boundary_filters)]
