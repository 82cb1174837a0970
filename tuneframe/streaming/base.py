"""Base class and helpers for streaming jobs that store their outputs and checkpoint in one folder."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tuneframe.operators.distribution import Columns
from tuneframe.sources import storage
from tuneframe.sources.scratch import scratch_scope
from tuneframe.sources.stored_table import StoredTable
from tuneframe.sources.tables import create_local_table

# Arbitrarily late rows are accepted, so no watermark ever evicts state. Unless the session overrides these
# settings, keep state on disk in RocksDB, use changelog checkpointing and skip row count tracking on writes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


class StreamingJob:
    """Base class for streaming jobs that resume from the checkpoint in `folder`.

    Spark replays a micro-batch if the job stopped while processing it. Every job processes batches
    idempotently, so rows are neither lost nor duplicated.

    With a trigger `interval` such as '1 minute' the job keeps running; without one it processes the available
    data and stops. `partitions` sets the number of state partitions and is fixed on the first start. It defaults
    to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval
        self.partitions = partitions

    def _path(self, name: str) -> str:
        return storage.child_path(self.folder, name)

    def _stored_table(self, name: str, schema: str, key: Columns) -> StoredTable:
        return StoredTable(self.spark, self._path(name), schema, key)

    def _start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(scratch_scope()(handler))
        )
        with _start_lock, _temporary_stream_conf(stream.sparkSession, self.partitions):
            return writer.option("checkpointLocation", self._path("checkpoint")).start()

    def _start_upserting(
        self, aggregated_df: DataFrame, table: StoredTable
    ) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation into `table`."""
        return self._start(
            aggregated_df, lambda updates_df, _: table.append(updates_df), "update"
        )

    def _append(
        self, df: DataFrame, name: str, batch_id: int, file_format: str = "parquet"
    ) -> None:
        """Write a micro-batch to its own partition of an output, overwriting that partition on retry."""
        path = storage.child_path(self._path(name), f"batch={batch_id}")
        storage.safe_overwrite_writer(df, path).save(path, file_format)

    def _appended(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        if not storage.exists(self.spark, self._path(name)):
            return create_local_table(self.spark, [], schema)
        return self.spark.read.load(self._path(name), file_format, schema).drop("batch")


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop exact duplicate rows within each Arrow batch.

    On a stream, `dropDuplicates` does no partial aggregation before its shuffle, so without this step all
    copies of a heavily duplicated row would go to one task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


@contextmanager
def _temporary_stream_conf(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply streaming settings. A query copies the session config at startup, so it retains them."""
    stream_conf = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_DEFAULTS.items()
    }
    if partitions:
        stream_conf["spark.sql.shuffle.partitions"] = str(partitions)
    original_conf = {key: spark.conf.get(key, None) for key in stream_conf}
    try:
        for key, value in stream_conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
