"""Streaming ingestion jobs for raw records and corpus files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tuneframe.functions.templates import INSTRUCTION, Template
from tuneframe.operators.records import rejected_body, rejection_reason, select_fields
from tuneframe.settings import RecordKeys
from tuneframe.sources import json_arrays
from tuneframe.sources.stored_table import StoredTable
from tuneframe.streaming.base import StreamingJob


class ExamplePreparation(StreamingJob):
    """Appends training texts to a JSONL output and quarantines incomplete records with a rejection reason.

    The dataset is not split here, because an exact split requires the whole corpus.
    """

    def start(
        self,
        records: DataFrame,
        keys: RecordKeys = RecordKeys(),
        template: Template = INSTRUCTION,
    ) -> StreamingQuery:
        """Start the query on a stream with columns `record_id, corpus, body`."""
        prepared_df = select_fields(records, keys).select(
            "record_id",
            "corpus",
            template.render("question", "answer").alias("text"),
            rejection_reason().alias("reason"),
            rejected_body().alias("body"),
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                self._append(
                    batch_df.filter(F.isnull("reason")).drop("reason", "body"),
                    "examples",
                    batch_id,
                    "json",
                )
                self._append(
                    batch_df.filter(F.isnotnull("reason")).drop("text"),
                    "rejected",
                    batch_id,
                )
            finally:
                batch_df.unpersist()

        return self._start(prepared_df, write_batch, "append")

    def examples(self) -> DataFrame:
        return self._appended(
            "examples", "record_id BIGINT, corpus STRING, text STRING", "json"
        )

    def rejected(self) -> DataFrame:
        return self._appended(
            "rejected", "record_id BIGINT, corpus STRING, reason STRING, body STRING"
        )


class FileIngestion(StreamingJob):
    """Appends the records of each uploaded JSON array to a landing table and tracks unreadable uploads."""

    def start(
        self, uploads: DataFrame, keys: RecordKeys = RecordKeys()
    ) -> StreamingQuery:
        """Start the query on a stream with columns `upload_id, object_key, file_bytes`."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            parsed_df = json_arrays.parse_uploads(batch_df, keys)
            self._append(
                json_arrays.explode_records(parsed_df).drop("body"), "records", batch_id
            )
            self._append(
                json_arrays.get_unreadable_files(parsed_df), "unreadable", batch_id
            )

        return self._start(uploads, write_batch, "append")

    def records(self) -> DataFrame:
        schema = "upload_id BIGINT, ordinal BIGINT, object_key STRING, question STRING, answer STRING"
        return self._appended("records", schema)

    def unreadable(self) -> DataFrame:
        return self._appended(
            "unreadable", "upload_id BIGINT, object_key STRING, status STRING"
        )


class IntakeCounts(StreamingJob):
    """Maintains daily counts of loaded, kept and dropped records to quickly expose feeds with incorrect keys."""

    _KEY = ["corpus", "created_on"]

    def start(
        self, records: DataFrame, keys: RecordKeys = RecordKeys()
    ) -> StreamingQuery:
        """Start the query on a stream of `corpus, created_at, body`. Late records count toward their creation date."""
        counts_df = (
            select_fields(records, keys)
            .select(
                "corpus",
                F.col("created_at").cast("date").alias("created_on"),
                rejection_reason().alias("reason"),
            )
            .groupBy(*self._KEY)
            .agg(F.count("*").alias("n_loaded"), F.count("reason").alias("n_dropped"))
            .withColumn("n_kept", F.col("n_loaded") - F.col("n_dropped"))
        )
        return self._start_upserting(counts_df, self._table())

    def counts(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> StoredTable:
        schema = "corpus STRING, created_on DATE, n_loaded BIGINT, n_kept BIGINT, n_dropped BIGINT"
        return self._stored_table("counts", schema, self._KEY)
