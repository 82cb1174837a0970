"""Predefined queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.llm import chat_template, warc
from tuneframe.llm.personal_data import PATTERN_KINDS
from tuneframe.llm.quality_classifier import fit_quality_model, score_quality
from tuneframe.operators.distribution import repartition_if_small
from tuneframe.sources import storage
from tuneframe.sources.scratch import create_session_folder

SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.child_path(folder, f"{name}.parquet"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it has too few files to use all cores."""
    return repartition_if_small(read_corpus_table(spark, folder, "documents"), "doc_id")


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a quarter of the ids from training to evaluate accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_documents(spark, sf_dir)
    model = fit_quality_model(
        documents, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the record metadata for each page."""
    folder = create_session_folder(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, sf_dir, "pages"),
        folder,
        datetime.now(UTC),
        min_revisit_bytes=0,
    )
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests of their turns and loss mask text."""
    parsed = conversations.select(
        "conv_id",
        chat_template.parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            chat_template.extract_masked_texts(F.col("formatted"), F.col("loss_mask")),
            "",
        ).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def span_digests(detections: DataFrame) -> DataFrame:
    """Return per-document counts and a SHA-256 digest of the regex spans, plus all spans serialized as a string."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(regex_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    regex_spans = F.filter("spans", lambda span: ~span["learned"])
    digest = F.sha2(serialize_spans(regex_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )
