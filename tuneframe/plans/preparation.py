"""Queries that turn corpus files, raw records and conversations into training texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneframe.jobs import corpus, preparation
from tuneframe.jobs.incremental import ExampleStore, build_backfill_filters
from tuneframe.models.tokenizers import default_tokenizer
from tuneframe.operators import channels, records, shuffling
from tuneframe.operators.distribution import materialize_for_reuse
from tuneframe.plans import inputs
from tuneframe.settings import RecordKeys
from tuneframe.sources import json_arrays, jsonl, objects
from tuneframe.sources.scratch import create_session_folder
from tuneframe.sources.tables import read_table


def prepare_sft(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare all ingested records as one corpus and return each one's position, split and text (null if dropped)."""
    prepared = preparation.prepare_sft(
        inputs.records(spark, sf_dir), create_session_folder(spark, "prepared")
    )
    return prepared.records.select("record_id", "pos", "split", "text")


def prepare_source_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare each stored corpus file separately and return each element's split and text (null if dropped)."""
    output_dir = create_session_folder(spark, "prepared")
    prepared = preparation.prepare_source_files(
        spark, inputs.uploads(spark, sf_dir), output_dir
    )
    return prepared.records.select("object_key", "ordinal", "split", "text")


def prepare_dialogue_sft(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare conversations with the Human/Assistant template and return each user turn's split and text."""
    turns = read_table(spark, sf_dir, "conversations")
    prepared = preparation.prepare_dialogue_sft(
        turns, create_session_folder(spark, "prepared")
    )
    return prepared.records.select("conv_id", "turn", "split", "text")


def corpus_to_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare, publish, reload and tokenize all corpus files in one restartable job."""
    output_dir = create_session_folder(spark, "corpus")
    return corpus.corpus_to_batches(
        spark, inputs.uploads(spark, sf_dir), output_dir, default_tokenizer()
    )


def refresh_prepared_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the examples table from the upload history in two incremental loads."""
    uploads = inputs.uploads(spark, sf_dir)
    store = ExampleStore(spark, create_session_folder(spark, "examples"))
    for period_filter in build_backfill_filters(
        read_table(spark, sf_dir, "source_files"), "uploaded_at", n_loads=2
    ):
        store.load(uploads.filter(period_filter))
    return store.examples()


def scan_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the current `.json` objects in the object store, with their sizes and contents."""
    return objects.get_current_objects(read_table(spark, sf_dir, "source_files"))


def validate_source_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether preparation would fail or warn on each corpus file, and count its usable records."""
    parts = json_arrays.parse_objects(
        objects.get_current_objects(inputs.uploads(spark, sf_dir)), with_records=False
    )
    return json_arrays.describe_files(
        parts, min_records=json_arrays.MIN_RECORDS_TO_SPLIT
    )


def read_json_array(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the question and answer of each element in the readable corpus files, keyed by file and ordinal."""
    pairs = preparation.read_json_array(
        spark, inputs.uploads(spark, sf_dir), create_session_folder(spark, "files")
    )
    return pairs.select("object_key", "ordinal", "question", "answer")


def select_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each record's question and answer from the `instruction` and `output` keys."""
    pairs = records.select_fields(
        inputs.records(spark, sf_dir), RecordKeys("instruction", "output")
    )
    return pairs.select("record_id", "question", "answer")


def drop_incomplete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records that have both a question and an answer."""
    return records.drop_incomplete(_read_qa_pairs(spark, sf_dir)).select(
        "record_id", "corpus", "question", "answer"
    )


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records rejected during preparation, with the reason and the raw body for correction."""
    return records.rejected_records(_read_qa_pairs(spark, sf_dir)).select(
        "record_id", "corpus", "reason", "body"
    )


def check_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each top-level key is populated, null or missing, per corpus."""
    return records.check_keys(inputs.records(spark, sf_dir))


def format_inst(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each record with the `[INST]` template. The text is null for incomplete records."""
    return records.format_inst(_read_qa_pairs(spark, sf_dir)).select(
        "record_id", "text"
    )


def format_dialogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each record with the Human/Assistant template. The text is null for incomplete records."""
    return records.format_dialogue(_read_qa_pairs(spark, sf_dir)).select(
        "record_id", "text"
    )


def pair_turns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each user turn in the conversations with its reply."""
    return records.pair_turns(read_table(spark, sf_dir, "conversations"))


def seeded_shuffle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's position in a deterministic shuffle of all records."""
    return shuffling.seeded_shuffle(
        read_table(spark, sf_dir, "qa_records"), "record_id"
    ).select("record_id", "pos")


def train_eval_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each record to the train or eval split, holding out exactly 10% of all records, rounded up."""
    split_df = shuffling.train_eval_split(
        read_table(spark, sf_dir, "qa_records"), "record_id"
    )
    return split_df.select("record_id", "corpus", "split")


def split_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each corpus separately and count the records loaded, kept and dropped, per corpus and in total."""
    return records.split_summary(
        records.prepare_examples(
            _read_qa_pairs(spark, sf_dir), "record_id", group="corpus"
        )
    )


def write_jsonl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the complete records as JSONL in id order, and read the files back line by line."""
    texts = materialize_for_reuse(
        records.format_inst(
            records.drop_incomplete(_read_qa_pairs(spark, sf_dir))
        ).select("record_id", "text")
    )
    output_dir = create_session_folder(spark, "export")
    jsonl.write_jsonl(texts, output_dir, order_by=["record_id"])
    return channels.examples(
        jsonl.read_lines(spark, {"export": output_dir})
    ).selectExpr("line_id AS line_no", "text")


def _read_qa_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return records.select_fields(inputs.records(spark, sf_dir))
