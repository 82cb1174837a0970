"""Run a batch job or a predefined query from the command line."""

from __future__ import annotations

import dataclasses
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tuneframe.functions.templates import TEMPLATES
from tuneframe.jobs import (
    corpus,
    evaluation,
    inference,
    loading,
    preparation,
    publishing,
    training_data,
)
from tuneframe.models.tokenizers import (
    END_OF_TEXT,
    Tokenizer,
    default_tokenizer,
    load_tokenizer,
)
from tuneframe.operators.batching import EVAL_BATCH_SIZE
from tuneframe.plans.catalog import all_queries
from tuneframe.session import get_session
from tuneframe.settings import BatchSettings, GenerationSettings, RecordKeys
from tuneframe.sources import storage
from tuneframe.sources.tables import SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tuneframe").setLevel(logging.INFO)
    options.run(get_session(local_cores=options.local_cores), options)


def prepare_files(spark: SparkSession, options: Namespace) -> None:
    """Convert JSON array files, or directories of them, to train and eval JSONL."""
    preparation.prepare_source_files(
        spark, options.source, options.output, _recipe_from_options(options)
    )


def prepare_records(spark: SparkSession, options: Namespace) -> None:
    """Convert a Parquet table with the qa_records schema to train and eval JSONL."""
    preparation.prepare_sft(
        _table(spark, options, "qa_records"),
        options.output,
        _recipe_from_options(options),
    )


def prepare_dialogues(spark: SparkSession, options: Namespace) -> None:
    """Convert a Parquet table with the conversations schema to train and eval JSONL."""
    preparation.prepare_dialogue_sft(
        _table(spark, options, "conversations"),
        options.output,
        _recipe_from_options(options),
    )


def corpus_to_batches(spark: SparkSession, options: Namespace) -> None:
    """Prepare, publish and tokenize JSON array files, skipping completed stages."""
    settings = _settings_from_options(BatchSettings, options)
    corpus.corpus_to_batches(
        spark,
        options.source,
        options.output,
        _tokenizer_from_options(options),
        _recipe_from_options(options),
        settings,
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish prepared lines under a storage prefix and show a summary of the output."""
    publishing.publish_splits(_read_input_lines(spark, options), options.output).show(
        truncate=False
    )


def check(spark: SparkSession, options: Namespace) -> None:
    """Validate prepared lines and write per-input counts. Fail if a trainer could not load them."""
    storage.save_table(
        loading.load_channels(
            spark, _read_input_lines(spark, options), strict=True
        ).inputs,
        options.output,
    )


def tokenize(spark: SparkSession, options: Namespace) -> None:
    """Tokenize prepared lines and write their token ids."""
    training_data.write_tokenized(
        _read_input_lines(spark, options),
        options.output,
        _tokenizer_from_options(options),
    )


def batch(spark: SparkSession, options: Namespace) -> None:
    """Write the train channel of prepared lines as shuffled, padded and labelled micro-batches."""
    settings = _settings_from_options(BatchSettings, options)
    training_data.write_training_batches(
        _read_input_lines(spark, options),
        options.output,
        _tokenizer_from_options(options),
        settings,
    )


def pack(spark: SparkSession, options: Namespace) -> None:
    """Write the train channel of prepared lines as micro-batches of packed blocks."""
    settings = _settings_from_options(BatchSettings, options)
    training_data.write_packed_batches(
        _read_input_lines(spark, options),
        options.output,
        _tokenizer_from_options(options),
        settings,
    )


def stage(spark: SparkSession, options: Namespace) -> None:
    """Write each dataset's train and eval batches as trainer inputs."""
    lines = _read_input_lines(spark, options)
    settings = _settings_from_options(BatchSettings, options)
    training_data.write_trainer_inputs(
        lines,
        options.output,
        _tokenizer_from_options(options),
        settings,
        options.eval_batch_size,
    )


def evaluate(spark: SparkSession, options: Namespace) -> None:
    """Write and show a model's loss and accuracy on the eval channel of prepared lines."""
    lines = _read_input_lines(spark, options)
    tokenizer = _tokenizer_from_options(options)
    evaluation.evaluate_model(
        lines, options.output, options.model, tokenizer
    ).metrics.show(truncate=False)


def evaluate_answers(spark: SparkSession, options: Namespace) -> None:
    """Write and show the ROUGE scores of a model's answers against the eval channel's expected answers."""
    lines = _read_input_lines(spark, options)
    settings = _settings_from_options(GenerationSettings, options)
    evaluation.evaluate_answers(
        lines, options.output, options.model, _tokenizer_from_options(options), settings
    ).metrics.show()


def answer(spark: SparkSession, options: Namespace) -> None:
    """Generate and write answers for a Parquet table with the question_requests schema."""
    requests = _table(spark, options, "question_requests")
    settings = _settings_from_options(GenerationSettings, options)
    inference.write_answers(
        requests,
        options.output,
        options.model,
        _tokenizer_from_options(options),
        settings,
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a directory of the standard tables, write the result and show the first rows."""
    storage.save_table(
        all_queries()[options.name](spark, options.tables), options.output
    ).show()


def _build_parser() -> ArgumentParser:
    add_batch_flags = _make_flag_adder(BatchSettings)
    add_generation_flags = _make_flag_adder(GenerationSettings)
    commands = {
        prepare_files: [_source_flags, _recipe_flags],
        prepare_records: [_source_flags, _recipe_flags],
        prepare_dialogues: [_source_flags, _recipe_flags],
        corpus_to_batches: [
            _source_flags,
            _recipe_flags,
            _tokenizer_flags,
            add_batch_flags,
        ],
        publish: [_lines_flags],
        check: [_lines_flags],
        tokenize: [_lines_flags, _tokenizer_flags],
        batch: [_lines_flags, _tokenizer_flags, add_batch_flags],
        pack: [_lines_flags, _tokenizer_flags, add_batch_flags],
        stage: [_lines_flags, _tokenizer_flags, add_batch_flags, _eval_batch_flag],
        evaluate: [_lines_flags, _tokenizer_flags, _model_flag],
        evaluate_answers: [
            _lines_flags,
            _tokenizer_flags,
            _model_flag,
            add_generation_flags,
        ],
        answer: [_source_flags, _tokenizer_flags, _model_flag, add_generation_flags],
        query: [_query_flags],
    }
    parser = ArgumentParser("tuneframe", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, flag_adders in commands.items():
        help_text = inspect.getdoc(handler)
        command = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=help_text,
            description=help_text,
            conflict_handler="resolve",
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--output", required=True, help="folder or URI to write to"
        )
        for add_flags in flag_adders:
            add_flags(command)
    return parser


def _source_flags(command: ArgumentParser) -> None:
    command.add_argument("source", nargs="+", help="paths or URIs to read")


def _lines_flags(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--table", nargs="+", dest="source", help="a Parquet table like channel_lines"
    )
    source_group.add_argument(
        "--jsonl",
        nargs=2,
        action="append",
        metavar=("CHANNEL", "PATH"),
        help="may be repeated",
    )
    command.add_argument(
        "--dataset", default="default", help="the dataset that the JSONL inputs form"
    )


def _recipe_flags(command: ArgumentParser) -> None:
    command.add_argument("--question-key", default=RecordKeys.question)
    command.add_argument("--answer-key", default=RecordKeys.answer)
    command.add_argument("--template", choices=TEMPLATES)
    for name in ("eval_size", "seed", "train_name", "eval_name"):
        _add_flag(command, name, getattr(preparation.Recipe, name))


def _tokenizer_flags(command: ArgumentParser) -> None:
    command.add_argument(
        "--vocabulary", help="a .tiktoken, .json or .model file (default: byte_bpe_50k)"
    )
    command.add_argument("--end-id", type=int, default=END_OF_TEXT)
    command.add_argument("--pad-id", type=int, help="default: the end id")


def _eval_batch_flag(command: ArgumentParser) -> None:
    _add_flag(command, "eval_batch_size", EVAL_BATCH_SIZE)


def _model_flag(command: ArgumentParser) -> None:
    command.add_argument(
        "--model",
        type=pkgutil.resolve_name,
        required=True,
        help="a model factory, as module:name",
    )


def _query_flags(command: ArgumentParser) -> None:
    queries = all_queries()
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query_fn)}"
        for name, query_fn in queries.items()
    )
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.add_argument("tables", help="the folder of the tables")


def _make_flag_adder(settings_cls: type) -> Callable[[ArgumentParser], None]:
    """Return a function that adds a flag for each field of a settings dataclass."""

    def add_flags(command: ArgumentParser) -> None:
        for field in dataclasses.fields(settings_cls):
            _add_flag(command, field.name, field.default)

    return add_flags


def _add_flag(command: ArgumentParser, name: str, default: object) -> None:
    command.add_argument(
        f"--{name.replace('_', '-')}",
        type=type(default),
        default=default,
        help=f"default: {default}",
    )


def _settings_from_options(settings_cls: type, options: Namespace):
    return settings_cls(
        *(getattr(options, field.name) for field in dataclasses.fields(settings_cls))
    )


def _recipe_from_options(options: Namespace) -> preparation.Recipe:
    keys = RecordKeys(options.question_key, options.answer_key)
    template = TEMPLATES.get(options.template)
    return preparation.Recipe(
        keys,
        template,
        options.eval_size,
        options.seed,
        options.train_name,
        options.eval_name,
    )


def _tokenizer_from_options(options: Namespace) -> Tokenizer:
    if options.vocabulary is None:
        return dataclasses.replace(
            default_tokenizer(), end_id=options.end_id, pad_id=options.pad_id
        )
    return load_tokenizer(options.vocabulary, options.end_id, options.pad_id)


def _table(spark: SparkSession, options: Namespace, schema_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(*options.source)


def _read_input_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.jsonl is None:
        return _table(spark, options, "channel_lines")
    return loading.read_inputs(
        spark, dict(options.jsonl), strict=True, dataset=options.dataset
    )
