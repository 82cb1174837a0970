"""Queries that build prompts, sample next tokens, generate answers and decode raw model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneframe.jobs.inference import write_answers, write_tuned_answers
from tuneframe.models.stand_ins import ReverseGenerator
from tuneframe.models.tokenizers import END_OF_TEXT, default_tokenizer
from tuneframe.operators import channels, generation, records, sampling, tokens
from tuneframe.operators.table_model import sample_from_table
from tuneframe.plans import inputs
from tuneframe.sources.scratch import create_session_folder
from tuneframe.sources.tables import read_table


def format_prompt(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each request as a prompt."""
    return records.format_prompt(inputs.questions(spark, sf_dir)).select(
        "request_id", "prompt"
    )


def encode_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each request's prompt, flagging those whose closing marker is lost to truncation."""
    return generation.encode_prompts(
        inputs.questions(spark, sf_dir), default_tokenizer()
    ).drop("question")


def pad_prompt_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all prompts into left-padded batches of 16, in request order."""
    return generation.pad_prompt_batches(
        inputs.questions(spark, sf_dir), "request_id", default_tokenizer()
    )


def generate_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the inference job over all requests with the `ReverseGenerator` stub model."""
    requests = read_table(spark, sf_dir, "question_requests")
    output_dir = create_session_folder(spark, "answers")
    return write_answers(
        requests, output_dir, ReverseGenerator, default_tokenizer()
    ).drop("question")


def answer_held_out_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stub model's answer and the expected answer for each eval question, for manual review."""
    questions = channels.extract_held_out_questions(
        read_table(spark, sf_dir, "channel_lines")
    )
    answers = generation.generate_answers(
        questions, "line_id", ReverseGenerator, default_tokenizer()
    )
    return answers.select("line_id", "dataset", "question", "expected", "answer")


def sample_answers_stepwise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample answer token ids autoregressively from the table model for each question."""
    questions = inputs.questions(spark, sf_dir).dropna(subset="question")
    model = inputs.table_model(spark, sf_dir)
    return sample_from_table(questions, "request_id", model, default_tokenizer()).drop(
        "question"
    )


def answer_with_tuned_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample token ids and answer text for each question, using the table model with each run's saved adapter."""
    answers = write_tuned_answers(
        read_table(spark, sf_dir, "question_requests"),
        create_session_folder(spark, "answers"),
        inputs.table_model(spark, sf_dir),
        read_table(spark, sf_dir, "adapter_weights"),
        inputs.runs(spark, sf_dir),
        default_tokenizer(),
    )
    return answers.drop("question")


def extract_completion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the generated token ids from each raw model output."""
    completions = tokens.extract_completion(
        read_table(spark, sf_dir, "model_outputs"), END_OF_TEXT
    )
    return completions.select("output_id", "completion_ids", "n_tokens", "ended")


def decode_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each raw model output, including the prompt and skipping special tokens."""
    outputs = inputs.model_outputs(spark, sf_dir)
    return tokens.decode_tokens(outputs, default_tokenizer(), "output_ids").select(
        "output_id", "text"
    )


def decode_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the answer text from each raw model output."""
    answers = generation.decode_answers(
        inputs.model_outputs(spark, sf_dir), default_tokenizer()
    )
    return answers.select("output_id", "run_id", "answer")


def generation_stop_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often each tuned model's answers end with EOS, are empty or hit the token limit."""
    return generation.generation_stop_report(
        read_table(spark, sf_dir, "model_outputs"), "run_id", END_OF_TEXT
    )


def top_k_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 next-token candidates per decoding position, including ties."""
    return sampling.top_k_candidates(inputs.candidates(spark, sf_dir), "group_id")


def nucleus_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply top-p filtering to each position's candidates, with p = 0.9 and temperature 0.7."""
    nucleus = sampling.nucleus_filter(inputs.candidates(spark, sf_dir), "group_id")
    return nucleus.select("group_id", "token", "probability")


def sample_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one next token per decoding position, applying temperature, top-k and top-p."""
    return sampling.sample_candidates(inputs.candidates(spark, sf_dir), "group_id")


def sampling_settings_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare next-token candidate diversity across three temperatures and three top-p values."""
    return sampling.sampling_settings_sweep(
        inputs.candidates(spark, sf_dir),
        "group_id",
        temperatures=(0.3, 0.7, 1.0),
        top_ps=(0.5, 0.9, 0.95),
    )
