"""Generate answers to a table of questions with a user-supplied model, and decode raw model outputs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.seeded import seeded_hash
from tuneframe.functions.templates import TEMPLATES
from tuneframe.models.columnar import generate_completions, decode_column, lengths_of
from tuneframe.models.interfaces import Generator, CachedModel
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators.batching import pad_in_order
from tuneframe.operators.distribution import Columns, repartition_for_inference, names
from tuneframe.operators.records import format_prompt
from tuneframe.operators.tokens import decode_tokens, extract_completion, tokenize_head
from tuneframe.session import ship_package
from tuneframe.settings import GenerationSettings

PROMPTS_PER_BATCH = 16


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return distinct `request_id, question` rows, dropping duplicate deliveries."""
    return requests.select("request_id", "question").distinct()


def encode_prompts(
    df: DataFrame, tokenizer: Tokenizer, max_length: int = GenerationSettings.max_length
) -> DataFrame:
    """Add `prompt`, its `input_ids` up to `max_length`, its untruncated `n_tokens` and a `truncated` flag.

    Truncation removes the prompt's closing marker, so a model is likely to continue the question.
    """
    return tokenize_head(format_prompt(df), tokenizer, max_length, "prompt")


def pad_prompt_batches(
    df: DataFrame,
    order_col: str,
    tokenizer: Tokenizer,
    batch_size: int = PROMPTS_PER_BATCH,
    max_length: int = GenerationSettings.max_length,
) -> DataFrame:
    """Build left-padded prompt batches from the non-null questions, in ascending `order_col` order."""
    prompts = encode_prompts(
        df.filter(F.isnotnull("question")), tokenizer, max_length
    ).select(order_col, "input_ids")
    padded = pad_in_order(
        prompts, order_col, batch_size, tokenizer.padding_id, side="left"
    )
    prompt_width = F.col("width").cast("long").alias("prompt_width")
    return padded.select(
        order_col, "batch", prompt_width, "input_ids", "attention_mask"
    )


def generate_ids(
    df: DataFrame,
    key: Columns,
    model_factory: Callable[[], Generator],
    tokenizer: Tokenizer,
    settings: GenerationSettings = GenerationSettings(),
    batch_size: int = PROMPTS_PER_BATCH,
) -> DataFrame:
    """Add `prompt_tokens` and `new_ids`, the ids generated for each `question` up to and including the first EOS.

    Each row is seeded from its key, so task retries produce the same ids. A null question yields nulls.
    Supports streaming.
    """
    model = CachedModel(model_factory)

    @F.arrow_udf("prompt_tokens BIGINT, new_ids ARRAY<INT>")
    def generate(prompts: pa.Array, seeds: pa.Array) -> pa.Array:
        prompt_ids, new_ids = generate_completions(
            model.get(), tokenizer, prompts, seeds, settings, batch_size
        )
        return pa.StructArray.from_arrays(
            [lengths_of(prompt_ids), new_ids], ["prompt_tokens", "new_ids"]
        )

    return _apply_to_prompts(df, key, generate, settings)


def generate_answers(
    df: DataFrame,
    key: Columns,
    model_factory: Callable[[], Generator],
    tokenizer: Tokenizer,
    settings: GenerationSettings = GenerationSettings(),
    batch_size: int = PROMPTS_PER_BATCH,
) -> DataFrame:
    """Run generation like `generate_ids`, but add `prompt_tokens`, `new_tokens` and the decoded `answer`."""
    model = CachedModel(model_factory)

    @F.arrow_udf("prompt_tokens BIGINT, new_tokens BIGINT, answer STRING")
    def answer(prompts: pa.Array, seeds: pa.Array) -> pa.Array:
        prompt_ids, new_ids = generate_completions(
            model.get(), tokenizer, prompts, seeds, settings, batch_size
        )
        columns = [
            lengths_of(prompt_ids),
            lengths_of(new_ids),
            decode_column(tokenizer, new_ids, skip_special=True),
        ]
        return pa.StructArray.from_arrays(
            columns, ["prompt_tokens", "new_tokens", "answer"]
        )

    return _apply_to_prompts(df, key, answer, settings)


def decode_answers(
    outputs: DataFrame,
    tokenizer: Tokenizer,
    max_new_tokens: int = GenerationSettings.max_new_tokens,
) -> DataFrame:
    """Decode raw `output_ids` into an `answer` column, excluding the prompt and special tokens."""
    completions = extract_completion(outputs, tokenizer.end_id, max_new_tokens)
    return decode_tokens(
        completions, tokenizer, "completion_ids", into="answer"
    ).select(*outputs.columns, "answer")


def generation_stop_report(
    outputs: DataFrame,
    group: Columns,
    end_id: int,
    max_new_tokens: int = GenerationSettings.max_new_tokens,
) -> DataFrame:
    """Count the raw outputs in each group that end with EOS, hit the token limit, or are empty or unusable."""
    n_tokens = F.col("n_tokens")
    ended = F.col("ended")
    return (
        extract_completion(outputs, end_id, max_new_tokens)
        .groupBy(*names(group))
        .agg(
            F.count("*").alias("n_outputs"),
            F.count_if(n_tokens.isNull()).alias("n_unusable"),
            F.count_if(ended).alias("n_ended"),
            F.count_if(~ended & (n_tokens == max_new_tokens)).alias("n_at_limit"),
            F.count_if(n_tokens == ended.cast("long")).alias("n_empty"),
            F.avg(n_tokens).alias("mean_tokens"),
        )
    )


def _apply_to_prompts(
    df: DataFrame,
    key: Columns,
    inference_udf: Callable[..., Column],
    settings: GenerationSettings,
) -> DataFrame:
    """Apply a UDF to the prompts and seeds, and add the fields of its result as columns.

    Encoding, generation and decoding deliberately share one UDF. Each Python step in a task uses a separate
    worker, and any of those workers could later end up loading the model.
    """
    ship_package(df.sparkSession)
    inputs = df if df.isStreaming else repartition_for_inference(df, key)
    outputs = inference_udf(
        TEMPLATES[settings.template].prompt("question"),
        seeded_hash(settings.seed, names(key)),
    )
    return inputs.withColumn("_outputs", outputs).select(*df.columns, "_outputs.*")
