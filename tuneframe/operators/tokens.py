"""Tokenization, decoding, truncation, padding and labelling of token ids.

Only encoding and decoding run in Python, on Arrow batches. Everything else stays in the JVM.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneframe.functions import token_arrays
from tuneframe.functions.token_arrays import IGNORE_INDEX
from tuneframe.models.columnar import decode_column, encode_column, lengths_of
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators.distribution import Columns, names
from tuneframe.session import ship_package
from tuneframe.settings import GenerationSettings, require_positive


def tokenize(
    df: DataFrame, tokenizer: Tokenizer, column: str = "text", add_eos: bool = False
) -> DataFrame:
    """Tokenize the text without truncation, adding `input_ids` and `n_tokens`. Both are null for null text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_column(tokenizer, texts)

    ship_package(df.sparkSession)
    ids = (
        F.array_append(encode(column), tokenizer.end_id) if add_eos else encode(column)
    )
    return df.withColumn("input_ids", ids).withColumn(
        "n_tokens", _array_length("input_ids")
    )


def tokenize_head(
    df: DataFrame, tokenizer: Tokenizer, max_length: int, column: str = "text"
) -> DataFrame:
    """Combine `tokenize` and `truncate_tokens`, so at most `max_length` ids per row are sent back to the JVM."""
    require_positive(max_length=max_length)

    def truncate_with_length(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pc.list_slice(ids, 0, max_length), lengths_of(ids)], ["ids", "n_tokens"]
        )

    @F.arrow_udf("ids ARRAY<INT>, n_tokens BIGINT")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_column(tokenizer, texts, keep=truncate_with_length)

    ship_package(df.sparkSession)
    ids = F.col("_head.ids")
    n_tokens = F.col("_head.n_tokens")
    encoded_df = df.withColumn("_head", encode(column))
    return encoded_df.withColumns(
        dict(input_ids=ids, n_tokens=n_tokens, truncated=n_tokens > max_length)
    ).drop("_head")


def count_tokens(
    df: DataFrame, tokenizer: Tokenizer, column: str = "text"
) -> DataFrame:
    """Replace the text column with `n_tokens`, without sending the token ids back to the JVM."""

    @F.arrow_udf("long")
    def get_token_counts(texts: pa.Array) -> pa.Array:
        return encode_column(tokenizer, texts, keep=lengths_of)

    ship_package(df.sparkSession)
    return df.withColumn("n_tokens", get_token_counts(column)).drop(column)


def decode_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    column: str = "input_ids",
    into: str = "text",
    skip_special: bool = True,
) -> DataFrame:
    """Decode token ids into an untrimmed text column. Null and out-of-vocabulary ids are skipped."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return decode_column(tokenizer, id_lists, skip_special)

    ship_package(df.sparkSession)
    return df.withColumn(into, decode(column))


def truncate_tokens(
    df: DataFrame, max_length: int = GenerationSettings.max_length
) -> DataFrame:
    """Truncate `input_ids` to `max_length` and add a `truncated` flag. `n_tokens` keeps the original length."""
    require_positive(max_length=max_length)
    return df.withColumns(
        {
            "input_ids": F.slice("input_ids", 1, max_length),
            "truncated": F.array_size("input_ids") > max_length,
        }
    )


def pad_to(df: DataFrame, width: Column, pad_id: int, side: str = "right") -> DataFrame:
    """Pad `input_ids` to the given width, and add the `width` and `attention_mask` columns."""
    ids = F.col("input_ids")
    width_col = F.col("width")
    return df.withColumn("width", width).withColumns(
        {
            "input_ids": token_arrays.pad(ids, width_col, pad_id, side),
            "attention_mask": token_arrays.attention_mask(ids, width_col, side),
        }
    )


def pad_batches(
    df: DataFrame, batch_cols: Columns, pad_id: int, side: str = "right"
) -> DataFrame:
    """Pad each sequence to the longest in its batch. Use right padding for training and left for generation."""
    return pad_to(
        df,
        F.max(F.array_size("input_ids")).over(Window.partitionBy(*names(batch_cols))),
        pad_id,
        side,
    )


def causal_labels(df: DataFrame, ignore_index: int = IGNORE_INDEX) -> DataFrame:
    """Add `labels`: the unshifted `input_ids`, with padding on either side replaced by `ignore_index`.

    Padding is identified by the attention mask rather than by token id, so real EOS tokens keep their labels.
    """
    mask = F.col("attention_mask")
    ignore_label = F.lit(ignore_index)
    left_pad_length = F.greatest(F.array_position(mask, 1).cast("int") - 1, F.lit(0))
    unpadded_ids = F.slice(
        "input_ids", left_pad_length + 1, F.array_size(F.array_remove(mask, 0))
    )
    labels_df = df.withColumn(
        "labels", F.concat(F.array_repeat(ignore_label, left_pad_length), unpadded_ids)
    )
    return labels_df.withColumn(
        "labels",
        token_arrays.pad(F.col("labels"), F.array_size(mask), ignore_index, "right"),
    )


def extract_completion(
    df: DataFrame, end_id: int, max_new_tokens: int = GenerationSettings.max_new_tokens
) -> DataFrame:
    """Extract the generated ids from `output_ids`, which starts with a padded prompt of `prompt_width` ids.

    Adds `completion_ids` (up to and including the first EOS token, at most `max_new_tokens`), `n_tokens` and
    `ended`. All three are null if `output_ids` is null, or `prompt_width` is null or negative.
    """
    generated_ids = token_arrays.slice_after_prompt(
        F.col("output_ids"), F.col("prompt_width"), max_new_tokens
    )
    completion = F.col("completion_ids")
    return (
        df.withColumn("completion_ids", generated_ids)
        .withColumn(
            "completion_ids", token_arrays.truncate_after_eos(completion, end_id)
        )
        .withColumns(
            {
                "n_tokens": _array_length(completion),
                "ended": F.array_position(completion, end_id) > 0,
            }
        )
    )


def next_token_pairs(df: DataFrame, keep_cols: Columns) -> DataFrame:
    """Explode `input_ids` into `(previous, token)` bigrams. A sequence with no bigrams yields one null pair."""
    ids = F.col("input_ids")
    exploded_df = df.select(
        *names(keep_cols),
        ids,
        F.posexplode_outer(token_arrays.next_token_ids(ids)).alias("place", "token")
    )
    return exploded_df.select(
        *names(keep_cols), F.get(ids, "place").alias("previous"), "token"
    )


def _array_length(ids: Column | str) -> Column:
    return F.array_size(ids).cast("long")
