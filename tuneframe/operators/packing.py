"""Sequence packing: concatenate the token ids of many examples and split them into fixed-length blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import int_div
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators.batching import with_batch_and_step
from tuneframe.operators.distribution import Columns, names, choose_ordered_file_count
from tuneframe.operators.running import with_offset
from tuneframe.operators.tokens import causal_labels, pad_to, tokenize
from tuneframe.settings import BatchSettings, require_positive
from tuneframe.sources.scratch import stage

BLOCK_SIZE = 2048


def pack_sequences(
    df: DataFrame,
    order: str,
    block_size: int = BLOCK_SIZE,
    group: Columns = (),
    drop_last: bool = False,
) -> DataFrame:
    """Pack each group's `input_ids`, by ascending `order`, into `block, input_ids, n_examples, first_<order>`.

    `order` is a unique integer; pass the `pos` of `seeded_shuffle` to pack in shuffled order. An example may
    span blocks. The last block may be incomplete, in which case `drop_last` drops it.
    """
    blocks = _assemble_blocks(
        _split_at_block_boundaries(df, order, block_size, group), order, group
    )
    return blocks.filter(F.size("input_ids") == block_size) if drop_last else blocks


def build_packed_batches(
    examples: DataFrame,
    order: str,
    tokenizer: Tokenizer,
    settings: BatchSettings = BatchSettings(),
    group: Columns = (),
) -> DataFrame:
    """Tokenize and pack each group's `text` into one epoch of labelled micro-batches, in step order.

    An EOS token is appended to every text, and the block size is `settings.max_length`.
    """
    settings.require_single_pass()
    block_key = [*names(group), "block"]
    encoded = tokenize(examples, tokenizer, add_eos=True)
    # A single range shuffle both co-locates the segments of each block and orders the blocks.
    segments = _split_at_block_boundaries(encoded, order, settings.max_length, group)
    segments = segments.repartitionByRange(
        choose_ordered_file_count(examples), *block_key
    )
    blocks = with_batch_and_step(
        _assemble_blocks(segments, order, group), settings, "block"
    ).sortWithinPartitions(*block_key)
    # Only a group's last block can be short, so it needs padding unless it is the first in its batch.
    is_first_in_batch = F.col("block") % settings.batch_size == 0
    padded_length = F.when(is_first_in_batch, F.size("input_ids")).otherwise(
        settings.max_length
    )
    labelled = causal_labels(pad_to(blocks, padded_length, tokenizer.padding_id))
    return labelled.select(
        *block_key, "batch", "step", "input_ids", "attention_mask", "labels"
    )


def _split_at_block_boundaries(
    df: DataFrame, order: str, block_size: int, group: Columns
) -> DataFrame:
    """Explode each example into one row per block it overlaps, with that slice of its token ids in `piece`."""
    require_positive(block_size=block_size)
    start = F.col("start")
    length = F.col("length")
    block = F.col("block")
    lengths_df = stage(
        df.select(
            *names(group), order, "input_ids", F.array_size("input_ids").alias("length")
        )
    )
    offsets_df = with_offset(
        lengths_df.filter(length > 0), group, order, length, "start"
    )
    block_ids = F.sequence(
        int_div(start, block_size), int_div(start + length - 1, block_size)
    )
    slice_start = F.greatest(block * block_size - start, F.lit(0))
    slice_end = F.least((block + 1) * block_size - start, length)
    segment = F.slice(
        "input_ids",
        (slice_start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    return offsets_df.withColumn("block", F.explode(block_ids)).select(
        *names(group), "block", order, segment.alias("piece")
    )


def _assemble_blocks(segments: DataFrame, order: str, group: Columns) -> DataFrame:
    # Segments are never empty, so the collected list is bounded by the block size.
    sorted_segments = F.sort_array(F.collect_list(F.struct(order, "piece")))
    return segments.groupBy(*names(group), "block").agg(
        F.flatten(sorted_segments["piece"]).alias("input_ids"),
        F.count("*").alias("n_examples"),
        F.min(order).alias(f"first_{order}"),
    )
