"""Sequence length statistics: truncation, padding, quantiles and corpus token counts.

The reports take rows with `n_tokens`, as produced by `count_tokens`, so they can share one tokenization pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import ceil_div, int_div, quantile_columns, safe_divide
from tuneframe.functions.seeded import seeded_uniform
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators.distribution import (
    Columns,
    broadcast_if_small,
    lookup_join,
    names,
)
from tuneframe.operators.records import format_inst, select_fields
from tuneframe.operators.running import with_position
from tuneframe.operators.tokens import count_tokens
from tuneframe.operators.totals import rollup_with_total
from tuneframe.settings import SEED, BatchSettings, RecordKeys
from tuneframe.sources.scratch import stage

# Expected pilot sample size per corpus, and the probability that any estimate in a run exceeds its error bound.
_PILOT_SAMPLE_SIZE = 200
_FAILURE_PROBABILITY = 1e-3

# With a byte-level vocabulary, each extra byte of a multibyte character costs about as many tokens as four letters.
_EXTRA_BYTE_WEIGHT = 4


def truncation_report(
    lengths: DataFrame, by: Columns, max_lengths: Sequence[int] = (512, 1024, 2048)
) -> DataFrame:
    """Count truncated examples and tokens kept and lost, per group and maximum sequence length."""
    length = F.col("n_tokens")
    max_length = F.col("max_length")
    count = F.col("count")
    return (
        lengths.groupBy(*names(by), length)
        .count()
        .withColumn("max_length", F.explode(F.lit(sorted(set(max_lengths)))))
        .groupBy(*names(by), max_length)
        .agg(
            F.sum(count).alias("n_examples"),
            F.sum(F.when(length > max_length, count).otherwise(0)).alias("n_truncated"),
            F.sum(count * F.least(length, max_length)).alias("tokens_kept"),
            F.sum(count * (length - F.least(length, max_length))).alias("tokens_lost"),
        )
    )


def padding_cost_report(
    lengths: DataFrame,
    by: Columns,
    order: str,
    batch_sizes: Sequence[int] = (2, 4, 8),
    max_length: int = BatchSettings.max_length,
) -> DataFrame:
    """Report padding overhead when batching by `order`, and the packed batch count, per group and batch size."""
    by = names(by)
    sizes = sorted(set(batch_sizes))
    length = F.least("n_tokens", F.lit(max_length))
    real_tokens = F.sum("real")
    pad_tokens = F.sum("padding")
    # No batch of any size crosses a bucket (`stretch`), so shuffle the rows before exploding them by batch size.
    bucketed = with_position(lengths, by, order).withColumn(
        "stretch", int_div("pos", math.lcm(*sizes))
    )
    return (
        bucketed.repartition(*by, "stretch")
        .withColumn("batch_size", F.explode(F.lit(sizes)))
        .groupBy(*by, "stretch", "batch_size", int_div("pos", "batch_size"))
        .agg(
            F.sum(length).alias("real"),
            (F.max(length) * F.count("*") - F.sum(length)).alias("padding"),
        )
        .groupBy(*by, "batch_size")
        .agg(
            F.count("*").alias("n_batches"),
            real_tokens.alias("real_tokens"),
            pad_tokens.alias("pad_tokens"),
            safe_divide(pad_tokens, pad_tokens + real_tokens).alias("pad_share"),
            ceil_div(real_tokens, F.col("batch_size") * max_length).alias(
                "packed_batches"
            ),
        )
    )


def token_length_quantiles(lengths: DataFrame, by: str) -> DataFrame:
    """Return the count, max length and approximate `p50, p90, p99` per group, plus a total row with a null group."""
    return rollup_with_total(lengths, by).agg(
        F.count("n_tokens").alias("n_examples"),
        F.max("n_tokens").alias("max_tokens"),
        *quantile_columns("n_tokens"),
    )


def estimate_token_budget(
    records: DataFrame,
    tokenizer: Tokenizer,
    keys: RecordKeys = RecordKeys(),
    key: str = "record_id",
    by: str = "corpus",
    seed: int = SEED,
    corpus_error: float = 0.1,
    overall_error: float = 0.02,
) -> DataFrame:
    """Return the exact number of valid records and their estimated token count for each raw corpus.

    Text sizes are computed in the JVM, and a seeded sample, drawn with probability proportional to size, is tokenized
    in full. The estimate is the sample's token density (tokens per unit of size) times the corpus size. A pilot sample
    first estimates the variance of that density per corpus. The main sample is then sized with Bernstein's inequality
    so that all corpora are simultaneously within `corpus_error` and their sum is within `overall_error`. A corpus
    too small to sample is counted exactly.
    """
    char_count = F.length("text").cast("long")
    size = F.col("size")
    inclusion_prob = F.col("chance")
    weighted_length = char_count + _EXTRA_BYTE_WEIGHT * (
        F.octet_length("text") - char_count
    )
    sizes = stage(
        format_inst(select_fields(records, keys)).select(
            key, by, weighted_length.alias("size")
        )
    )
    corpora = stage(
        sizes.groupBy(by).agg(
            F.count(size).alias("n_kept"), F.sum(size).alias("corpus_size")
        )
    )
    n_corpora, overall_size = (
        value or 1 for value in corpora.agg(F.count("*"), F.sum("corpus_size")).first()
    )

    def estimate_density(
        corpus_stats: DataFrame, rate: Column, sample_id: int
    ) -> DataFrame:
        """Estimate the mean `density` and its mean `square` per corpus, sampling at `rate` per unit of size."""
        sample = (
            lookup_join(
                sizes.filter(size.isNotNull()),
                corpus_stats.select(by, rate.alias("rate")),
                by,
                salt_by=key,
            )
            .select(
                key, size, F.least(size * F.col("rate"), F.lit(1.0)).alias("chance")
            )
            .filter(seeded_uniform(seed, [F.lit(sample_id), key]) < inclusion_prob)
        )
        texts = format_inst(
            select_fields(records.join(broadcast_if_small(sample), key), keys)
        )
        weight = size / inclusion_prob
        density = F.col("n_tokens") / size
        mean, mean_square = (
            F.sum(weight * value) / F.sum(weight)
            for value in (density, density * density)
        )
        return (
            count_tokens(texts, tokenizer)
            .groupBy(by)
            .agg(mean.alias("density"), mean_square.alias("square"))
        )

    def required_sample_size(error: float, n_estimates: int) -> Column:
        # Token density is at most 1. By the rule of three, a pilot of n can miss a kind of text with frequency 3/n.
        max_ratio = F.try_divide(F.lit(1), "density")
        variance = (
            F.col("square") + 3 / _PILOT_SAMPLE_SIZE
        ) * max_ratio * max_ratio - 1
        return F.ceil(
            2
            * (variance + max_ratio * error / 3)
            * math.log(4 * n_estimates / _FAILURE_PROBABILITY)
            / error**2
        )

    pilot_stats = stage(
        corpora.join(
            estimate_density(
                corpora, _PILOT_SAMPLE_SIZE / F.col("corpus_size"), sample_id=0
            ),
            by,
        )
    )
    rate = F.greatest(
        required_sample_size(corpus_error, n_corpora) / F.col("corpus_size"),
        required_sample_size(overall_error, 1) / overall_size,
    )
    estimate = F.coalesce(
        F.round(F.col("corpus_size") * F.col("density")), F.lit(0)
    ).cast("long")
    return corpora.join(
        estimate_density(pilot_stats, rate, sample_id=1), by, "left"
    ).select(by, "n_kept", estimate.alias("est_tokens"))
