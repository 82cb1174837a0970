"""Score tokenized examples with a model.

Every token after an example's first is a target, including prompt tokens. Scores are stored as the sums
`n_targets, nll_sum, n_correct`, which are additive across examples, so metrics never depend on batching.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import safe_divide
from tuneframe.models.columnar import iter_padded_batches
from tuneframe.models.interfaces import CachedModel, Scorer
from tuneframe.models.tokenizers import VOCABULARY_SIZE
from tuneframe.operators.batching import EVAL_BATCH_SIZE
from tuneframe.operators.distribution import Columns, lookup_join, names
from tuneframe.operators.tokens import next_token_pairs
from tuneframe.session import ship_package

SCORE_COLUMNS = ["n_targets", "nll_sum", "n_correct"]


def score_examples(
    df: DataFrame,
    model_factory: Callable[[], Scorer],
    pad_id: int,
    batch_size: int = EVAL_BATCH_SIZE,
) -> DataFrame:
    """Score each example with the given model, replacing `input_ids` with the score sums. Logits stay on the worker."""
    model = CachedModel(model_factory)

    @F.arrow_udf("n_targets BIGINT, nll_sum DOUBLE, n_correct BIGINT")
    def score(id_lists: pa.Array) -> pa.Array:
        n_targets, n_correct = np.zeros((2, len(id_lists)), np.int64)
        nll_sum = np.zeros(len(id_lists))
        for row_indices, ids, mask in iter_padded_batches(
            id_lists, batch_size, pad_id, "right", min_length=2
        ):
            losses, predicted = model.get().score(ids, mask)
            is_target = mask[:, 1:] == 1
            n_targets[row_indices] = is_target.sum(axis=1)
            nll_sum[row_indices] = np.sum(
                losses, axis=1, where=is_target, dtype=np.float64
            )
            n_correct[row_indices] = (is_target & (predicted == ids[:, 1:])).sum(axis=1)
        return pa.StructArray.from_arrays(
            [n_targets, nll_sum, n_correct], SCORE_COLUMNS
        )

    ship_package(df.sparkSession)
    return (
        df.withColumn("_scores", score("input_ids"))
        .select("*", "_scores.*")
        .drop("input_ids", "_scores")
    )


def token_weighted_metrics() -> list[Column]:
    """Return the aggregates `n_examples, n_targets, loss, mean_token_accuracy`, weighting target tokens equally."""
    n_targets = F.sum("n_targets")
    return [
        F.count("*").alias("n_examples"),
        n_targets.alias("n_targets"),
        safe_divide(F.sum("nll_sum"), n_targets).alias("loss"),
        safe_divide(F.sum("n_correct"), n_targets).alias("mean_token_accuracy"),
    ]


def eval_metrics(scores: DataFrame, group: Columns) -> DataFrame:
    """Compute token-weighted loss and accuracy per group; both are null for groups without targets."""
    return scores.groupBy(*names(group)).agg(*token_weighted_metrics())


def fit_bigram_model(encoded: DataFrame) -> DataFrame:
    """Fit a bigram model by counting adjacent token pairs within examples, returning `previous, token, n_seen`."""
    pairs = next_token_pairs(encoded, ()).filter(F.isnotnull("token"))
    return pairs.groupBy("previous", "token").agg(F.count("*").alias("n_seen"))


def evaluate_bigram_model(
    encoded: DataFrame,
    bigram_counts: DataFrame,
    group: Columns,
    smoothing: float = 0.01,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Compute `n_targets, loss, mean_token_accuracy` per group using a bigram model with additive smoothing.

    The model predicts the most likely token, breaking ties by lowest ID. Pairs are pre-aggregated to avoid
    join skew: even the most frequent pair contributes only one row per group.
    """
    group, n_pairs = names(group), F.col("n_pairs")
    contexts = bigram_counts.groupBy("previous").agg(
        F.sum("n_seen").alias("n_context"),
        F.min_by("token", F.struct(-F.col("n_seen"), "token")).alias("predicted"),
    )
    pairs = (
        next_token_pairs(encoded, group)
        .groupBy(*group, "previous", "token")
        .agg(F.count("token").alias("n_pairs"))
    )
    joined = lookup_join(
        pairs.join(bigram_counts, ["previous", "token"], "left"),
        contexts,
        "previous",
        "token",
        "left",
    )
    probability = (F.zeroifnull("n_seen") + smoothing) / (
        F.zeroifnull("n_context") + smoothing * vocabulary_size
    )
    n_correct = F.sum(
        F.when(F.col("token") == F.zeroifnull("predicted"), n_pairs).otherwise(0)
    )
    return joined.groupBy(*group).agg(
        F.sum(n_pairs).alias("n_targets"),
        safe_divide(F.sum(-n_pairs * F.ln(probability)), F.sum(n_pairs)).alias("loss"),
        safe_divide(n_correct, F.sum(n_pairs)).alias("mean_token_accuracy"),
    )
