"""Evaluate saved checkpoints from per-example scores: `run_id, step, line_id, n_targets, nll_sum, n_correct`.

Step 0 of a run is its untuned base model. Scores are joined to lines with a plain shuffle on both sides,
so adaptive query execution can split skewed partitions if one line is a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneframe.functions.numeric import is_finite, round_down
from tuneframe.operators.distribution import (
    broadcast_if_small,
    lookup_join,
    materialize_for_reuse,
)
from tuneframe.operators.scoring import SCORE_COLUMNS, eval_metrics
from tuneframe.settings import EVAL

CHECKPOINT_KEY = ["run_id", "step"]
MIN_EXAMPLES_FOR_STD_ERROR = 10

# Natural-log integration grid for `estimate_loss_uncertainty`. Outside this range the integrands are below 1e-5.
_GRID_STEP = 0.5
_GRID_START = -6.0
_GRID_END = 3.0


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return deduplicated scores that have targets, a finite loss and a non-null `n_correct`. Supports streaming."""
    is_valid = (
        (F.col("n_targets") > 0) & is_finite("nll_sum") & F.isnotnull("n_correct")
    )
    return scores.filter(is_valid).dropDuplicates([*CHECKPOINT_KEY, "line_id"])


def filter_held_out_scores(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the valid scores for lines in an eval channel, with their `dataset`."""
    held_out = lines.filter(F.col("channel") == EVAL).select("line_id", "dataset")
    return (
        filter_valid_scores(scores)
        .join(held_out, "line_id")
        .select(*CHECKPOINT_KEY, "line_id", "dataset", *SCORE_COLUMNS)
    )


def metrics_by_channel(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute token-weighted metrics per checkpoint and channel. Unmatched scores get channel 'unknown'."""
    joined = filter_valid_scores(scores).join(
        lines.select("line_id", "channel"), "line_id", "left"
    )
    return eval_metrics(
        joined.fillna({"channel": "unknown"}), [*CHECKPOINT_KEY, "channel"]
    )


def metrics_by_length(held_out: DataFrame, bucket_width: int = 128) -> DataFrame:
    """Compute metrics and the share of targets per example-length bucket for each run's latest evaluation."""
    run_window = Window.partitionBy("run_id")
    bucketed = held_out.withColumn(
        "length_from", round_down("n_targets", bucket_width).cast("long")
    )
    return (
        eval_metrics(bucketed, [*CHECKPOINT_KEY, "length_from"])
        .withColumn("recency", F.rank().over(run_window.orderBy(F.desc("step"))))
        .filter(F.col("recency") == 1)
        .withColumn(
            "target_share", F.col("n_targets") / F.sum("n_targets").over(run_window)
        )
        .select(
            "run_id",
            "length_from",
            "step",
            "n_examples",
            "loss",
            "mean_token_accuracy",
            "target_share",
        )
    )


def compare_to_base(scores: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each tuned checkpoint with its run's base model on the held-out examples scored for both.

    Only the base scores are joined to the lines; the inner join to them then filters the much larger tuned set.
    """

    def mean_per_target(struct_col: str, field: str) -> Column:
        return F.sum(f"{struct_col}.{field}") / F.sum(f"{struct_col}.n_targets")

    score_struct = F.struct(*SCORE_COLUMNS)
    step = F.col("step")
    base = filter_held_out_scores(scores.filter(step == 0), lines).select(
        "run_id", "line_id", score_struct.alias("base")
    )
    tuned = filter_valid_scores(scores.filter(step > 0)).select(
        *CHECKPOINT_KEY, "line_id", score_struct.alias("tuned")
    )
    return (
        tuned.join(base, ["run_id", "line_id"])
        .groupBy(*CHECKPOINT_KEY)
        .agg(
            F.count("*").alias("n_pairs"),
            mean_per_target("base", "nll_sum").alias("base_loss"),
            mean_per_target("tuned", "nll_sum").alias("tuned_loss"),
            mean_per_target("base", "n_correct").alias("base_accuracy"),
            mean_per_target("tuned", "n_correct").alias("tuned_accuracy"),
            F.expr(
                "count_if(tuned.nll_sum / tuned.n_targets < base.nll_sum / base.n_targets) AS n_improved"
            ),
        )
    )


def find_hardest_examples(
    held_out: DataFrame, lines: DataFrame, k: int = 20
) -> DataFrame:
    """Return the `k` highest-loss lines per dataset, aggregated over each run's latest tuned checkpoint.

    Each task keeps only its local top `k` per dataset before ranking, and the line text is joined last.
    """
    tuned = materialize_for_reuse(held_out.filter(F.col("step") > 0))
    last_steps = tuned.groupBy("run_id").agg(F.max("step").alias("step"))
    # Round so that floating-point summation order does not break ties between equal losses.
    rank_window = Window.partitionBy("dataset").orderBy(
        F.round("loss", 9).desc(), "line_id"
    )
    hardest = (
        lookup_join(tuned, last_steps, CHECKPOINT_KEY, salt_by="line_id")
        .groupBy("dataset", "line_id")
        .agg(
            F.count("*").alias("n_runs"),
            (F.sum("nll_sum") / F.sum("n_targets")).alias("loss"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
    )
    texts = lines.filter(F.col("channel") == EVAL).select("line_id", "line")
    return texts.join(broadcast_if_small(hardest), "line_id").select(
        "dataset", F.col("place").cast("long"), "line_id", "n_runs", "loss", "line"
    )


def estimate_loss_uncertainty(held_out: DataFrame) -> DataFrame:
    """Return each checkpoint's loss and its bootstrap standard error over examples.

    The usual linear approximation fails when one long example dominates, and resampling is expensive and noisy,
    so the bootstrap moments are computed directly. A resample's loss deviates by `Z / T`, where `T` sums its
    targets and `Z` its residuals `nll_sum - loss * n_targets`. For k = 1 and 2, `1 / T^k` is the integral of
    `s^(k-1) exp(-s T)` over `s`. Because the draws are independent, `E[(Z / T)^k]` reduces to a one-dimensional
    integral of means over the examples. These means are computed from one row per distinct example length.
    """
    checkpoint_window = Window.partitionBy(*CHECKPOINT_KEY)
    by_length = held_out.groupBy(*CHECKPOINT_KEY, "n_targets").agg(
        F.count("*").alias("count"),
        F.sum("nll_sum").alias("nll"),
        F.var_pop("nll_sum").alias("variance"),
    )
    totals = by_length.withColumns(
        {
            "n": F.sum("count").over(checkpoint_window),
            "all_targets": F.sum(F.col("count") * F.col("n_targets")).over(
                checkpoint_window
            ),
            "all_nll": F.sum("nll").over(checkpoint_window),
            "shortest": F.min("n_targets").over(checkpoint_window),
        }
    )
    last_node = f"ceil(({_GRID_END} + ln(all_targets / n / shortest)) / {_GRID_STEP})"
    means = (
        totals.selectExpr(
            "*",
            "count / n AS share",
            "nll / count - all_nll / all_targets * n_targets AS z",
            f"explode(sequence({round(_GRID_START / _GRID_STEP)}, {last_node})) AS node",
        )
        .selectExpr("*", f"exp(node * {_GRID_STEP}D) / all_targets AS s")
        .groupBy(*CHECKPOINT_KEY, "n", "s")
        .agg(
            F.expr("first(all_nll / all_targets) AS loss"),
            F.expr("log1p(sum(share * expm1(-s * n_targets))) AS log_m0"),
            F.expr("sum(share * exp(-s * n_targets) * z) AS m1"),
            F.expr("sum(share * exp(-s * n_targets) * (z * z + variance)) AS m2"),
        )
    )
    moments = means.groupBy(*CHECKPOINT_KEY, "n").agg(
        F.first("loss").alias("loss"),
        F.expr(f"{_GRID_STEP} * sum(s * n * m1 * exp((n - 1) * log_m0)) AS bias"),
        F.expr(
            f"{_GRID_STEP} * sum(s * s * n * (m2 * exp(log_m0) + (n - 1) * m1 * m1) * exp((n - 2) * log_m0))"
        ).alias("mean_square"),
    )
    # Round to remove floating-point noise that depends on summation order.
    std_dev = F.expr("round(sqrt(greatest(mean_square - bias * bias, 0)), 10)")
    std_error = F.when(F.col("n") >= MIN_EXAMPLES_FOR_STD_ERROR, std_dev)
    return moments.select(
        *CHECKPOINT_KEY,
        F.col("n").alias("n_examples"),
        "loss",
        std_error.alias("std_error"),
    )
