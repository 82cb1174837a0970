"""Reports that compare training logs with run settings. `runs` has one row per run.

`train_points` and `eval_points` come from `get_latest_points`, `train_log` is the raw log, and `train_counts`
comes from `count_train_examples`. Where possible, logs are aggregated to one row per run before joining.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import (
    ceil_div,
    finite_or_null,
    first_by,
    int_div,
    to_sortable_int,
    is_finite,
    is_multiple,
    last_by,
    positive_or_null,
    quantile_columns,
    safe_divide,
    round_down,
)
from tuneframe.operators.distribution import lookup_join, materialize_for_reuse
from tuneframe.operators.logs import POINT_KEY, get_latest_entries
from tuneframe.operators.running import with_offset, with_previous

RATE_TOLERANCE = 1e-9


def scheduled_learning_rate(step: Column) -> Column:
    """Compute the expected learning rate from a run's settings: linear warm-up, then cosine or linear decay to 0.

    Returns null for other schedulers, runs without a step limit and out-of-range steps.
    """
    max_steps = F.col("max_steps")
    peak_lr = F.col("peak_lr")
    warmup_steps = F.ceil(max_steps * F.col("warmup_ratio")).try_cast("long")
    learning_rate = (
        F.when(step < warmup_steps, peak_lr * step / warmup_steps)
        .when(
            F.col("scheduler") == "linear",
            peak_lr * (max_steps - step) / (max_steps - warmup_steps),
        )
        .otherwise(
            peak_lr
            * (1 + F.cos(math.pi * (step - warmup_steps) / (max_steps - warmup_steps)))
            / 2
        )
    )
    is_supported = (
        F.col("scheduler").isin("cosine", "linear")
        & (warmup_steps >= 0)
        & (warmup_steps < max_steps)
    )
    return F.when(is_supported & step.between(0, max_steps), learning_rate)


def lr_audit(train_points: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each logged learning rate with the scheduled rate and flag whether they match."""
    rates = _join_run_settings(
        train_points, runs, "max_steps", "peak_lr", "warmup_ratio", "scheduler"
    ).select(
        *POINT_KEY,
        F.col("learning_rate").alias("logged_lr"),
        scheduled_learning_rate(F.col("step")).alias("expected_lr"),
    )
    return rates.withColumn(
        "on_schedule",
        F.abs(F.col("logged_lr") - F.col("expected_lr")) <= RATE_TOLERANCE,
    )


def grad_norm_audit(train_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarise gradient norms per run: finite and NaN/infinite counts, min, mean, max and the fraction clipped."""
    norm = finite_or_null("grad_norm")
    return (
        _join_run_settings(get_latest_entries(train_log), runs, "max_grad_norm")
        .groupBy("run_id")
        .agg(
            F.count(norm).alias("n_finite"),
            F.count_if(~is_finite("grad_norm")).alias("n_broken"),
            F.min(norm).alias("min_norm"),
            F.avg(norm).alias("mean_norm"),
            F.max(norm).alias("max_norm"),
            _clipped_fraction(norm),
        )
    )


def grad_norm_quantiles(train_points: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute approximate `p50, p90, p99` gradient norms across runs, per base model and LoRA rank."""
    norms = _join_run_settings(
        train_points.filter(F.isnotnull("grad_norm")), runs, "base_model", "lora_r"
    )
    return norms.groupBy("base_model", "lora_r").agg(
        F.count("*").alias("n_points"), *quantile_columns("grad_norm")
    )


def throughput_report(train_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's throughput over its total runtime, in optimizer steps and samples per second."""
    samples = F.col("last_step") * _effective_batch_size()
    return runs.join(_get_last_steps(train_log), "run_id", "left").select(
        "run_id",
        "last_step",
        samples.alias("samples"),
        safe_divide("last_step", finite_or_null("runtime_s")).alias("steps_per_s"),
        safe_divide(samples, finite_or_null("runtime_s")).alias("samples_per_s"),
    )


def epoch_coverage(runs: DataFrame, train_counts: DataFrame) -> DataFrame:
    """Compute each run's planned dataset coverage. Partial batches count as full batches."""
    effective_batch = _effective_batch_size()
    planned_steps = F.coalesce(
        positive_or_null("max_steps"),
        positive_or_null("num_epochs")
        * ceil_div("n_train", positive_or_null(effective_batch)),
    )
    return _with_train_size(runs, train_counts).select(
        "run_id",
        "n_train",
        effective_batch.alias("effective_batch"),
        safe_divide("n_train", effective_batch).alias("steps_per_epoch"),
        planned_steps.alias("planned_steps"),
        (planned_steps * effective_batch).alias("examples_seen"),
        safe_divide(planned_steps * effective_batch, "n_train").alias("epochs"),
    )


def resume_points(
    runs: DataFrame, train_log: DataFrame, train_counts: DataFrame
) -> DataFrame:
    """Find the resume point of each run that stopped at least one logging interval before its step limit.

    `next_epoch` and `next_pos` identify the first row of `assign_batches` after the last saved checkpoint.
    """
    eligible_runs = runs.filter(
        "max_steps > 0 AND logging_steps > 0 AND batch_size > 0 AND grad_accum > 0"
    )
    checkpoint_step = F.zeroifnull(
        round_down("last_step", positive_or_null("save_steps"))
    )
    steps_per_epoch = ceil_div(positive_or_null("n_train"), _effective_batch_size())
    return (
        _with_train_size(eligible_runs, train_counts)
        .join(_get_last_steps(train_log), "run_id")
        .filter("last_step <= max_steps - logging_steps")
        .select(
            "run_id",
            "last_step",
            checkpoint_step.alias("checkpoint_step"),
            (F.col("max_steps") - checkpoint_step).alias("steps_left"),
            int_div(checkpoint_step, steps_per_epoch).alias("next_epoch"),
            (checkpoint_step % steps_per_epoch * _effective_batch_size()).alias(
                "next_pos"
            ),
        )
    )


def best_checkpoint(eval_points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's lowest-loss checkpoint (earliest on ties) and its last evaluated checkpoint."""
    return (
        _join_run_settings(
            eval_points.filter(F.isnotnull("eval_loss")), runs, "save_steps"
        )
        .filter(is_multiple("step", "save_steps"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_checkpoints"),
            F.min_by("step", F.struct("eval_loss", "step")).alias("best_step"),
            F.min("eval_loss").alias("best_loss"),
            F.max("step").alias("last_step"),
            F.max_by("eval_loss", "step").alias("last_loss"),
        )
    )


def with_final_loss(runs: DataFrame, eval_points: DataFrame) -> DataFrame:
    """Add `final_loss` from each run's last evaluation, dropping runs where it is missing."""
    final_losses = eval_points.groupBy("run_id").agg(
        F.max_by("eval_loss", "step").alias("final_loss")
    )
    return runs.join(final_losses.filter(F.isnotnull("final_loss")), "run_id")


def settings_leaderboard(runs: DataFrame, eval_points: DataFrame) -> DataFrame:
    """Rank the combinations of base model, LoRA rank and learning rate by best final loss within each dataset.

    Equal losses share a rank. A search over continuous learning rates yields one combination per run, so ranks
    come from a cumulative count over the distinct losses rather than a single-task ranking window.
    """
    config_stats = materialize_for_reuse(
        with_final_loss(runs.filter(F.isnotnull("dataset")), eval_points)
        .groupBy("dataset", "base_model", "lora_r", "peak_lr")
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("final_loss").alias("mean_loss"),
            F.min("final_loss").alias("best_loss"),
            F.min_by("run_id", F.struct("final_loss", "run_id")).alias("best_run_id"),
        )
    )
    loss_counts = (
        config_stats.groupBy("dataset", "best_loss")
        .count()
        .withColumn("order", to_sortable_int("best_loss"))
    )
    ranks = with_offset(
        loss_counts, "dataset", ["order", "best_loss"], F.col("count"), "n_better"
    ).selectExpr("dataset", "best_loss", "n_better + 1 AS place")
    return lookup_join(
        config_stats, ranks, ["dataset", "best_loss"], salt_by="best_run_id"
    ).select(*config_stats.columns, "place")


def training_run_report(
    runs: DataFrame,
    train_points: DataFrame,
    eval_points: DataFrame,
    train_counts: DataFrame,
) -> DataFrame:
    """Summarise loss, accuracy, eval loss trend, gradient clipping, throughput and epochs completed per run."""
    train_summary = (
        _join_run_settings(train_points, runs, "max_grad_norm")
        .groupBy("run_id")
        .agg(
            F.max("step").alias("last_step"),
            first_by("loss", "step").alias("first_loss"),
            last_by("loss", "step").alias("final_loss"),
            last_by("accuracy", "step").alias("final_accuracy"),
            _clipped_fraction(F.col("grad_norm")),
        )
    )
    eval_summary = (
        with_previous(
            eval_points.select(*POINT_KEY, "eval_loss").dropna(),
            "run_id",
            "step",
            "eval_loss",
        )
        .groupBy("run_id")
        .agg(
            F.max_by("eval_loss", "step").alias("final_eval_loss"),
            F.expr("bool_and(eval_loss < previous.eval_loss) AS eval_falling"),
        )
    )
    samples_seen = F.col("last_step") * _effective_batch_size()
    return (
        _with_train_size(runs, train_counts)
        .join(train_summary, "run_id", "left")
        .join(eval_summary, "run_id", "left")
        .select(
            "run_id",
            "last_step",
            "first_loss",
            "final_loss",
            "final_accuracy",
            "final_eval_loss",
            "eval_falling",
            "clipped_share",
            safe_divide(samples_seen, "runtime_s").alias("samples_per_s"),
            safe_divide(samples_seen, "n_train").alias("epochs_done"),
        )
    )


def _join_run_settings(
    points: DataFrame, runs: DataFrame, *setting_cols: str
) -> DataFrame:
    return lookup_join(
        points, runs.select("run_id", *setting_cols), "run_id", salt_by="step"
    )


def _with_train_size(runs: DataFrame, train_counts: DataFrame) -> DataFrame:
    return lookup_join(
        runs, train_counts, "dataset", salt_by="run_id", how="left"
    ).fillna({"n_train": 0})


def _get_last_steps(train_log: DataFrame) -> DataFrame:
    return train_log.groupBy("run_id").agg(F.max("step").alias("last_step"))


def _effective_batch_size() -> Column:
    return F.col("batch_size").cast("long") * F.col("grad_accum")


def _clipped_fraction(norm: Column) -> Column:
    return safe_divide(F.count_if(norm > F.col("max_grad_norm")), F.count(norm)).alias(
        "clipped_share"
    )
