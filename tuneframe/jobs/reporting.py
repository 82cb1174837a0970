"""Reporting and loss prediction jobs based on training run history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import is_multiple
from tuneframe.operators.channels import count_train_examples
from tuneframe.operators.logs import get_latest_points
from tuneframe.operators.loss_predictor import LossPredictor
from tuneframe.operators.runs import training_run_report, with_final_loss
from tuneframe.sources import storage
from tuneframe.sources.scratch import scratch_scope, stage


@scratch_scope()
def write_run_report(
    runs: DataFrame,
    train_log: DataFrame,
    eval_log: DataFrame,
    lines: DataFrame,
    path: str,
) -> DataFrame:
    """Write a results report with one row per run, built from the raw logs and training lines."""
    report = training_run_report(
        runs,
        get_latest_points(train_log),
        get_latest_points(eval_log),
        count_train_examples(lines),
    )
    return storage.save_table(report, path)


def train_loss_predictor(
    runs: DataFrame, eval_log: DataFrame, model_path: str, hold_out_every: int = 5
) -> DataFrame:
    """Fit and save a `LossPredictor`, and return `run_id, held_out, actual, predicted` for evaluation.

    Runs whose ID is a multiple of `hold_out_every` are scored but excluded from training. If the training set
    is empty, no model is saved and `predicted` is null.
    """
    is_held_out = is_multiple("run_id", hold_out_every)
    finished_runs = stage(with_final_loss(runs, get_latest_points(eval_log)))
    train_set = finished_runs.filter(~is_held_out)
    if train_set.isEmpty():
        predictions = finished_runs.withColumn("predicted", F.lit(None).cast("double"))
    else:
        predictions = (
            LossPredictor.fit(train_set).save(model_path).predict(finished_runs)
        )
    return predictions.select(
        "run_id",
        is_held_out.alias("held_out"),
        F.col("final_loss").alias("actual"),
        "predicted",
    )
