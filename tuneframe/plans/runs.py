"""Queries over the logs, settings and console output of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneframe.jobs import reporting
from tuneframe.jobs.incremental import MetricStore, build_backfill_filters
from tuneframe.operators import console, forecasting, logs, runs
from tuneframe.operators.channels import count_train_examples
from tuneframe.plans import inputs
from tuneframe.sources.scratch import create_session_folder
from tuneframe.sources.tables import read_table


def training_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a per-run report of loss, accuracy, generalisation, gradient clipping, throughput and data coverage."""
    lines = inputs.lines(spark, sf_dir)
    output_dir = create_session_folder(spark, "report")
    return reporting.write_run_report(
        inputs.runs(spark, sf_dir), *_read_raw_logs(spark, sf_dir), lines, output_dir
    )


def merge_train_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the metrics table from the train and eval logs in two incremental loads."""
    train_log, eval_log = _read_raw_logs(spark, sf_dir)
    store = MetricStore(spark, create_session_folder(spark, "metrics"))
    for period_filter in build_backfill_filters(train_log, "logged_at", n_loads=2):
        store.load(train_log.filter(period_filter), eval_log.filter(period_filter))
    return store.metrics()


def rollup_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each run's training log to one row per ten steps."""
    return logs.rollup_log(inputs.train_points(spark, sf_dir))


def metric_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each run's loss and accuracy trends for training and evaluation."""
    train_metrics = logs.unpivot_metrics(
        inputs.train_points(spark, sf_dir), ["loss", "accuracy"]
    )
    eval_metrics = logs.unpivot_metrics(
        inputs.eval_points(spark, sf_dir), logs.EVAL_METRICS
    )
    return logs.metric_trend(train_metrics).unionByName(logs.metric_trend(eval_metrics))


def overfit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each evaluation to the preceding training point and flag signs of overfitting."""
    return logs.overfit_report(
        inputs.train_points(spark, sf_dir), inputs.eval_points(spark, sf_dir)
    )


def early_stop_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each run's early stopping point and the steps saved, for a patience of 1, 2 or 3 evaluations."""
    return logs.early_stop_points(inputs.eval_points(spark, sf_dir))


def smooth_loss_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's training loss with its exponential moving average."""
    return logs.smooth_loss_curves(inputs.train_points(spark, sf_dir))


def log_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the step ranges where a run's expected train or eval log entries are missing."""
    return logs.log_gaps(*_read_raw_logs(spark, sf_dir), inputs.runs(spark, sf_dir))


def lr_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each logged learning rate with the run's configured schedule."""
    return runs.lr_audit(inputs.train_points(spark, sf_dir), inputs.runs(spark, sf_dir))


def grad_norm_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each run's gradients stayed stable, and how often they were clipped."""
    return runs.grad_norm_audit(
        read_table(spark, sf_dir, "train_points"), inputs.runs(spark, sf_dir)
    )


def grad_norm_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute gradient norm quantiles per base model and adapter rank, to help choose a clipping threshold."""
    return runs.grad_norm_quantiles(
        inputs.train_points(spark, sf_dir), inputs.runs(spark, sf_dir)
    )


def throughput_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each run's throughput in steps and samples per second."""
    return runs.throughput_report(
        read_table(spark, sf_dir, "train_points"), inputs.runs(spark, sf_dir)
    )


def epoch_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's planned coverage of its dataset."""
    return runs.epoch_coverage(
        inputs.runs(spark, sf_dir), count_train_examples(inputs.lines(spark, sf_dir))
    )


def resume_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the checkpoint and data offset to resume from for each incomplete run."""
    dataset_sizes = count_train_examples(inputs.lines(spark, sf_dir))
    return runs.resume_points(
        inputs.runs(spark, sf_dir),
        read_table(spark, sf_dir, "train_points"),
        dataset_sizes,
    )


def best_checkpoint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's saved checkpoint with the lowest evaluation loss, along with its last checkpoint."""
    return runs.best_checkpoint(
        inputs.eval_points(spark, sf_dir), inputs.runs(spark, sf_dir)
    )


def settings_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank combinations of base model, adapter rank and learning rate by final loss, per dataset."""
    return runs.settings_leaderboard(
        inputs.runs(spark, sf_dir), inputs.eval_points(spark, sf_dir)
    )


def forecast_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a learning curve to each run and forecast its loss at twice the step count."""
    return forecasting.forecast_loss(inputs.train_points(spark, sf_dir))


def predict_loss_from_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run's final loss with the loss predicted from its hyperparameters, holding out 20% of runs."""
    eval_log = read_table(spark, sf_dir, "eval_points")
    model_path = create_session_folder(spark, "predictor")
    return reporting.train_loss_predictor(
        inputs.runs(spark, sf_dir), eval_log, model_path
    )


def parse_console_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse metrics from the console output of training jobs."""
    return console.parse_console_metrics(inputs.console_lines(spark, sf_dir))


def console_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse warnings and errors from the console output of training jobs, reassembling multiline tracebacks."""
    return console.parse_console_errors(inputs.console_lines(spark, sf_dir))


def _read_raw_logs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "train_points"), read_table(
        spark, sf_dir, "eval_points"
    )
