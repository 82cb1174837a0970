"""Streaming jobs that monitor training runs from logs and scores that may be late, duplicated or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tuneframe.functions.numeric import finite_or_null, is_finite, safe_divide, round_up
from tuneframe.operators import logs
from tuneframe.operators.checkpoints import CHECKPOINT_KEY, filter_valid_scores
from tuneframe.operators.distribution import lookup_join
from tuneframe.operators.logs import POINT_KEY
from tuneframe.operators.scoring import token_weighted_metrics
from tuneframe.sources.scratch import stage
from tuneframe.sources.stored_table import StoredTable
from tuneframe.streaming.base import StreamingJob, deduplicate_within_batches

CURVE_INTERVAL_STEPS = 100


class RunStatus(StreamingJob):
    """Maintains one row per run with its latest step and loss, its progress, and whether it has ever diverged."""

    def start(self, train_log: DataFrame, runs: DataFrame) -> StreamingQuery:
        """Start the query on a stream of training log entries. `runs` is a static DataFrame of run settings."""
        is_diverged = ~is_finite("loss") | ~is_finite("grad_norm")
        latest_df = train_log.groupBy("run_id").agg(
            F.max_by("step", "entry_id").alias("step"),
            F.max_by("logged_at", "entry_id").alias("logged_at"),
            F.max_by(finite_or_null("loss"), "entry_id").alias("loss"),
            F.bool_or(F.coalesce(is_diverged, F.lit(False))).alias("diverged"),
        )
        joined_df = latest_df.join(runs.select("run_id", "max_steps"), "run_id", "left")
        status_df = joined_df.withColumn(
            "progress", safe_divide("step", "max_steps")
        ).drop("max_steps")
        return self._start_upserting(status_df, self._table())

    def status(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> StoredTable:
        schema = "run_id BIGINT, step BIGINT, logged_at TIMESTAMP_NTZ, loss DOUBLE, progress DOUBLE, diverged BOOLEAN"
        return self._stored_table("status", schema, "run_id")


class TrainingCurves(StreamingJob):
    """Maintains one training curve point per run and 100-step interval.

    When a step is logged again, its old value cannot be retracted from the mean alone, so each stored row also
    holds the latest entry for each of its steps (at most 100). A micro-batch recomputes only the affected rows.
    """

    _KEY = ["run_id", "end_step"]
    _ENTRY = ["step", "entry_id", "loss", "accuracy", "grad_norm"]

    def start(self, train_log: DataFrame) -> StreamingQuery:
        """Start the query on a stream of training log entries."""
        entries_df = train_log.select(
            "run_id",
            round_up("step", CURVE_INTERVAL_STEPS).alias("end_step"),
            *self._ENTRY,
        )
        return self._start(
            entries_df, lambda batch_df, _: self._add_entries(batch_df), "append"
        )

    def curves(self) -> DataFrame:
        return self._table().read().drop("entries")

    def _add_entries(self, entries_df: DataFrame) -> None:
        existing_df = (
            self._table()
            .read_for(entries_df.select(*self._KEY))
            .select(*self._KEY, F.inline("entries"))
        )
        # Compute derived columns after the shuffle. An entry with a null ID belongs to no interval.
        end_step = F.when(
            F.isnotnull("entry_id"), round_up("step", CURVE_INTERVAL_STEPS)
        )
        updates_df = (
            logs.get_latest_points(existing_df.unionByName(entries_df).drop("end_step"))
            .groupBy("run_id", end_step.alias("end_step"))
            .agg(
                F.avg("loss").alias("loss"),
                F.avg("accuracy").alias("accuracy"),
                F.collect_list(F.struct(*self._ENTRY)).alias("entries"),
            )
            .withColumns(
                {
                    "n_points": F.size("entries"),
                    "max_norm": F.array_max("entries.grad_norm"),
                }
            )
        )
        self._table().append(updates_df)

    def _table(self) -> StoredTable:
        schema = (
            "run_id BIGINT, end_step BIGINT, n_points BIGINT, loss DOUBLE, accuracy DOUBLE, max_norm DOUBLE, "
            "entries ARRAY<STRUCT<step BIGINT, entry_id BIGINT, loss DOUBLE, accuracy DOUBLE, grad_norm DOUBLE>>"
        )
        return self._stored_table("curves", schema, self._KEY)


class OverfitAlerts(StreamingJob):
    """Maintains alerts for steps where evaluation loss rose while training loss fell.

    A stateful aggregation matches the two logs by step, and the evaluated steps are upserted into a table. A late
    entry can create, update or retract later alerts, so each run is recomputed from its earliest step in the batch.
    """

    def start(self, train_log: DataFrame, eval_log: DataFrame) -> StreamingQuery:
        """Start the query on the training and evaluation log streams."""
        evaluated_df = (
            logs.latest_of_each_log(logs.union_logs(train_log, eval_log))
            .filter("train_entry IS NOT NULL AND eval_entry IS NOT NULL")
            .select(
                *POINT_KEY,
                finite_or_null("loss").alias("loss"),
                finite_or_null("eval_loss").alias("eval_loss"),
            )
        )
        return self._start(
            evaluated_df,
            lambda updates_df, _: self._refresh_alerts(stage(updates_df)),
            "update",
        )

    def alerts(self) -> DataFrame:
        return self._verdicts().read().filter(F.isnotnull("previous_step"))

    def _refresh_alerts(self, updates_df: DataFrame) -> None:
        schema = "run_id BIGINT, step BIGINT, loss DOUBLE, eval_loss DOUBLE"
        steps_table = self._stored_table("evaluated_steps", schema, POINT_KEY)
        steps_table.append(updates_df)

        earliest_df = updates_df.groupBy("run_id").agg(F.min("step").alias("earliest"))
        steps_df = lookup_join(
            steps_table.read_for(updates_df.select("run_id")),
            earliest_df,
            "run_id",
            salt_by="step",
        )
        latest_aggs = (
            F.max_by(name, "step").alias(name)
            for name in steps_df.columns
            if name != "run_id"
        )
        previous_step_df = (
            steps_df.filter("step < earliest")
            .dropna()
            .groupBy("run_id")
            .agg(*latest_aggs)
        )
        alert_input_df = stage(
            steps_df.filter("step >= earliest").unionByName(previous_step_df)
        )
        affected_keys_df = alert_input_df.filter("step >= earliest").select(*POINT_KEY)
        self._verdicts().append(
            affected_keys_df.join(
                logs.overfit_alerts(alert_input_df), POINT_KEY, "left"
            )
        )

    def _verdicts(self) -> StoredTable:
        """Return the alerts table, one row per evaluated step. Nulls mean no alert and retract any earlier one."""
        schema = "run_id BIGINT, step BIGINT, previous_step BIGINT, eval_change DOUBLE, train_change DOUBLE"
        return self._stored_table("alerts", schema, POINT_KEY)


class CheckpointMetrics(StreamingJob):
    """Maintains each checkpoint's token-weighted loss and accuracy while its examples are still being scored."""

    def start(self, scores: DataFrame) -> StreamingQuery:
        """Start the query on a stream of per-example scores."""
        metrics_df = (
            filter_valid_scores(deduplicate_within_batches(scores))
            .groupBy(*CHECKPOINT_KEY)
            .agg(*token_weighted_metrics(), F.max("scored_at").alias("last_scored_at"))
        )
        return self._start_upserting(metrics_df, self._table())

    def metrics(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> StoredTable:
        schema = (
            "run_id BIGINT, step BIGINT, n_examples BIGINT, n_targets BIGINT, loss DOUBLE, "
            "mean_token_accuracy DOUBLE, last_scored_at TIMESTAMP_NTZ"
        )
        return self._stored_table("metrics", schema, CHECKPOINT_KEY)
