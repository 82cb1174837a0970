"""Analyze metric curves in the training and evaluation logs of many runs.

Logs contain duplicates, and a resumed run logs steps again. `get_latest_points` deduplicates them once, and the other
operators take its output. Logs can be skewed towards one run, so no operator sorts a whole run in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneframe.functions.numeric import (
    finite_or_null,
    int_div,
    is_multiple,
    last_by,
    positive_or_null,
    round_up,
)
from tuneframe.operators.distribution import (
    lookup_join,
    materialize_for_reuse,
    get_shuffle_partitions,
)
from tuneframe.operators.running import (
    ID_LEVELS,
    running_last,
    running_min,
    running_sum,
    with_position,
    with_previous,
    with_running_aggregates,
)
from tuneframe.settings import EVAL, TRAIN, require_positive
from tuneframe.sources.scratch import stage

POINT_KEY = ["run_id", "step"]
TRAIN_METRICS = ["loss", "accuracy", "learning_rate", "grad_norm"]
EVAL_METRICS = ["eval_loss", "eval_accuracy"]
_COMPARED_METRICS = [*EVAL_METRICS, "loss", "accuracy"]

# The EMA is computed in blocks over which a weight decays to 1e-100. After four blocks it underflows a double.
_FADE_PER_BLOCK, _BLOCKS_REACHED = 1e-100, 4


def get_latest_entries(log: DataFrame) -> DataFrame:
    """Deduplicate by run and step, keeping the entry with the highest `entry_id` unchanged."""
    value_columns = (name for name in log.columns if name not in POINT_KEY)
    return log.groupBy(*POINT_KEY).agg(
        *(F.max_by(name, "entry_id").alias(name) for name in value_columns)
    )


def get_latest_points(log: DataFrame) -> DataFrame:
    """Deduplicate with `get_latest_entries` and replace NaN and infinite metrics with null."""
    return get_latest_entries(log).withColumns(
        {name: finite_or_null(name) for name, dtype in log.dtypes if dtype == "double"}
    )


def union_logs(train_log: DataFrame, eval_log: DataFrame) -> DataFrame:
    """Union the train and eval logs, keeping their entry ids in `train_entry` and `eval_entry`."""
    train = train_log.select(
        *POINT_KEY, F.col("entry_id").alias("train_entry"), *TRAIN_METRICS
    )
    evals = eval_log.select(
        *POINT_KEY, F.col("entry_id").alias("eval_entry"), *EVAL_METRICS
    )
    return train.unionByName(evals, allowMissingColumns=True)


def latest_of_each_log(entries: DataFrame) -> DataFrame:
    """Reduce the unioned logs to one row per run and step, with the latest entry from each log."""
    metrics_by_id_col = {"train_entry": TRAIN_METRICS, "eval_entry": EVAL_METRICS}
    latest = (
        F.max_by(name, id_col).alias(name)
        for id_col, metrics in metrics_by_id_col.items()
        for name in [id_col, *metrics]
    )
    return entries.groupBy(*POINT_KEY).agg(*latest)


def rollup_log(points: DataFrame, interval: int = 10) -> DataFrame:
    """Return the mean loss, mean accuracy and last learning rate per run and step interval, keyed by `end_step`."""
    require_positive(every=interval)
    return points.groupBy("run_id", round_up("step", interval).alias("end_step")).agg(
        F.count("*").alias("n_points"),
        F.avg("loss").alias("loss"),
        F.avg("accuracy").alias("accuracy"),
        last_by("learning_rate", "step").alias("learning_rate"),
    )


def unpivot_metrics(points: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the metrics to long format (`run_id, step, metric, value`), dropping nulls.

    The points are repartitioned for `metric_trend` before they are exploded. Spark preserves that partitioning
    through `inline`, but not through `unpivot` or a union, so compute the trend of each log separately.
    """
    # Without an explicit count, Spark would coalesce partitions by size, ignoring that each row is then exploded.
    partitioned = points.repartition(
        get_shuffle_partitions(points), "run_id", _step_bucket()
    )
    pairs = F.array(
        *(
            F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"))
            for name in metrics
        )
    )
    return partitioned.select(*POINT_KEY, F.inline(pairs)).filter(F.isnotnull("value"))


def metric_trend(values: DataFrame) -> DataFrame:
    """Summarize each run and metric: first, middle and last value, the slope of each half, and monotonicity."""
    curve_key = ["run_id", "metric"]
    first_half_step = F.expr("IF(pos <= (n - 1) div 2, step, NULL)")
    summary = (
        _with_curve_position(values)
        .groupBy(*curve_key)
        .agg(
            F.count("*").alias("n_points"),
            F.min_by("value", "step").alias("start_value"),
            F.max_by("value", first_half_step).alias("middle_value"),
            F.max_by("value", "step").alias("end_value"),
            (F.max(first_half_step) - F.min("step")).alias("early_steps"),
            (F.max("step") - F.max(first_half_step)).alias("late_steps"),
            F.expr(
                "count_if(value > previous) = 0 OR count_if(value < previous) = 0 AS monotone"
            ),
        )
    )
    return summary.selectExpr(
        *curve_key,
        "n_points",
        "start_value",
        "middle_value",
        "end_value",
        "end_value - start_value AS change",
        "try_divide(middle_value - start_value, early_steps) AS early_slope",
        "try_divide(end_value - middle_value, late_steps) AS late_slope",
        "monotone",
    )


def overfit_report(train: DataFrame, evals: DataFrame) -> DataFrame:
    """Join each evaluation to the latest train loss at or before it, and flag where the two curves diverge.

    `loss_flag`: since the previous evaluation, eval loss rose while train loss fell. `accuracy_flag`: eval
    accuracy did not rise while train accuracy did.
    """
    bucket_matches = stage(_asof_join_within_buckets(train, evals))
    boundary_rows = bucket_matches.filter("is_last OR NOT is_settled")
    last_train_point = running_last(
        "train", "train_step", ["loss", "accuracy"], where=F.isnotnull("train_step")
    )
    matched = materialize_for_reuse(
        with_running_aggregates(boundary_rows, "run_id", "step", last_train_point)
        .filter("is_eval")
        .withColumn("train", F.coalesce(last_train_point.value, "train"))
        .select(*POINT_KEY, *EVAL_METRICS, "train.*", "is_settled")
    )
    cross_bucket = with_previous(matched, "run_id", "step", _COMPARED_METRICS).filter(
        "NOT is_settled"
    )
    within_bucket = bucket_matches.filter("is_settled").select(cross_bucket.columns)
    return within_bucket.unionByName(cross_bucket).selectExpr(
        *POINT_KEY,
        "eval_loss",
        "train_step",
        "loss AS train_loss",
        "eval_loss - loss AS gap",
        "(eval_loss > previous.eval_loss AND loss < previous.loss) IS TRUE AS loss_flag",
        "(eval_accuracy <= previous.eval_accuracy AND accuracy > previous.accuracy) IS TRUE AS accuracy_flag",
    )


def overfit_alerts(metrics: DataFrame) -> DataFrame:
    """Return the steps where `eval_loss` rose while `loss` fell, among the steps of a run that have both."""
    losses = metrics.select(*POINT_KEY, "loss", "eval_loss").dropna()
    return (
        with_previous(losses, "run_id", "step", ["loss", "eval_loss"])
        .filter("eval_loss > previous.eval_loss AND loss < previous.loss")
        .selectExpr(
            *POINT_KEY,
            "previous.step AS previous_step",
            "eval_loss - previous.eval_loss AS eval_change",
            "loss - previous.loss AS train_change",
        )
    )


def early_stop_points(
    evals: DataFrame, patiences: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Find the first step at which each run reaches `patience` consecutive evaluations without a new best loss.

    Points that fail to improve on the same best loss form one streak. Only the first few in a streak can trigger
    early stopping, and each task discards the rest before they are ranked.
    """
    points = evals.select(*POINT_KEY, "eval_loss").dropna()
    patiences = sorted(set(patiences))
    streak_window = Window.partitionBy("run_id", "best").orderBy("step")
    stops = (
        with_running_aggregates(
            points, "run_id", "step", running_min("best", F.col("eval_loss"))
        )
        .filter("eval_loss >= best")
        .withColumn("patience", F.row_number().over(streak_window))
        .filter(F.col("patience") <= patiences[-1])
        .groupBy("run_id", "patience")
        .agg(
            F.min("step").alias("stop_step"),
            F.min_by("best", "step").alias("best_at_stop"),
        )
    )
    runs = points.groupBy("run_id").agg(
        F.max("step").alias("last_step"), F.min("eval_loss").alias("best_overall")
    )
    return (
        runs.withColumn("patience", F.explode(F.lit(patiences)))
        .join(stops, ["run_id", "patience"], "left")
        .selectExpr(
            "run_id",
            "patience",
            "stop_step",
            "coalesce(last_step - stop_step, 0) AS steps_saved",
            "coalesce(best_at_stop, best_overall) AS best_loss",
        )
    )


def smooth_loss_curves(points: DataFrame, decay: float = 0.9) -> DataFrame:
    """Return each loss with `smoothed`, its bias-corrected exponential moving average (EMA) over the run.

    The recurrence expands to a weighted sum, computed as a running sum within each block of points. Each block's
    total is carried over to the next few blocks, until its weight underflows to zero.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, got {decay!r}")
    block_size = math.ceil(math.log(_FADE_PER_BLOCK, decay))
    block_key = ["run_id", "block"]
    pos, distance = F.col("pos"), F.col("distance")
    decay_to_end = F.pow(decay, block_size - 1 - pos % block_size)
    decay_from_start = F.pow(decay, pos % block_size + 1)

    numbered = materialize_for_reuse(
        with_position(points.select(*POINT_KEY, "loss").dropna(), "run_id", "step")
    )
    terms = numbered.withColumns(
        {
            "block": int_div(pos, block_size),
            "term": (1 - decay) * F.col("loss") * decay_to_end,
        }
    )
    carryover = (
        terms.groupBy(*block_key)
        .agg(F.sum("term").alias("left_behind"))
        .withColumn("distance", F.explode(F.lit(list(range(_BLOCKS_REACHED)))))
        .groupBy("run_id", (F.col("block") + distance + 1).alias("block"))
        .agg(
            F.sum(F.col("left_behind") * F.pow(decay, distance * block_size)).alias(
                "inherited"
            )
        )
    )
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(pos)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ema = (
        F.sum("term").over(running_window) / decay_to_end
        + F.zeroifnull("inherited") * decay_from_start
    )
    smoothed = ema / (1 - F.pow(decay, pos + 1))
    return terms.join(carryover, block_key, "left").select(
        *POINT_KEY, "loss", smoothed.alias("smoothed")
    )


def log_gaps(train_log: DataFrame, eval_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Find ranges of missing steps, based on each run's logging and eval intervals, up to its last step.

    Takes the raw logs. Gaps are detected between existing entries, so the missing steps are never enumerated.
    """
    log_key = ["run_id", "log_name"]
    interval = F.col("every")
    steps = train_log.select(*POINT_KEY, F.lit(TRAIN).alias("log_name")).unionByName(
        eval_log.select(*POINT_KEY, F.lit(EVAL).alias("log_name"))
    )
    intervals = (
        runs.select(
            "run_id",
            positive_or_null("logging_steps").alias(TRAIN),
            positive_or_null("eval_steps").alias(EVAL),
        )
        .unpivot("run_id", [TRAIN, EVAL], "log_name", "every")
        .dropna()
    )
    observed = (
        lookup_join(
            steps.filter(F.col("step") > 0).distinct(),
            intervals,
            log_key,
            salt_by="step",
        )
        .filter(is_multiple("step", interval))
        .select(*log_key, interval, int_div("step", interval).alias("tick"))
    )
    # Add a sentinel one interval past the end, so that a trailing gap is also detected.
    sentinels = (
        steps.groupBy("run_id")
        .agg(F.max("step").alias("last_step"))
        .join(intervals, "run_id")
        .select(*log_key, interval, (int_div("last_step", interval) + 1).alias("tick"))
    )
    tick = F.col("tick")
    previous_tick = F.zeroifnull("previous.tick")
    return (
        with_previous(
            materialize_for_reuse(observed.unionByName(sentinels)), log_key, "tick"
        )
        .filter(tick > previous_tick + 1)
        .select(
            *log_key,
            ((previous_tick + 1) * interval).alias("from_step"),
            ((tick - 1) * interval).alias("to_step"),
            (tick - previous_tick - 1).alias("n_missing"),
        )
    )


def _step_bucket() -> Column:
    """Return the index of the 4,096-step bucket. One task can sort a bucket regardless of the run's length."""
    return F.shiftright("step", ID_LEVELS[0])


def _with_curve_position(values: DataFrame) -> DataFrame:
    """Add the zero-based `pos`, the row count `n` and the `previous` value within each run and metric.

    Only bucket summaries go through `with_running_aggregates`, so values partitioned by bucket are not reshuffled.
    """
    curve_key = ["run_id", "metric"]
    bucket_key = ["run_id", "stretch", "metric"]
    bucketed = values.select(
        *POINT_KEY, "metric", "value", _step_bucket().alias("stretch")
    )
    summaries = (
        bucketed.groupBy(*bucket_key)
        .agg(F.count("*").alias("size"), F.max_by("value", "step").alias("value"))
        # With a nullable id, Spark would filter only one side of each join, and so scan and shuffle the log twice.
        # A null id becomes a null bucket (`stretch`), which `with_running_aggregates` also rejects.
        .withColumn("stretch", F.when(F.isnotnull("run_id"), F.col("stretch")))
        .withColumn(
            "run_id",
            F.coalesce("run_id", F.lit(0).cast(bucketed.schema["run_id"].dataType)),
        )
        # `with_running_aggregates` reads its input twice. Make it reuse this small shuffle, not that of the values.
        .repartition(*bucket_key)
    )
    running_count = running_sum("pos", F.col("size"), total="n")
    previous = running_last("previous", "stretch", "value")
    bucket_offsets = (
        with_running_aggregates(
            summaries, curve_key, "stretch", running_count, previous
        )
        .alias("before")
        .hint("merge")
    )

    window = Window.partitionBy(*bucket_key).orderBy("step")
    numbered = bucketed.withColumns(
        {
            "pos": F.row_number().over(window) - 1,
            "previous": F.lag("value").over(window),
        }
    )
    # Using `=` would make the metric a join key, and Spark would reshuffle the values by it.
    same_metric = F.col("own.metric").between(
        F.col("before.metric"), F.col("before.metric")
    )
    same_bucket = F.expr("own.run_id = before.run_id AND own.stretch = before.stretch")
    return (
        numbered.alias("own")
        .join(bucket_offsets, same_bucket & same_metric, "left")
        .selectExpr(
            *(f"own.{name}" for name in [*curve_key, "step", "value"]),
            "zeroifnull(before.pos) + own.pos AS pos",
            "before.n",
            "coalesce(own.previous, before.previous.value) AS previous",
        )
    )


def _asof_join_within_buckets(train: DataFrame, evals: DataFrame) -> DataFrame:
    """As-of join each evaluation to its train point and the `previous` evaluation within the same step bucket.

    `is_settled` marks evaluations that need nothing from earlier buckets. `is_last` marks rows that later buckets may
    need: a bucket's last evaluation, and its last train point if that comes later. All other train rows are dropped.
    """
    train_rows = train.filter(F.isnotnull("loss")).select(
        *POINT_KEY, F.lit(False).alias("is_eval"), "loss", "accuracy"
    )
    eval_rows = evals.select(*POINT_KEY, F.lit(True).alias("is_eval"), *EVAL_METRICS)
    timeline = train_rows.unionByName(eval_rows, allowMissingColumns=True).withColumn(
        "stretch", _step_bucket()
    )
    window = Window.partitionBy("run_id", "stretch").orderBy("step", "is_eval")
    train_point = F.when(
        ~F.col("is_eval"),
        F.struct(F.col("step").alias("train_step"), "loss", "accuracy"),
    )
    return (
        timeline.withColumn("next_is_eval", F.lead("is_eval").over(window))
        # A train point directly followed by another train point cannot match any evaluation.
        .filter("is_eval OR next_is_eval IS NOT FALSE")
        .withColumn("train", F.last(train_point, ignorenulls=True).over(window))
        .filter("is_eval OR next_is_eval IS NULL")
        .select(*POINT_KEY, "stretch", "is_eval", *EVAL_METRICS, "train.*")
        .withColumn(
            "previous", F.lag(F.struct("step", *_COMPARED_METRICS)).over(window)
        )
        .withColumn("is_last", ~F.lead("is_eval", default=False).over(window))
        .withColumn("is_settled", F.col("is_eval") & F.isnotnull("previous.loss"))
        .drop("stretch")
    )
