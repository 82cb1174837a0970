"""Parse metrics and errors from the console output of training jobs: `entry_id, run_id, logged_at, line`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import finite_or_null
from tuneframe.operators.distribution import materialize_for_reuse
from tuneframe.operators.running import (
    running_last,
    with_position,
    with_running_aggregates,
)

# A trainer prints its metrics as a Python dict of numbers, at the end of a line.
_METRIC_PAIR = r"'\w++': (?:-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?|nan|-?inf)"
_METRICS_LINE = rf"\{{({_METRIC_PAIR}(?:, {_METRIC_PAIR})*+)\}}\z"
_METRIC_PAIR_PARTS = {"names": r"'(\w+)'", "numbers": r": ([^,]+)"}

# A log record starts with "time - logger - level - ".
_RECORD_START = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [^ ]++ - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - "
PROBLEM_LEVELS = ("WARNING", "ERROR", "CRITICAL")


def parse_console_metrics(console: DataFrame) -> DataFrame:
    """Return one row per logged metric value. Lines have no step, so `point` numbers the values per run and metric."""
    metric_lines = (
        console.filter(F.col("line").endswith("}"))
        .select(
            "entry_id",
            "run_id",
            F.explode(F.regexp_extract_all("line", F.lit(_METRICS_LINE), 1)).alias(
                "pairs"
            ),
        )
        .distinct()
    )
    # Reverse the arrays so that `array_position` finds the last occurrence of a duplicate metric name.
    reversed_arrays = {
        name: F.reverse(F.regexp_extract_all("pairs", F.lit(pattern), 1))
        for name, pattern in _METRIC_PAIR_PARTS.items()
    }
    values = (
        metric_lines.withColumns(reversed_arrays)
        .selectExpr("*", "posexplode(names) AS (place, metric)")
        .filter("array_position(names, metric) = place + 1")
        .select(
            "entry_id",
            "run_id",
            "metric",
            finite_or_null(F.expr("try_cast(numbers[place] AS DOUBLE)")).alias("value"),
        )
    )
    numbered = with_position(
        materialize_for_reuse(values), ["run_id", "metric"], "entry_id"
    )
    return numbered.selectExpr(
        "entry_id", "run_id", "metric", "pos + 1 AS point", "value"
    )


def parse_console_errors(
    console: DataFrame, levels: tuple[str, ...] = PROBLEM_LEVELS
) -> DataFrame:
    """Return the log records at the given levels, merging continuation lines into a single `message`.

    A record ends at the next record, metrics line or progress bar in its run. The text of boundary lines that
    are not selected is dropped before the shuffle, since only their positions are needed.
    """
    line, level = F.col("line"), F.col("level")
    matches_level = level.isin(*levels)
    is_boundary = (level != "") | line.startswith("{") | line.contains("%|")
    text = F.when(matches_level, F.regexp_replace(line, _RECORD_START, "")).when(
        ~is_boundary, line
    )
    lines = materialize_for_reuse(
        console.withColumn("level", F.regexp_extract(line, _RECORD_START, 1))
        .withColumns(
            {"wanted": matches_level, "is_boundary": is_boundary, "line": text}
        )
        .distinct()
    )
    last_boundary = running_last(
        "opener", "entry_id", "wanted", where=F.col("is_boundary")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("entry_id", line)))
    return (
        with_running_aggregates(lines, "run_id", "entry_id", last_boundary)
        .filter("IF(is_boundary, wanted, opener.wanted)")
        .groupBy(
            F.expr("IF(is_boundary, entry_id, opener.entry_id) AS first_entry"),
            "run_id",
        )
        .agg(
            F.min_by("logged_at", "entry_id").alias("logged_at"),
            F.min_by(level, "entry_id").alias("level"),
            F.array_join(sorted_lines["line"], "\n").alias("message"),
            F.count("*").alias("n_lines"),
        )
        .withColumnRenamed("first_entry", "entry_id")
    )
