"""Shared job helpers for running Spark actions concurrently and logging the first rows of a report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_LOGGED_ROWS = 20


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def format_rows(report: DataFrame, template: str) -> list[str]:
    """Format up to `MAX_LOGGED_ROWS` rows with the template. Full reports should be written to a table."""
    rows = report.take(MAX_LOGGED_ROWS + 1)
    messages = [template.format(**row.asDict()) for row in rows[:MAX_LOGGED_ROWS]]
    return [*messages, "... and more"] if len(rows) > MAX_LOGGED_ROWS else messages


def log_rows(
    logger: logging.Logger, level: int, report: DataFrame, template: str
) -> None:
    """Log the first rows of a report."""
    if logger.isEnabledFor(level):
        for message in format_rows(report, template):
            logger.log(level, "%s", message)
