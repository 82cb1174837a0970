"""Arithmetic on metrics and counters that may be null, NaN, infinite or zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str | int


def _to_column(value: Operand) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def is_finite(value: Operand) -> Column:
    """Return whether the value is finite, or null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(_to_column(value)) < math.inf


def finite_or_null(value: Operand) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), _to_column(value))


def positive_or_null(value: Operand) -> Column:
    """Replace zero, negative and NaN values with null."""
    value = _to_column(value)
    return F.when(F.nanvl(value, F.lit(0)) > 0, value)


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return _to_column(numerator) / positive_or_null(denominator)


def int_div(numerator: Operand, denominator: Operand) -> Column:
    """Divide using exact integer arithmetic, rounding towards zero."""
    return F.call_function("div", _to_column(numerator), _to_column(denominator))


def round_down(value: Operand, multiple: Operand) -> Column:
    """Round down to the nearest multiple of a positive integer."""
    return _to_column(value) - F.pmod(_to_column(value), _to_column(multiple))


def round_up(value: Operand, multiple: Operand) -> Column:
    """Round up to the nearest multiple of a positive integer."""
    return _to_column(value) + F.pmod(-_to_column(value), _to_column(multiple))


def ceil_div(numerator: Operand, denominator: Operand) -> Column:
    """Divide by a positive integer using exact integer arithmetic, rounding up."""
    return int_div(round_up(numerator, denominator), denominator)


def is_multiple(step: Operand, interval: Operand) -> Column:
    """Return whether `step` is a multiple of `interval`. Always false if the interval is not positive."""
    return F.coalesce(
        F.pmod(_to_column(step), positive_or_null(interval)) == 0, F.lit(False)
    )


def to_sortable_int(value: Operand) -> Column:
    """Map a finite double to a monotonically non-decreasing integer sort key. Only very close doubles collide."""
    magnitude = (F.ln(F.abs(_to_column(value))) - math.log(math.ulp(0.0)) + 1) * 2**40
    return F.coalesce((F.signum(_to_column(value)) * magnitude).cast("long"), F.lit(0))


def quantile_columns(value_col: str) -> list[Column]:
    """Return approximate `p50, p90, p99` aggregates computed from one mergeable sketch.

    Each result is an observed value with a relative rank error of at most 0.0001.
    """
    percentiles = F.percentile_approx(value_col, [0.5, 0.9, 0.99], 10_000)
    return [percentiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]


def first_by(value_col: str, order_col: str) -> Column:
    """Aggregate to the first non-null value, ordered by `order_col`."""
    return F.min_by(value_col, F.when(F.isnotnull(value_col), F.col(order_col)))


def last_by(value_col: str, order_col: str) -> Column:
    """Aggregate to the last non-null value, ordered by `order_col`."""
    return F.max_by(value_col, F.when(F.isnotnull(value_col), F.col(order_col)))
