"""Forecast each run's loss by fitting a power-law learning curve."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneframe.functions.numeric import safe_divide
from tuneframe.operators.distribution import lookup_join
from tuneframe.sources.scratch import stage

MIN_POINTS = 10
DECAY_RANGE = (0.05, 2.0)
_DECAYS_PER_PASS = 24
_MAX_PASSES = 8
# A fit has converged once no decay between its grid neighbours could lower its RMSE by more than these tolerances.
_RELATIVE_SLACK, _ABSOLUTE_SLACK = 0.01, 5e-5


def forecast_loss(points: DataFrame) -> DataFrame:
    """Fit `loss = floor_loss + amplitude * step^-decay` to each run and extrapolate to twice the last step.

    For a fixed decay the fit is a linear regression, computed with Spark aggregates without collecting a run's rows.
    Each pass is a grid search over decays; only runs that have not converged continue to a finer grid.
    """
    valid_points = stage(
        points.filter((F.col("step") > 0) & F.isnotnull("loss")).select(
            "run_id", "step", "loss"
        )
    )
    search_points = valid_points.withColumns(
        {"low": F.lit(DECAY_RANGE[0]), "high": F.lit(DECAY_RANGE[1])}
    )
    final_fits = []
    for passes_left in reversed(range(_MAX_PASSES)):
        fits = stage(_grid_search_decay(search_points))
        unconverged = fits.filter(~F.col("settled"))
        if not passes_left or unconverged.isEmpty():
            final_fits.append(fits)
            break
        final_fits.append(fits.filter("settled"))
        search_points = lookup_join(
            valid_points,
            unconverged.select("run_id", "low", "high"),
            "run_id",
            salt_by="step",
        )
    return reduce(DataFrame.unionByName, final_fits).selectExpr(
        "run_id",
        "n_points",
        "floor_loss",
        "amplitude",
        "decay",
        "sqrt(mse) AS rmse",
        "2 * last_step AS forecast_step",
        "floor_loss + amplitude * pow(2 * last_step, -decay) AS forecast",
    )


def _grid_search_decay(points: DataFrame) -> DataFrame:
    """Return each run's best fit over evenly spaced decays from `low` to `high`, with its neighbours as new bounds."""
    fractions = [i / (_DECAYS_PER_PASS - 1) for i in range(_DECAYS_PER_PASS)]
    candidates = (
        points.withColumn("log_step", F.ln("step"))
        .withColumn("fraction", F.explode(F.lit(fractions)))
        .withColumn("decay", F.expr("least(low + (high - low) * fraction, high)"))
        .withColumn("x", F.expr("exp(-decay * log_step)"))
    )
    covariance = F.covar_pop("loss", "x")
    amplitude = F.zeroifnull(safe_divide(covariance, F.var_pop("x")))
    fits = candidates.groupBy("run_id", "decay").agg(
        F.count("*").alias("n_points"),
        F.max("step").alias("last_step"),
        amplitude.alias("amplitude"),
        (F.avg("loss") - amplitude * F.avg("x")).alias("floor_loss"),
        F.greatest(F.var_pop("loss") - amplitude * covariance, F.lit(0.0)).alias("mse"),
    )
    grid_window = Window.partitionBy("run_id").orderBy("decay")
    mse = F.col("mse")
    # The MSE is quadratic near its minimum, so it falls below the best grid point by at most an eighth of
    # its increase over the two points on either side. Using a quarter leaves a safety margin.
    mse_lower_bound = F.greatest(
        mse - (F.max(mse).over(grid_window.rowsBetween(-2, 2)) - mse) / 4, F.lit(0.0)
    )
    return (
        fits.filter(F.col("n_points") >= MIN_POINTS)
        .withColumns(
            {
                "low": F.min("decay").over(grid_window.rowsBetween(-1, 1)),
                "high": F.max("decay").over(grid_window.rowsBetween(-1, 1)),
                "settled": F.sqrt(mse)
                <= (1 + _RELATIVE_SLACK) * F.sqrt(mse_lower_bound) + _ABSOLUTE_SLACK,
                "place": F.row_number().over(
                    Window.partitionBy("run_id").orderBy(mse, "decay")
                ),
            }
        )
        .filter(F.col("place") == 1)
    )
