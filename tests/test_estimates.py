"""Tests for estimation, curve-fitting and smoothing queries against exact or brute-force reference values."""

import json
import math
import random
import statistics
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from tuneframe.jobs.reporting import train_loss_predictor
from tuneframe.plans.runs import predict_loss_from_settings


def assert_quantiles(values, estimates, rank_error):
    values = sorted(values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= math.ceil(
            (quantile + rank_error) * len(values)
        )
        assert bisect_right(values, estimate) >= math.floor(
            (quantile - rank_error) * len(values)
        )


def bootstrap_std_error(nll, target_counts, n_resamples=20_000):
    weights = np.random.default_rng(0).multinomial(
        len(nll), np.full(len(nll), 1 / len(nll)), n_resamples
    )
    return np.std((weights @ nll) / (weights @ target_counts))


def min_rmse(steps, losses):
    x = steps ** -np.linspace(0.05, 2, 2000)[:, None]
    x = x - x.mean(axis=1, keepdims=True)
    y = losses - losses.mean()
    return math.sqrt(
        max(0.0, (y @ y - ((x @ y) ** 2 / (x * x).sum(axis=1)).max()) / len(y))
    )


def assert_best_fits(fits, curves):
    assert sorted(fit.run_id for fit in fits) == sorted(
        run_id for run_id, curve in curves.items() if len(curve) >= 10
    )
    for fit in fits:
        steps, losses = np.array(curves[fit.run_id]).T
        rmse = math.sqrt(
            np.mean((fit.floor_loss + fit.amplitude * steps**-fit.decay - losses) ** 2)
        )
        assert (fit.n_points, fit.forecast_step) == (len(steps), 2 * steps.max())
        assert 0.05 <= fit.decay <= 2
        assert fit.rmse == pytest.approx(rmse, abs=1e-6)
        assert fit.rmse <= 1.02 * min_rmse(steps, losses) + 1e-4
        assert fit.forecast == pytest.approx(
            fit.floor_loss + fit.amplitude * fit.forecast_step**-fit.decay
        )


def expected_ema_rows(run_id, curve, decay=0.9):
    ema = 0.0
    for i, (step, loss) in enumerate(curve, start=1):
        ema = decay * ema + (1 - decay) * loss
        yield run_id, step, loss, ema / (1 - decay**i)


def relative_absolute_error(rows):
    median = statistics.median(row.actual for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    return sum(abs(row.actual - row.predicted) for row in held_out) / sum(
        abs(row.actual - median) for row in held_out
    )


def test_loss_predictor_beats_median_baseline_on_recorded_runs(spark, data_folder):
    rows = predict_loss_from_settings(spark, f"{data_folder}/sf0.1").collect()
    assert relative_absolute_error(rows) < 0.7
