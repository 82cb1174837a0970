"""Predict a run's final evaluation loss from its hyperparameters, to screen them before paying for the run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneframe.operators.distribution import lookup_join
from tuneframe.sources import storage
from tuneframe.sources.scratch import stage
from tuneframe.sources.tables import create_local_table

# Numeric features, centered so that a typical value is 0. Missing or invalid values are imputed as 0.
_NUMERIC_FEATURES = (
    "ln(peak_lr / 2e-4)",
    "pow(ln(peak_lr / 2e-4), 2)",
    "ln(lora_r / 16)",
    "ln(lora_alpha / 32)",
    "ln(batch_size / 8 * grad_accum)",
    "ln(max_steps / 200)",
    "IF(max_steps > 0, 0, 1)",
    "IF(max_steps > 0, 0, ln(num_epochs))",
    "ln(max_seq_length / 512)",
    "ln(max_grad_norm / 0.3)",
    "IF(lora_dropout BETWEEN 0 AND 1, lora_dropout - 0.05, 0)",
    "IF(warmup_ratio BETWEEN 0 AND 1, warmup_ratio - 0.03, 0)",
)
# Pseudocount per categorical column: each category's effect is shrunk as if it had this many extra zero-effect runs.
_EFFECT_SMOOTHING = {"base_model": 0.5, "scheduler": 0.5, "dataset": 5}

_RIDGE_PENALTY = 0.003
_NUM_PASSES = 2
_REGRESSION_SCHEMA = "intercept DOUBLE, weights ARRAY<DOUBLE>"


class Regression(NamedTuple):
    """Linear regression coefficients: an intercept and one weight per numeric feature."""

    intercept: float
    weights: list[float]

    def prediction(self) -> Column:
        terms = F.zip_with(
            _feature_vector(),
            F.lit(self.weights),
            lambda feature, weight: feature * weight,
        )
        return F.aggregate(
            terms, F.lit(self.intercept), lambda total, term: total + term
        )


@dataclass(frozen=True)
class LossPredictor:
    """Ridge regression on the numeric hyperparameters, plus additive effects for base model, scheduler and dataset.

    These columns can have high cardinality, so their effects are joined from lookup tables. Unseen categories add 0.
    """

    regression: Regression
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, runs: DataFrame) -> LossPredictor:
        """Train on one or more runs with a `final_loss`, backfitting each component to the others' residuals."""
        train_df = runs.withColumns(
            {_effect_column_name(name): F.lit(0.0) for name in _EFFECT_SMOOTHING}
        )
        effects = {}
        residual = F.col("final_loss") - _sum_effects()
        for _ in range(_NUM_PASSES):
            labelled = train_df.select(
                array_to_vector(_feature_vector()).alias("features"),
                residual.alias("label"),
            )
            model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(
                labelled
            )
            regression = Regression(
                model.intercept, model.coefficients.toArray().tolist()
            )
            for name, pseudocount in _EFFECT_SMOOTHING.items():
                partial_residual = (
                    residual
                    - regression.prediction()
                    + F.zeroifnull(_effect_column_name(name))
                )
                smoothed_effect = (
                    F.sum(partial_residual) / (F.count("*") + pseudocount)
                ).alias(_effect_column_name(name))
                effects[name] = stage(
                    train_df.dropna(subset=name).groupBy(name).agg(smoothed_effect)
                )
                train_df = lookup_join(
                    train_df.drop(_effect_column_name(name)),
                    effects[name],
                    name,
                    salt_by="run_id",
                    how="left",
                )
            train_df = stage(train_df)
        return cls(regression, effects)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LossPredictor:
        regression = Regression(
            *spark.read.parquet(storage.child_path(folder, "regression")).first()
        )
        return cls(
            regression,
            {
                name: spark.read.parquet(
                    storage.child_path(folder, _effect_column_name(name))
                )
                for name in _EFFECT_SMOOTHING
            },
        )

    def save(self, folder: str) -> LossPredictor:
        """Save the model as tables and return a copy that reads its effects from them."""
        regression = create_local_table(
            self.effects["dataset"].sparkSession, [self.regression], _REGRESSION_SCHEMA
        )
        storage.save_table(regression, storage.child_path(folder, "regression"))
        paths = {
            name: storage.child_path(folder, _effect_column_name(name))
            for name in self.effects
        }
        return replace(
            self,
            effects={
                name: storage.save_table(self.effects[name], paths[name])
                for name in paths
            },
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add the `predicted` loss to each row of hyperparameters, including ones not seen in training."""
        runs_with_effects = runs
        for name, table in self.effects.items():
            runs_with_effects = lookup_join(
                runs_with_effects, table, name, salt_by="run_id", how="left"
            )
        # Round off floating-point noise that depends on summation order.
        predicted = F.round(self.regression.prediction() + _sum_effects(), 8)
        return runs_with_effects.select(*runs.columns, predicted.alias("predicted"))


def _effect_column_name(name: str) -> str:
    return f"{name}_effect"


def _sum_effects() -> Column:
    return sum(F.zeroifnull(_effect_column_name(name)) for name in _EFFECT_SMOOTHING)


def _feature_vector() -> Column:
    return F.expr(
        f"transform(array({', '.join(_NUMERIC_FEATURES)}), x -> IF(abs(x) < double('inf'), x, 0D))"
    )
