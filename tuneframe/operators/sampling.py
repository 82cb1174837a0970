"""Top-k, temperature and nucleus sampling over a table of scored next tokens: `<group>, token, score`.

A group is one decoding position. After deduplication it has at most one row per token ID, so window
partitions are bounded by the vocabulary size regardless of input skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tuneframe.functions.numeric import is_finite
from tuneframe.functions.seeded import seeded_uniform
from tuneframe.operators.distribution import Columns, names
from tuneframe.settings import MASS_TOLERANCE, GenerationSettings
from tuneframe.sources.tables import create_local_table


def filter_valid_candidates(scores: DataFrame, group: Columns) -> DataFrame:
    """Drop null, NaN and infinite (masked) scores, then deduplicate candidates, keeping the highest score."""
    return (
        scores.filter(is_finite("score"))
        .groupBy(*names(group), "token")
        .agg(F.max("score").alias("score"))
    )


def top_k_candidates(
    candidates: DataFrame, group: Columns, k: int = GenerationSettings.top_k
) -> DataFrame:
    """Return the top `k` candidates per group, including ties, with their `score_rank`."""
    rank = F.rank().over(Window.partitionBy(*names(group)).orderBy(F.desc("score")))
    top_candidates = candidates.withColumn("score_rank", rank).filter(
        F.col("score_rank") <= k
    )
    return top_candidates.withColumn("score_rank", F.col("score_rank").cast("long"))


def nucleus_filter(
    candidates: DataFrame,
    group: Columns,
    temperature: float = GenerationSettings.temperature,
    top_p: float = GenerationSettings.top_p,
) -> DataFrame:
    """Keep each group's smallest set of top candidates whose mass reaches `top_p`, with `probability` renormalised.

    Ties are broken by ascending token ID, so the cutoff may fall between equal scores.
    """
    group = names(group)
    return _renormalise(
        _with_cumulative_mass(candidates, group, temperature).filter(
            _in_nucleus(top_p)
        ),
        group,
    )


def sampling_distribution(
    candidates: DataFrame, group: Columns, settings: GenerationSettings
) -> DataFrame:
    """Compute the sampling distribution after applying top-k, temperature and top-p.

    Each candidate maps to the subinterval of [0, 1) that starts at `mass_before` and has length `probability`.
    """
    top_candidates = top_k_candidates(candidates, group, settings.top_k)
    nucleus = nucleus_filter(
        top_candidates, group, settings.temperature, settings.top_p
    )
    return nucleus.withColumn(
        "mass_before", _exclusive_cumsum("probability", names(group))
    )


def sample_candidates(
    candidates: DataFrame,
    group: Columns,
    settings: GenerationSettings = GenerationSettings(),
) -> DataFrame:
    """Sample one `token` per group, with its `probability` and `n_kept`, the candidate count after filtering."""
    group = names(group)
    candidate = F.struct("mass_before", "token", "probability")
    is_at_or_below_draw = F.col("mass_before") <= seeded_uniform(settings.seed, group)
    return (
        sampling_distribution(candidates, group, settings)
        .groupBy(*group)
        .agg(
            F.count("*").alias("n_kept"),
            F.max(F.when(is_at_or_below_draw, candidate)).alias("drawn"),
        )
        .select(*group, "n_kept", "drawn.token", "drawn.probability")
    )


def sampling_settings_sweep(
    candidates: DataFrame,
    group: Columns,
    temperatures: Sequence[float],
    top_ps: Sequence[float],
    top_k: int = GenerationSettings.top_k,
) -> DataFrame:
    """Compute the mean nucleus size, top probability and entropy (nats) for each temperature and top-p pair.

    All settings share one shuffle because they only subdivide groups that are already co-located.
    """
    group = names(group)
    setting_cols = ["temperature", "top_p"]
    p = F.col("probability")
    temperatures, top_ps = (
        sorted({float(value) for value in values}) for values in (temperatures, top_ps)
    )
    candidates_by_temperature = top_k_candidates(candidates, group, top_k).withColumn(
        "temperature", F.explode(F.lit(temperatures))
    )
    nuclei = (
        _with_cumulative_mass(
            candidates_by_temperature, [*group, "temperature"], F.col("temperature")
        )
        .withColumn("top_p", F.explode(F.lit(top_ps)))
        .filter(_in_nucleus(F.col("top_p")))
    )
    nucleus_stats = (
        _renormalise(nuclei, [*group, *setting_cols])
        .groupBy(*group, *setting_cols)
        .agg(
            F.count("*").alias("kept"),
            F.max(p).alias("top"),
            F.sum(p * F.ln(1 / p)).alias("entropy"),
        )
    )
    grid = create_local_table(
        candidates.sparkSession,
        product(temperatures, top_ps),
        "temperature DOUBLE, top_p DOUBLE",
    )
    return (
        nucleus_stats.unionByName(grid, allowMissingColumns=True)
        .groupBy(*setting_cols)
        .agg(
            F.count("kept").alias("n_groups"),
            F.avg("kept").alias("mean_kept"),
            F.avg("top").alias("mean_top_probability"),
            F.avg("entropy").alias("mean_entropy"),
        )
    )


def _score_desc_window(group: list[str]) -> WindowSpec:
    return Window.partitionBy(*group).orderBy(F.desc("score"), "token")


def _full_group_window(group: list[str]) -> WindowSpec:
    """Return a window over the whole group, ordered so that floating-point sums are deterministic."""
    return _score_desc_window(group).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _exclusive_cumsum(column: str, group: list[str]) -> Column:
    preceding_window = _score_desc_window(group).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0.0))


def _with_cumulative_mass(
    candidates: DataFrame, group: list[str], temperature: Column | float
) -> DataFrame:
    # Subtract the maximum score to keep the exponential from overflowing.
    weight = F.exp(
        (F.col("score") - F.max("score").over(_full_group_window(group))) / temperature
    )
    mass_before = _exclusive_cumsum("_weight", group) / F.sum("_weight").over(
        _full_group_window(group)
    )
    return candidates.withColumn("_weight", weight).withColumn("_mass", mass_before)


def _in_nucleus(top_p: Column | float) -> Column:
    return (F.col("_mass") == 0) | (F.col("_mass") < top_p - MASS_TOLERANCE)


def _renormalise(nucleus: DataFrame, group: list[str]) -> DataFrame:
    probability = F.col("_weight") / F.sum("_weight").over(_full_group_window(group))
    return nucleus.withColumn("probability", probability).drop("_weight", "_mass")
