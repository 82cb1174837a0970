"""Scoring and generation with a next-token model stored as a table of logits."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tuneframe.models.slot_sampler import PROMPTS_PER_DRAW, SlotSampler
from tuneframe.models.tokenizers import VOCABULARY_SIZE, Tokenizer
from tuneframe.operators.distribution import Columns, lookup_join, names
from tuneframe.operators.generation import generate_ids
from tuneframe.operators.sampling import sampling_distribution, filter_valid_candidates
from tuneframe.operators.tokens import next_token_pairs
from tuneframe.settings import GenerationSettings

SLOT_COLUMN = "context_slot"
MAX_BROADCAST_WEIGHTS = 10_000_000


@dataclass(frozen=True)
class TableModel:
    """Logits stored as `context_slot, token, score` rows, where the slot is the previous token ID modulo `n_slots`."""

    weights: DataFrame
    n_slots: int = 128
    vocabulary_size: int = VOCABULARY_SIZE

    def candidates(self) -> DataFrame:
        """Return the deduplicated finite scores within the model's shape: at most `n_slots * vocabulary_size` rows."""
        in_bounds = F.col(SLOT_COLUMN).between(0, self.n_slots - 1) & F.col(
            "token"
        ).between(0, self.vocabulary_size - 1)
        return filter_valid_candidates(self.weights.filter(in_bounds), SLOT_COLUMN)

    def require_broadcastable(self) -> None:
        """Raise `ValueError` if the model's shape allows more weights than can safely be broadcast."""
        if self.n_slots * self.vocabulary_size > MAX_BROADCAST_WEIGHTS:
            raise ValueError(
                f"a model of more than {MAX_BROADCAST_WEIGHTS} weights needs a factory of its own"
            )


def score_with_table(encoded: DataFrame, key: Columns, model: TableModel) -> DataFrame:
    """Compute `n_targets, nll_sum, n_correct` per example. Tokens missing from the table have a logit of 0.

    If the model is small enough to broadcast, each example's token pairs are aggregated map-side, so only
    one row per example is shuffled.
    """
    key, candidates = names(key), model.candidates()
    pairs = next_token_pairs(encoded, key).withColumn(
        SLOT_COLUMN, F.pmod("previous", F.lit(model.n_slots))
    )
    scored = lookup_join(
        lookup_join(pairs, candidates, [SLOT_COLUMN, "token"], key, "left"),
        _summarise_slots(model),
        SLOT_COLUMN,
        key,
        "left",
    )
    nll = F.coalesce(
        "log_normaliser", F.lit(math.log(model.vocabulary_size))
    ) - F.zeroifnull("score")
    return scored.groupBy(*key).agg(
        F.count("token").alias("n_targets"),
        F.sum(F.when(F.isnotnull("token"), nll).otherwise(0.0)).alias("nll_sum"),
        F.count_if(F.col("token") == F.zeroifnull("predicted")).alias("n_correct"),
    )


def sample_from_table(
    questions: DataFrame,
    key: Columns,
    model: TableModel,
    tokenizer: Tokenizer,
    settings: GenerationSettings = GenerationSettings(),
) -> DataFrame:
    """Add `prompt_tokens` and `new_ids`, sampling autoregressively from the tokens present in the table.

    A slot's distribution is the same at every step, so it is computed once and broadcast. All decoding steps
    then run in a single pass over the questions, whereas a join per step would shuffle them 200 times.
    """
    model.require_broadcastable()
    cdf_table = (
        sampling_distribution(model.candidates(), SLOT_COLUMN, settings)
        .select(SLOT_COLUMN, "mass_before", "token")
        .toArrow()
        .sort_by([(SLOT_COLUMN, "ascending"), ("mass_before", "ascending")])
    )
    interval_starts = (
        cdf_table[SLOT_COLUMN].to_numpy() + cdf_table["mass_before"].to_numpy()
    )
    sampler = SlotSampler(
        interval_starts, cdf_table["token"].to_numpy(), model.n_slots, tokenizer.end_id
    )
    broadcast_sampler = questions.sparkSession.sparkContext.broadcast(sampler)
    return generate_ids(
        questions,
        key,
        lambda: broadcast_sampler.value,
        tokenizer,
        settings,
        PROMPTS_PER_DRAW,
    )


def _summarise_slots(model: TableModel) -> DataFrame:
    """Compute the softmax log normaliser and argmax token (lowest ID on ties) for each non-empty slot."""
    slot_window = Window.partitionBy(SLOT_COLUMN)
    ranked = model.candidates().withColumns(
        {
            "top": F.max("score").over(slot_window),
            "place": F.row_number().over(slot_window.orderBy("token")) - 1,
        }
    )
    slot_stats = ranked.groupBy(SLOT_COLUMN).agg(
        F.max("score").alias("top"),
        F.ln(F.sum(F.exp(F.col("score") - F.col("top")))).alias("log_relative_mass"),
        F.min(F.when(F.col("score") == F.col("top"), F.col("token"))).alias(
            "best_listed"
        ),
        F.count_if(F.col("token") == F.col("place")).alias("first_unlisted"),
        (model.vocabulary_size - F.count("*")).alias("n_unlisted"),
    )
    max_score = F.col("top")
    log_listed_mass = max_score + F.col("log_relative_mass")
    log_unlisted_mass = F.ln("n_unlisted")
    logaddexp_correction = F.zeroifnull(
        F.log1p(F.exp(-F.abs(log_listed_mass - log_unlisted_mass)))
    )
    predicted = (
        F.when((max_score > 0) | (F.col("n_unlisted") == 0), F.col("best_listed"))
        .when(max_score == 0, F.least("best_listed", "first_unlisted"))
        .otherwise(F.col("first_unlisted"))
    )
    log_normaliser = (
        F.greatest(log_listed_mass, log_unlisted_mass) + logaddexp_correction
    )
    return slot_stats.select(
        SLOT_COLUMN,
        log_normaliser.alias("log_normaliser"),
        predicted.alias("predicted"),
    )
