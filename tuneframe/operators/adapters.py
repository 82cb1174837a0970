"""Batch inference with a table model and the saved LoRA adapters of any number of runs.

An adapter is stored as `run_id, side, idx, weights` rows. The dot product of its ('slot', s) and ('token', t) rows,
scaled by `lora_alpha / lora_r`, is added to the score of token t in slot s. Missing, null and non-finite values are
treated as 0.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneframe.functions.numeric import is_finite
from tuneframe.functions.seeded import seeded_hash
from tuneframe.functions.templates import TEMPLATES
from tuneframe.models.columnar import ID_LIST_TYPE
from tuneframe.models.slot_sampler import PROMPTS_PER_DRAW, SlotSampler
from tuneframe.models.tokenizers import Tokenizer
from tuneframe.operators.distribution import broadcast_if_small, get_shuffle_partitions
from tuneframe.operators.sampling import sampling_distribution
from tuneframe.operators.table_model import SLOT_COLUMN, TableModel
from tuneframe.operators.tokens import decode_tokens, tokenize_head
from tuneframe.session import ship_package
from tuneframe.settings import GenerationSettings
from tuneframe.sources.scratch import stage


def answer_with_adapters(
    questions: DataFrame,
    model: TableModel,
    adapters: DataFrame,
    runs: DataFrame,
    tokenizer: Tokenizer,
    settings: GenerationSettings = GenerationSettings(),
) -> DataFrame:
    """Answer each non-null question with each adapter, returning `request_id, question, run_id, new_ids, answer`.

    Adapters are skipped if their run is unknown or has no positive `lora_r`. Random draws depend only on the seed, the
    request and the run. Questions are hashed into blocks, and each block is cogrouped with one run's next-token
    distributions, so neither the full set of questions nor the full set of adapters has to fit in memory.
    """
    sampler_slots = stage(_build_sampler_slots(model, adapters, runs, settings))
    valid_questions = questions.filter(F.isnotnull("question"))
    prompts = valid_questions.select(
        "request_id",
        "question",
        TEMPLATES[settings.template].prompt("question").alias("text"),
    )
    encoded = tokenize_head(prompts, tokenizer, settings.max_length)
    prompts = stage(
        encoded.select(
            "request_id", "question", F.element_at("input_ids", -1).alias("last_id")
        )
    )

    n_blocks = max(math.ceil(prompts.count() / PROMPTS_PER_DRAW), 1)
    replicated_slots = sampler_slots.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    prompt_run_pairs = (
        prompts.withColumn("block", F.pmod(F.hash("request_id"), n_blocks))
        .join(replicated_slots.select("run_id", "block").distinct(), "block")
        .withColumn("seed", seeded_hash(settings.seed, ["request_id", "run_id"]))
    )
    n_slots, end_id = model.n_slots, tokenizer.end_id
    ship_package(questions.sparkSession)

    def generate_block(prompt_block: pa.Table, slot_table: pa.Table) -> pa.Table:
        sorted_slots = slot_table.sort_by(SLOT_COLUMN)
        starts, tokens = (
            pc.list_flatten(sorted_slots[name]).to_numpy()
            for name in ("starts", "tokens")
        )
        last_ids = prompt_block["last_id"].to_numpy()[:, None]
        sampler = SlotSampler(starts, tokens, n_slots, end_id)
        outputs = sampler.generate(
            last_ids, np.ones_like(last_ids), prompt_block["seed"].to_numpy(), settings
        )
        new_ids = pa.array([output[1:] for output in outputs], ID_LIST_TYPE)
        return prompt_block.select(["request_id", "question", "run_id"]).append_column(
            "new_ids", new_ids
        )

    def group_by_run_and_block(df: DataFrame):
        aliased = df.toDF(*df.columns)
        return aliased.repartition(
            get_shuffle_partitions(df), "run_id", "block"
        ).groupBy("run_id", "block")

    schema = "request_id BIGINT, question STRING, run_id BIGINT, new_ids ARRAY<INT>"
    completions = (
        group_by_run_and_block(prompt_run_pairs)
        .cogroup(group_by_run_and_block(replicated_slots))
        .applyInArrow(generate_block, schema)
    )
    return decode_tokens(completions, tokenizer, "new_ids", into="answer")


def score_adapter_candidates(
    model: TableModel, adapters: DataFrame, runs: DataFrame, top_k: int
) -> DataFrame:
    """Return `run_id, context_slot, token, score` per adapter for every token that could be in a slot's `top_k`."""
    group_keys = ["run_id", SLOT_COLUMN]
    scales = runs.filter("lora_r > 0").select(
        "run_id", (F.col("lora_alpha") / F.col("lora_r")).alias("scale")
    )
    scales = stage(
        scales.join(adapters, "run_id", "left_semi")
        .groupBy("run_id")
        .agg(F.max("scale").alias("scale"))
    )

    def explode_range(n_indices: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_indices - 1)))

    def get_lora_factor(side: str, index_col: str, n_indices: int) -> DataFrame:
        factor_df = adapters.filter(
            (F.col("side") == side) & F.col("idx").between(0, n_indices - 1)
        )
        weights = F.transform(
            "weights", lambda weight: F.when(is_finite(weight), weight).otherwise(0.0)
        )
        return factor_df.groupBy("run_id", F.col("idx").alias(index_col)).agg(
            F.max(weights).alias(f"{side}_weights")
        )

    # The join with tokens has a high fan-out, so repartition the slots first.
    slots = scales.withColumn(SLOT_COLUMN, explode_range(model.n_slots))
    slot_factors = slots.join(
        get_lora_factor("slot", SLOT_COLUMN, model.n_slots), group_keys
    ).repartition(get_shuffle_partitions(slots), *group_keys)
    slot_token_pairs = slot_factors.join(
        broadcast_if_small(get_lora_factor("token", "token", model.vocabulary_size)),
        "run_id",
    )
    products = F.zip_with(
        "slot_weights", "token_weights", lambda a, b: F.zeroifnull(a * b)
    )
    lora_delta = F.col("scale") * F.aggregate(
        products, F.lit(0.0), lambda acc, product: acc + product
    )
    base_scores = scales.select("run_id").crossJoin(F.broadcast(model.candidates()))
    score_terms = slot_token_pairs.select(
        *group_keys, "token", lora_delta.alias("score")
    ).unionByName(base_scores)
    total_score = F.nanvl(F.zeroifnull(F.sum("score")), F.lit(0.0))
    clamped_score = F.greatest(
        F.least(total_score, F.lit(sys.float_info.max)), F.lit(-sys.float_info.max)
    )
    scores = stage(
        score_terms.groupBy(*group_keys, "token").agg(clamped_score.alias("score"))
    )

    # All other tokens score 0, so they only matter in slots with fewer than `top_k` positive scores.
    full_slots = (
        scores.filter("score > 0")
        .groupBy(*group_keys)
        .count()
        .filter(F.col("count") >= top_k)
    )
    underfilled_slots = (
        slots.select(*group_keys)
        .join(full_slots, group_keys, "left_anti")
        .repartition(get_shuffle_partitions(slots), *group_keys)
    )
    scored_tokens = broadcast_if_small(
        scores.join(underfilled_slots, group_keys, "left_semi").drop("score")
    )
    unscored_tokens = underfilled_slots.withColumn(
        "token", explode_range(model.vocabulary_size)
    ).join(scored_tokens, [*group_keys, "token"], "left_anti")
    return scores.unionByName(unscored_tokens.withColumn("score", F.lit(0.0)))


def _build_sampler_slots(
    model: TableModel,
    adapters: DataFrame,
    runs: DataFrame,
    settings: GenerationSettings,
) -> DataFrame:
    """Build a `SlotSampler`'s `starts` and `tokens` per run and slot. The model's shape bounds their size per run."""
    model.require_broadcastable()
    group_keys = ["run_id", SLOT_COLUMN]
    distribution = sampling_distribution(
        score_adapter_candidates(model, adapters, runs, settings.top_k),
        group_keys,
        settings,
    )
    start = (F.col(SLOT_COLUMN) + F.col("mass_before")).alias("start")
    cdf_entry = F.struct(start, F.col("token").cast("long").alias("token"))
    slot_cdfs = distribution.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(cdf_entry)).alias("axis")
    )
    return slot_cdfs.select(
        *group_keys,
        F.col("axis.start").alias("starts"),
        F.col("axis.token").alias("tokens"),
    )
