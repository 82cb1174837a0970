"""Tests for the physical plan properties that let queries scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tuneframe.operators import logs, packing
from tuneframe.operators.running import with_position
from tuneframe.operators.shuffling import train_eval_split
from tuneframe.plans.catalog import all_queries


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_position(df, "run_id", "step"),
        lambda df: train_eval_split(df, "step", group="run_id"),
        lambda df: packing.pack_sequences(df, "step", block_size=16, group="run_id"),
        logs.smooth_loss_curves,
    ],
)
def test_hot_key_is_distributed_across_partitions(spark, as_if_large, operator):
    df = spark.range(200_000).selectExpr(
        "id div 1000000 AS run_id", "id AS step", "1D AS loss", "array(7) AS input_ids"
    )
    # Hash all columns so that column pruning does not remove the computation under test.
    partitions = (
        operator(df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max(F.hash("*")))
        .collect()
    )
    assert max(partition.n for partition in partitions) < 0.5 * sum(
        partition.n for partition in partitions
    )
