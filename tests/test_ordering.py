"""Tests for running aggregates, skew-resistant lookups, seeded shuffles and train/eval splits."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tuneframe.operators import distribution
from tuneframe.operators.shuffling import seeded_shuffle, train_eval_split


def test_broadcasts_aggregate_based_on_measured_size(spark, spark_settings):
    def is_broadcast(n_groups):
        counts_df = df.groupBy(F.pmod("id", F.lit(n_groups)).alias("id")).count()
        joined_df = df.join(distribution.broadcast_if_small(counts_df), "id")
        return (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        )

    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    df = spark.range(100_000)
    assert is_broadcast(10) and not is_broadcast(50_000)


def test_split_produces_expected_order_and_eval_rows(spark):
    rows = train_eval_split(spark.range(12), "id").orderBy("pos").collect()
    assert [row.id for row in rows] == [8, 5, 6, 3, 7, 1, 9, 2, 4, 0, 11, 10]
    assert [row.id for row in rows if row.split == "eval"] == [8, 5]


def test_shuffle_depends_on_seed_not_partitioning(spark, spark_settings):
    def get_positions(df, seed):
        return dict(seeded_shuffle(df, "id", seed).select("id", "pos").collect())

    baseline = get_positions(spark.range(500), 42)
    spark_settings({"spark.sql.shuffle.partitions": 37})
    assert sorted(baseline.values()) == list(range(500))
    assert get_positions(spark.range(499, -1, -1, 7), 42) == baseline
    assert get_positions(spark.range(500), 43) != baseline


@pytest.mark.parametrize(
    "n, eval_size, n_eval",
    [(24_887, 0.1, 2_489), (100, 0.07, 7), (2, 0.1, 1), (30, 0.1, 3)],
)
def test_split_sizes_are_exact(spark, n, eval_size, n_eval):
    counts_df = (
        train_eval_split(spark.range(n), "id", eval_size).groupBy("split").count()
    )
    assert dict(counts_df.collect()) == {"train": n - n_eval, "eval": n_eval}


def test_eval_split_is_not_biased_by_key(spark):
    mean_id = (
        train_eval_split(spark.range(10_000), "id")
        .filter("split = 'eval'")
        .agg(F.avg("id"))
        .first()[0]
    )
    assert abs(mean_id - 5000) < 4 * 10_000 / math.sqrt(12 * 1000)


def test_empty_train_split_raises(spark):
    with pytest.raises(PySparkException, match="train split would be empty"):
        train_eval_split(spark.range(1), "id").collect()
    with pytest.raises(ValueError, match="eval_size"):
        train_eval_split(spark.range(10), "id", eval_size=1.0)
