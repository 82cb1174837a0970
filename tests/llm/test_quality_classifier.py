"""Tests for the attention model's gradient and held-out accuracy. The low-quality texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, random_text
from tuneframe.llm import gated_attention, queries
from tuneframe.llm.passages import PassageBags, featurize_passages

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = PassageBags(rng.random((9, 5)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 1.0])
    initial_weights = gated_attention.fit(bags, labels[:0], seed=0)
    weights = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in initial_weights.items()
    }

    def compute_loss(overrides):
        score = gated_attention.forward(weights | overrides, bags).score
        return -np.log(np.where(labels == 1, score, 1 - score)).mean()

    for name, grad in gated_attention.gradient(weights, bags, labels).items():
        delta = rng.normal(0, 1e-6, grad.shape)
        loss_diff = compute_loss({name: weights[name] + delta}) - compute_loss(
            {name: weights[name] - delta}
        )
        assert loss_diff / 2 == pytest.approx(np.vdot(grad, delta), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c " * 50,
        "a b c",
        random_text(129, 1),
    ]
    batched = featurize_passages(pa.array(texts), 64)
    assert batched.sizes[-3:].tolist() == [3, 1, 3]
    per_text_features = [
        featurize_passages(pa.array([text]), 64).features for text in texts
    ]
    assert np.array_equal(batched.features, np.concatenate(per_text_features))


def make_text_with_junk(junk_index, n_passages, seed):
    passages = [random_text(64, (seed, i)) for i in range(n_passages)]
    if junk_index is not None:
        passages[junk_index] = passages[junk_index].upper().replace(" ", "!! ")
    return " ".join(passages)


def test_held_out_accuracy_on_corpus(spark, data_folder):
    folder = f"{data_folder}/sf0.01"
    scored = collect_by_id(queries.classify_quality(spark, folder))
    labels = [
        row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
        if scored[row["doc_id"]].held_out
    ]
    assert (
        np.mean([scored[row["doc_id"]].predicted == row["quality"] for row in labels])
        >= 0.93
    )
