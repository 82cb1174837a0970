"""A quality classifier that learns attention over passages from document-level labels."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tuneframe.llm import gated_attention
from tuneframe.llm.fitting import Weights
from tuneframe.llm.passages import N_FEATURES, PassageBags, featurize_passages
from tuneframe.llm.texts import map_texts
from tuneframe.sources.scratch import scratch_scope, stage


@dataclass(frozen=True)
class QualityModel:
    """Trained weights (a few thousand parameters) and the passage size used in training."""

    weights: Weights
    passage_words: int

    def to_json(self) -> str:
        weights = {name: values.tolist() for name, values in self.weights.items()}
        return json.dumps({"weights": weights, "passage_words": self.passage_words})

    @classmethod
    def from_json(cls, text: str | bytes) -> QualityModel:
        payload = json.loads(text)
        return cls(
            {name: np.array(values) for name, values in payload["weights"].items()},
            payload["passage_words"],
        )


@scratch_scope()
def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    passage_words: int = 64,
    max_documents: int = 8000,
    max_passages: int = 200_000,
    seed: int = 42,
) -> QualityModel:
    """Train a model to predict the binary `label` column of `labels` from document text, joining on `doc_id`.

    The training sample has two limits: up to `max_documents` labelled ids are sampled by hash, then whole documents
    are selected as long as they fit within `max_passages`. Featurization runs on the executors, so features are
    collected to the driver but texts are not.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Multiple labels for one id are
    averaged. With no training data, the model scores every document 0.5.
    """
    targets = labels.select(
        "doc_id", F.col(label).cast("double").alias("target")
    ).filter(F.col("target").isin(0, 1))
    sampled_targets = (
        targets.groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_documents)
    )
    sampled_targets = F.broadcast(stage(sampled_targets))
    sample = documents.select("doc_id", "text").join(
        sampled_targets, "doc_id", "left_semi"
    )
    featurized = map_texts(
        sample,
        partial(_featurize_texts, passage_words=passage_words),
        "size INT, features BINARY",
    )
    featurized = stage(
        featurized.join(sampled_targets, "doc_id").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    sort_keys = [F.xxhash64("doc_id", F.lit(seed)), "doc_id", F.xxhash64("features")]
    row_order, passage_budget = {}, max_passages
    for row_id, n_passages in (
        featurized.orderBy(*sort_keys)
        .limit(max_documents)
        .select("row", "size")
        .collect()
    ):
        if n_passages <= passage_budget:
            row_order[row_id], passage_budget = (
                len(row_order),
                passage_budget - n_passages,
            )
    train_rows = featurized.filter(
        F.expr(f"row IN ({', '.join(map(str, row_order)) or 'NULL'})")
    ).collect()
    train_rows.sort(key=lambda row: row_order[row.row])

    features = np.frombuffer(
        b"".join(row.features for row in train_rows), np.float32
    ).reshape(-1, N_FEATURES)
    bags = PassageBags(features, np.array([row.size for row in train_rows], np.int64))
    return QualityModel(
        gated_attention.fit(bags, np.array([row.target for row in train_rows]), seed),
        passage_words,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` (probability of label 1) and `attention` (per-passage weights) for each row.

    Each score depends only on that row's full text. A null or empty text is scored as a single empty passage,
    duplicate rows are preserved, and extra columns are ignored.
    """
    return map_texts(
        documents,
        partial(_score_texts, model=model),
        "score DOUBLE, attention ARRAY<DOUBLE>",
    )


def _featurize_texts(texts: pa.Array, passage_words: int) -> dict:
    bags = featurize_passages(texts, passage_words)
    return {
        "size": bags.sizes,
        "features": [bag.tobytes() for bag in np.split(bags.features, bags.starts[1:])],
    }


def _score_texts(texts: pa.Array, model: QualityModel) -> dict:
    bags = featurize_passages(texts, model.passage_words)
    result = gated_attention.forward(model.weights, bags)
    return {
        "score": result.score,
        "attention": np.split(result.attention, bags.starts[1:]),
    }
