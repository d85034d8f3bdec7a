"""Shared training utilities for the text classifiers: labelled data sampling and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    transform,
    xxhash64,
)

from tallyflow.llm.text import sanitize_text, extract_words

FOLDS = 4

_SHINGLE_WORDS = 3
_NEWTON_STEPS = 100
_L2_PENALTY = 1e-3


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return the ``text``, ``label`` and cross-validation ``fold`` of at most ``max_examples`` labelled documents.

    Documents are sampled by a hash of their id before fetching their texts, which bounds the broadcast join.
    Labels other than 0 and 1 and labels with a null id are ignored; conflicting labels resolve to 1.
    Exact duplicates and most near-duplicates share a ``min_hash`` and count as one example. Otherwise a
    heavily duplicated text would bias all of its words toward its label.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label).isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with_words = texts.select(
        sanitize_text().alias("text"), "label", extract_words().alias("words")
    )
    shingles = transform(
        "words", lambda _, i: xxhash64(F.slice("words", i + 1, _SHINGLE_WORDS))
    )
    min_hash = coalesce(array_min(shingles), xxhash64("text"))
    examples = with_words.groupBy(min_hash.alias("min_hash"), "label").agg(
        F.min("text").alias("text")
    )
    return examples.withColumn("fold", pmod("min_hash", lit(FOLDS)))


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Maps a score to the probability of label 1 (Platt, "Probabilistic outputs for support vector machines", 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> SigmoidCalibrator:
        """Fit the calibrator on held-out scores. With no examples, it always predicts 0.5."""
        n_pos = labels.sum()
        # Label smoothing keeps the slope finite when the classes are perfectly separable.
        targets = np.where(
            labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
        )
        features = np.column_stack([scores, np.ones(len(scores))])
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = cls(*weights)(scores)
            hessian = features.T @ (
                features * (probs * (1 - probs))[:, None]
            ) + _L2_PENALTY * np.eye(2)
            step = np.linalg.solve(
                hessian, features.T @ (targets - probs) - _L2_PENALTY * weights
            )
            weights += step / max(1.0, np.abs(step).max())
        return cls(*weights.tolist())

    def __call__(self, scores: np.ndarray | float) -> np.ndarray:
        return (1 + np.tanh((self.slope * scores + self.intercept) / 2)) / 2
