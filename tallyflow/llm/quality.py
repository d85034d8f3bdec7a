"""Text quality classifier using a linear support vector machine over naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between high-quality and low-quality texts
(Wang and Manning, "Baselines and bigrams", 2012). The hinge loss is minimised by dual coordinate
descent (Hsieh et al., "A dual coordinate descent method for large-scale linear SVM", 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, size, xxhash64

from tallyflow.llm.batches import slice_texts
from tallyflow.llm.ngrams import FEATURE_COUNT, ngram_indicators
from tallyflow.llm.text import sanitize_text
from tallyflow.llm.training import FOLDS, SigmoidCalibrator, sample_labelled_documents
from tallyflow.workspace import measure

# Pseudocount added to every feature, split between the classes in proportion to their sizes.
_SMOOTHING = 8.0
_MAX_EPOCHS = 50
_GRADIENT_TOLERANCE = 0.1
_HASH_RANGE = 2**32


@dataclass(frozen=True)
class LinearClassifier:
    """Linear SVM over n-gram indicators that are scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
    ) -> LinearClassifier:
        """Fit on arrays of feature indices. ``cost`` (the SVM's C) weights the hinge loss against the L2 penalty."""
        ratios = log_count_ratios(examples, labels)
        scaled = [(features, _l2_normalize(ratios[features])) for features in examples]
        weights, bias = dual_coordinate_descent(
            scaled, (2 * labels - 1).tolist(), FEATURE_COUNT, cost
        )
        return cls(ratios, weights.astype(np.float32), bias)

    def margins(self, examples: Sequence[np.ndarray]) -> np.ndarray:
        """Return each example's signed margin. Positive values favour label 1."""
        return (
            np.array(
                [
                    self.weights[idx] @ _l2_normalize(self.ratios[idx])
                    for idx in examples
                ],
                float,
            )
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier with a calibrator that converts its margins to probabilities."""

    separator: LinearClassifier
    chance: SigmoidCalibrator

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null and empty texts use only the bias."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for batch_slice in slice_texts(texts):
                margins[batch_slice] = self.separator.margins(
                    _rows(ngram_indicators(texts[batch_slice]))
                )
            return pa.array(self.chance(margins))

        return quality(sanitize_text(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 12_000,
    max_indicators: int = 12_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train on a sample of the ``docs`` labelled 0 (low quality) or 1 (high quality) in ``labels``.

    Coordinate descent is sequential, so the sample is collected to the driver. It is capped at
    ``max_examples`` full texts and downsampled to about ``max_indicators`` total features (four bytes
    each). With no examples every text scores 0.5; with a single class, scores are close to that label.
    """
    indicators_udf = arrow_udf(ngram_indicators, "array<int>")
    sample = sample_labelled_documents(docs, labels, label_col, max_examples)
    with_features = sample.select(
        "min_hash", "label", "fold", indicators_udf("text").alias("features")
    )
    training_data, stats = measure(with_features, indicators=F.sum(size("features")))
    fraction = max_indicators / (stats["indicators"] or 1)
    table = training_data.filter(
        pmod(xxhash64("min_hash"), lit(_HASH_RANGE)) < fraction * _HASH_RANGE
    ).toArrow()

    order = np.lexsort((table["label"].to_numpy(), table["min_hash"].to_numpy()))
    unsorted_examples = [
        features for chunk in table["features"].chunks for features in _rows(chunk)
    ]
    examples = [unsorted_examples[i] for i in order]
    targets = table["label"].to_numpy()[order]
    folds = table["fold"].to_numpy()[order]
    holdout_margins = np.empty(len(examples))
    for holdout_mask in (folds == fold for fold in range(FOLDS)):
        classifier = LinearClassifier.fit(
            list(compress(examples, ~holdout_mask)), targets[~holdout_mask], cost
        )
        holdout_margins[holdout_mask] = classifier.margins(
            list(compress(examples, holdout_mask))
        )
    return QualityModel(
        LinearClassifier.fit(examples, targets, cost),
        SigmoidCalibrator.fit(holdout_margins, targets),
    )


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in class 1 to that in class 0."""
    counts = np.zeros((2, FEATURE_COUNT), np.int32)
    for features, label in zip(examples, labels):
        counts[label][features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    neg_log_freq, pos_log_freq = np.log(counts / totals + _SMOOTHING / totals.sum())
    # Zero out features seen in only one example to avoid overfitting to it.
    return np.where(counts.sum(axis=0) > 1, pos_log_freq - neg_log_freq, 0).astype(
        np.float32
    )


def dual_coordinate_descent(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    width: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Each example is a sparse ``(indices, values)`` vector with a label of 1 or -1. Each step solves the
    dual problem exactly for one example's Lagrange multiplier, which lies between 0 and ``cost``.
    """
    weights = np.zeros(width)
    bias = 0.0
    alphas = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = labels[i] * (float(weights[indices] @ values) + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := labels[i] * (new_alpha - alphas[i]):
                weights[indices] += step * values
                bias, alphas[i], max_gradient = (
                    bias + step,
                    new_alpha,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return weights, bias


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (float(values @ values) ** 0.5 or 1.0)


def _rows(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
    ]
