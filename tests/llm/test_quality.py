"""Test the quality classifier against its training objective and held-out examples. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.ngrams import ngram_indicators
from tallyflow.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
)
from tallyflow.llm.training import sample_labelled_documents
from tests.llm.support import documents, generate_text, table


def example(number):
    """Return a ``(doc_id, text)`` row. Every fourth text is low quality: uppercase, menu-like or repetitive."""
    words = generate_text(number, 15 + number % 90).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:9] for _ in range(6)),
    ]
    return number, (
        " ".join(words) + "." if number % 4 else low_quality_texts[number % 3]
    )


def labels(spark, count):
    rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(count)]
    return table(
        spark, rows + [(None, 1), (1, None)], doc_id=pa.int64(), quality=pa.int32()
    )


def score_texts(spark, model, texts):
    scored_df = documents(spark, list(enumerate(texts))).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*map(example, range(300)), example(3), (None, "x"), (300, None)]
    )
    return fit_quality_model(docs_df, labels(spark, 301))


@given(st.lists(st.text("aB é!\n", max_size=12), max_size=6))
def test_features_are_independent_of_other_texts_in_batch(texts):
    batch_features = ngram_indicators(pa.array(texts, pa.string())).to_pylist()
    assert batch_features == [
        ngram_indicators(pa.array([text]))[0].as_py() for text in texts
    ]
    assert all(features == sorted(set(features)) for features in batch_features)


def test_log_count_ratio_sign_matches_feature_class():
    ratios = log_count_ratios(
        [np.array(features) for features in ([0, 1], [0, 1], [0, 2], [0, 2])],
        np.array([1, 1, 0, 0]),
    )
    assert ratios[2] < ratios[0] == 0 < ratios[1]


def test_coordinate_descent_approaches_minimum_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 2))
    signs = np.where(points @ [2, -1] + rng.normal(size=80) > 0.5, 1, -1)

    def loss(hyperplanes):
        hinge_losses = np.maximum(
            0, 1 - signs * (hyperplanes[:, :2] @ points.T + hyperplanes[:, 2:])
        )
        return (hyperplanes**2).sum(axis=1) / 2 + hinge_losses.sum(axis=1)

    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], signs.tolist(), 2, 1.0
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-3, 3, 41)] * 3), axis=-1).reshape(-1, 3)
    assert loss(np.array([[*weights, bias]]))[0] < 1.02 * loss(grid).min()


def test_classifies_held_out_texts(spark, model):
    doc_ids = range(1000, 1200)
    scores = score_texts(spark, model, [example(doc_id)[1] for doc_id in doc_ids])
    assert (
        np.mean(
            [
                (score >= 0.7) == (doc_id % 4 > 0)
                for doc_id, score in zip(doc_ids, scores)
            ]
        )
        > 0.98
    )


def test_scores_null_empty_and_long_texts_without_truncation(spark, model):
    long_text = "bako lomu nior pari sute. " * 50_000
    null_score, empty_score, clean_score, noisy_score = score_texts(
        spark, model, [None, "", long_text, long_text + example(0)[1]]
    )
    assert null_score == empty_score and 0 <= empty_score <= 1
    assert noisy_score < clean_score
    assert score_texts(spark, model, []) == []


def test_empty_training_set_gives_neutral_score(spark):
    assert score_texts(
        spark, fit_quality_model(documents(spark, []), labels(spark, 0)), ["any"]
    ) == [0.5]


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = documents(spark, list(map(example, range(50))))
    assert (
        sample_labelled_documents(docs_df, labels(spark, 50), "quality", 9).count() == 9
    )
    duplicates_df = documents(
        spark, [(doc_id, "the same text") for doc_id in (1, 2, 3)]
    )
    assert (
        sample_labelled_documents(duplicates_df, labels(spark, 4), "quality", 9).count()
        == 1
    )
