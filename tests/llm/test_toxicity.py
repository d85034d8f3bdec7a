"""Test toxic passage detection against brute force and held-out examples. All texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyflow.llm.segments import (
    ExtremeValueDistribution,
    find_maximal_segments,
    find_segments_above,
)
from tallyflow.llm.toxicity import fit_toxicity_model
from tests.llm.support import documents, generate_text, table

INSULTS = ["grobnak", "zwérgul", "Skrallo", "skrallix"]


def best_segments(scores, offset=0):
    """Find maximal segments by taking the shortest top-scoring one and recursing on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *best_segments(scores[:start], offset),
        segment,
        *best_segments(scores[end:], offset + end),
    ]


def example(number):
    rng = random.Random(number)
    words = generate_text(number, 20 + number % 150, vocabulary=300).split()
    for _ in range(rng.randint(1, 3) * (number % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return number, " ".join(words)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def classify_texts(spark, model, texts):
    predictions_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.judge()
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [*map(example, range(500)), example(5), (None, "x"), (501, None), (502, "")],
    )
    edge_case_labels = [(None, 1), (501, 0), (502, None), (5, 1), (7, 9), (9999, 1)]
    return fit_toxicity_model(
        docs_df,
        labels(
            spark,
            [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
            + edge_case_labels,
        ),
    )


@given(st.lists(st.integers(-5, 5), max_size=25), st.integers(1, 8))
def test_scan_finds_all_maximal_segments(scores, min_score):
    expected = best_segments(scores)
    assert find_maximal_segments(scores) == expected
    max_score, segments = find_segments_above(np.array(scores, float), min_score)
    assert max_score == max((score for _, _, score in expected), default=0)
    assert segments == [segment for segment in expected if segment[2] >= min_score]


@pytest.mark.parametrize("length", [300, 3000])
def test_false_positive_rate_matches_significance_level_across_lengths(length):
    rng = np.random.default_rng(1)

    def sample_max_scores(lengths):
        return np.array(
            [
                find_segments_above(rng.normal(-1, 1.5, size), np.inf)[0]
                for size in lengths
            ]
        )

    lengths = rng.integers(100, 1000, 4000)
    threshold = ExtremeValueDistribution.fit(
        sample_max_scores(lengths), lengths
    ).least_significant(length, 0.05)
    assert 0.025 < np.mean(sample_max_scores([length] * 2000) > threshold) < 0.09


def test_outlier_maxima_do_not_make_low_scores_significant():
    maxima = np.concatenate([np.linspace(0, 1, 980), np.full(20, 60.0)])
    distribution = ExtremeValueDistribution.fit(
        maxima, np.full(1000, 2000), min_decay=1.0
    )
    assert distribution.least_significant(50, 0.01) > 0.9
    assert distribution.surprise([0.5], 50) < distribution.surprise([9.0], 5000)


def test_significance_increases_with_shorter_text_and_more_passages():
    distribution = ExtremeValueDistribution(1.0, 0.0)
    assert (
        distribution.surprise([12], 1000)
        < distribution.surprise([12], 100)
        < distribution.surprise([12, 11], 100)
    )


def test_classifies_held_out_texts_accurately(spark, model):
    doc_ids = range(1000, 1300)
    predictions = classify_texts(
        spark, model, [example(doc_id)[1] for doc_id in doc_ids]
    )
    assert (
        np.mean(
            [
                (prediction.score >= 0.5) == (doc_id % 5 == 0)
                for doc_id, prediction in zip(doc_ids, predictions)
            ]
        )
        > 0.98
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = generate_text(1, 40_000, vocabulary=300)
    text = f"{filler} GROBNAK, zwérgul! {filler} skrallenunseen grobnak"
    toxic, clean = classify_texts(spark, model, [text, filler])
    assert [text[passage.start : passage.end] for passage in toxic.passages] == [
        "GROBNAK, zwérgul",
        "skrallenunseen grobnak",
    ]
    assert all(passage.p_value <= 0.01 for passage in toxic.passages)
    assert clean.score < 0.5 < toxic.score and not clean.passages


def test_texts_without_words_score_zero(spark, model):
    assert [
        tuple(prediction)
        for prediction in classify_texts(spark, model, [None, "", " ?! "])
    ] == [(0.0, [])] * 3
    assert classify_texts(spark, model, []) == []


@pytest.mark.parametrize(
    "rows", [[], [(0, 0)], [(0, 1)]], ids=["no labels", "only clean", "only toxic"]
)
def test_score_is_zero_unless_trained_on_both_classes(spark, rows):
    model = fit_toxicity_model(documents(spark, [example(0)]), labels(spark, rows))
    assert classify_texts(spark, model, [example(0)[1]])[0].score == 0
