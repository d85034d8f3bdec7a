"""Detect toxic passages and estimate the probability that each text is toxic.

Each word's score is its log-odds of appearing in toxic text, minus a fixed penalty. A linear scan finds all
maximal scoring segments. A segment is a toxic passage if clean text of the same length rarely contains
one that scores as high, and a text's passages are aggregated into its overall score. A single insult is
therefore detected in a long text, while length alone does not raise the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sqrt,
    substring,
    transform,
)

from tallyflow.llm.batches import iter_text_bytes
from tallyflow.llm.memory import releasing_memory
from tallyflow.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    find_segments_above,
)
from tallyflow.llm.text import split_words, sanitize_text, word_spans, extract_words
from tallyflow.llm.training import FOLDS, SigmoidCalibrator, sample_labelled_documents
from tallyflow.workspace import measure

# Tokens are whole words and their prefixes, so an unseen inflection inherits its stem's score.
STEM_LENGTHS = (4, 5)
# Penalty subtracted from every word's log-odds so that neutral words end a passage.
WORD_COST = 1.0

# The prior on a token's toxicity rate is a mixture of two Dirichlet distributions. Most tokens are neutral:
# near the base rate, with a prior worth this many examples. A few are markers, which are very rare in clean text.
_NEUTRAL_PRIOR_STRENGTH = 30.0
_MARKER_ODDS = 0.01
_MARKER_PSEUDOCOUNTS = np.array([0.1, 10.0])
_WORD_CACHE_SIZE = 2**18
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)
_PREDICTION_DDL = "score double, passages array<struct<start bigint, end bigint, log_odds double, p_value double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the tokens associated with toxicity. Stems end in ``*``, and unlisted tokens default to 0."""

    log_odds: dict[str, float]

    def word_scores(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Yield an array of word scores for each text."""
        score_word = lru_cache(_WORD_CACHE_SIZE)(self._word_score)
        return (
            np.fromiter(map(score_word, split_words(text)), float) for text in texts
        )

    def _word_score(self, word_bytes: bytes) -> float:
        word = word_bytes.decode()
        tokens = [word, *[f"{word[:length]}*" for length in STEM_LENGTHS]]
        return max([self.log_odds.get(token, 0.0) for token in tokens]) - WORD_COST


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its maximum segment score on clean text, and a probability calibrator."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    chance: SigmoidCalibrator
    significance: float

    def judge(self, text: Column | str = "text") -> Column:
        """Return a struct column with the text's overall ``score`` (0 to 1) and all its toxic ``passages``.

        Passages span code points ``start`` to ``end`` (exclusive). Null and empty texts score 0, as do texts
        with no words or none associated with toxicity. Each row is scored independently.
        """

        @arrow_udf(_PREDICTION_DDL)
        def toxicity(texts: pa.Array) -> pa.Array:
            return self._verdicts(texts)

        return toxicity(sanitize_text(text))

    @releasing_memory()
    def _verdicts(self, texts: pa.Array) -> pa.Array:
        scores = self.lexicon.word_scores(iter_text_bytes(texts))
        return pa.array(
            list(map(self._verdict, iter_text_bytes(texts), scores)), _PREDICTION_TYPE
        )

    def _verdict(self, text: bytes, scores: np.ndarray) -> dict:
        evidence, segments = _compute_evidence(scores, self.law, self.significance)
        spans = word_spans(text) if segments else []
        passages = [
            (
                spans[start][0],
                spans[end - 1][1],
                score,
                np.exp(-self.law.surprise([score], len(scores))),
            )
            for start, end, score in segments
        ]
        return {
            "score": float(self.chance(evidence)) if evidence else 0.0,
            "passages": passages,
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_tokens: int = 100_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` of the ``docs`` that ``labels`` marks 0 (clean) or 1 (toxic).

    The lexicon is limited to the ``max_tokens`` tokens most strongly associated with toxicity. ``significance``
    is the approximate fraction of clean texts with a false positive passage. If either class has no
    examples, the lexicon is empty and every text scores 0.
    """
    sample = sample_labelled_documents(docs, labels, label, max_examples)
    examples, totals = measure(
        sample, rows=count("*"), toxic=count_if(col("label") == 1)
    )
    if totals["toxic"] in (0, totals["rows"]):
        return ToxicityModel(
            Lexicon({}),
            ExtremeValueDistribution(1.0, 0.0),
            SigmoidCalibrator(0.0, 0.0),
            significance,
        )
    base_rate = totals["toxic"] / totals["rows"]
    tokens, counts = _count_tokens(examples, base_rate, max_tokens)

    # Calibrate on out-of-fold scores: each example is scored by a lexicon built from the other folds.
    lexicons = [
        _build_lexicon(tokens, counts.sum(axis=0) - counts[fold], base_rate)
        for fold in range(FOLDS)
    ]
    clean_stats = _compute_example_stats(
        examples.filter("label = 0"), lexicons, _best_score_and_length
    )
    # The tail of true log-odds decays at least this fast. A slower fitted decay would be due to a few outliers.
    null_dist = ExtremeValueDistribution.fit(
        clean_stats[:, 1], clean_stats[:, 2], min_decay=1.0
    )
    stats = _compute_example_stats(
        examples,
        lexicons,
        lambda scores: _compute_evidence(scores, null_dist, significance)[:1],
    )
    calibrator = SigmoidCalibrator.fit(stats[:, 1], stats[:, 0])
    return ToxicityModel(
        _build_lexicon(tokens, counts.sum(axis=0), base_rate),
        null_dist,
        calibrator,
        significance,
    )


def _count_tokens(
    examples: DataFrame, base_rate: float, max_tokens: int
) -> tuple[list[str], np.ndarray]:
    """Return the tokens associated with toxicity and their document frequencies, indexed by fold, token and label."""

    def extract_stems(length: int) -> Column:
        return transform(
            "words", lambda word: concat(substring(word, 1, length), lit("*"))
        )

    words = examples.select(
        "fold", "label", array_distinct(extract_words()).alias("words")
    )
    tokens = words.withColumn(
        "token",
        explode(array_distinct(concat("words", *map(extract_stems, STEM_LENGTHS)))),
    )
    count_exprs = [
        expr(f"count_if(fold = {fold} AND label = {label})")
        for fold in range(FOLDS)
        for label in (0, 1)
    ]
    z_score = (avg("label") - base_rate) * sqrt(count("*"))
    token_stats = tokens.groupBy("token").agg(
        array(*count_exprs).alias("counts"), z_score.alias("z")
    )
    top_tokens = (
        token_stats.filter("z > 0")
        .orderBy(desc("z"), "token")
        .limit(max_tokens)
        .toArrow()
    )
    counts = (
        top_tokens["counts"].combine_chunks().flatten().to_numpy().reshape(-1, FOLDS, 2)
    )
    return top_tokens["token"].to_pylist(), counts.swapaxes(0, 1)


def _build_lexicon(tokens: list[str], counts: np.ndarray, base_rate: float) -> Lexicon:
    """Compute log-odds from each token's posterior mean toxicity rate. ``counts`` has a clean and a toxic column."""
    neutral = _NEUTRAL_PRIOR_STRENGTH * np.array([1 - base_rate, base_rate])
    log_bayes_factor = _log_likelihood(counts, _MARKER_PSEUDOCOUNTS) - _log_likelihood(
        counts, neutral
    )
    p_marker = SigmoidCalibrator(1.0, np.log(_MARKER_ODDS))(log_bayes_factor)[:, None]
    rates = p_marker * _normalize_rows(counts + _MARKER_PSEUDOCOUNTS) + (
        1 - p_marker
    ) * _normalize_rows(counts + neutral)
    log_odds = np.log(rates[:, 1] / rates[:, 0]) - np.log(base_rate / (1 - base_rate))
    return Lexicon(
        {token: value for token, value in zip(tokens, log_odds.tolist()) if value > 0}
    )


def _normalize_rows(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)


def _log_likelihood(counts: np.ndarray, pseudocounts: np.ndarray) -> np.ndarray:
    """Return each row's log marginal likelihood under a Dirichlet prior, up to a term independent of the prior."""

    def log_rising(base: float, steps: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [[0.0], np.cumsum(np.log(base + np.arange(steps.max(initial=0))))]
        )[steps]

    return sum(map(log_rising, pseudocounts, counts.T)) - log_rising(
        pseudocounts.sum(), counts.sum(axis=1)
    )


def _compute_example_stats(
    examples: DataFrame,
    lexicons: list[Lexicon],
    stats_fn: Callable[[np.ndarray], tuple],
) -> np.ndarray:
    """Score each example with its fold's lexicon and return one ``[label, *stats_fn(scores)]`` row per example."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                rows = batch.filter(batch["fold"].to_numpy() == fold)
                labelled_scores = zip(
                    rows["label"].to_pylist(),
                    lexicon.word_scores(iter_text_bytes(rows["text"])),
                )
                values = [
                    [label, *stats_fn(scores)] for label, scores in labelled_scores
                ]
                yield pa.record_batch(
                    {"figures": pa.array(values, pa.list_(pa.float64()))}
                )

    return np.array(
        examples.mapInArrow(compute_stats, "figures array<double>")
        .toArrow()["figures"]
        .to_pylist()
    )


def _best_score_and_length(scores: np.ndarray) -> tuple[float, int]:
    return find_segments_above(scores, np.inf)[0], len(scores)


def _compute_evidence(
    scores: np.ndarray, null_dist: ExtremeValueDistribution, significance: float
) -> tuple[float, list[Segment]]:
    """Return a text's uncalibrated score and significant segments. If there are none, score the best segment."""
    if not len(scores):
        return 0.0, []
    best, segments = find_segments_above(
        scores, null_dist.least_significant(len(scores), significance)
    )
    if not best:
        return 0.0, []
    return (
        float(
            np.log1p(
                null_dist.surprise(
                    [segment.score for segment in segments] or [best], len(scores)
                )
            )
        ),
        segments,
    )
