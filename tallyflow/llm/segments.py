"""Find maximal scoring segments in a score sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Top fraction of the null-distribution maxima used to fit the tail.
_TAIL_SHARE = 0.1


class Segment(NamedTuple):
    """The half-open range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    last_lower: int


def find_maximal_segments(scores: Iterable[float], offset: int = 0) -> list[Segment]:
    """Find all maximal segments in linear time: the highest-scoring one, then recursively those on either side.

    Implements Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring
    subsequences" (1999). Each candidate points to the last one that starts at a lower prefix
    sum, so the search for a candidate to merge with never traverses the same one twice.
    """
    stack: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores, offset):
        start = position
        total_before = total
        total = total + score
        if score <= 0:
            continue
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].total_before >= total_before:
                lower_idx = stack[lower_idx].last_lower
            if lower_idx < 0 or stack[lower_idx].total_after >= total:
                break
            merged = stack[lower_idx]
            del stack[lower_idx:]
            start = merged.start
            total_before = merged.total_before
            lower_idx = merged.last_lower
        stack.append(_Candidate(start, position + 1, total_before, total, lower_idx))
    return [
        Segment(entry.start, entry.end, entry.total_after - entry.total_before)
        for entry in stack
    ]


def find_segments_above(
    scores: np.ndarray, min_score: float
) -> tuple[float, list[Segment]]:
    """Return the top segment score (0 if none is positive) and all maximal segments scoring at least ``min_score``.

    No maximal segment spans a new minimum of the prefix sum, so a range between consecutive minima
    is scanned only if the sum rises by at least ``min_score`` within it.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores, dtype=float)])
    gains = prefix_sums - np.minimum.accumulate(prefix_sums)
    max_score = float(gains.max())
    if max_score < min_score:
        return max_score, []
    starts = np.flatnonzero(gains == 0)
    ranges = np.column_stack([starts, np.append(starts[1:], len(scores))])[
        np.maximum.reduceat(gains, starts) >= min_score
    ]
    segments_by_range = (
        find_maximal_segments(scores[start:end].tolist(), start)
        for start, end in ranges.tolist()
    )
    return max_score, [
        segment
        for segments in segments_by_range
        for segment in segments
        if segment.score >= min_score
    ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model that expects ``n * exp(log_rate - decay * s)`` segments scoring above s in a sequence of length n.

    Valid for s above ``threshold``, where the maximum score therefore follows a Gumbel distribution. See Karlin and
    Altschul, "Applications and statistics for multiple high-scoring segments in molecular sequences" (1993).
    """

    decay: float
    log_rate: float
    threshold: float = 0.0

    @classmethod
    def fit(
        cls, maxima: np.ndarray, lengths: np.ndarray, min_decay: float = 0.0
    ) -> ExtremeValueDistribution:
        """Fit on the maximum segment scores and lengths of sequences drawn from the null distribution."""
        threshold = float(np.quantile(maxima, 1 - _TAIL_SHARE)) if len(maxima) else 0.0
        # A pseudo-observation of 1 matches the decay of true log-odds. This prior dominates for small samples.
        excess = np.append(maxima[maxima > threshold] - threshold, 1.0)
        decay = max(1 / float(excess.mean()), min_decay)
        return cls(
            decay,
            decay * threshold + math.log(len(excess) / (lengths.sum() + 1)),
            threshold,
        )

    def least_significant(self, length: int, alpha: float) -> float:
        """Return the critical score at significance level ``alpha``, clamped to the model's valid range."""
        critical_score = (
            self.log_rate + math.log(length) - math.log(-math.log1p(-alpha))
        ) / self.decay
        return max(critical_score, math.nextafter(self.threshold, math.inf))

    def surprise(self, scores: Sequence[float], length: int) -> float:
        """Return the negative log p-value of the most significant top-r sum of ``scores``, over all r."""
        normalised = [
            self.decay * score - self.log_rate - math.log(length)
            for score in sorted(scores, reverse=True)
        ]
        sums = list(accumulate(normalised))
        return max(
            [
                _single_surprisal(sums[0]),
                *(_sum_surprisal(*pair) for pair in enumerate(sums[1:], 2)),
            ]
        )


def _single_surprisal(normalised_score: float) -> float:
    """Return the negative log Gumbel tail probability. Outside [-30, 30] it is numerically equal to its asymptote."""
    if abs(normalised_score) > 30:
        return max(normalised_score, 0.0)
    return -math.log(-math.expm1(-math.exp(-normalised_score)))


def _sum_surprisal(count: int, total: float) -> float:
    """Return the negative log tail probability of the sum t of r normalised scores.

    Uses ``exp(-t) t^(r-1) / (r! (r-1)!)``, which is valid for t > r.
    """
    if total <= count:
        return 0.0
    return (
        total
        - (count - 1) * math.log(total)
        + math.lgamma(count + 1)
        + math.lgamma(count)
    )
