"""Bin packing on a histogram of item sizes. Runtime depends on the bin capacity, not on the number of items."""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of same-size items that the dominance tests need to consider.
_MAX_RELEVANT_COPIES = 4


class BinPattern(NamedTuple):
    """A group of ``repeats`` identical bins whose ``contents`` are (item size, item count) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that can be fixed without losing optimality, and the remaining histogram.

    Uses the reduction from Martello and Toth, "Lower bounds and reduction procedures for the bin
    packing problem" (1990). Removing items can only eliminate alternatives, so a dominant bin stays
    dominant until its items are exhausted.
    """
    if any(not 1 <= size <= capacity for size in histogram):
        raise ValueError(f"Sizes must be from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_bins, prev_fixed_count = [], -1
    while len(fixed_bins) > prev_fixed_count:
        prev_fixed_count = len(fixed_bins)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (sizes := _find_dominant_bin(size, counts)):
                contents = tuple(Counter(sizes).items())
                repeats = int(
                    min(counts[item_size] // copies for item_size, copies in contents)
                )
                np.subtract.at(counts, sizes, repeats)
                fixed_bins.append(BinPattern(contents, repeats))
    return fixed_bins, {
        size: count for size, count in enumerate(counts.tolist()) if count
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin that fits it. Identical bins are filled together."""
    open_bins: list[tuple[int, BinPattern]] = []
    for size, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            index = bisect.bisect_left(open_bins, (size,))
            residual, bins = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, BinPattern((), n_remaining))
            )
            # A bin that just received an item remains the best fit for the next item of the same size.
            copies = min(residual // size, n_remaining)
            repeats = min(bins.repeats, n_remaining // copies)
            bisect.insort(
                open_bins,
                (
                    residual - copies * size,
                    BinPattern((*bins.contents, (size, copies)), repeats),
                ),
            )
            if bins.contents and repeats < bins.repeats:
                bisect.insort(
                    open_bins,
                    (residual, BinPattern(bins.contents, bins.repeats - repeats)),
                )
            n_remaining -= copies * repeats
    return [pattern for _, pattern in open_bins]


def _find_dominant_bin(size: int, counts: np.ndarray) -> list[int] | None:
    """Return the item sizes of a bin that dominates all others with an item of ``size``, or None if none is found."""
    residual = len(counts) - 1 - size
    sizes = np.arange(residual + 1)
    candidates = np.repeat(
        sizes,
        np.minimum(counts[: residual + 1] - (sizes == size), _MAX_RELEVANT_COPIES),
    )
    max_extra_items = np.count_nonzero(np.cumsum(candidates[:3]) <= residual)
    if max_extra_items == 0:
        return [size]
    largest = int(candidates[-1])
    if max_extra_items == 1 or largest == residual:
        return [size, largest]
    if max_extra_items > 2:
        return None

    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, residual - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    pair_sizes = np.where(pair_idx >= 0, candidates + candidates[pair_idx], 0)
    if largest >= pair_sizes.max():
        return [size, largest]
    middle_sizes = candidates[pair_idx[-1] + 1 : -1]
    if pair_sizes[-1] == pair_sizes.max() and (
        len(middle_sizes) < 2 or middle_sizes[:2].sum() > residual
    ):
        return [size, largest, int(candidates[pair_idx[-1]])]
    return None
