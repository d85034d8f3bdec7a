"""Compute Burrows-Wheeler transforms (BWTs) of text shards and merge them without re-sorting their suffixes.

Shards are treated as cyclic, so they need no sentinel and may contain any byte. The caller is responsible
for ignoring suffixes that extend past the end of a text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_FIRST_KEY_BYTES = 8


class BurrowsWheelerTransform(NamedTuple):
    """The start offset and preceding byte of each suffix of a shard, in sorted suffix order."""

    starts: np.ndarray
    preceding: np.ndarray


def transform(shard: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of a non-empty shard by prefix doubling, re-sorting only tied suffixes in each pass."""
    size = len(shard)
    keys = np.ndarray(
        size, ">u8", np.resize(shard, size + _FIRST_KEY_BYTES), strides=1
    ).astype(np.uint64)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    depth = _FIRST_KEY_BYTES
    while True:
        order = np.argsort(keys)
        keys, suffix_array[tied] = keys[order], suffix_array[tied][order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        if not len(tied) or depth >= size:
            return BurrowsWheelerTransform(suffix_array, shard[suffix_array - 1])
        keys = ranks[suffix_array[tied]] * size + ranks.take(
            suffix_array[tied] + depth, mode="wrap"
        )
        depth *= 2


def interleave(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the BWTs of several shards, ordering all suffixes by their first ``depth`` bytes.

    Returns the row indices of the concatenated BWTs in merged order, and each row's longest common
    prefix (LCP) length with the previous row, capped at ``depth``. Only the BWTs are read.

    Uses the refinement from Holt and McMillan, "Merging of multi-string BWTs with applications" (2014):
    given an interleave that is correct for h bytes, a stable sort by preceding byte makes it correct for
    h + 1. As in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), the
    pass in which adjacent rows split into different blocks determines their LCP.
    """
    preceding = np.concatenate(transforms)
    offsets = np.cumsum([0, *map(len, transforms)])
    lf_mapping = np.concatenate(
        [offset + _last_to_first(bwt) for offset, bwt in zip(offsets, transforms)]
    )
    byte_counts = np.bincount(preceding)
    bucket_starts = (np.cumsum(byte_counts) - byte_counts)[byte_counts > 0]

    rows = np.arange(len(preceding))
    block_ids = np.zeros(len(rows), np.int32)
    is_same_block = np.empty(len(rows), bool)
    lcp = np.zeros(len(rows), np.min_scalar_type(depth))
    for _ in range(depth):
        # For single-byte keys, NumPy's stable sort is one counting sort pass.
        order = np.argsort(preceding.take(rows), kind="stable")
        rows = lf_mapping.take(rows).take(order)
        block_ids = block_ids.take(order)
        np.equal(block_ids[1:], block_ids[:-1], out=is_same_block[1:])
        is_same_block[bucket_starts] = False
        if not is_same_block.any():
            break
        lcp += is_same_block
        block_ids[:] = ~is_same_block
        np.cumsum(block_ids, out=block_ids)
    return rows, lcp


def merge_suffix_arrays(
    shards: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the concatenated ``shards``, comparing up to ``depth`` bytes."""
    transforms = [transform(shard) for shard in shards]
    rows, lcp = interleave([bwt.preceding for bwt in transforms], depth)
    offsets = np.cumsum([0, *map(len, shards)])
    return (
        np.concatenate(
            [offset + bwt.starts for offset, bwt in zip(offsets, transforms)]
        )[rows],
        lcp,
    )


def _last_to_first(preceding: np.ndarray) -> np.ndarray:
    """Compute the LF mapping from each BWT row to the row of the suffix that starts one byte earlier."""
    mapping = np.empty(len(preceding), np.int64)
    mapping[np.argsort(preceding, kind="stable")] = np.arange(len(preceding))
    return mapping
