"""Substring deduplication steps that process a single document shard or signature bucket.

A shard's texts are concatenated in a deterministic order, so byte offsets are stable across steps
and task retries. Signatures dominate the shuffle volume, so each is packed into a few bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyflow.llm.batches import flatten_texts, run_bounds, find_true_runs
from tallyflow.llm.memory import releasing_memory

# A signature stores its bucket in the high 32 bits and a tag in the low 32. An occurrence's "place" is the
# index of the shard's first block with that signature, plus a flag if multiple documents in the shard have it.
_OCCURRENCE_DTYPE = np.dtype([("tag", "<u4"), ("place", "<u2")])
_HOME_DTYPE = np.dtype([("tag", "<u4"), ("place", "<u2"), ("shard", "<u4")])
_BLOCK_BYTES = 256
_MULTI_DOCUMENT_FLAG = 2**15
# Periodic text has one signature throughout. Splitting it at this length produces identical passages.
_MAX_PASSAGE_WINDOWS = 1024
# Hash in chunks that fit in the CPU cache, and limit the other working arrays to one slice of the shard.
_WINDOWS_AT_ONCE = 2**14
_WINDOWS_PER_SLICE = 2**19
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PASSAGE_TYPE = pa.struct(
    {
        "home": pa.int64(),
        "text": pa.binary(),
        "doc_id": pa.int64(),
        "shard": pa.int64(),
        "starts": pa.list_(pa.int64()),
    }
)


class TextShard:
    """A shard of documents, viewed as ``width``-byte sliding windows hashed into ``bucket_count`` buckets."""

    def __init__(self, rows: pa.Table, width: int, bucket_count: int):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = rows["shard"][0].as_py()
        self._width = width
        self._bucket_count = bucket_count
        self._data, self._bounds = flatten_texts(self._rows["text"])
        self._doc_ids = self._rows["doc_id"].drop_null().to_numpy()

    @releasing_memory()
    def sightings(self) -> pa.Table:
        """Return the first occurrence of each distinct signature, packed by bucket."""
        blocks, doc_idx, signatures = _concat_slices(
            (
                (starts // _BLOCK_BYTES).astype(np.uint32),
                doc_idx.astype(np.uint32),
                signatures,
            )
            for starts, _, doc_idx, signatures in self._stretches()
        )
        order = np.argsort(signatures)
        blocks, doc_idx, signatures = blocks[order], doc_idx[order], signatures[order]
        group_starts = run_bounds(signatures)[:-1]
        is_multi_doc = np.minimum.reduceat(
            doc_idx, group_starts
        ) != np.maximum.reduceat(doc_idx, group_starts)
        blocks, signatures = (
            np.minimum.reduceat(blocks, group_starts) % _MULTI_DOCUMENT_FLAG,
            signatures[group_starts],
        )
        blocks[is_multi_doc] += _MULTI_DOCUMENT_FLAG
        records = np.rec.fromarrays(
            [signatures.astype(np.uint32), blocks], _OCCURRENCE_DTYPE
        )
        buckets, packed = _pack(signatures >> 32, records)
        return pa.table(
            {
                "bucket": buckets,
                "shard": np.full(len(buckets), self._number),
                "packed": packed,
            }
        )

    @releasing_memory()
    def suspects(self, homes: pa.Table) -> pa.Table:
        """Return the duplicate candidates: runs of windows whose signature has a home key."""
        starts, ends, _, _ = self._runs_by_home(homes)
        return pa.table(
            {"shard": np.full(len(starts), self._number), "start": starts, "end": ends}
        )

    @releasing_memory()
    def passages(self, homes: pa.Table) -> pa.Table:
        """Return each distinct candidate passage with all its start offsets in the earliest document containing it."""
        text = memoryview(self._data)
        distinct_passages = {}
        runs = zip(*(column.tolist() for column in self._runs_by_home(homes)))
        for run_start, run_end, doc_id, home in runs:
            for start in range(run_start, run_end, _MAX_PASSAGE_WINDOWS):
                passage = text[
                    start : min(start + _MAX_PASSAGE_WINDOWS, run_end) + self._width - 1
                ].tobytes()
                min_doc_id, _, starts = distinct_passages.setdefault(
                    (home, passage), (doc_id, self._number, [])
                )
                if doc_id == min_doc_id:
                    starts.append(start)
        return pa.Table.from_struct_array(
            pa.array([k + v for k, v in distinct_passages.items()], _PASSAGE_TYPE)
        )

    @releasing_memory()
    def without_repeats(
        self, flagged_runs: pa.Table, whole_characters: bool, schema: pa.Schema
    ) -> pa.Table:
        """Return each document's size, removed spans and remaining bytes, given its candidate and original runs."""
        starts, ends = _find_duplicate_runs(flagged_runs)
        runs = np.column_stack([starts, ends + self._width - 1])

        spans, deduped = [], []
        runs_by_document = np.split(runs, np.searchsorted(starts, self._bounds[1:-1]))
        for (doc_start, doc_end), doc_runs in zip(
            pairwise(self._bounds.tolist()), runs_by_document
        ):
            text = self._data[doc_start:doc_end].tobytes()
            bounds = _merge_span_bounds(
                text, (doc_runs - doc_start).tolist(), whole_characters
            )
            spans.append(list(zip(bounds[::2], bounds[1::2])))
            deduped.append(
                b"".join(
                    text[lo:hi]
                    for lo, hi in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
                )
            )
        columns = [
            np.diff(self._bounds),
            pa.array(spans, pa.list_(_SPAN_TYPE)),
            deduped,
            self._rows["carried"],
        ]
        return pa.table(columns, schema=schema)

    def _stretches(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per slice, the start, end, document index and signature of each run of same-signature windows."""
        bounds = self._bounds[: len(self._doc_ids) + 1]
        window_count = max(0, bounds[-1] - self._width + 1)
        window_ends = np.maximum(bounds[:-1], bounds[1:] - self._width + 1)
        splits = np.union1d(bounds, window_ends)
        for start in range(0, max(1, window_count), _WINDOWS_PER_SLICE):
            end = min(start + _WINDOWS_PER_SLICE, window_count)
            offsets, hashes = self._runs_by_hash(
                start, end, splits[slice(*np.searchsorted(splits, [start, end]))]
            )
            doc_idx = np.searchsorted(bounds, offsets[:-1], side="right") - 1
            within_doc = offsets[:-1] < window_ends[doc_idx]
            signatures = _compute_signatures(hashes[within_doc], self._bucket_count)
            yield offsets[:-1][within_doc], offsets[1:][within_doc], doc_idx[
                within_doc
            ], signatures

    def _runs_by_hash(
        self, start: int, end: int, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the boundaries and hashes of window runs that share a minimizer, breaking runs at ``splits``."""
        data = self._data[start:]
        is_start = np.zeros(end - start, bool)
        is_start[splits - start] = is_start[::_WINDOWS_AT_ONCE] = True
        hashes = [np.empty(0, np.uint64)]
        for lo in range(0, len(is_start), _WINDOWS_AT_ONCE):
            hi = min(lo + _WINDOWS_AT_ONCE, len(is_start))
            min_hashes = _min_anchor_hashes(
                data[lo : hi + self._width - 1], self._width
            )
            is_start[lo + 1 : hi] |= min_hashes[1:] != min_hashes[:-1]
            hashes.append(min_hashes[np.flatnonzero(is_start[lo:hi])])
        return np.append(start + np.flatnonzero(is_start), end), np.concatenate(hashes)

    def _stretches_with_homes(
        self, packed_homes: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the runs whose signature has a home key, replacing the signature with that key."""
        buckets, records = _unpack(packed_homes, "bucket", _HOME_DTYPE)
        shared_signatures, order = np.unique(
            buckets << 32 | records["tag"], return_index=True
        )
        homes = (records["shard"].astype(np.int64) << 16 | records["place"])[order]
        for starts, ends, doc_idx, signatures in self._stretches():
            # Binary search is several times faster when the lookup keys are sorted.
            lookup_order = np.argsort(signatures)
            home_idx = np.empty(len(signatures), np.int64)
            home_idx[lookup_order] = np.searchsorted(
                shared_signatures[:-1], signatures[lookup_order]
            )
            has_home = shared_signatures[home_idx] == signatures
            yield starts[has_home], ends[has_home], doc_idx[has_home], homes[
                home_idx[has_home]
            ]

    def _runs_by_home(self, packed_homes: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the start, end, ``doc_id`` and home of each run of windows that share a home key."""
        if not len(packed_homes):
            return (np.empty(0, np.int64),) * 4
        starts, ends, doc_idx, homes = _concat_slices(
            self._stretches_with_homes(packed_homes)
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (homes[1:] != homes[:-1]) | (starts[1:] != ends[:-1])
        is_start = is_boundary[:-1]
        is_end = is_boundary[1:]
        return (
            starts[is_start],
            ends[is_end],
            self._doc_ids[doc_idx[is_start]],
            homes[is_start],
        )


def assign_homes(sightings: pa.Table) -> pa.Table:
    """Return the home key (first occurrence) of each multi-document signature in a bucket, packed by shard."""
    shards, records = _unpack(sightings.sort_by("shard"), "shard", _OCCURRENCE_DTYPE)
    order = np.argsort(records["tag"])
    group_bounds = run_bounds(records["tag"][order])
    first_idx = np.minimum.reduceat(order, group_bounds[:-1])
    counts = np.diff(group_bounds)
    is_shared = (counts > 1) | (records["place"][first_idx] >= _MULTI_DOCUMENT_FLAG)
    first_occurrences = np.empty(len(order), np.int64)
    first_occurrences[order] = np.repeat(np.where(is_shared, first_idx, -1), counts)

    has_home = first_occurrences >= 0
    first_idx = first_occurrences[has_home]
    homes = np.rec.fromarrays(
        [records["tag"][has_home], records["place"][first_idx], shards[first_idx]],
        _HOME_DTYPE,
    )
    target_shards, packed = _pack(shards[has_home], homes)
    bucket = np.full(len(target_shards), sightings["bucket"][0].as_py())
    return pa.table({"bucket": bucket, "shard": target_shards, "packed": packed})


def _concat_slices(slices: Iterable[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*slices)]


def _find_duplicate_runs(flagged_runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of candidate windows not marked as original."""
    signs = np.where(flagged_runs["original"].to_numpy(), -1, 1)
    bounds, inverse = np.unique(
        np.concatenate([flagged_runs["start"], flagged_runs["end"]]),
        return_inverse=True,
    )
    start_idx, end_idx = find_true_runs(
        np.cumsum(np.bincount(inverse, np.concatenate([signs, -signs]))) > 0
    )
    return bounds[start_idx], bounds[end_idx]


def _min_anchor_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum anchor hash. An anchor is half a window long, in whole 8-byte words."""
    anchor_bytes = 8 * max(1, width // 16)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for offset in range(0, anchor_bytes, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    covered = 1
    while step := min(covered, width - anchor_bytes + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _compute_signatures(hashes: np.ndarray, bucket_count: int) -> np.ndarray:
    """Convert minimum hashes to signatures. They are biased toward small values, so remix them before bucketing."""
    mixed = (hashes ^ hashes >> 32) * _ODD_MULTIPLIER
    return (mixed % bucket_count << 32 | mixed >> 32).astype(np.int64)


def _merge_span_bounds(
    text: bytes, runs: list[list[int]], whole_characters: bool
) -> list[int]:
    """Merge sorted byte ``runs`` that overlap or touch into a flat ``[start, end, start, end, ...]`` list."""

    def splits_character(position: int) -> bool:
        return (
            whole_characters and position < len(text) and text[position] & 0xC0 == 0x80
        )

    bounds: list[int] = []
    for start, end in runs:
        while splits_character(start):
            start -= 1
        while splits_character(end):
            end += 1
        if bounds and start <= bounds[-1]:
            bounds[-1] = end
        else:
            bounds += [start, end]
    return bounds


def _pack(sorted_keys: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    bounds = run_bounds(sorted_keys)
    packed = [records[start:end].tobytes() for start, end in pairwise(bounds)]
    return sorted_keys[bounds[:-1]], pa.array(packed, pa.binary())


def _unpack(rows: pa.Table, key: str, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_texts(rows["packed"])
    return np.repeat(
        rows[key].to_numpy(), np.diff(bounds) // dtype.itemsize
    ), data.view(dtype)
