"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Intermediate arrays are many times larger than the input text, so process small slices to limit memory use.
SLICE_BYTES = 2**20
_BYTES_PER_ROW = 64
_BYTES_PER_PYTHON_ROW = 512


def flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. The texts must be non-null."""
    binary = texts.cast(pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.chunk(0) if binary.num_chunks == 1 else binary.combine_chunks()
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding each slice's first item, is below ``limit``."""
    return [
        slice(start, end)
        for start, end in pairwise(run_bounds(np.cumsum(sizes) // limit).tolist())
    ]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split ``texts`` into slices of about ``limit`` bytes. An individual text is never split."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, limit
    )


def iter_rows(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[dict]:
    """Yield the rows of ``batches`` as dictionaries, converting one slice at a time."""
    for batch in batches:
        for row_slice in slice_texts(batch[text_column]):
            yield from batch[row_slice].to_pylist()


def map_to_rows(
    df: DataFrame,
    make_rows: Callable[[Iterable[pa.RecordBatch]], Iterable[dict]],
    schema: pa.Schema,
    payload_col: str,
) -> DataFrame:
    """Apply ``make_rows`` to each partition, emitting batches with about ``SLICE_BYTES`` of ``payload_col`` data."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in make_rows(batches):
            buffer.append(row)
            buffer_size += len(row.get(payload_col) or "") + _BYTES_PER_PYTHON_ROW
            if buffer_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one batch iterator per key. The input must be sorted by the non-null numeric column ``key``."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_bounds(batch[key].to_numpy()))
    )
    return (group for _, group in groupby(runs, lambda run: run[key][0].as_py()))
