"""Limit Python worker memory. Spark reuses workers, so each would otherwise stay at its peak memory usage."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB unless a size is already configured. Results are unaffected.

    By default a batch contains 10,000 full texts, and each task holds several copies of it off-heap.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, None) or "4m"
    )


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release unused allocator memory to the OS when the block or decorated function exits."""
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)
