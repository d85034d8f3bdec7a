"""Build a SparkSession for the CLI and read the configuration that operators depend on."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_PARTITION_SETTINGS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)
_CLUSTER_PARTITIONS = 200
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Spark's 10 MB default leaves headroom for estimates based on compressed files; measured sizes need less headroom.
_MEASURED_BROADCAST_LIMIT = "64MB"
_SIZE_PATTERN = re.compile(r"(-?\d+)\s*([kmgtp]?)b?")
_UNITS = ("", "k", "m", "g", "t", "p")
_DEFAULTS = {
    # Capturing the Python call site of every column expression triples the time it takes to build one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Prevent long-running streams from filling the shared directory with obsolete checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyflow").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # By default Spark launches one listing task per directory, up to 10,000.
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        spark.conf.get(_LISTING_PARALLELISM_KEY, None) or get_task_count(spark),
    )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage whose input size does not reflect its cost."""
    cores = spark.sparkContext.defaultParallelism
    configured_partitions = next(
        filter(None, (spark.conf.get(key, None) for key in _PARTITION_SETTINGS)), None
    )
    return max(
        cores,
        int(
            configured_partitions or (cores if is_local(spark) else _CLUSTER_PARTITIONS)
        ),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in measured bytes, using the session's value if set. Negative means disabled."""
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", _MEASURED_BROADCAST_LIMIT
    )
    number, unit = _SIZE_PATTERN.fullmatch(setting.strip().lower()).groups()
    return int(number) * 1024 ** _UNITS.index(unit)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads so their Spark jobs can overlap, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
