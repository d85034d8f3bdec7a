"""Read and write tables partitioned by a single column."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

# On a locally mounted path, Hadoop writes a hidden checksum file for every file, doubling the file count.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def replace_partitions(writer: DataFrameWriter, partition_col: str, path: str) -> None:
    """Overwrite only the partitions present in the writer's data (dynamic partition overwrite)."""
    partitioned_writer = writer.partitionBy(partition_col).options(**_NO_CHECKSUM_FILES)
    partitioned_writer.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)


def read_partition_range(
    reader: DataFrameReader, path: str, partition_col: str, low: int, high: int
) -> DataFrame:
    """Load the partitions, if any, with ``partition_col`` between ``low`` and ``high`` inclusive.

    A partition filter would skip reading the other partitions, but Spark would still list their files.
    """
    try:
        df = reader.option("basePath", path).load(
            f"{path}/{partition_col}={range_glob(low, high)}"
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Disable partition discovery, which requires ``path`` to exist.
        df = reader.option("recursiveFileLookup", True).load([])
    # With no input files, Spark treats the partition column as a data column, which some formats reject.
    return df if len(df._jdf.inputFiles()) else df.filter("false")


def range_glob(low: int, high: int) -> str:
    """Build a glob matching exactly the integers in ``[low, high]``. Its length grows only with their digit count."""
    negative_patterns = (
        f"-{pattern}" for pattern in _decimal_prefix_patterns(max(1, -high), -low)
    )
    return (
        "{"
        + ",".join([*negative_patterns, *_decimal_prefix_patterns(max(0, low), high)])
        + "}"
    )


def _decimal_prefix_patterns(low: int, high: int) -> Iterator[str]:
    """Yield globs that cover a non-negative integer range using the largest blocks with a common decimal prefix."""
    while low <= high:
        num_wildcards = 0
        while (
            low
            and low % 10 ** (num_wildcards + 1) == 0
            and low + 10 ** (num_wildcards + 1) <= high + 1
        ):
            num_wildcards += 1
        yield f"{low // 10**num_wildcards}{'[0-9]' * num_wildcards}"
        low += 10**num_wildcards
