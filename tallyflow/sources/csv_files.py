"""CSV I/O with a header and RFC 4180 quoting. All values round-trip, except that empty strings are read as null."""

from __future__ import annotations

import math
import posixpath
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    bool_and,
    col,
    expr,
    floor,
    format_string,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    to_csv,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyflow.functions.counts import alias_columns, sum_counts
from tallyflow.functions.csv_lines import is_well_formed
from tallyflow.operators.lookup import size_metrics
from tallyflow.sources.csv_records import (
    TEXT_OPTIONS,
    CsvRecords,
    with_file_metadata,
    has_balanced_quotes,
)
from tallyflow.sources.files import Folder
from tallyflow.sources.raw_files import MALFORMED, has_columns
from tallyflow.sources.tables import file_stream
from tallyflow.workspace import attach_observation, get_checkpoint_dir

# By default Spark escapes with backslashes, trims whitespace on write and truncates timestamps to milliseconds.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Target file size for exports, since Spark's CSV reader cannot split a file with multiline values.
_BYTES_PER_FILE = 32 * 2**20
# A file may reach this multiple of the target size before rows are repartitioned to balance file sizes.
_MAX_OVERSIZE_FACTOR = 4
_ROWS_PER_CHUNK = 1024


class ExportSize(NamedTuple):
    """Export size estimates, in bytes.

    ``total`` is the overall size, ``width`` is the highest mean row size of any partition, and ``largest_file``
    is the maximum file size when each partition is split into files based on its mean row size.
    """

    total: int = 0
    width: float = 0
    largest_file: float = 0


def read_csv_records(
    spark: SparkSession, path: str, multi_line: bool = True
) -> CsvRecords:
    """Read a CSV file or directory as ``CsvRecords``."""
    return CsvRecords(_read_text_lines(spark, path), multi_line)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or directory with a common header. Without ``schema``, types are inferred in an extra pass.

    A stray quote raises ``ValueError``, and a header or value that does not match ``schema`` is an error
    rather than a silent null. Files are split across tasks unless there are multiline values.
    """
    multi_line = (
        not spark.read.text(path).filter(~is_well_formed(col("value"))).isEmpty()
    )
    if multi_line and not has_balanced_quotes(_read_text_lines(spark, path)):
        for malformed_row in (
            read_csv_records(spark, path)
            .body()
            .filter(col("fault") == MALFORMED)
            .take(1)
        ):
            raise ValueError(
                f"{malformed_row.file_id} has a stray quote: {malformed_row.line_text[:200]}"
            )
    reader = spark.read.options(**_DIALECT, multiLine=multi_line, enforceSchema=False)
    return (
        reader.csv(path, inferSchema=True)
        if schema is None
        else reader.csv(path, schema, mode="FAILFAST")
    )


def read_csv_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str], multi_line: bool = True
) -> DataFrame:
    """Read ``columns`` (header name to output name) as strings, regardless of their position in each file.

    Raises ``ValueError`` if a file is missing a column. A line with a stray quote fails the job that reads
    it. Files of any size are split across tasks. Multiline values require ``multi_line``.
    """
    records = read_csv_records(spark, path, multi_line)
    in_all_files = array(
        *(bool_and(has_columns([name])).eqNullSafe(True) for name in columns)
    )
    files, observation = attach_observation(records.files, found=in_all_files)
    body = records.body(columns, files)
    if missing := [
        name for name, found in zip(columns, observation.get["found"]) if not found
    ]:
        raise ValueError(f"{path} has no column {', '.join(map(repr, missing))}")
    error_message = format_string(
        "%s has a stray quote: %.200s", "file_id", "line_text"
    )
    is_valid = assert_true(~col("fault").eqNullSafe(MALFORMED), error_message).isNull()
    return body.filter(is_valid).select(*columns.values())


def stream_csv_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the files in ``input_dir``, to be parsed by ``CsvRecords`` in each micro-batch."""
    return with_file_metadata(
        file_stream(spark, "value string", files_per_batch)
        .options(**TEXT_OPTIONS)
        .text(input_dir)
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for this module's CSV dialect. The caller sets the save mode and partitioning."""
    return df.write.format("csv").options(**_WRITE_OPTIONS)


def csv_line(*values: Column | str) -> Column:
    """Serialize ``values`` as ``csv_writer`` would, without the trailing line feed."""
    return to_csv(struct(*values), _WRITE_OPTIONS)


def measure_export_sizes(df: DataFrame, *filters: Column) -> list[ExportSize]:
    """Return the export size of ``df``, followed by that of the rows matching each filter, in a single pass."""
    value_cols = [f"value_{i}" for i in range(len(df.columns))]
    flag_cols = [f"subset_{i}" for i in range(len(filters))]
    flagged = df.select("*", *filters).toDF(*value_cols, *flag_cols)
    chunk_id = expr(f"monotonically_increasing_id() div {_ROWS_PER_CHUNK}")
    chunked = flagged.withColumns({"source": spark_partition_id(), "stretch": chunk_id})
    chunks = chunked.groupBy("source", "stretch", *flag_cols).agg(
        *alias_columns(size_metrics(flagged.select(*value_cols)))
    )
    by_export = chunks.select(
        "*", posexplode(array(lit(True), *flag_cols)).alias("export", "is_part")
    )
    sizes = {
        export: ExportSize(*size)
        for export, *size in _aggregate_export_sizes(
            by_export.filter("is_part")
        ).collect()
    }
    return [sizes.get(export, ExportSize()) for export in range(1 + len(filters))]


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    size: ExportSize | None = None,
) -> None:
    """Write a directory of CSV files in parallel. ``mode="overwrite"`` replaces an existing export.

    Unless ``size`` is supplied from ``measure_export_sizes``, an extra pass measures row sizes so that files
    stay small regardless of partition size. If consecutive wide rows would still produce an oversized file, all
    rows are repartitioned evenly and row order is not preserved.
    """
    if size is None:
        (size,) = measure_export_sizes(df)
    if size.largest_file > _MAX_OVERSIZE_FACTOR * _BYTES_PER_FILE:
        writer = csv_writer(df.repartition(math.ceil(size.total / _BYTES_PER_FILE)))
    else:
        writer = csv_writer(df).option(
            "maxRecordsPerFile", _rows_per_file(df.sparkSession, size.width)
        )
    writer.mode(mode).save(path)


def export_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    titles: Sequence[str] | None = None,
) -> None:
    """Write a report-sized DataFrame to a single CSV file. An empty DataFrame produces only the header.

    ``titles`` replace the column names in the header and may contain duplicates. Only the write runs in a single
    task. Output is staged in the shared directory, so an existing file stays intact until the new one is complete.
    """
    if titles:
        header = struct(
            *(lit(title).alias(name) for title, name in zip(titles, df.columns))
        ).alias("cells")
        cells = struct(
            *(col(name).cast("string").alias(name) for name in df.columns)
        ).alias("cells")
        lines = df.select(cells, struct(*order_by).alias("place"))
        with_header = lines.unionByName(
            df.sparkSession.range(0, 1, 1, 1).select(header), allowMissingColumns=True
        )
        single_partition = (
            with_header.repartition(1).sortWithinPartitions("place").select("cells.*")
        )
    else:
        single_partition = (
            df.repartition(1).sortWithinPartitions(*order_by)
            if order_by
            else df.repartition(1)
        )
    parent, name = posixpath.split(path)
    scratch = Folder(df.sparkSession, get_checkpoint_dir(df.sparkSession))
    with scratch.staging() as staging:
        csv_writer(single_partition).options(
            header=not titles, maxRecordsPerFile=0
        ).save(f"{scratch.path}/{staging}")
        (part_file,) = scratch.names(staging, "part-")
        Folder(df.sparkSession, parent or ".").copy_in(
            scratch, f"{staging}/{part_file}", name
        )


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(path))


def _aggregate_export_sizes(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk sizes into the ``ExportSize`` fields for each non-empty ``export``."""
    window = Window.partitionBy("export", "source")
    preceding = window.orderBy("stretch").rangeBetween(Window.unboundedPreceding, -1)
    width = F.sum("bytes").over(window) / F.sum("rows").over(window)
    preceding_rows = F.sum("rows").over(preceding)
    files = (
        chunks.withColumns({"earlier_rows": zeroifnull(preceding_rows), "width": width})
        .withColumn("file", floor(col("earlier_rows") * col("width") / _BYTES_PER_FILE))
        .groupBy("export", "source", "width", "file")
        .agg(*sum_counts(["rows", "bytes"]))
    )
    # A single chunk of very wide rows can span several files.
    file_bytes = expr(f"bytes * least(1, {_BYTES_PER_FILE} / width / rows)")
    aggregations = {
        "total": F.sum("bytes"),
        "width": F.max("width"),
        "largest_file": F.max(file_bytes),
    }
    return files.groupBy("export").agg(*alias_columns(aggregations))


def _rows_per_file(spark: SparkSession, width: float) -> int:
    """Return how many rows of ``width`` bytes fit in a file, capped by the session's ``maxRecordsPerFile``."""
    target_rows = max(1, int(_BYTES_PER_FILE / (width or 1)))
    configured_limit = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    return min(target_rows, configured_limit) if configured_limit > 0 else target_rows
