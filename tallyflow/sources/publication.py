"""Publish CSV batches that become visible to consumers only once they are complete.

Each batch is stored in ``<root>/data/batch_id=<id>``. After its files are written, a ready marker is
appended to ``<root>/markers`` as a JSON line. Readers rely on the markers, so publishing needs no atomic
rename and is safe on object stores.

Spark's file sources handle every partition directory on the driver. On a mounted file system, large numbers
of batches are therefore written, listed and read in executor tasks instead. The layout and content are identical.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyflow.functions.draws import keyed_hash
from tallyflow.functions.times import utc_now
from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.operators.lookup import Lookup, size_metrics
from tallyflow.session import get_task_count
from tallyflow.sources.csv_files import csv_line, csv_writer, export_csv
from tallyflow.sources.csv_records import (
    TEXT_OPTIONS,
    CsvRecords,
    WholeFiles,
    with_file_metadata,
    explode_file_lines,
)
from tallyflow.sources.files import Folder
from tallyflow.sources.mounted import MountedFolders
from tallyflow.sources.partitioned import read_partition_range, replace_partitions
from tallyflow.sources.tables import SCHEMAS, file_stream
from tallyflow.workspace import checkpoint, measure

_ROWS_PER_FILE = 1_000_000
# Up to this many partitions, Spark's file source overhead is comparable to starting Python workers.
_FEW_BATCHES = 500


def get_first_markers(markers: DataFrame) -> DataFrame:
    """Return one row per ``batch_id`` with its earliest marker timestamp as ``first_marked_at``."""
    return markers.groupBy("batch_id").agg(F.min("marked_at").alias("first_marked_at"))


class Publication:
    """Reads and writes CSV batches with the given ``schema`` under ``root``.

    ``headers`` maps CSV headers to column names where the two differ. ``data`` and ``markers``
    override the default data and marker directories under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        headers: Mapping[str, str] | None = None,
        data: str | None = None,
        markers: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        header_by_column = {name: header for header, name in (headers or {}).items()}
        self.titles = {
            name: header_by_column.get(name, name) for name in self.schema.names
        }
        self._data = Folder(spark, data or f"{root}/data")
        self._markers = Folder(spark, markers or f"{root}/markers")
        mount_path = self._data.mounted_path()
        self._mounted = (
            MountedFolders(mount_path, "batch_id", self._data.compressed_suffixes())
            if mount_path
            else None
        )

    def publish(self, df: DataFrame, batches: DataFrame | None = None) -> int:
        """Write each unmarked batch in ``df``, mark it ready, and return the number of batches published.

        ``batches`` can list the ids explicitly, so that an empty batch is published as a header-only file. It
        can also supply ``marked_at``, which determines the load order and defaults to the current time.
        """
        df = checkpoint(self.unmarked(df))
        batch_sizes = _count_rows_per_batch(df)
        if batches is not None:
            batch_sizes = (
                self.unmarked(batches).join(batch_sizes, "batch_id", "full").fillna(0)
            )
        batch_sizes, metrics = _collect_size_metrics(batch_sizes)
        self._write(df, batch_sizes, metrics)
        if metrics["rows"]:
            self._mark(batch_sizes)
        return metrics["rows"]

    def publish_file(
        self, df: DataFrame, batch_id: int, file_name: str, order_by: Sequence[str] = ()
    ) -> None:
        """Write a small batch as a single file and mark it ready. Does nothing if it is already marked."""
        if self.is_marked(batch_id):
            return
        df, metrics = measure(
            df.select(*self.titles).toDF(*self.titles.values()), rows=count("*")
        )
        export_csv(df, f"{self._data.path}/batch_id={batch_id}/{file_name}", order_by)
        self._mark(
            self.spark.sql(
                f"SELECT {batch_id}L AS batch_id, {metrics['rows']}L AS declared_rows"
            )
        )

    def lay_out(self, df: DataFrame) -> None:
        """Overwrite the partition of each ``batch_id`` in ``df`` without writing ready markers."""
        self._write(df, *_collect_size_metrics(_count_rows_per_batch(df)))

    def add_markers(self, markers: DataFrame) -> None:
        """Mark batches as ready by appending ``markers``, which must have the ``ready_markers`` schema."""
        writer = markers.write.mode("append").option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        writer.json(self._markers.path)

    def markers(self) -> DataFrame:
        """Read all ready markers."""
        paths = [self._markers.path] if self._markers.exists() else []
        return self.spark.read.schema(SCHEMAS["ready_markers"]).json(
            paths, mode="FAILFAST"
        )

    def marker_stream(self) -> DataFrame:
        """Read the ready markers as a stream."""
        self._markers.create()
        return file_stream(self.spark, SCHEMAS["ready_markers"]).json(
            self._markers.path, mode="FAILFAST"
        )

    def is_marked(self, batch_id: int) -> bool:
        """Return whether the batch has a ready marker."""
        return (
            self._markers.exists()
            and not self.markers().filter(col("batch_id") == batch_id).isEmpty()
        )

    def unmarked(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``batch_id`` has no ready marker."""
        if not self._markers.exists():
            return df
        return Lookup(self.markers().select("batch_id").distinct(), ["batch_id"]).join(
            df, "left_anti"
        )

    def read(self) -> DataFrame:
        """Read the rows of all marked batches, including ``batch_id`` and ``first_marked_at``."""
        return self.lines(get_first_markers(self.markers())).select(
            "batch_id", *self.schema.names, "first_marked_at"
        )

    def lines(self, batches: DataFrame) -> DataFrame:
        """Read each batch's rows and join them to ``batches``, which must have one row per ``batch_id``.

        Columns are resolved from each file's header, and missing columns are null. A row that does not
        match the schema is read as all nulls, so it cannot be mistaken for a valid one.
        """
        typed_df = self._typed(Lookup(batches, ["batch_id"]))
        return typed_df.withColumn("row", when(isnull("fault"), col("row"))).select(
            *batches.columns, "row.*"
        )

    def records(self, batch_lookup: Lookup, multi_line: bool = True) -> CsvRecords:
        """Read the CSV records of the requested batches, adding the lookup's non-key columns to each file."""
        if self._is_read_in_tasks(batch_lookup):
            small_files, line_dfs = self._read_in_tasks(batch_lookup, multi_line)
            return _select_batch_records(
                [explode_file_lines(small_files), *line_dfs], batch_lookup, multi_line
            )
        text_df = self._scan(
            self._text_reader(multi_line), "value string", batch_lookup
        )
        return _select_batch_records(
            [_prune_by_batch_id(with_file_metadata(text_df), batch_lookup)],
            batch_lookup,
            multi_line,
        )

    def versions(self, batch_lookup: Lookup) -> DataFrame:
        """Hash each batch's file paths, sizes and modification times into a ``version`` without opening any file."""
        if self._is_read_in_tasks(batch_lookup):
            files = self._mounted.files(batch_lookup.table)
        else:
            schema = (
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            files = _prune_by_batch_id(
                self._scan(self.spark.read.format("binaryFile"), schema, batch_lookup),
                batch_lookup,
            )
        return files.groupBy("batch_id").agg(
            expr("bit_xor(xxhash64(path, modificationTime, length)) AS version")
        )

    def holds(self, batch_id: int, expected_df: DataFrame) -> bool:
        """Return whether the batch matches ``expected_df`` by row count and checksum. Rows must be distinct."""

        def compute_fingerprint(df: DataFrame) -> tuple:
            text_df = df.select(
                *(
                    nullif(col(name).cast("string"), lit("")).alias(name)
                    for name in self.titles
                )
            )
            return tuple(
                text_df.agg(
                    count("*"), bit_xor(keyed_hash(text_df.columns, "content"))
                ).first()
            )

        return compute_fingerprint(expected_df) == compute_fingerprint(
            self.lines(self.spark.sql(f"SELECT {batch_id}L AS batch_id"))
        )

    def _typed(self, batch_lookup: Lookup) -> DataFrame:
        """Return ``records`` cast to the schema, using whole-file parsing where possible for files read in one task."""
        if not self._is_read_in_tasks(batch_lookup):
            return self.records(batch_lookup).typed(self.schema, self.titles)
        small_files, line_dfs = self._read_in_tasks(batch_lookup, multi_line=True)
        whole_files = WholeFiles(small_files)
        typed_df = whole_files.typed(self.schema, self.titles, batch_lookup)
        if whole_files.spanning_count:
            line_dfs.append(explode_file_lines(whole_files.spanning()))
        if not line_dfs:
            return typed_df
        fallback_df = _select_batch_records(
            line_dfs, batch_lookup, multi_line=True
        ).typed(self.schema, self.titles)
        return typed_df.unionByName(fallback_df.drop("line_no"))

    def _text_reader(self, multi_line: bool) -> DataFrameReader:
        return self.spark.read.format("text").options(
            **(TEXT_OPTIONS if multi_line else {})
        )

    def _scan(
        self, reader: DataFrameReader, schema: str, batch_lookup: Lookup
    ) -> DataFrame:
        """Scan the requested batch id range without listing other partitions or unrelated directories."""
        lenient_reader = reader.schema(f"{schema}, batch_id string").option(
            "ignoreInvalidPartitionPaths", True
        )
        min_id, max_id = (bound or 0 for bound in batch_lookup.id_range)
        return read_partition_range(
            lenient_reader, self._data.path, "batch_id", min_id, max_id
        )

    def _is_read_in_tasks(self, batch_lookup: Lookup) -> bool:
        """Return whether to read in tasks. The id range, not the batch count, bounds the partitions ``_scan`` lists."""
        min_id, max_id = (bound or 0 for bound in batch_lookup.id_range)
        return self._mounted is not None and max_id - min_id >= _FEW_BATCHES

    def _read_in_tasks(
        self, batch_lookup: Lookup, multi_line: bool
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the small files, plus the lines and file metadata of any batches with a large or compressed file."""
        metric_exprs = {
            "bytes": expr("sum(if(small, length, 0))"),
            "others": expr("count_if(NOT small)"),
        }
        files, metrics = measure(
            self._mounted.files(batch_lookup.table), **metric_exprs
        )
        small_files = self._mounted.read(
            files.filter("small"), metrics["bytes"] or 0, line_feeds_only=multi_line
        )
        if not metrics["others"]:
            return small_files, []
        fallback_batches = (
            files.filter("NOT small").select("batch_id").distinct().collect()
        )
        partition_paths = [
            f"{self._data.path}/batch_id={batch.batch_id}" for batch in fallback_batches
        ]
        reader = self._text_reader(multi_line).schema("value string, batch_id bigint")
        return small_files, [
            with_file_metadata(
                reader.option("basePath", self._data.path).load(partition_paths)
            )
        ]

    def _write(
        self, df: DataFrame, batch_sizes: DataFrame, metrics: Mapping[str, int]
    ) -> None:
        """Overwrite each batch's partition. ``batch_sizes`` and ``metrics`` come from ``_collect_size_metrics``."""
        if self._mounted and metrics["rows"] > _FEW_BATCHES:
            batch_sizes, metrics = _collect_size_metrics(
                self._write_in_tasks(df, batch_sizes)
            )
        if metrics["rows"] > metrics["empty"]:
            self._write_batches(df, Lookup(batch_sizes, ["batch_id"], size=metrics))
        if metrics["empty"]:
            header_cols = (
                lit(header).alias(name) for name, header in self.titles.items()
            )
            self._write_folders(
                batch_sizes.filter("declared_rows = 0").select(
                    *header_cols, "batch_id"
                ),
                header=False,
            )

    def _write_in_tasks(self, df: DataFrame, batch_sizes: DataFrame) -> DataFrame:
        """Write batches in tasks. Return the sizes of those left over, which need multiple files or an overwrite."""
        is_large = col("declared_rows") > _ROWS_PER_FILE
        large_batches = Lookup(batch_sizes.filter(is_large), ["batch_id"])
        headers = batch_sizes.filter(~is_large).select(
            "batch_id", csv_line(*map(lit, self.titles.values())).alias("text")
        )
        lines = (
            large_batches.only()
            .join(df, "left_anti")
            .select("batch_id", csv_line(*self.titles).alias("text"))
        )
        conflicting_batches = Lookup(self._mounted.write(headers, lines), ["batch_id"])
        return conflicting_batches.join(batch_sizes, "left_semi").unionByName(
            large_batches.table
        )

    def _write_batches(self, df: DataFrame, size_lookup: Lookup) -> None:
        """Write each small batch as a single file and split large batches across multiple tasks."""
        sized_df = size_lookup.only("declared_rows").join(
            df.select(struct(*self.titles).alias("line"), "batch_id")
        )
        salt = pmod(xxhash64("line"), ceil(col("declared_rows") / _ROWS_PER_FILE))
        # Per-file overhead dominates for small files, so set the partition count to stop AQE coalescing by size.
        repartitioned_df = sized_df.repartition(
            get_task_count(self.spark), "batch_id", salt
        )
        self._write_folders(
            repartitioned_df.select("line.*", "batch_id").toDF(
                *self.titles.values(), "batch_id"
            )
        )

    def _write_folders(self, df: DataFrame, header: bool = True) -> None:
        replace_partitions(
            csv_writer(df).option("header", header), "batch_id", self._data.path
        )

    def _mark(self, batch_sizes: DataFrame) -> None:
        """Write ready markers. Each batch is marked only once, so ``batch_id`` is reused as ``marker_id``."""
        id_exprs = ("bigint(batch_id) AS marker_id", "bigint(batch_id) AS batch_id")
        path_expr = "concat('data/batch_id=', batch_id) AS data_path"
        timestamped_df = (
            batch_sizes
            if "marked_at" in batch_sizes.columns
            else batch_sizes.withColumn("marked_at", utc_now())
        )
        self.add_markers(
            timestamped_df.selectExpr(
                *id_exprs, "marked_at", path_expr, "declared_rows"
            )
        )


def _count_rows_per_batch(df: DataFrame) -> DataFrame:
    return deduplicate_with_counts(df.select("batch_id"), "declared_rows")


def _collect_size_metrics(batch_sizes: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return measure(
        batch_sizes,
        **size_metrics(batch_sizes),
        empty=count_if(col("declared_rows") == 0),
    )


def _select_batch_records(
    line_dfs: Sequence[DataFrame], batch_lookup: Lookup, multi_line: bool
) -> CsvRecords:
    join_type = (
        "left_semi" if batch_lookup.table.columns == batch_lookup.keys else "inner"
    )
    return CsvRecords(
        reduce(DataFrame.unionByName, line_dfs),
        multi_line,
        lambda df: batch_lookup.join(df, join_type),
    )


def _prune_by_batch_id(df: DataFrame, batch_lookup: Lookup) -> DataFrame:
    return batch_lookup.prune(
        df.withColumn("batch_id", col("batch_id").try_cast("bigint"))
    )
