"""Executor-side I/O for large numbers of small CSV directories on a mounted file system, partitioned by id.

Spark's file sources commit and list every directory through the driver, and add milliseconds of overhead per file
regardless of size. Here Spark still formats, shuffles and parses the rows; the tasks only read and write bytes.
"""

from __future__ import annotations

import codecs
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, timestamp_millis

from tallyflow.session import get_task_count
from tallyflow.workspace import checkpoint

_FILE_NAME = "part-00000.csv"
# Larger files justify the fixed overhead of Spark's reader, which can also split them.
_SMALL_FILE_BYTES = 4 * 2**20
_BYTES_PER_TASK = 8 * 2**20
_URI_SAFE_CHARS = "/:=@!$&'()*+,;"


@dataclass(frozen=True)
class MountedFolders:
    """Partition directories ``<root>/<column>=<id>``, mounted at the same path on every executor."""

    root: str
    column: str
    compressed_suffixes: tuple[str, ...]

    def write(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        """Write one file per id in ``headers``, with its header and ``lines``. Both need the id and ``text`` columns.

        Files are written atomically, so task retries are safe. Directories that contain other files are
        skipped, and their ids are returned.
        """
        all_lines = headers.withColumn("part", lit(0)).unionByName(
            lines.withColumn("part", lit(1))
        )
        ordered = self._dealt(all_lines).sortWithinPartitions(self.column, "part")
        encoded = ordered.select(
            col(self.column).cast("bigint"),
            concat_ws("", "text", lit("\n")).cast("binary"),
        )
        return checkpoint(encoded.mapInArrow(self._write, f"{self.column} bigint"))

    def files(self, ids: DataFrame) -> DataFrame:
        """List the ``path``, ``modificationTime`` and ``length`` of each file in the directories for ``ids``.

        ``small`` is true if all files in the directory are small and uncompressed. Hidden and empty files are skipped.
        """
        schema = f"{self.column} bigint, path string, modificationTime bigint, length bigint, small boolean"
        listing = (
            self._dealt(ids.select(self.column))
            .distinct()
            .mapInArrow(self._list, schema)
        )
        return listing.withColumn(
            "modificationTime", timestamp_millis("modificationTime")
        )

    def read(
        self, files: DataFrame, total_bytes: int, line_feeds_only: bool
    ) -> DataFrame:
        """Read each of the small ``files`` into one row with its ``file_id`` and a ``file_lines`` array.

        Carriage returns are also treated as line terminators unless ``line_feeds_only`` is set.
        """
        num_tasks = max(
            get_task_count(files.sparkSession), total_bytes // _BYTES_PER_TASK
        )
        repartitioned = files.select(self.column, "path").repartition(num_tasks, "path")
        schema = f"{self.column} bigint, file_id string, lines array<binary>"
        contents = repartitioned.mapInArrow(
            lambda batches: self._read(batches, line_feeds_only), schema
        )
        return contents.select(
            self.column,
            "file_id",
            col("lines").cast("array<string>").alias("file_lines"),
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Drop null ids and repartition by id.

        Small directories cost more than their size suggests, so the partitions must not be coalesced by size.
        """
        return df.filter(isnotnull(self.column)).repartition(
            get_task_count(df.sparkSession), self.column
        )

    def _write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging_name = f".{uuid.uuid4().hex}.staged"
        skipped_ids = []
        for key, lines in groupby(
            (row for batch in batches for row in _rows(batch)), itemgetter(0)
        ):
            directory = self._folder(key)
            if any(
                entry.name != _FILE_NAME for entry in _list_visible_entries(directory)
            ):
                skipped_ids.append(key)
                continue
            os.makedirs(directory, exist_ok=True)
            with open(f"{directory}/{staging_name}", "wb") as file:
                file.writelines(map(itemgetter(1), lines))
            os.replace(f"{directory}/{staging_name}", f"{directory}/{_FILE_NAME}")
        yield pa.record_batch({self.column: pa.array(skipped_ids, pa.int64())})

    def _list(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (self.column, "path", "modificationTime", "length", "small")
        for batch in batches:
            rows = []
            for (key,) in _rows(batch):
                file_stats = {
                    entry.path: entry.stat() for entry in _walk_files(self._folder(key))
                }
                has_compressed = any(
                    path.lower().endswith(self.compressed_suffixes)
                    for path in file_stats
                )
                is_small = not has_compressed and all(
                    stat.st_size <= _SMALL_FILE_BYTES for stat in file_stats.values()
                )
                rows += [
                    (
                        key,
                        f"file:{path}",
                        stat.st_mtime_ns // 10**6,
                        stat.st_size,
                        is_small,
                    )
                    for path, stat in file_stats.items()
                    if stat.st_size
                ]
            if rows:
                yield pa.record_batch(dict(zip(columns, zip(*rows))))

    def _read(
        self, batches: Iterator[pa.RecordBatch], line_feeds_only: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            uris = pa.array(
                [quote(path, _URI_SAFE_CHARS) for path in paths], pa.string()
            )
            lines = pa.array(
                [_read_lines(path, line_feeds_only) for path in paths],
                pa.list_(pa.binary()),
            )
            yield pa.record_batch(
                {self.column: batch[self.column], "file_id": uris, "lines": lines}
            )

    def _folder(self, key: int) -> str:
        return f"{self.root}/{self.column}={key}"


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )


def _list_visible_entries(directory: str) -> list[os.DirEntry]:
    """Return the entries visible to Spark's readers, or an empty list if the directory does not exist."""
    try:
        with os.scandir(directory) as entries:
            return [
                entry
                for entry in entries
                if entry.name[0] not in "._" and not entry.name.endswith("._COPYING_")
            ]
    except (FileNotFoundError, NotADirectoryError):
        return []


def _walk_files(directory: str) -> Iterator[os.DirEntry]:
    for entry in _list_visible_entries(directory):
        yield from _walk_files(entry.path) if entry.is_dir() else [entry]


def _read_lines(path: str, line_feeds_only: bool) -> list[bytes]:
    with open(path.removeprefix("file:"), "rb") as file:
        content = file.read().removeprefix(codecs.BOM_UTF8)
    return (
        content.removesuffix(b"\n").split(b"\n")
        if content and line_feeds_only
        else content.splitlines()
    )
