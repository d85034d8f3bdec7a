"""Read and write web archives that are compressed with Zstandard and a dictionary (``.warc.zst``)."""

from __future__ import annotations

import io
import math
import string
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, regexp_extract, sha2, when

from tallyflow.llm.batches import iter_rows, map_to_rows
from tallyflow.llm.text import sanitize_text
from tallyflow.llm.warc_records import labelled_sha1, parse_record, render_record
from tallyflow.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    SKIPPABLE_MAGICS,
    WHOLE_FILE,
    Frame,
    InvalidArchive,
    Split,
    plan_splits,
    read_frames,
    skippable_header,
)
from tallyflow.operators.lookup import Lookup
from tallyflow.sources.files import Folder

SUFFIX = ".warc.zst"

_PAGE_URN = "urn:tallyflow:page"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 2**16
_CHUNK_BYTES = 2**22
_READ_BUFFER_BYTES = 2**20
# Spark's text writer appends a line feed to each row. This header wraps it in a skippable frame that decoders ignore.
_SKIP_LINE_FEED_HEADER = skippable_header(SKIPPABLE_MAGICS[0], 1)
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_SPLITS_SCHEMA = pa.schema(
    {"path": pa.string(), "split": pa.struct(dict.fromkeys(Split._fields, pa.int64()))}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    max_record_bytes: int = 2**27,
    max_loaded_bytes: int = 2**26,
    split_bytes: int = 2**26,
) -> DataFrame:
    """Read the archives under ``path`` into one row per record, with the ``offset`` and ``length`` of its frame.

    A frame that cannot be decoded, exceeds ``max_record_bytes`` or is not exactly one valid record
    produces a row with only its location and an ``error``, and reading continues. If ``strict`` is
    set, it fails the job instead. Empty files and directories produce no rows.

    Archives of up to ``max_loaded_bytes`` are loaded whole, from any file system that Spark supports.
    Larger ones are divided at frame boundaries into splits of about ``split_bytes``, which separate
    tasks stream and decode. This requires a file system that PyArrow also supports.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    small_files_df = files_df.filter(col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    splits_df = _plan_file_splits(
        files_df.filter(col("length") > max_loaded_bytes), max_record_bytes, split_bytes
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for file_path, content, split in zip(
                batch["path"].to_pylist(), batch["content"], batch["split"].to_pylist()
            ):
                with _open_archive(file_path, content.as_buffer()) as stream:
                    for frame in read_frames(
                        stream,
                        max_record_bytes,
                        Split(**split) if split else WHOLE_FILE,
                    ):
                        row = {
                            "path": file_path,
                            "offset": frame.offset,
                            "length": frame.length,
                            **_frame_to_row(frame),
                        }
                        if strict and "error" in row:
                            raise InvalidArchive(
                                f"{file_path}, byte {frame.offset}: {row['error']}"
                            )
                        yield row

    return map_to_rows(
        small_files_df.unionByName(splits_df, allowMissingColumns=True),
        read_partition,
        _RECORDS_SCHEMA,
        "payload",
    )


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC record in the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes the response record and the others become revisit records that refer to it.
    Null HTML is written as an empty payload and a null URL as ``about:blank``. A page without an ID
    is never referenced. Duplicate rows produce duplicate records.

    Each task writes one archive with its own dictionary through Spark's output committer, so retries
    leave no partial files.
    """
    payloads_df = pages_df.select(
        "page_id",
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("html"),
    )
    hashed_df = payloads_df.withColumn(
        "digest", when(length("html") >= min_revisit_bytes, sha2("html", 256))
    )
    digest_counts_df = hashed_df.groupBy("digest").agg(
        F.max("page_id").alias("response_id"), count("*").alias("copies")
    )
    response_lookup = Lookup(
        digest_counts_df.filter("copies > 1 AND digest IS NOT NULL").drop("copies"),
        ["digest"],
    )
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _compress_records(
            _render_page_record(page, warc_date) for page in iter_rows(batches, "html")
        ):
            yield pa.record_batch({"chunk": [chunk + _SKIP_LINE_FEED_HEADER]})

    chunks_df = (
        response_lookup.join(hashed_df, "left")
        .drop("digest")
        .mapInArrow(encode_partition, "chunk binary")
    )
    chunks_df.select(col("chunk").cast("string")).write.text(path, compression="none")
    folder = Folder(pages_df.sparkSession, path)
    for name in folder.names("", "part-"):
        folder.put_in_place(name, name.removesuffix(".txt") + SUFFIX)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the ``page_id`` from a record ID written by :func:`write_archives`, or null if there is none."""
    return regexp_extract(record_id, f"^<{_PAGE_URN}:(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )


def _plan_file_splits(
    files_df: DataFrame, max_record_bytes: int, split_bytes: int
) -> DataFrame:
    """Return a row of ``path`` and ``split`` for each file split, with roughly one partition per split."""

    def generate_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for file in iter_rows(batches, "path"):
            with _open_archive(file["path"]) as stream:
                yield from (
                    file | {"split": split}
                    for split in plan_splits(stream, max_record_bytes, split_bytes)
                )

    total_bytes = files_df.agg(F.sum("length")).first()[0] or 1
    return map_to_rows(
        files_df.select("path"), generate_splits, _SPLITS_SCHEMA, "path"
    ).repartition(math.ceil(total_bytes / split_bytes))


def _open_archive(path: str, content: pa.Buffer | None = None) -> BinaryIO:
    if content is not None:
        return io.BufferedReader(pa.BufferReader(content))
    filesystem, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(filesystem.open_input_file(fs_path), _READ_BUFFER_BYTES)


def _frame_to_row(frame: Frame) -> dict:
    if frame.error:
        return {"error": frame.error}
    try:
        record = parse_record(frame.content)
    except InvalidArchive as exc:
        return {"error": str(exc)}
    return {
        **record._asdict(),
        **{
            column: record.headers.get(name) for column, name in _HEADER_COLUMNS.items()
        },
    }


def _render_page_record(page: dict, warc_date: str) -> bytes:
    payload, page_id = page["html"], page["page_id"]
    digest = labelled_sha1(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_PAGE_URN}:{digest if page_id is None else page_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["response_id"] in (None, page_id):
        return render_record(headers, http_headers.encode() + payload)
    response_record_id = f"<{_PAGE_URN}:{page['response_id']}>"
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": response_record_id,
    }
    return render_record(headers | revisit_headers, http_headers.encode())


def _compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """Compress records into one archive, yielding chunks of whole frames. The dictionary is trained on the first chunk."""
    chunks = iter(lambda: _next_chunk(records), [])
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    dictionary = _train_dictionary(first_chunk)
    dictionary_frame = b""
    if dictionary:
        compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dictionary_frame = (
            skippable_header(DICTIONARY_MAGIC, len(compressed_dictionary))
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for chunk in chain([first_chunk], chunks):
        yield dictionary_frame + b"".join(map(compressor.compress, chunk))
        dictionary_frame = b""


def _next_chunk(records: Iterator[bytes]) -> list[bytes]:
    chunk, size = [], 0
    while size < _CHUNK_BYTES and (record := next(records, None)):
        chunk.append(record)
        size += len(record)
    return chunk


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a dictionary, or return None if there are too few records. The format allows archives without one."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None
