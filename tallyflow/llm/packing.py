"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Bin packing is planned globally from the histogram of piece lengths, whose row count is bounded by the
capacity. The plan maps the n-th piece of each length to a sequence, so the pieces only need to be
ranked within each length. Packing efficiency matches that of a single-machine run.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tallyflow.llm.batches import slice_texts
from tallyflow.llm.bin_patterns import BinPattern, plan_bins
from tallyflow.llm.memory import releasing_memory
from tallyflow.llm.text import sanitize_text
from tallyflow.llm.tokens import Encoder, shared_encoder
from tallyflow.session import get_task_count
from tallyflow.workspace import checkpoint

_TEXT_BYTES_PER_BATCH = 2**21
_PIECES_PER_BUCKET = 2**20
_BUCKETS_PER_TASK = 4
_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: Path,
    capacity: int,
    eos_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each row's full text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start``,
    ``length``, ``ids_crc32`` (over the ids as little-endian 32-bit integers) and, if ``with_ids``, ``ids``.
    Null and empty texts produce only ``eos_id``. Duplicate rows and rows with a null id are processed normally.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with releasing_memory(), shared_encoder(tokenizer_json.value) as encoder:
            for batch in batches:
                for batch_slice in slice_texts(batch["text"], _TEXT_BYTES_PER_BATCH):
                    pieces = _tokenize_and_split(
                        batch[batch_slice], encoder, capacity, eos_id
                    )
                    yield pieces if with_ids else pieces.drop_columns("ids")

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece from :func:`tokenize_into_pieces`.

    Sequence ids are zero-based, and each sequence is filled contiguously from offset 0. Pieces of equal
    length are ordered by a content hash, so the result does not depend on input partitioning.
    """
    spark = pieces.sparkSession
    pieces = checkpoint(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = spark.createDataFrame(_slots(plan_bins(histogram, capacity)))

    num_buckets = max(
        _BUCKETS_PER_TASK * get_task_count(spark),
        sum(histogram.values()) // _PIECES_PER_BUCKET,
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assigned = _rank_within_length(pieces, num_buckets).join(
        broadcast(slots), join_condition
    )
    return assigned.selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    columns = (
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
    return sequences.selectExpr("sequence_id", *columns)


def _tokenize_and_split(
    docs: pa.RecordBatch, encoder: Encoder, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids, doc_offsets = encoder.encode(docs["text"])
    ids, doc_lengths = (
        np.insert(ids, doc_offsets[1:], eos_id).astype("<u4", copy=False),
        np.diff(doc_offsets) + 1,
    )
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    piece_offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(
                piece_offsets.astype(np.int32), ids.astype(np.int32)
            ),
        }
    )


def _slots(patterns: Iterable[BinPattern]) -> pa.Table:
    """Map each pattern slot to a piece length and rank range. The capacity bounds the pattern and slot counts."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for contents, repeats in patterns:
        offset = 0
        for length, count in contents:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        first_sequence += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )


def _rank_within_length(pieces: DataFrame, num_buckets: int) -> DataFrame:
    """Add a zero-based rank within each length, using hash buckets to avoid skew from full-length pieces."""
    key_columns = ("doc_id", "piece", "start", "ids_crc32")
    bucketed = pieces.withColumn("lane", pmod(xxhash64(*key_columns), lit(num_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("lane_rank"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy(*key_columns))
        - 1
    )
    ranked = bucketed.withColumn("in_lane", rank_in_bucket).join(
        offsets, ["length", "lane"]
    )
    return ranked.withColumn("rank", col("lane_rank") + col("in_lane"))
