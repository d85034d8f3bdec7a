"""Exact substring deduplication: remove text that already appears in an earlier document.

A window is a substring of ``min_bytes`` bytes. A corpus-wide suffix array does not fit on one machine,
so only suffixes that might share a window are co-located and compared.

1. Documents are partitioned into shards once. Each window's signature is its minimizer: the minimum hash
   of its anchors (substrings of half its length). Identical windows share a signature, as do most adjacent ones.
2. Each signature found in multiple documents is assigned a ``home`` key, the location of its first occurrence.
   Consecutive windows with the same home form a passage, so identical windows always share a home key.
3. Passages are deduplicated and repartitioned by home. A Burrows-Wheeler transform (BWT) is built for
   each group of shards, and the BWTs are merged by interleave refinement. The resulting longest common
   prefix (LCP) array gives the intervals of identical windows, and the earliest document is found for each.
4. A window in a passage is a duplicate unless the merge marks it as original (in its earliest document).

Hashes are only used to select candidates. A window is removed only if its exact bytes occur earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.llm.batches import (
    flatten_texts,
    run_bounds,
    slice_by_size,
    find_true_runs,
)
from tallyflow.llm.bwt import merge_suffix_arrays
from tallyflow.llm.text import sanitize_text
from tallyflow.llm.text_shards import TextShard, assign_homes
from tallyflow.session import get_task_count

_BYTES_PER_TASK = 2**27
# Merge only a few home groups at a time so the interleave array fits in the CPU cache.
_MERGE_BYTES = 2**16
_TRANSFORMS_PER_MERGE = 4
# Skewed home keys are identified by this many hash bits, which bounds the size of the broadcast table.
_CROWDED_BITS = 22
_NO_DOCUMENT = np.iinfo(np.int64).max
_PACKED_SCHEMA = "bucket bigint, shard bigint, packed binary"
_RUNS_SCHEMA = "shard bigint, start bigint, end bigint"
_PASSAGES_SCHEMA = (
    "home bigint, text binary, doc_id bigint, shard bigint, starts array<bigint>"
)
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary"
)


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every byte covered by a window that also occurs in a document with a smaller ``doc_id``.

    With ``whole_characters``, removed spans are expanded to character boundaries so the output is valid
    UTF-8. ``shard_bytes`` and ``home_bytes`` limit per-task memory and do not affect the result: a home
    group larger than ``home_bytes`` is exploded into individual windows, which are compared by grouping.
    """

    min_bytes: int = 50
    whole_characters: bool = False
    shard_bytes: int = 2**23
    home_bytes: int = 2**21

    def __post_init__(self) -> None:
        if self.min_bytes < 8:
            raise ValueError("min_bytes must be at least 8")

    def apply(self, docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, removed byte ``spans`` and ``kept`` bytes.

        ``doc_id`` and the columns in ``carry`` are passed through unchanged in the ``carried`` struct. Windows
        are matched against the input text and never cross documents. Null text is treated as empty. Rows with
        the same id are not deduplicated against each other, and rows with a null id are not trimmed or compared.
        """
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        task_count = max(
            get_task_count(docs.sparkSession), total_bytes // _BYTES_PER_TASK
        )
        shard_count = max(task_count, math.ceil(total_bytes / self.shard_bytes))
        texts = docs.select(
            shard_number(shard_count).alias("shard"),
            col("doc_id").cast("bigint"),
            sanitize_text().cast("binary").alias("text"),
            struct("doc_id", *carry).alias("carried"),
        )
        # All steps run in a single query, so Spark writes this shuffle once and reuses it for each step.
        shards = texts.repartition(task_count, "shard").groupBy("shard")
        load_shard = partial(TextShard, width=self.min_bytes, bucket_count=shard_count)

        occurrences = shards.applyInArrow(
            lambda rows: load_shard(rows).sightings(), _PACKED_SCHEMA
        )
        homes = occurrences.groupBy("bucket").applyInArrow(assign_homes, _PACKED_SCHEMA)
        with_homes = shards.cogroup(homes.groupBy("shard"))
        candidates = with_homes.applyInArrow(
            lambda rows, packed: load_shard(rows).suspects(packed), _RUNS_SCHEMA
        )
        passages = with_homes.applyInArrow(
            lambda rows, packed: load_shard(rows).passages(packed), _PASSAGES_SCHEMA
        )
        originals = self._originals(passages).withColumn("original", lit(True))
        flagged_runs = candidates.withColumn("original", lit(False)).unionByName(
            originals
        )
        schema = (
            StructType.fromDDL(_RESULT_SCHEMA).add(texts.schema["carried"]).toNullable()
        )
        deduplicated = shards.cogroup(flagged_runs.groupBy("shard")).applyInArrow(
            lambda rows, runs: load_shard(rows).without_repeats(
                runs, self.whole_characters, to_arrow_schema(schema)
            ),
            schema,
        )
        return deduplicated.select("carried.doc_id", "*")

    def _originals(self, passages: DataFrame) -> DataFrame:
        """Return the shard and offsets of each run of windows that do not occur under a smaller ``doc_id``."""
        distinct = _deduplicate_passages(passages, "home", "text")
        slot = xxhash64("home").bitwiseAND(2**_CROWDED_BITS - 1).alias("slot")
        # Reference every passage column so Spark reuses one shuffle for both the size estimate and the merge.
        size = F.sum(length("text") + F.size("starts")) + count("shard")
        home_sizes = distinct.groupBy("home").agg(size.alias("load"))
        skewed = (
            home_sizes.where(col("load") > self.home_bytes)
            .groupBy(slot)
            .agg(count("*").alias("crowded"))
        )
        with_skew_flag = distinct.select("*", slot).join(
            broadcast(skewed), "slot", "left"
        )

        non_skewed = (
            with_skew_flag.where(isnull("crowded"))
            .select(*distinct.columns)
            .repartition("home")
        )
        merged = non_skewed.sortWithinPartitions("home").mapInArrow(
            lambda batches: (
                _find_original_runs(batch, self.min_bytes)
                for batch in _rebatch_by_home(batches)
            ),
            "shard bigint, starts array<bigint>, first bigint, end bigint",
        )
        runs = merged.unionByName(
            self._original_windows(with_skew_flag.where(isnotnull("crowded")))
        )
        exploded = runs.withColumn("start", explode("starts"))
        return exploded.selectExpr(
            "shard", "start + first AS start", "start + end AS end"
        )

    def _original_windows(self, passages: DataFrame) -> DataFrame:
        offsets = passages.withColumn(
            "offset", explode(sequence(lit(0), length("text") - self.min_bytes))
        )
        windows = offsets.withColumn("start", explode("starts")).selectExpr(
            f"substring(text, offset + 1, {self.min_bytes}) AS text",
            "doc_id",
            "shard",
            "start + offset AS start",
        )
        per_document = windows.groupBy("text", "doc_id", "shard").agg(
            collect_list("start").alias("starts")
        )
        return _deduplicate_passages(per_document, "text").selectExpr(
            "shard", "starts", "0L AS first", "1L AS end"
        )


def shard_number(shard_count: int) -> Column:
    """Hash each row to a shard, salting with the text and input partition so duplicate ids or rows cause no skew."""
    return pmod(xxhash64("doc_id", "text", spark_partition_id()), lit(shard_count))


def _deduplicate_passages(passages: DataFrame, *keys: str) -> DataFrame:
    """Keep the passages with the smallest ``doc_id`` for each key (at most one per shard).

    Only these can contain an original window. Spark drops the others map-side, before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy("doc_id"))
    return passages.withColumn("rank", rank).where("rank = 1").drop("rank")


def _rebatch_by_home(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup passages sorted by ``home`` into small batches without splitting a home group."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        bounds = run_bounds(rows["home"].to_numpy())
        sizes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), bounds[:-1])
        chunks = [
            rows[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in slice_by_size(sizes, _MERGE_BYTES)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _find_original_runs(passages: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Merge the BWTs of ``passages`` and return the runs of windows that occur in no earlier document."""
    bwt_ids = passages["shard"].to_numpy() % _TRANSFORMS_PER_MERGE
    passages = passages.take(np.argsort(bwt_ids))
    data, bounds = flatten_texts(passages["text"])
    bwt_inputs = [
        data[start:end] for start, end in pairwise(bounds[run_bounds(np.sort(bwt_ids))])
    ]
    suffix_array, lcp = merge_suffix_arrays(bwt_inputs, width)

    is_window = np.arange(len(data)) + width <= np.repeat(bounds[1:], np.diff(bounds))
    doc_ids = np.where(
        is_window,
        np.repeat(passages["doc_id"].to_numpy(), np.diff(bounds)),
        _NO_DOCUMENT,
    )[suffix_array]
    interval_starts = np.flatnonzero(lcp < width)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, interval_starts),
        np.diff(interval_starts, append=len(data)),
    )
    is_original = is_window
    is_original[suffix_array[min_doc_ids < doc_ids]] = False

    starts, ends = find_true_runs(is_original)
    passage_idx = np.searchsorted(bounds, starts, side="right") - 1
    runs = passages.select(["shard", "starts"]).take(passage_idx)
    return runs.append_column("first", starts - bounds[passage_idx]).append_column(
        "end", ends - bounds[passage_idx]
    )
