"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Fingerprints are deduplicated first. The top levels of a vantage-point tree, built from a bounded sample,
partition them into shards, and each fingerprint is also replicated to the later shards whose boundary it
is near. Every shard builds and searches its own subtree, so no close pair is missed regardless of the
sample. Each shard emits only the edges needed to preserve the connectivity of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, isnull, struct, xxhash64

from tallyflow.llm.batches import iter_text_bytes, iter_sorted_groups
from tallyflow.llm.documents import document_key, keep_documents
from tallyflow.llm.vantage_tree import VantageTree
from tallyflow.operators.components import connected_components
from tallyflow.operators.lookup import Lookup
from tallyflow.session import get_task_count
from tallyflow.workspace import checkpoint, measure

HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**15
_MIN_SHARD_SIZE, _MAX_SHARD_SIZE = 2**11, 2**20
_SAMPLE_PER_SHARD, _MAX_SAMPLE = 32, 2**20
_LEAF_SIZE = 256
_EDGES_PER_BATCH = 2**20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned SimHash of a text: a bit is set if over half of its shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words
    is treated as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the bits of :func:`fingerprint` as a ``bigint`` column. Null is treated as empty text."""

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        unsigned = np.fromiter(
            (fingerprint(encoded, shingle_words) for encoded in iter_text_bytes(texts)),
            np.uint64,
        )
        return pa.array(unsigned.view(np.int64))

    return fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int | None = None,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    For every row of ``docs``, including duplicates, returns its ``key``, ``doc_id``, ``fingerprint``,
    ``group`` (one of the group's fingerprints) and ``component_id`` (the group's smallest ``doc_id``, or
    null if it has none). Null texts and texts with no words have fingerprint 0 and are matched like any
    other. ``shard_size`` affects only the partitioning, not the result.
    """
    hashed_df = checkpoint(
        docs.select(document_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    counts_df = hashed_df.groupBy("fingerprint").agg(
        F.min("key.doc_id").alias("first"), F.count("*").alias("copies")
    )
    distinct_df, metrics = measure(counts_df, rows=F.count("*"))
    edges_df = _build_edges(
        distinct_df.select("fingerprint"), metrics["rows"], max_distance, shard_size
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "group")

    group_id = coalesce("group", "fingerprint")
    duplicates_df = distinct_df.join(components_df, "fingerprint", "left").filter(
        "copies > 1 OR group IS NOT NULL"
    )
    groups = Lookup(
        duplicates_df.select("fingerprint", "first", group_id.alias("group")),
        ["fingerprint"],
    )
    min_doc_ids = Lookup(
        groups.table.groupBy("group").agg(F.min("first").alias("first")), ["group"]
    )
    grouped_df = min_doc_ids.join(
        groups.only("group").join(hashed_df, "left").withColumn("group", group_id),
        "left",
    )
    component_id = coalesce("first", "key.doc_id").alias("component_id")
    return grouped_df.select("key", "key.doc_id", "fingerprint", "group", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per group, with all its columns, choosing the smallest ``doc_id`` (nulls last)."""
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_df = groups_df.groupBy("group").agg(
        F.min(struct(isnull("doc_id"), "key")).alias("first")
    )
    return keep_documents(docs, canonical_df.select("first.key"))


def _build_edges(
    fingerprints: DataFrame, count: int, max_distance: int, shard_size: int | None
) -> DataFrame:
    """Build edges with the same connected components as the close pairs among ``count`` distinct fingerprints."""
    n_tasks = get_task_count(fingerprints.sparkSession)
    n_shards = max(
        1,
        math.ceil(
            count
            / (
                shard_size
                or min(max(count / n_tasks, _MIN_SHARD_SIZE), _MAX_SHARD_SIZE)
            )
        ),
    )
    sample_modulus = max(
        1, math.ceil(count / min(n_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE))
    )
    sample = fingerprints.filter(
        xxhash64("fingerprint") % sample_modulus == 0
    ).toArrow()
    routing_tree = VantageTree(
        _get_unsigned_fingerprints(sample),
        max_distance,
        max(1, len(sample) // n_shards),
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primary_shards = routing_tree.homes(_get_unsigned_fingerprints(batch))
            for shard, indices in routing_tree.leaves_in_reach(
                _get_unsigned_fingerprints(batch), primary_shards
            ):
                is_replica = (primary_shards[indices] != shard).astype(np.int8)
                columns = [
                    np.full(len(indices), shard),
                    is_replica,
                    batch["fingerprint"].take(indices),
                ]
                yield pa.record_batch(columns, ["shard", "visits", "fingerprint"])

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_sorted_groups(batches, "shard"):
            for star_edges in _sparsify_edges(_find_close_pairs(shard, max_distance)):
                yield pa.record_batch(list(star_edges), ["a", "b"])

    routed_df = fingerprints.mapInArrow(
        route_to_shards, "shard bigint, visits tinyint, fingerprint bigint"
    )
    sharded_df = routed_df.repartition(
        max(n_tasks, n_shards), "shard"
    ).sortWithinPartitions("shard", "visits")
    return sharded_df.mapInArrow(search_shards, "a bigint, b bigint")


def _find_close_pairs(
    shard: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a shard's fingerprint pairs that are within ``max_distance`` bits.

    The shard's own members sort first and are held in memory. Replicas from other shards may far
    outnumber them, so they are streamed.
    """
    groups = iter_sorted_groups(shard, "visits")
    first_group = next(groups)
    first_batch = next(first_group)
    if first_batch["visits"][0].as_py():
        return
    members = np.concatenate(
        [
            _get_unsigned_fingerprints(first_batch),
            *map(_get_unsigned_fingerprints, first_group),
        ]
    )
    tree = VantageTree(members, max_distance, _LEAF_SIZE)
    yield from tree.pairs(members, tree.homes(members))
    for replicas in map(_get_unsigned_fingerprints, next(groups, [])):
        yield from tree.pairs(replicas, np.zeros(len(replicas), np.int64))


def _sparsify_edges(pairs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield star edges with the same connectivity as ``pairs``, buffering a bounded number of pairs at a time."""
    buffer, count = [], 0
    for batch in pairs:
        buffer.append(batch.view(np.int64))
        count += batch.shape[1]
        if count >= _EDGES_PER_BATCH:
            yield _to_star_edges(np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Link each node in ``pairs`` directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (
        (endpoint_roots := roots[endpoints.reshape(2, -1)])[0] != endpoint_roots[1]
    ).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]


def _get_unsigned_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
