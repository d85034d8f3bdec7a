"""Exact top-k maximum inner product search over integer vectors, using a pivot-distance index.

Vectors are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate, which
reduces the problem to nearest-neighbour search. Each vector is assigned to an annulus by its nearest
pivot and its distance to that pivot. A query probes annuli in order of their triangle-inequality lower
bound, in rounds of increasing size, and stops when no remaining annulus can match or beat its k-th
result. See Jagadish et al., "iDistance" (2005).

Pivots are fitted on a sample, but every vector is indexed and the bounds are exact, so recall is 1.
Pruning depends on the data: uniformly distributed high-dimensional vectors require a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyflow.workspace import checkpoint, measure

MAX_PIVOTS, RINGS_PER_PIVOT = 512, 4

# Maximum annuli probed per query in each round. The last round covers all remaining candidates.
_PROBE_SCHEDULE = (1, 8, MAX_PIVOTS * RINGS_PER_PIVOT)
_QUERIES_PER_PROBE = 512
_ROWS_PER_BATCH = 512
_PIVOT_STEPS = 5
_MAX_SAMPLED_VALUES = 2**22
# Well above the rounding error of a distance on the unit sphere, so ties are never pruned.
_TOLERANCE = 1e-6
_EXACT_IN_DOUBLE = 2.0**52
_EXACT_IN_BIGINT = 2.0**62
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to ``floor(scale * x)``, or null if x is null, non-finite or could overflow a product."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < math.sqrt(_EXACT_IN_BIGINT), floor(scaled))

    return transform(vector, quantize_component)


@dataclass(frozen=True)
class _Sphere:
    """Unit-sphere transform for vectors with norm up to ``max_norm``, with pivots and their ring boundaries."""

    max_norm: float
    pivots: np.ndarray
    ring_edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, num_pivots: int) -> _Sphere:
        points = _lift_to_sphere(sample, max_norm)
        pivots = points[:num_pivots].copy()
        for _ in range(_PIVOT_STEPS):
            nearest, _ = _find_nearest_pivots(points, pivots)
            for pivot in np.unique(nearest):
                pivots[pivot] = points[nearest == pivot].mean(axis=0)
        nearest, distances = _find_nearest_pivots(points, pivots)
        used = np.unique(nearest)
        quantiles = np.arange(1, RINGS_PER_PIVOT) / RINGS_PER_PIVOT
        return cls(
            max_norm,
            pivots[used],
            np.array([np.quantile(distances[nearest == i], quantiles) for i in used]),
        )

    def keys(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's annulus id and its distance to that annulus's pivot."""
        nearest, distances = _find_nearest_pivots(
            _lift_to_sphere(vectors, self.max_norm), self.pivots
        )
        return (
            nearest * RINGS_PER_PIVOT
            + (distances[:, None] > self.ring_edges[nearest]).sum(axis=1),
            distances,
        )

    def balls(
        self, queries: np.ndarray, min_scores: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's point on the sphere and the search radius corresponding to its minimum score."""
        norms = np.linalg.norm(queries, axis=1)
        points = np.pad(queries / np.maximum(norms, 1)[:, None], ((0, 0), (0, 1)))
        cosines = min_scores.fill_null(_NO_SCORE).to_numpy() / (
            np.maximum(norms, 1) * self.max_norm
        )
        return points, np.sqrt(np.maximum(2 - 2 * cosines, 0)) + _TOLERANCE


@dataclass(frozen=True)
class _AnnulusDirectory:
    """Non-empty annuli with their minimum and maximum pivot distances."""

    sphere: _Sphere
    annuli: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def next_annuli(self, queries: pa.StructArray, limit: int) -> Iterator[np.ndarray]:
        """Yield the nearest ``limit`` unvisited annuli within each query's search radius."""
        points, radii = self.sphere.balls(
            _to_matrix(queries.field("vector")), queries.field("floor")
        )
        pivot_dists = _compute_pivot_distances(points, self.sphere.pivots)
        centre_dists = pivot_dists[:, self.annuli // RINGS_PER_PIVOT]
        # The hyperplane bound holds because every vector is assigned to its nearest pivot.
        hyperplane_bounds = (centre_dists - pivot_dists.min(axis=1, keepdims=True)) / 2
        bounds = np.maximum(
            np.maximum(self.inner - centre_dists, centre_dists - self.outer),
            hyperplane_bounds,
        )
        for lower_bounds, radius, visited in zip(
            bounds, radii, queries.field("visited").to_pylist()
        ):
            candidates = np.flatnonzero(
                (lower_bounds <= radius) & ~np.isin(self.annuli, visited)
            )
            yield self.annuli[candidates[np.argsort(lower_bounds[candidates])[:limit]]]


class PivotIndex:
    """Inner product search index over rows with a ``vec_id`` and an integer ``vector``.

    Indexed rows and queries are dropped if the id, the vector or any component is null, or if the
    squared norm would overflow a ``bigint``. Shorter vectors are zero-padded. Rows are deduplicated by
    id, keeping the greatest vector. Pivots are fitted on about ``sample_size`` vectors. Each annulus
    is stored in blocks of about ``block_size`` vectors, even when skewed by duplicate vectors.
    """

    def __init__(
        self, vectors: DataFrame, block_size: int = 2048, sample_size: int = 8192
    ):
        df, stats = measure(
            _prepare_vectors(vectors),
            rows=count("*"),
            width=F.max(size("vector")),
            square=F.max("square"),
        )
        self._width = stats["width"] or 1
        df = df.select("vec_id", self._padded("vector"))
        sample_size = max(1, min(sample_size, _MAX_SAMPLED_VALUES // self._width))
        presampled = df.filter(
            xxhash64("vec_id") % max(1, stats["rows"] // sample_size) == 0
        )
        sample = (
            presampled.orderBy(xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        points = _to_matrix(sample) if len(sample) else np.zeros((1, self._width))
        num_pivots = min(
            1 + 2 * stats["rows"] // (block_size * RINGS_PER_PIVOT), MAX_PIVOTS
        )
        sphere = _Sphere.fit(points, math.sqrt(stats["square"] or 1), num_pivots)

        @arrow_udf("annulus bigint, distance double")
        def pivot_key(batch: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                sphere.keys(_to_matrix(batch)), ["annulus", "distance"]
            )

        keyed = checkpoint(
            df.withColumn("key", pivot_key("vector")).select(
                "key.*", "vec_id", "vector"
            )
        )
        annulus_stats = (
            keyed.groupBy("annulus")
            .agg(F.min("distance"), F.max("distance"), count("*"))
            .toArrow()
        )
        annuli, inner, outer, counts = (
            column.to_numpy() for column in annulus_stats.columns
        )
        self._directory = _AnnulusDirectory(sphere, annuli, inner, outer)
        bucket_counts = pa.table({"annulus": annuli, "lanes": -(-counts // block_size)})
        self._lanes = broadcast(vectors.sparkSession.createDataFrame(bucket_counts))
        bucket = pmod(F.hash("vec_id"), "lanes").alias("lane")
        members = sort_array(
            collect_list(struct("distance", "vec_id", "vector"))
        ).alias("members")
        self._blocks = checkpoint(
            keyed.join(self._lanes, "annulus").groupBy("annulus", bucket).agg(members)
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by ascending ``vec_id``, and the vector with the query's own id is excluded.
        A query with fewer than ``k`` candidates returns all of them.
        """
        pending = _prepare_vectors(queries).select(
            col("vec_id").alias("query_id"),
            self._padded("vector"),
            array().cast("array<bigint>").alias("visited"),
            lit(None).cast("bigint").alias("floor"),
        )
        top_k = queries.sparkSession.range(0).selectExpr(
            "id AS query_id", "1 AS rank", "id AS vec_id", "id AS score"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        for limit in _PROBE_SCHEDULE:
            is_active = size("next") > 0
            planned, stats = measure(
                pending.withColumn("next", self._next_annuli(limit)),
                active=count_if(is_active),
            )
            if not stats["active"]:
                break
            candidates = self._scan(planned, stats["active"], k).unionByName(
                top_k.drop("rank")
            )
            top_k = checkpoint(
                candidates.withColumn("rank", rank)
                .filter(col("rank") <= k)
                .select(*top_k.columns)
            )
            min_scores = top_k.filter(col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            active = planned.filter(is_active).selectExpr(
                "query_id", "vector", "concat(visited, next) AS visited"
            )
            pending = active.join(min_scores, "query_id", "left")
        return top_k

    def _padded(self, vector_col: str) -> Column:
        zeros = array_repeat(lit(0).cast("bigint"), self._width - size(vector_col))
        return F.slice(concat(vector_col, zeros), 1, self._width).alias(vector_col)

    def _next_annuli(self, limit: int) -> Column:
        directory = self._directory

        @arrow_udf("array<bigint>")
        def next_annuli(queries: pa.Array) -> pa.Array:
            batches = (
                queries[start : start + _ROWS_PER_BATCH]
                for start in range(0, len(queries), _ROWS_PER_BATCH)
            )
            selected = [
                annuli
                for batch in batches
                for annuli in directory.next_annuli(batch, limit)
            ]
            return pa.array(selected, pa.list_(pa.int64()))

        return next_annuli(struct("vector", "floor", "visited"))

    def _scan(self, planned: DataFrame, num_queries: int, k: int) -> DataFrame:
        """Join each block to bounded batches of the queries probing its annulus, and score the candidates."""
        sphere = self._directory.sphere
        query_bucket = pmod(
            xxhash64("query_id"), lit(math.ceil(num_queries / _QUERIES_PER_PROBE))
        )
        grouped_queries = planned.withColumn("annulus", explode("next")).groupBy(
            "annulus", query_bucket
        )
        probes = grouped_queries.agg(
            collect_list(struct("query_id", "vector", "floor")).alias("queries")
        )
        block_bucket = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        probes = probes.join(self._lanes, "annulus").select(
            "annulus", block_bucket, "queries"
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for annulus, queries, members in zip(
                    batch["annulus"].to_pylist(), batch["queries"], batch["members"]
                ):
                    yield _search_block(
                        sphere, annulus, queries.values, members.values, k
                    )

        joined = probes.join(self._blocks.hint("merge"), ["annulus", "lane"])
        return joined.mapInArrow(
            score_partition, "query_id bigint, vec_id bigint, score bigint"
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = df.filter(col("vec_id").isNotNull() & (squared_norm < _EXACT_IN_BIGINT))
    return (
        valid.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("square", squared_norm)
    )


def _search_block(
    sphere: _Sphere,
    annulus: int,
    queries: pa.StructArray,
    members: pa.StructArray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` in one block, scanning only the queries' combined pivot-distance range."""
    vectors = _to_matrix(queries.field("vector"))
    query_ids = queries.field("query_id").to_numpy()
    points, radii = sphere.balls(vectors, queries.field("floor"))
    pivot_dists = np.linalg.norm(
        points - sphere.pivots[annulus // RINGS_PER_PIVOT], axis=1
    )
    start, end = np.searchsorted(
        members.field("distance"),
        [(pivot_dists - radii).min(), (pivot_dists + radii).max()],
    )
    id_order = start + np.argsort(members.field("vec_id").to_numpy()[start:end])
    ids = members.field("vec_id").to_numpy()[id_order]
    candidates = _to_matrix(members.field("vector"))[id_order]

    exact_dtype = (
        float
        if np.linalg.norm(vectors, axis=1).max() * sphere.max_norm < _EXACT_IN_DOUBLE
        else np.int64
    )
    scores = (vectors.astype(exact_dtype) @ candidates.T.astype(exact_dtype)).astype(
        np.int64
    )
    scores[query_ids[:, None] == ids] = _NO_SCORE
    keep_mask = (
        scores >= queries.field("floor").fill_null(_NO_SCORE + 1).to_numpy()[:, None]
    )
    for row in np.flatnonzero(keep_mask.sum(axis=1) > k):
        kth_score = np.partition(scores[row], -k)[-k]
        keep_mask[row] = scores[row] > kth_score
        keep_mask[
            row, np.flatnonzero(scores[row] == kth_score)[: k - keep_mask[row].sum()]
        ] = True
    rows, columns = np.nonzero(keep_mask)
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[columns],
            "score": scores[rows, columns],
        }
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _lift_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_dists = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    batches = np.array_split(points, 1 + len(points) // _ROWS_PER_BATCH)
    nearest = np.concatenate(
        [_compute_pivot_distances(batch, pivots).argmin(axis=1) for batch in batches]
    )
    return nearest, np.linalg.norm(points - pivots[nearest], axis=1)
