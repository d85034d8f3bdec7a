"""k-means clustering with multiple runs to reduce sensitivity to initialisation.

The runs are initialised with k-means++ and refined in parallel, each over all points. Every
iteration is a single aggregation that returns one row per run, or per run and cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    expr,
    lit,
    log1p,
    min_by,
    struct,
)

from tallyflow.functions.draws import uniform
from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.vocabulary import DEFAULT_SEED
from tallyflow.workspace import checkpoint

_MAX_ITERATIONS = 500
_NEAREST_CENTRE_SQL = "int(array_position(_gaps, array_min(_gaps)) - 1)"


def k_means(
    points_df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = DEFAULT_SEED,
    tolerance: float = 1e-4,
    num_runs: int = 40,
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its Euclidean ``distance`` to that cluster's centroid.

    Clusters are never empty, so fewer than ``k`` are returned if there are fewer distinct points. A run
    converges once no centroid moves by more than ``tolerance``. The converged run with the lowest sum
    of squared errors is used.
    """
    points_df = checkpoint(points_df)
    weighted_df = checkpoint(
        deduplicate_with_counts(points_df.select(*features), "_weight")
    )
    active_runs = _init_centres(weighted_df, features, k, num_runs, seed)
    if not active_runs:
        return points_df.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    converged_runs = []
    for _ in range(_MAX_ITERATIONS):
        results = [
            (*result, active_runs[result[1]])
            for result in _lloyd_step(weighted_df, features, active_runs)
        ]
        active_runs = {}
        for cost, run_id, means, centres in results:
            if np.linalg.norm(means - centres, axis=1).max() <= tolerance:
                converged_runs.append((round(cost, 9), run_id, means, centres))
            else:
                active_runs[run_id] = means
        if not active_runs:
            break
    if not converged_runs:
        raise RuntimeError(f"k-means did not settle within {_MAX_ITERATIONS} steps")

    *_, means, centres = min(converged_runs)
    distances_df = points_df.withColumn(
        "_gaps", expr(_squared_distances_sql(features, _to_sql_literals(centres)))
    )
    distance = expr(
        f"sqrt({_squared_distances_sql(features, _to_sql_literals(means))}[cluster])"
    )
    return (
        distances_df.withColumn("cluster", expr(_NEAREST_CENTRE_SQL))
        .withColumn("distance", distance)
        .drop("_gaps")
    )


def _init_centres(
    points_df: DataFrame, features: Sequence[str], k: int, num_runs: int, seed: int
) -> dict[int, np.ndarray]:
    """Choose the initial centres for each run with k-means++.

    Points are sampled in proportion to their weighted squared distance to the nearest existing centre,
    by taking the minimum of exponential random variables with those rates.
    """
    centres: dict[int, np.ndarray] = {}
    candidates_df = _explode_starts(points_df, range(num_runs)).withColumn(
        "_gaps", array(lit(1.0))
    )
    for centre_index in range(k):
        exponential_draw = -log1p(
            -uniform([*features, "_start"], f"centre {centre_index}", seed)
        )
        next_centre = min_by(
            struct(*features), exponential_draw / (col("_weight") * array_min("_gaps"))
        )
        for run_id, point in (
            candidates_df.filter(array_min("_gaps") > 0)
            .groupBy("_start")
            .agg(next_centre)
            .collect()
        ):
            centres[run_id] = np.array([*centres.get(run_id, []), point], float)
        if not centres:
            break
        candidates_df = _with_distances(points_df, features, centres)
    return centres


def _lloyd_step(
    points_df: DataFrame, features: Sequence[str], centres: Mapping[int, np.ndarray]
) -> list[tuple[float, int, np.ndarray]]:
    """Return (squared error, run ID, new means) per run after one Lloyd iteration, dropping runs with an empty cluster."""
    means = (expr(f"sum(_weight * {name}) / sum(_weight)") for name in features)
    clusters = _with_distances(points_df, features, centres).groupBy(
        "_start", expr(_NEAREST_CENTRE_SQL)
    )
    cluster_stats = np.array(
        sorted(clusters.agg(expr("sum(_weight * array_min(_gaps))"), *means).collect())
    )
    stats_by_run = {
        run_id: cluster_stats[cluster_stats[:, 0] == run_id] for run_id in centres
    }
    return [
        (stats[:, 2].sum(), run_id, stats[:, 3:])
        for run_id, stats in stats_by_run.items()
        if len(stats) == len(centres[run_id])
    ]


def _with_distances(
    points_df: DataFrame, features: Sequence[str], centres: Mapping[int, np.ndarray]
) -> DataFrame:
    """Return one row per point and run (``_start``), with the squared distances to that run's centres in ``_gaps``."""
    table = pa.table(
        {
            "_start": list(centres),
            "_centres": [run_centres.ravel() for run_centres in centres.values()],
        }
    )
    indices = np.arange(len(table["_centres"][0])).reshape(-1, len(features))
    distances_sql = _squared_distances_sql(
        features, [[f"_centres[{index}]" for index in row] for row in indices]
    )
    joined_df = _explode_starts(points_df, centres).join(
        broadcast(points_df.sparkSession.createDataFrame(table)), "_start"
    )
    return joined_df.withColumn("_gaps", expr(distances_sql))


def _explode_starts(points_df: DataFrame, run_ids: Iterable[int]) -> DataFrame:
    return points_df.withColumn(
        "_start", expr(f"explode(array({', '.join(map(str, run_ids))}))")
    )


def _to_sql_literals(centres: np.ndarray) -> list[list[str]]:
    return [[f"{value!r}D" for value in row] for row in centres.tolist()]


def _squared_distances_sql(
    features: Sequence[str], centres: Sequence[Sequence[str]]
) -> str:
    distance_exprs = (
        " + ".join(f"pow({name} - {coord}, 2)" for name, coord in zip(features, row))
        for row in centres
    )
    return f"array({', '.join(distance_exprs)})"
