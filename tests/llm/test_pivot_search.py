"""Compare the pivot index with brute-force nearest neighbor search."""

from itertools import zip_longest

import numpy as np
import pyarrow as pa

from tallyflow.llm.pivot_search import PivotIndex, quantize
from tests.llm.support import table


def create_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_knn(rows, queries, k):
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in rows
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(neighbors)


def search(index, queries_df, k):
    return sorted(map(tuple, index.search(queries_df, k).collect()))


def test_search_is_exact_with_mixed_norms_ties_and_skew(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-3, 4, (800, 12)) * rng.integers(1, 4, (800, 1))).tolist()
    rows = list(
        enumerate(rng.permutation(vectors + [vectors[0]] * 400 + [[0] * 12]).tolist())
    )
    queries = rows[::20] + [(5000, [0] * 12)]
    index = PivotIndex(create_vectors_df(spark, rows), block_size=64, sample_size=300)
    assert search(index, create_vectors_df(spark, queries), 5) == brute_force_knn(
        rows, queries, 5
    )


def test_bounds_prune_most_annuli_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centroids = rng.choice([-1000, 1000], (20, 16))
    rows = list(
        enumerate(
            (
                centroids[rng.integers(20, size=1500)]
                + rng.integers(-30, 30, (1500, 16))
            ).tolist()
        )
    )
    index = PivotIndex(create_vectors_df(spark, rows), block_size=16)
    visit_counts = []
    original_scan = PivotIndex._scan

    def counting_scan(self, planned_df, *args):
        visit_counts.append(planned_df.selectExpr("sum(size(next))").first()[0])
        return original_scan(self, planned_df, *args)

    monkeypatch.setattr(PivotIndex, "_scan", counting_scan)
    assert search(index, create_vectors_df(spark, rows[::20]), 3) == brute_force_knn(
        rows, rows[::20], 3
    )
    assert sum(visit_counts) < 0.25 * len(rows[::20]) * len(index._directory.annuli)


def test_handles_edge_case_vectors_and_ignores_invalid_rows(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (1, [large_value, 3]),
        (2, [large_value, 2]),
        (3, [large_value]),
        (4, []),
        (-5, [-1, -1, 7]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9]), (8, [2**40]), (3, [0])]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows + valid_rows[:1])
    assert search(PivotIndex(vectors_df), vectors_df, 9) == brute_force_knn(
        valid_rows, valid_rows, 9
    )


def test_empty_tables(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1])])
    assert (
        search(PivotIndex(empty_df), single_row_df, 5)
        == search(PivotIndex(single_row_df), empty_df, 5)
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    floats_df = table(
        spark,
        [([-0.001, 0.999, np.nan, np.inf, None, 1e30],)],
        x=pa.list_(pa.float32()),
    )
    assert floats_df.select(quantize("x", 256)).first()[0] == [
        -1,
        255,
        None,
        None,
        None,
        None,
    ]
