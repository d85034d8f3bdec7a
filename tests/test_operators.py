"""Tests for the general-purpose operators against native Spark or pure Python reference implementations."""

import random
import statistics
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tallyflow.operators.components import connected_components
from tallyflow.operators.dedup import first_per_key, last_per_key, top_per_key
from tallyflow.operators.fanout import repeat_rows
from tallyflow.operators.kmeans import k_means
from tallyflow.operators.lookup import Lookup
from tallyflow.operators.ordering import (
    SLICE,
    with_version_history,
    exact_medians,
    fill_forward,
    number_rows,
    slice_by_order,
    with_previous,
)
from tallyflow.operators.pairing import Partners
from tallyflow.operators.pivot import category_report, discover_pivot, pivot_count
from tallyflow.session import overridden
from tests.support import (
    NO_PARTITION_COALESCING,
    NO_BROADCAST,
    assert_within_binomial_bounds,
    collect_multiset,
    count_plan_nodes,
    create_df,
    capture_plan,
)


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows where half have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 != 0 THEN id % 50 END AS key"
    return spark.range(0, 6_000, 1, 48).selectExpr(
        "id", key_expr, "double(pmod(xxhash64(id), 40)) AS value"
    )


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_matches_native_join(spark, skewed, settings, how, match_nulls):
    labels = [(0, "hot"), (0, "twice"), (3, "cold"), (None, "none"), (77, "unused")]
    lookup_df = create_df(spark, "key int, label string", labels)
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if match_nulls
        else skewed.key == lookup_df.key
    )
    expected = collect_multiset(
        skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )
    with overridden(spark, settings):
        assert (
            collect_multiset(Lookup(lookup_df, ["key"], match_nulls).join(skewed, how))
            == expected
        )


def test_lookup_salts_hot_key_above_broadcast_threshold(spark, skewed, capsys):
    lookup_df = spark.range(50).selectExpr("id AS key", "repeat('x', 100) AS label")
    assert (
        count_plan_nodes(
            capture_plan(Lookup(lookup_df, ["key"]).join(skewed), capsys), "Exchange"
        )
        == 0
    )
    with overridden(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "4KB", **NO_PARTITION_COALESCING},
    ):
        joined_df = Lookup(lookup_df, ["key"]).join(skewed)
        assert "Broadcast" not in capture_plan(joined_df, capsys)
        assert largest_partition_fraction(joined_df) < 0.3


def test_lookup_salts_hot_key_from_single_input_partition(spark):
    with overridden(spark, NO_BROADCAST):
        df = spark.range(0, 20_000, 1, 1).withColumn("key", lit(0).cast("bigint"))
        assert (
            largest_partition_fraction(
                Lookup(spark.range(5).toDF("key"), ["key"]).join(df)
            )
            < 0.3
        )


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = create_df(
        spark,
        "name string, n int",
        [("hot", 5_000), ("once", 1), ("never", 0), ("unknown", None)],
    )
    repeated_df = repeat_rows(df, col("n"), "copy", ["name"], chunk_rows=64).drop("n")
    assert collect_multiset(repeated_df) == Counter(
        [("hot", copy) for copy in range(5_000)] + [("once", 0)]
    )
    assert largest_partition_fraction(repeated_df) < 0.3


def test_row_numbers_are_contiguous_across_slices(spark, skewed):
    with overridden(spark, NO_PARTITION_COALESCING):
        numbered_df, row_count = number_rows(skewed.select("key"), ["key"], "no")
    keys = sorted(
        (row.key for row in skewed.collect()), key=lambda key: (key is not None, key)
    )
    assert row_count == 6_000
    assert sorted(numbered_df.select("no", "key").collect()) == list(enumerate(keys))


def test_sliced_windows_match_native_windows(spark, skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy("id")
    with overridden(spark, NO_PARTITION_COALESCING):
        sliced_df = slice_by_order(df, ["key", "id"])
    assert sliced_df.filter("key = 0").select(SLICE).distinct().count() > 2
    lagged_df = with_previous(sliced_df, ["key"], ["id"], ["value"]).select(
        "id", "previous.value"
    )
    assert collect_multiset(lagged_df) == collect_multiset(
        df.select("id", lag("value").over(window))
    )
    versions_df = with_version_history(sliced_df, ["key"], ["id"]).select(
        "valid_from", "version_no", "valid_to"
    )
    assert collect_multiset(versions_df) == collect_multiset(
        df.select("id", row_number().over(window), lead("id").over(window))
    )
    sparse_col = when(col("id") % 1_700 == 2, col("id"))
    filled_df = fill_forward(
        sliced_df.withColumn("rare", sparse_col), ["key"], ["id"], ["rare"]
    ).select("id", "rare")
    assert collect_multiset(filled_df) == collect_multiset(
        df.select("id", last(sparse_col, ignorenulls=True).over(window))
    )


def test_medians_are_exact(spark, skewed):
    values_by_key = {}
    for row in skewed.collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    with overridden(spark, NO_PARTITION_COALESCING):
        medians = dict(exact_medians(skewed, ["key"], "value").collect())
    assert medians == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_deduplication_keeps_columns_from_same_row(spark):
    df = create_df(
        spark,
        "a int, key string, b int",
        [(1, "k", None), (2, "k", 5), (None, "k", 9), (3, None, 1)],
    )
    assert collect_multiset(first_per_key(df, ["key"], ["a"], n=count("*"))) == Counter(
        [(None, "k", 9, 3), (3, None, 1, 1)]
    )
    assert collect_multiset(last_per_key(df, ["key"], ["a"])) == Counter(
        [(2, "k", 5), (3, None, 1)]
    )


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_per_key_below_and_above_window_group_limit_threshold(skewed, limit):
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert collect_multiset(
        top_per_key(skewed, ["key"], [desc("id")], limit)
    ) == collect_multiset(ranked_df.filter(col("rank") <= limit))


def test_category_report_uses_most_frequent_value_for_carry_columns(spark):
    df = create_df(
        spark,
        "key int, area string",
        [(1, "b"), (1, "b"), (1, "a"), (2, "y"), (2, "x"), (3, None)],
    )
    report_df = category_report(df, ["key"], {"n": count("*")}, carry=["area"])
    assert collect_multiset(report_df) == Counter(
        [(1, "b", 3), (2, "x", 2), (3, None, 1)]
    )


def test_high_cardinality_pivot_returns_one_row_per_key(spark):
    df = spark.range(1_000).selectExpr(
        "id % 2 AS key", "format_string('Brand %03d', id div 2) AS kind"
    )
    pivot_df = pivot_count(df, ["key"], "kind")
    assert pivot_df.columns == ["key", *(f"brand_{i:03d}" for i in range(500))]
    assert collect_multiset(pivot_df) == Counter([(0, *[1] * 500), (1, *[1] * 500)])


def test_discover_pivot_derives_unique_column_names_from_values(spark):
    df = create_df(
        spark,
        "key int, kind string",
        [(1, None), (1, ""), (1, "a"), (1, "a"), (None, "A"), (2, "z")],
    )
    pivot = discover_pivot(df, ["key"], "kind")
    assert pivot.table.columns == ["key", "null", "empty", "a", "a_2", "z"]
    row_counts = collect_multiset(df)
    columns = list(enumerate([None, "", "A", "a", "z"], 1))
    expected = [
        (key, position, row_counts.get((key, kind)), kind)
        for key in (1, 2, None)
        for position, kind in columns
    ]
    assert collect_multiset(pivot.cells()) == Counter(expected)


def test_pair_sampling_returns_all_pairs_at_probability_one_and_none_at_zero(spark):
    locations = ["a", "a", None, *(f"p{i}" for i in range(40))]
    partners = Partners(
        create_df(spark, "place string", [(location,) for location in locations])
    )
    df = spark.range(3)
    assert collect_multiset(partners.sample(df, ["id"], 1, seed=1)) == Counter(
        product(range(3), locations)
    )
    assert partners.sample(df, ["id"], 0, seed=1).isEmpty()
    with pytest.raises(ValueError, match="between 0 and 1"):
        partners.sample(df, ["id"], 1.5, seed=1)


@pytest.mark.parametrize("chance", [0.003, 0.2, 0.9])
def test_pairs_are_sampled_independently(spark, chance):
    num_rows, num_partners = 2_000, 150
    pairs = (
        Partners(spark.range(num_partners).toDF("place"))
        .sample(spark.range(num_rows), ["id"], chance, seed=5)
        .toArrow()
    )
    pair_counts = np.zeros((num_rows, num_partners), dtype=int)
    np.add.at(pair_counts, (pairs["id"].to_numpy(), pairs["place"].to_numpy()), 1)
    assert pair_counts.max() == 1
    assert_within_binomial_bounds(pair_counts.sum(), num_rows * num_partners, chance)
    cooccurrence = pair_counts.T @ pair_counts
    for i, j in combinations(range(num_partners), 2):
        assert_within_binomial_bounds(cooccurrence[i, i], num_rows, chance)
        assert_within_binomial_bounds(cooccurrence[i, j], num_rows, chance**2)
    assert pair_counts.sum(axis=1).var() == pytest.approx(
        num_partners * chance * (1 - chance), rel=0.2
    )


def test_pair_sampling_supports_per_partner_probabilities(spark):
    partners = Partners(spark.range(101).selectExpr("id / 100 AS chance"))
    sample_counts = Counter(
        row.chance
        for row in partners.sample(
            spark.range(2_000), ["id"], "chance", seed=5
        ).collect()
    )
    assert (sample_counts[0], sample_counts[1]) == (0, 2_000)
    for percent in range(1, 100):
        assert_within_binomial_bounds(
            sample_counts[percent / 100], 2_000, percent / 100
        )


def test_sampled_pairs_are_independent_of_other_groups(spark):
    locations_df = spark.range(300).selectExpr(
        "nullif(id % 3, 2) AS run", "id AS place"
    )
    df = spark.range(60).selectExpr("nullif(id % 4, 2) AS run", "id")
    pairs_df = Partners(locations_df, ["run"]).sample(df, ["id"], 0.2, seed=1)
    assert {(run, location % 3) for run, _, location in pairs_df.collect()} == {
        (0, 0),
        (1, 1),
        (None, 2),
    }
    single_group_df = Partners(locations_df.filter("run = 1"), ["run"]).sample(
        df, ["id"], 0.2, seed=1
    )
    assert collect_multiset(single_group_df) == collect_multiset(
        pairs_df.filter("run = 1")
    )


def test_pair_sampling_splits_only_large_groups_across_tasks(spark):
    locations_df = spark.range(2_000).selectExpr(
        "if(id < 100, id % 20, NULL) AS run", "id AS place"
    )
    df = spark.range(40_000).selectExpr("if(id < 2000, id % 20, NULL) AS run", "id")
    sampled_df = (
        Partners(locations_df, ["run"])
        .draw(df, ["id"], 0.05, seed=1)
        .withColumn("task", spark_partition_id())
    )
    pairs_per_task = (
        sampled_df.groupBy("run", "task").agg(count("*").alias("pairs")).collect()
    )
    assert sorted(row.run for row in pairs_per_task if row.run is not None) == list(
        range(20)
    )
    large_group_counts = [row.pairs for row in pairs_per_task if row.run is None]
    assert_within_binomial_bounds(sum(large_group_counts), 38_000 * 1_900, 0.05)
    assert max(large_group_counts) < sum(large_group_counts) / 3


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = list(range(400))
    star = list(range(1_000, 1_200))
    random.Random(1).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (-5, -6),
        (-6, -5),
        (7_000, 7_000),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-6, -5],
        sorted(chain),
        star,
    ]


def test_k_means_converges_on_full_dataset(spark):
    coordinates = np.random.default_rng(3).normal(size=(300, 2)) + np.repeat(
        [[0, 0], [9, 0], [0, 9]], 100, axis=0
    )
    points_df = create_df(spark, "x double, y double", coordinates.tolist())
    actual = np.array(k_means(points_df, ["x", "y"], 3).collect())
    centroids = np.array(
        [actual[actual[:, 2] == cluster, :2].mean(axis=0) for cluster in range(3)]
    )
    distances = np.linalg.norm(actual[:, None, :2] - centroids, axis=2)
    assert sorted(Counter(actual[:, 2]).values()) == [100, 100, 100]
    assert actual[:, 3] == pytest.approx(distances.min(axis=1))


def test_k_means_finds_small_outlier_cluster(spark):
    points_df = spark.range(20_003).selectExpr(
        "if(id < 3, 900, id % 2 * 5) + id / 1e5 AS x"
    )
    assert sorted(
        collect_multiset(k_means(points_df, ["x"], 3).select("cluster")).values()
    ) == [3, 10_000, 10_000]


def test_k_means_caps_cluster_count_at_number_of_distinct_points(spark):
    actual = k_means(
        create_df(spark, "x double", [(-1.0,), (-1.0,), (4.0,)]), ["x"], 4
    ).collect()
    assert ({row.cluster for row in actual}, {row.distance for row in actual}) == (
        {0, 1},
        {0},
    )
