"""Test whether record attributes are uniform and independent, as the synthetic population assumes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    nullifzero,
    stack,
    when,
)

from tallyflow.functions.text import null_if_not_in
from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.plans.records.views import read_records
from tallyflow.vocabulary import AGES, BRANDS, DOSES, GENDERS, STATUSES

_UNIFORMITY_ATTRIBUTES = {
    "status": STATUSES,
    "med": BRANDS,
    "med_count": DOSES,
    "age": AGES,
}
_INDEPENDENCE_ATTRIBUTES = {
    "gender": GENDERS,
    "status": STATUSES,
    "med": BRANDS,
    "med_count": DOSES,
}


def attribute_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square per country and attribute against a uniform distribution of the allowed values."""
    attribute_cols = (
        null_if_not_in(name, values).alias(name)
        for name, values in _UNIFORMITY_ATTRIBUTES.items()
    )
    values = (
        read_records(spark, data_dir)
        .select("country", *attribute_cols)
        .unpivot("country", None, "attribute", "value")
    )
    cardinalities_sql = ", ".join(
        f"'{name}', {len(choices)}" for name, choices in _UNIFORMITY_ATTRIBUTES.items()
    )
    # Over all k values, including unobserved ones, the statistic is (k * sum of squared counts - n * n) / n.
    return (
        deduplicate_with_counts(values.filter(isnotnull("value")), "rows")
        .groupBy("country", "attribute")
        .agg(
            expr("sum(rows) AS records"),
            expr("int(count(*)) AS values_seen"),
            expr("sum(CAST(rows AS decimal(17, 0)) * rows) AS squares"),
        )
        .withColumn("k", expr(f"map({cardinalities_sql})[attribute]"))
        .selectExpr(
            "country",
            "attribute",
            "records",
            "values_seen",
            "double(k * squares - CAST(records AS decimal(17, 0)) * records) / records AS chi_square",
            "k - 1 AS degrees",
        )
    )


def attribute_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's chi-square statistic for independence and Cramer's V for each pair of attributes."""
    pairs = list(combinations(["country", *_INDEPENDENCE_ATTRIBUTES], 2))
    value_indices = range(max(map(len, _INDEPENDENCE_ATTRIBUTES.values())))
    contingency = _build_contingency_rows(
        read_records(spark, data_dir), pairs, value_indices
    )
    pair_cols = ["attribute_a", "attribute_b"]
    marginals = contingency.groupBy(*pair_cols).agg(
        F.sum("row_total").alias("records"),
        *(F.sum(f"seen_{i}").alias(f"total_{i}") for i in value_indices),
    )
    row_chi_square = lit(0.0)
    column_count = lit(0)
    for i in value_indices:
        column_total = col(f"total_{i}")
        expected = col("row_total").cast("double") * column_total / col("records")
        row_chi_square += when(
            column_total > 0, (col(f"seen_{i}") - expected) ** 2 / expected
        ).otherwise(0)
        column_count += (column_total > 0).cast("int")
    # The marginals are safe to broadcast: one row per attribute pair, ten in total.
    test_stats = (
        contingency.join(broadcast(marginals), pair_cols)
        .groupBy(*pair_cols, "records")
        .agg(
            F.sum(row_chi_square).alias("misfit"),
            count("*").alias("r"),
            F.max(column_count).alias("c"),
        )
    )
    all_pairs = spark.range(0, 1, 1, 1).select(
        stack(lit(len(pairs)), *(lit(n) for p in pairs for n in p))
    )
    return (
        all_pairs.toDF(*pair_cols)
        .join(test_stats, pair_cols, "left")
        .selectExpr(
            *pair_cols,
            "zeroifnull(records) AS records",
            "if(least(r, c) > 1, misfit, NULL) AS chi_square",
            "if(least(r, c) > 1, (r - 1) * (c - 1), NULL) AS degrees",
            "sqrt(try_divide(misfit / records, least(r, c) - 1)) AS cramers_v",
        )
    )


def _build_contingency_rows(
    records: DataFrame, pairs: list[tuple[str, str]], value_indices: range
) -> DataFrame:
    """Cross-tabulate each pair, with the first attribute as rows and the second as ``seen_*`` count columns."""
    encoded_cols = (
        nullifzero(array_position(lit(list(values)), col(name))).alias(name)
        for name, values in _INDEPENDENCE_ATTRIBUTES.items()
    )
    # Pre-aggregate to joint counts so that only the aggregated rows are replicated per pair.
    joint_counts = deduplicate_with_counts(
        records.select("country", *encoded_cols), "rows"
    )
    stack_args = ", ".join(f"'{a}', '{b}', string({a}), {b} - 1" for a, b in pairs)
    return (
        joint_counts.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (attribute_a, attribute_b, value, place)",
            "rows",
        )
        .dropna()
        .groupBy("attribute_a", "attribute_b", "value")
        .agg(
            F.sum("rows").alias("row_total"),
            *(
                expr(f"sum(if(place = {i}, rows, 0)) AS seen_{i}")
                for i in value_indices
            ),
        )
    )
