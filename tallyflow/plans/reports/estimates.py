"""Single-pass approximate aggregations. Only counts and fixed-size sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    percentile_approx,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from tallyflow.functions.times import seconds_between
from tallyflow.operators.frequent import frequent_values
from tallyflow.operators.pivot import category_report
from tallyflow.plans.reports.breakdowns import union_levels
from tallyflow.plans.reports.tallies import count_aggregates
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import DEFAULT_SEED, REPORT_COUNTS

# 2**14 entries: exact up to that many distinct names, with a standard error of 0.8% above that.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def sampled_report_estimate(
    spark: SparkSession, data_dir: str, scale_factor: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the report from a ``1 / scale_factor`` sample, with the standard error of each country's total."""
    sample = read_table(spark, data_dir, "person_records").sample(
        1 / scale_factor, seed
    )
    counts = category_report(
        sample, ["country"], {"sampled_rows": count("*"), **count_aggregates()}
    )
    scaled = {name: col(name) * scale_factor for name in REPORT_COUNTS}
    return counts.withColumns(
        {
            **scaled,
            "standard_error": sqrt(
                col("sampled_rows") * (scale_factor * (scale_factor - 1))
            ),
        }
    )


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct names per country, per continent and worldwide.

    Theta sketches keep the smallest hashes, so an estimate depends only on the set of names and not
    on duplicates or row order. All three levels are merged from one sketch per continent and country.
    """
    name_hash = when(isnotnull("user_name"), xxhash64("user_name"))
    sketches = (
        read_table(spark, data_dir, "person_records")
        .groupBy("continent", "country")
        .agg(
            count("*").alias("records"),
            theta_sketch_agg(name_hash, _SKETCH_BITS).alias("names"),
        )
    )
    merge_aggregates = (
        zeroifnull(F.sum("records")).alias("records"),
        theta_sketch_estimate(theta_union_agg("names", _SKETCH_BITS)).alias(
            "distinct_names"
        ),
    )
    return union_levels(
        country=sketches.groupBy(col("country").alias("area")).agg(*merge_aggregates),
        continent=sketches.groupBy(col("continent").alias("area")).agg(
            *merge_aggregates
        ),
        world=sketches.agg(*merge_aggregates),
    )


def approx_frequent_names(
    spark: SparkSession, data_dir: str, support: float = 0.002
) -> DataFrame:
    """Return all names whose share of named records is at least ``support``, and none below ``support / 2``."""
    frequent_names = frequent_values(
        read_table(spark, data_dir, "person_records"), col("user_name"), support
    )
    return frequent_names.toDF("user_name", "estimated_rows", "named_rows")


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile arrival delay per country, in seconds."""
    recorded_at = col("recorded_at")
    arrived_at = col("arrived_at")
    quantiles = percentile_approx(
        seconds_between(recorded_at, arrived_at), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "person_records")
        .filter(arrived_at >= recorded_at)
        .groupBy("country")
        .agg(count("*").alias("records"), quantiles.alias("delays"))
        .selectExpr(
            "country",
            "records",
            "delays[0] AS p50",
            "delays[1] AS p90",
            "delays[2] AS p99",
        )
    )
