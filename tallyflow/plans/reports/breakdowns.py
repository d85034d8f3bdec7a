"""Report counts broken down by additional dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide, when

from tallyflow.functions.counts import sum_counts
from tallyflow.functions.text import all_non_empty, null_if_not_in, whole_number
from tallyflow.operators.dedup import deduplicate_with_counts, top_per_key
from tallyflow.operators.pivot import category_report, pivot_count
from tallyflow.plans.reports.tallies import count_aggregates_with_total
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import (
    BRANDS,
    DOSES,
    GENDERS,
    MAX_AGE,
    MIN_AGE,
    REPORT_COUNTS,
    STATUSES,
)


def continent_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts by raw country value, continent and world, with the level in ``area_kind``."""
    records = read_table(spark, data_dir, "person_records")
    # Compute subtotals from the country aggregates. A rollup over the raw records would first triple the row count.
    countries = category_report(
        records, ["continent", "country"], count_aggregates_with_total()
    )
    totals = sum_counts(["records", *REPORT_COUNTS])
    return union_levels(
        country=countries,
        continent=countries.groupBy("continent").agg(*totals),
        world=countries.agg(*totals),
    )


def union_levels(**levels: DataFrame) -> DataFrame:
    """Union all ``levels``, with each level's name in ``area_kind`` and nulls for missing columns."""
    combined, *remaining = (
        df.select(lit(area_kind).alias("area_kind"), "*")
        for area_kind, df in levels.items()
    )
    for level in remaining:
        combined = combined.unionByName(level, allowMissingColumns=True)
    return combined


def age_gender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by country, gender and ten-year age band. Invalid genders and ages become null."""
    age = col("years")
    records = (
        read_table(spark, data_dir, "person_records")
        .withColumn("years", whole_number(col("age")))
        .withColumn("age_from", when(age.between(MIN_AGE, MAX_AGE), age - age % 10))
        .withColumn("gender", null_if_not_in("gender", GENDERS))
    )
    return category_report(
        records, ["country", "gender", "age_from"], count_aggregates_with_total()
    )


def outcomes_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk of death by continent, brand and dose count, relative to the unvaccinated group."""
    is_unvaccinated = col("med_count") == "0"
    is_valid = (
        col("status").isin(*STATUSES)
        & col("med_count").isin(*DOSES)
        & (is_unvaccinated | col("med").isin(*BRANDS))
    )
    records = (
        read_table(spark, data_dir, "person_records")
        .filter(is_valid)
        .withColumns(
            {
                "med": when(~is_unvaccinated, col("med")),
                "doses": col("med_count").try_cast("int"),
            }
        )
    )
    # Each window partition has at most seven rows: three brands times two dose counts, plus the unvaccinated group.
    baseline = F.max(when(col("doses") == 0, col("death_share"))).over(
        Window.partitionBy("continent")
    )
    return (
        pivot_count(
            records, ["continent", "med", "doses"], "status", STATUSES, keep_zeros=True
        )
        .withColumn("death_share", expr("dead / (affected + dead + recovered)"))
        .withColumn("relative_risk", try_divide("death_share", baseline))
    )


def top_names_per_country(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each country's most frequent names and their share of its records with a non-empty name."""
    records = read_table(spark, data_dir, "person_records").filter(
        all_non_empty(["user_name"])
    )
    name_counts = deduplicate_with_counts(
        records.select("country", "user_name"), "records"
    )
    totals = name_counts.groupBy(col("country").alias("area")).agg(
        F.sum("records").alias("total")
    )
    return (
        top_per_key(
            name_counts, ["country"], [desc("records"), "user_name"], limit, "name_rank"
        )
        .join(totals, col("country").eqNullSafe(col("area")))
        .selectExpr(
            "country", "name_rank", "user_name", "records", "records / total AS share"
        )
    )
