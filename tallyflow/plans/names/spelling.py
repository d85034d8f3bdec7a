"""Detect names that differ only in case or surrounding whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    trim,
)

from tallyflow.functions.counts import sum_counts
from tallyflow.functions.text import fold
from tallyflow.plans.population.inputs import read_distinct_names, read_names
from tallyflow.sources.tables import read_table


def aggregate_normalized_names(names: DataFrame) -> DataFrame:
    """Return spelling statistics and total and per-gender row counts for each non-empty ``folded_name``."""
    spelling_counts = (
        names.filter(trim("user_name") != "")
        .groupBy("user_name")
        .agg(
            count("*").alias("name_rows"),
            count_if(col("gender") == "FEMALE").alias("female_rows"),
            count_if(col("gender") == "MALE").alias("male_rows"),
        )
    )
    return spelling_counts.groupBy(fold("user_name").alias("folded_name")).agg(
        count("*").alias("spellings"),
        *sum_counts(["name_rows", "female_rows", "male_rows"]),
        min_by("user_name", struct(-col("name_rows"), "user_name")).alias(
            "usual_spelling"
        ),
    )


def name_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that appear with multiple spellings or under both genders."""
    return aggregate_normalized_names(read_names(spark, data_dir)).filter(
        "spellings > 1 OR (female_rows > 0 AND male_rows > 0)"
    )


def unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record names missing from the names input. ``respelled`` flags a match after normalization."""
    known_names = read_distinct_names(spark, data_dir).filter(isnotnull("user_name"))
    normalized_names = known_names.select(
        fold("user_name").alias("folded_name")
    ).distinct()
    name_stats = (
        read_table(spark, data_dir, "person_records")
        .filter(isnotnull("user_name"))
        .groupBy("user_name")
        .agg(
            count("*").alias("records"),
            count_distinct("country").alias("countries"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    # Avoid an anti join: Spark may push it below the aggregation, where a frequent name would cause skew.
    return (
        name_stats.join(
            known_names.withColumn("listed", lit(True)), "user_name", "left"
        )
        .filter(isnull("listed"))
        .join(normalized_names, fold("user_name") == col("folded_name"), "left")
        .select(*name_stats.columns, isnotnull("folded_name").alias("respelled"))
    )
