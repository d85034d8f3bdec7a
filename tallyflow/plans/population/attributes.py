"""Generate random health attributes for names.

Each attribute is uniformly distributed, independent of the others, and determined only by the seed and name.
A name therefore has the same attributes in every country and in every job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow.functions.draws import random_choice, uniform_int
from tallyflow.functions.text import threshold_label, whole_number
from tallyflow.plans.population.inputs import read_distinct_names
from tallyflow.vocabulary import (
    BRANDS,
    DEFAULT_SEED,
    DOSES,
    MAX_AGE,
    MIN_AGE,
    NOT_VACCINATED,
    STATUSES,
    VACCINATED,
)


def vaccine_status() -> Column:
    """``Vaccinated`` if the text ``med_count`` is a number above 0, else ``Not Vaccinated``."""
    return threshold_label(
        whole_number(col("med_count")), 0, VACCINATED, NOT_VACCINATED
    )


def with_attributes(
    names: DataFrame, seed: int = DEFAULT_SEED, keys: Sequence[str] = ("user_name",)
) -> DataFrame:
    """Add ``status``, ``age``, ``med``, ``med_count`` and ``vaccine_status`` as string columns."""
    attribute_cols = {
        "status": random_choice(STATUSES, keys, "status", seed),
        "age": uniform_int(MIN_AGE, MAX_AGE, keys, "age", seed).cast("string"),
        "med": random_choice(BRANDS, keys, "med", seed),
        "med_count": random_choice(DOSES, keys, "dose", seed),
    }
    return names.withColumns(attribute_cols).withColumn(
        "vaccine_status", vaccine_status()
    )


def name_attributes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each distinct name with all its attributes."""
    return with_attributes(read_distinct_names(spark, data_dir), seed)


def name_statuses(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each distinct name with its health status."""
    return name_attributes(spark, data_dir, seed).select("user_name", "status")


def name_ages(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each distinct name with its age."""
    return name_attributes(spark, data_dir, seed).select("user_name", "age")


def name_brands(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each distinct name with its vaccine brand, which is assigned even if the dose count is zero."""
    return name_attributes(spark, data_dir, seed).select("user_name", "med")


def name_doses(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each distinct name with its dose count."""
    return name_attributes(spark, data_dir, seed).select("user_name", "med_count")
