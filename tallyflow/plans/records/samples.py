"""Reproducible samples of the person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow.operators.sampling import stratified_sample, sample_by_key, sample_rows
from tallyflow.plans.records.views import read_records
from tallyflow.vocabulary import DEFAULT_SEED, POPULATION_FRACTION


def sample_by_record_id(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 20% of record IDs without a shuffle, keeping all duplicates of each sampled record."""
    return sample_by_key(
        read_records(spark, data_dir), ["record_id"], POPULATION_FRACTION, seed
    )


def record_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 20% of rows, treating duplicates independently. ``in_tenth`` flags the nested 10% sample."""
    sample = sample_rows(
        read_records(spark, data_dir), ["record_id"], POPULATION_FRACTION, seed
    )
    return sample.withColumn("in_tenth", col("draw") < 0.1).drop("draw")


def country_quota_sample(
    spark: SparkSession, data_dir: str, quota: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``quota`` distinct records per country, with weights that sum to the country's total."""
    records = read_records(spark, data_dir).select(
        "record_id", "country", "user_name", "status", "med_count"
    )
    sample = stratified_sample(records, ["country"], ["record_id"], quota, seed)
    return sample.withColumnRenamed("stratum_rows", "country_records")
