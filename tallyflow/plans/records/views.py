"""Row-level views of the person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyflow.functions.text import whole_number
from tallyflow.functions.times import asof_stamp
from tallyflow.operators.dedup import deduplicate_with_counts, last_per_key
from tallyflow.plans.population.attributes import vaccine_status
from tallyflow.plans.population.inputs import drop_missing_continent
from tallyflow.sources.tables import read_table

PERSON_ATTRIBUTES = (
    "continent",
    "country",
    "gender",
    "user_name",
    "age",
    "status",
    "med",
    "med_count",
)
_NUMERIC_COLUMNS = ("age", "med_count")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw person records, including duplicates."""
    return read_table(spark, data_dir, "person_records")


def cast_numeric_columns(records: DataFrame) -> DataFrame:
    """Cast ``age`` and ``med_count`` from strings to integers; invalid values become null."""
    return records.withColumns(
        {name: whole_number(col(name)) for name in _NUMERIC_COLUMNS}
    )


def with_asof_date(records: DataFrame) -> DataFrame:
    """Add ``asof_date``, the ``yyyyMMdd`` run date derived from ``arrived_at``."""
    return records.withColumn("asof_date", asof_stamp(col("arrived_at")))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records, including duplicates."""
    return read_records(spark, data_dir).agg(count("*").alias("records"))


def records_preview(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the ``size`` records with the lowest IDs, numbered from 1.

    The cutoff ID is computed first so that the other columns are read only from matching row groups.
    """
    records = read_records(spark, data_dir)
    cutoff_id = (
        records.select("record_id")
        .orderBy("record_id")
        .limit(size)
        .agg(F.max("record_id"))
        .scalar()
    )
    preview = (
        records.filter(col("record_id") <= cutoff_id).orderBy("record_id").limit(size)
    )
    # The limit produces a single partition, so the generated IDs are consecutive from 0.
    return preview.selectExpr("int(monotonically_increasing_id() + 1) AS row_no", "*")


def placed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continent and country of each record that has a continent."""
    return drop_missing_continent(read_records(spark, data_dir)).select(
        "record_id", "continent", "country"
    )


def anonymous_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the personal data columns, which are not needed for reporting."""
    return read_records(spark, data_dir).drop("gender", "user_name", "age", "remark")


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's attributes with age and dose count cast to integers."""
    return cast_numeric_columns(read_records(spark, data_dir)).select(
        "record_id", *PERSON_ATTRIBUTES
    )


def canonical_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize age and dose count to decimal strings without padding or leading zeros."""
    return typed_records(spark, data_dir).select(
        "record_id", *(col(name).cast("string") for name in _NUMERIC_COLUMNS)
    )


def vaccinated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose ``med_count`` parses to a positive integer."""
    vaccinated = read_records(spark, data_dir).filter(
        whole_number(col("med_count")) > 0
    )
    return vaccinated.select("record_id", "med", "med_count")


def labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with its report categories: health status and vaccination status."""
    label = vaccine_status().alias("vaccine_status")
    return read_records(spark, data_dir).select("record_id", "country", "status", label)


def vaccination_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw ``med_count``, parsed dose count and derived vaccination status."""
    return (
        read_records(spark, data_dir)
        .select("record_id", "med_count", whole_number(col("med_count")).alias("doses"))
        .withColumns(
            {
                "doses_text": col("doses").cast("string"),
                "vaccine_status": vaccine_status(),
            }
        )
    )


def record_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ID and run date."""
    return with_asof_date(read_records(spark, data_dir)).select(
        "record_id", "asof_date"
    )


def distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on the person attributes and count the records for each combination."""
    return deduplicate_with_counts(
        read_records(spark, data_dir).select(*PERSON_ATTRIBUTES)
    )


def latest_record_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each name by arrival time, breaking ties by highest ID."""
    return last_per_key(
        read_records(spark, data_dir), ["user_name"], ["arrived_at", "record_id"]
    )
