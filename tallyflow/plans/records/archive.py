"""Persist person records as a CSV export or as an archive partitioned by run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from tallyflow.functions.text import all_non_empty
from tallyflow.plans.records.views import labelled_records, read_records, with_asof_date
from tallyflow.sources.csv_files import (
    ExportSize,
    measure_export_sizes,
    read_csv,
    write_csv,
)
from tallyflow.sources.partitioned import replace_partitions
from tallyflow.sources.tables import SCHEMAS
from tallyflow.workspace import fresh_folder


def records_csv_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records to CSV, overwrite with those that have a continent, and read the result back."""
    records = read_records(spark, data_dir)
    has_continent = all_non_empty(["continent"])
    return _overwrite_and_read_export(
        records,
        records.filter(has_continent),
        *measure_export_sizes(records, has_continent),
    )


def deduplicated_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled records to CSV, overwrite with the deduplicated records, and read the result back."""
    records = labelled_records(spark, data_dir)
    return _overwrite_and_read_export(records, records.distinct())


def archive_records(records: DataFrame, archive_path: str) -> None:
    """Write ``records`` partitioned by run date, overwriting only the partitions present in the input.

    The rebalance hint writes a small partition as one file and splits a large one across tasks.
    """
    rebalanced = with_asof_date(records).hint("rebalance", "asof_date")
    replace_partitions(rebalanced.write.format("parquet"), "asof_date", archive_path)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived records, including the ``asof_date`` partition column."""
    return spark.read.schema(f"{SCHEMAS['person_records']}, asof_date string").parquet(
        archive_path
    )


def records_by_asof_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all records, rewrite the latest date without duplicates, and summarize each partition."""
    records = read_records(spark, data_dir)
    archive_path = fresh_folder(spark, "archive")
    archive_records(records, archive_path)
    latest_date = records.agg(F.max(to_date("arrived_at"))).scalar()
    archive_records(
        records.filter(to_date("arrived_at") == latest_date).distinct(), archive_path
    )
    return (
        read_archive(spark, archive_path)
        .groupBy("asof_date")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("record_id").alias("records"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def _overwrite_and_read_export(
    old_df: DataFrame,
    new_df: DataFrame,
    old_size: ExportSize | None = None,
    new_size: ExportSize | None = None,
) -> DataFrame:
    export_path = fresh_folder(old_df.sparkSession, "export")
    write_csv(old_df, export_path, size=old_size)
    write_csv(new_df, export_path, mode="overwrite", size=new_size)
    return read_csv(old_df.sparkSession, export_path, new_df.schema)
