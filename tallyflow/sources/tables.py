"""Schemas and readers for the input tables. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyflow.vocabulary import REPORT_COUNTS

_COUNTS = ", ".join(f"{name} bigint" for name in REPORT_COUNTS)

SCHEMAS = {
    "locations": (
        "location_name string, continent string, location_code string, inhabitants bigint, "
        "median_age double, updated_on date, remark string"
    ),
    "first_names": "first_name string, gender string, birth_year int, district string, births int",
    "person_records": (
        "record_id bigint, continent string, country string, gender string, user_name string, age string, "
        "status string, med string, med_count string, recorded_at timestamp_ntz, arrived_at timestamp_ntz, "
        "remark string"
    ),
    "inbound_files": "file_id bigint, run_id bigint, file_name string, arrived_at timestamp_ntz, sender string",
    "inbound_lines": "file_id bigint, line_no bigint, line_text string",
    "report_lines": (
        f"batch_id bigint, line_no bigint, continent string, country string, {_COUNTS}, "
        "published_at timestamp_ntz"
    ),
    "ready_markers": (
        "marker_id bigint, batch_id bigint, marked_at timestamp_ntz, data_path string, declared_rows bigint"
    ),
    "country_store": f"country string, continent string, {_COUNTS}, remark string",
    "store_commits": "table_id bigint, commit_no bigint, committed_at timestamp_ntz, part_nos array<bigint>",
    "store_parts": "table_id bigint, part_no bigint, part_path string, part_bytes bigint, written_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    # File streams treat a plain path as a directory. An exact-match glob works for both files and directories.
    return file_stream(spark, schema, files_per_batch).parquet(
        re.sub(r"([^/]+)/*\Z", r"{\1}", path)
    )


def file_stream(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader, overriding ``maxFileAge`` so that Spark does not skip files over a week old."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
