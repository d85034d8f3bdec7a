"""Publish country reports as a single named file or as batches with ready markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallyflow.functions.text import all_non_empty
from tallyflow.functions.times import asof_stamp
from tallyflow.plans.reports.country import country_report
from tallyflow.plans.reports.tallies import (
    REPORT_SCHEMA,
    format_report,
    count_by_country,
)
from tallyflow.sources.csv_files import export_csv, read_csv
from tallyflow.sources.publication import Publication
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import REPORT_COUNTS, REPORT_FILE, REPORT_HEADERS
from tallyflow.workspace import fresh_folder

_MAX_BATCHES_PER_DAY = 10_000


def write_report(report_df: DataFrame, file: str) -> None:
    """Write a country report to a single CSV file, sorted by country."""
    export_csv(
        report_df.select(*REPORT_HEADERS.values()).toDF(*REPORT_HEADERS),
        file,
        order_by=["country"],
    )


def read_report(spark: SparkSession, file: str) -> DataFrame:
    """Read a CSV file written by ``write_report``."""
    ddl_fields = (
        f"`{header}` {'bigint' if name in REPORT_COUNTS else 'string'}"
        for header, name in REPORT_HEADERS.items()
    )
    return read_csv(spark, file, ", ".join(ddl_fields)).toDF(*REPORT_HEADERS.values())


def get_report_publication(spark: SparkSession, root: str) -> Publication:
    """Return the ``Publication`` for the country reports under ``root``."""
    return Publication(spark, root, REPORT_SCHEMA, REPORT_HEADERS)


def resolve_todays_batch_id(publication: Publication, df: DataFrame) -> int:
    """Return today's batch ID for ``df``: the date as ``yyyyMMdd`` followed by a four-digit sequence number.

    Reuses today's latest ID if that batch contains the same rows, so republishing an unchanged report is idempotent.
    """
    first_id = (
        int(publication.spark.range(0, 1, 1, 1).select(asof_stamp()).first()[0])
        * _MAX_BATCHES_PER_DAY
    )
    if not publication.is_marked(first_id):
        return first_id
    todays_markers_df = publication.markers().filter(
        col("batch_id").between(first_id, first_id + _MAX_BATCHES_PER_DAY - 1)
    )
    latest_id = todays_markers_df.agg(F.max("batch_id")).first()[0]
    return latest_id if publication.holds(latest_id, df) else latest_id + 1


def publish_by_run_date(records_df: DataFrame, root: str) -> Publication:
    """Publish one report per arrival date, skipping dates that already have a ready marker."""
    dated_df = records_df.filter(all_non_empty(["country"])).withColumn(
        "day", to_date("arrived_at")
    )
    reports_df = format_report(count_by_country(dated_df, ["day"]), ["day"])
    publication = get_report_publication(records_df.sparkSession, root)
    publication.publish(
        reports_df.withColumn("batch_id", asof_stamp(col("day")).cast("bigint"))
    )
    return publication


def exported_country_report(
    spark: SparkSession, data_dir: str, file: str | None = None
) -> DataFrame:
    """Export the report for all records to a single file and read it back."""
    file = file or f"{fresh_folder(spark, 'outbound')}/{REPORT_FILE}"
    write_report(country_report(spark, data_dir), file)
    return read_report(spark, file)


def published_country_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the report for all records as today's batch and read it back as a consumer would."""
    publication = get_report_publication(
        spark, root or fresh_folder(spark, "published")
    )
    report_df = country_report(spark, data_dir)
    batch_id = resolve_todays_batch_id(publication, report_df)
    publication.publish_file(report_df, batch_id, REPORT_FILE, order_by=["country"])
    return (
        publication.read()
        .filter(col("batch_id") == batch_id)
        .select(*publication.schema.names)
    )


def publish_daily_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one report per run date and read back those marked ready, with their ``asof_date``."""
    publication = _publish_records(spark, data_dir, root)
    return publication.read().selectExpr(
        "lpad(string(batch_id), 8, '0') AS asof_date", *publication.schema.names
    )


def daily_report_markers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one report per run date and return each ready marker's batch ID, data path and declared row count."""
    return (
        _publish_records(spark, data_dir, root)
        .markers()
        .select("batch_id", "data_path", "declared_rows")
    )


def published_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all uploaded reports as CSV and read back those marked ready, with their ``first_marked_at``."""
    uploads_df = read_table(spark, data_dir, "report_lines").drop("published_at")
    publication = Publication(
        spark, fresh_folder(spark, "uploads"), uploads_df.drop("batch_id").schema
    )
    publication.lay_out(uploads_df)
    publication.add_markers(read_table(spark, data_dir, "ready_markers"))
    return publication.read()


def _publish_records(
    spark: SparkSession, data_dir: str, root: str | None
) -> Publication:
    return publish_by_run_date(
        read_table(spark, data_dir, "person_records"),
        root or fresh_folder(spark, "daily"),
    )
