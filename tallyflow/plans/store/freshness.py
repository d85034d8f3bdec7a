"""Freshness checks, reconciliation and direct refresh for the country store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tallyflow.functions.text import all_non_empty
from tallyflow.functions.times import seconds_between
from tallyflow.operators.lookup import Lookup
from tallyflow.plans.reports.tallies import format_report, count_by_country
from tallyflow.plans.store.puts import LOAD_ORDER, find_loadable_batches
from tallyflow.sources.stored_table import KeyedTable
from tallyflow.sources.tables import read_table
from tallyflow.workspace import fresh_folder


def store_refreshed_from_records(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Upsert the full report into the country store without intermediate files and return the updated table."""
    table = KeyedTable(spark, table_path or fresh_folder(spark, "store"), ["country"])
    table.create(read_table(spark, data_dir, "country_store"))
    records = read_table(spark, data_dir, "person_records").filter(
        all_non_empty(["country"])
    )
    table.upsert(format_report(count_by_country(records)), unique=True)
    return table.read()


def stale_store_countries(
    spark: SparkSession, data_dir: str, patience: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Return stored countries never loaded, or last loaded more than ``patience`` before the latest marker."""
    lines = read_table(spark, data_dir, "report_lines")
    markers = read_table(spark, data_dir, "ready_markers")
    load_stats = (
        _build_batch_load_lookup(markers, lines)
        .join(lines.select("batch_id", "country").distinct())
        .groupBy("country")
        .agg(
            F.max("last_load.marked_at").alias("last_loaded_at"),
            F.sum("loads").alias("loads"),
        )
    )
    now = col("now")
    last_loaded_at = col("last_loaded_at")
    idle_days = floor(
        seconds_between(last_loaded_at, now) / timedelta(days=1).total_seconds()
    ).cast("int")
    return (
        read_table(spark, data_dir, "country_store")
        .join(load_stats, "country", "full")
        .withColumn("now", markers.agg(F.max("marked_at")).scalar())
        .filter(last_loaded_at.isNull() | (now - last_loaded_at > patience))
        .select(
            "country",
            last_loaded_at,
            idle_days.alias("idle_days"),
            zeroifnull("loads").alias("loads"),
        )
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each country's last loaded batch is also its most recently published batch."""
    lines = read_table(spark, data_dir, "report_lines")
    has_country = all_non_empty(["country"])
    country_batches = (
        _build_batch_load_lookup(read_table(spark, data_dir, "ready_markers"), lines)
        .join(lines.filter(has_country), "left")
        .groupBy("country")
        .agg(
            max_by("batch_id", "last_load").alias("stored_batch_id"),
            max_by("batch_id", struct("published_at", "batch_id")).alias(
                "newest_batch_id"
            ),
        )
    )
    initial = (
        read_table(spark, data_dir, "country_store")
        .filter(has_country)
        .selectExpr("country", "true AS initial")
    )
    stored_id = col("stored_batch_id")
    newest_id = col("newest_batch_id")
    status = (
        when(newest_id.isNull(), "unpublished")
        .when(stored_id.isNull() & isnull("initial"), "missing")
        .when(stored_id == newest_id, "current")
        .otherwise("behind")
    )
    return initial.join(country_batches, "country", "full").select(
        "country", stored_id, newest_id, status.alias("verdict")
    )


def _build_batch_load_lookup(markers: DataFrame, lines: DataFrame) -> Lookup:
    loads = markers.groupBy("batch_id").agg(
        F.max(struct(*LOAD_ORDER)).alias("last_load"),
        count_distinct("marker_id").alias("loads"),
    )
    return Lookup(
        loads.join(find_loadable_batches(lines), "batch_id").drop("loaded"),
        ["batch_id"],
    )
