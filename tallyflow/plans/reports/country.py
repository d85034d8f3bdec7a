"""The country report, computed from raw person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, to_date

from tallyflow.functions.counts import zeros_as_null
from tallyflow.functions.times import asof_stamp
from tallyflow.operators.periods import carry_forward
from tallyflow.operators.pivot import category_report
from tallyflow.plans.reports.tallies import (
    format_report,
    count_by_country,
    materialize_and_log_counts,
    count_aggregates,
)
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import REPORT_COUNTS
from tallyflow.workspace import checkpoint


def country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country with its continent and counts by health and vaccination status."""
    records = read_table(spark, data_dir, "person_records")
    return format_report(
        materialize_and_log_counts(count_by_country(records), "source rows")
    )


def get_report_row(records: DataFrame, position: int) -> DataFrame:
    """Return the report row at the 1-based ``position`` in country order, or no rows if out of range."""
    counts = category_report(
        records.filter(isnotnull("country")), ["country"], count_aggregates()
    )
    return (
        counts.withColumns(zeros_as_null(REPORT_COUNTS))
        .orderBy("country")
        .offset(position - 1)
        .limit(1)
    )


def report_sixth_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sixth row of the report as a deterministic spot check."""
    return get_report_row(read_table(spark, data_dir, "person_records"), 6)


def asof_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an end-of-day report snapshot for every date on which records arrived.

    Records are aggregated by day once, and running totals are computed from those daily counts.
    """
    records = read_table(spark, data_dir, "person_records").withColumn(
        "day", to_date("arrived_at")
    )
    daily = checkpoint(category_report(records, ["day", "country"], count_aggregates()))
    running_window = (
        Window.partitionBy("country")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = daily.filter(isnotnull("country")).withColumns(
        {name: F.sum(name).over(running_window) for name in REPORT_COUNTS}
    )
    return (
        carry_forward(totals, ["country"], "day", calendar=daily)
        .withColumns(zeros_as_null(REPORT_COUNTS))
        .select(asof_stamp(col("day")).alias("asof_date"), "country", *REPORT_COUNTS)
    )
