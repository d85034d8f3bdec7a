"""Validate uploaded reports and reconcile them with their ready markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    least,
    when,
)

from tallyflow.functions.counts import nulls_as_zero
from tallyflow.functions.text import all_non_empty
from tallyflow.functions.times import seconds_between
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import REPORT_COUNTS, STATUS_COUNTS, VACCINATION_COUNTS

# With fewer lines than this, two columns could easily be identical by chance.
_MIN_DUPLICATED_LINES = 10


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded report lines, replacing null counts with 0."""
    return read_table(spark, data_dir, "report_lines").withColumns(
        nulls_as_zero(REPORT_COUNTS)
    )


def sum_counts(count_cols: Sequence[str]) -> Column:
    """Sum a line's counts as exact decimals, since unvalidated input could overflow a ``bigint``."""
    return expr(" + ".join(f"CAST({name} AS decimal(19, 0))" for name in count_cols))


def uploaded_lines_preview(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return the first ``size`` uploaded lines, ordered by batch and line number."""
    return (
        read_table(spark, data_dir, "report_lines")
        .orderBy("batch_id", "line_no")
        .limit(size)
    )


def uploaded_line_at(
    spark: SparkSession, data_dir: str, position: int = 6
) -> DataFrame:
    """Return the uploaded line at the 1-based ``position``, or an empty DataFrame if there are too few lines."""
    return (
        read_table(spark, data_dir, "report_lines")
        .orderBy("batch_id", "line_no")
        .offset(position - 1)
        .limit(1)
    )


def report_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's lines with a missing key, duplicate key, negative count or mismatched totals.

    ``mirrored`` flags batches where ``dead`` always equals ``not_vaccinated``, implausible for independent samples.
    """
    has_key = all_non_empty(["country"])
    batch_stats_df = (
        read_report_lines(spark, data_dir)
        .groupBy("batch_id")
        .agg(
            count("*").alias("line_count"),
            count_if(~has_key).alias("keyless_lines"),
            (count_if(has_key) - count_distinct(when(has_key, col("country")))).alias(
                "surplus_lines"
            ),
            count_if(least(*REPORT_COUNTS) < 0).alias("negative_lines"),
            count_if(sum_counts(STATUS_COUNTS) != sum_counts(VACCINATION_COUNTS)).alias(
                "uneven_lines"
            ),
            expr(
                f"count(*) >= {_MIN_DUPLICATED_LINES} AND bool_and(dead = not_vaccinated)"
            ).alias("mirrored"),
        )
    )
    is_valid = expr(
        "keyless_lines + surplus_lines + negative_lines + uneven_lines = 0 AS valid"
    )
    return batch_stats_df.select(*batch_stats_df.columns[:-1], is_valid, "mirrored")


def delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each batch's data and ready marker both arrived, in that order and with matching row counts."""
    uploads_df = (
        read_table(spark, data_dir, "report_lines")
        .groupBy("batch_id")
        .agg(
            count("*").alias("line_count"), F.max("published_at").alias("published_at")
        )
    )
    markers_df = (
        read_table(spark, data_dir, "ready_markers")
        .groupBy("batch_id")
        .agg(
            count_distinct("marker_id").alias("markers"),
            F.min("marked_at").alias("first_marked_at"),
            F.min("declared_rows").alias("fewest"),
            F.max("declared_rows").alias("most"),
        )
    )
    published_at = col("published_at")
    marked_at = col("first_marked_at")
    delivery_status = (
        when(published_at.isNull(), "no_data")
        .when(marked_at.isNull(), "unmarked")
        .when(marked_at < published_at, "marked_early")
        .when(expr("fewest != line_count OR most != line_count"), "row_mismatch")
        .otherwise("complete")
    )
    return (
        uploads_df.join(markers_df, "batch_id", "full")
        .withColumns(
            {
                "wait_seconds": seconds_between(published_at, marked_at),
                "verdict": delivery_status,
            }
        )
        .withColumns(nulls_as_zero(["line_count", "markers"]))
        .select(
            "batch_id",
            "line_count",
            "markers",
            published_at,
            marked_at,
            "wait_seconds",
            "verdict",
        )
    )
