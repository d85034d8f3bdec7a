"""Aggregation and output formatting for the country report's five count columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when

from tallyflow.functions.counts import category_counts, sum_counts, zeros_as_null
from tallyflow.functions.text import whole_number
from tallyflow.operators.pivot import category_report
from tallyflow.vocabulary import REPORT_COUNTS, STATUSES, VACCINATION_COUNTS
from tallyflow.workspace import measure

log = logging.getLogger(__name__)

REPORT_COLUMNS = ("continent", "country", *REPORT_COUNTS)
REPORT_SCHEMA = "continent string, country string, " + ", ".join(
    f"{name} bigint" for name in REPORT_COUNTS
)


def count_aggregates() -> dict[str, Column]:
    """Return aggregates that count records by ``status`` and by whether ``med_count`` is a positive integer."""
    vaccinated_count = count_if(whole_number(col("med_count")) > 0)
    return {
        **category_counts("status", STATUSES),
        "not_vaccinated": count("*") - vaccinated_count,
        "vaccinated": vaccinated_count,
    }


def count_aggregates_with_total() -> dict[str, Column]:
    """Return the total ``records`` count followed by the ``count_aggregates`` expressions."""
    return {"records": count("*"), **count_aggregates()}


def count_by_country(
    records: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute report counts by ``group_columns`` and country, with each group's most frequent continent."""
    return category_report(
        records, [*group_columns, "country"], count_aggregates(), carry=["continent"]
    )


def merge_counts(
    partial_counts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum partial counts by ``group_columns`` and country, keeping each group's minimum continent value."""
    return partial_counts.groupBy(*group_columns, "country").agg(
        F.min("continent").alias("continent"), *sum_counts(REPORT_COUNTS)
    )


def materialize_and_log_counts(counts: DataFrame, source_label: str) -> DataFrame:
    """Materialize the country counts and log the number of source rows and report rows."""
    counts, metrics = measure(
        counts, source=expr("sum(not_vaccinated + vaccinated)"), report=count("*")
    )
    log.info(
        "Counted %d %s into %d report rows",
        metrics["source"] or 0,
        source_label,
        metrics["report"],
    )
    return counts


def format_report(counts: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Format country counts for downstream report consumers.

    Zero counts become null, and the row with a null country keeps only its status counts.
    """
    has_country = isnotnull("country")
    masked_columns = {
        name: when(has_country, col(name))
        for name in ("continent", *VACCINATION_COUNTS)
    }
    formatted = counts.withColumns(zeros_as_null(REPORT_COUNTS)).withColumns(
        masked_columns
    )
    return formatted.select(*group_columns, *REPORT_COLUMNS)
