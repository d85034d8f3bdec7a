"""Per-country counts, each pivoted on a single categorical column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.operators.pivot import attach_counts, discover_pivot, pivot_count
from tallyflow.plans.population.attributes import vaccine_status, with_attributes
from tallyflow.plans.population.inputs import read_distinct_names, read_locations
from tallyflow.plans.population.people import prepare_locations
from tallyflow.sources.stored_table import store_result
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import (
    BRANDS,
    DEFAULT_SEED,
    POPULATION_FRACTION,
    STATUSES,
    VACCINE_STATUSES,
)
from tallyflow.workspace import fresh_folder


def status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per country, pivoted by health status."""
    return pivot_count(
        read_table(spark, data_dir, "person_records"), ["country"], "status", STATUSES
    )


def vaccination_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per country, pivoted by vaccination status."""
    return pivot_count(
        read_table(spark, data_dir, "person_records"),
        ["country"],
        vaccine_status(),
        VACCINE_STATUSES,
    )


def medicine_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per country, pivoted by vaccine brand."""
    return pivot_count(
        read_table(spark, data_dir, "person_records"), ["country"], "med", BRANDS
    )


def population_medicine_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the synthetic population per country, pivoted by the vaccine brands found in the data."""
    locations = prepare_locations(read_locations(spark, data_dir))
    names = with_attributes(read_distinct_names(spark, data_dir))
    sample = locations.draw(
        names.select("user_name", "med"),
        ["user_name"],
        POPULATION_FRACTION,
        DEFAULT_SEED,
    )
    location_counts = locations.attach(
        deduplicate_with_counts(sample.drop("user_name"), "people")
    )
    return discover_pivot(location_counts, ["country"], "med", weight="people").table


def attach_medicine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with its country's counts by vaccine brand."""
    records = read_table(spark, data_dir, "person_records").select(
        "record_id", "country", "user_name", "med"
    )
    return attach_counts(records, ["country"], "med", BRANDS)


def attach_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record with its country's counts by health status."""
    records = read_table(spark, data_dir, "person_records").select(
        "record_id", "country", "status"
    )
    return attach_counts(records, ["country"], "status", STATUSES)


def discovered_category_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count records per country for every brand in the data, including new and misspelled ones.

    Writes ``wide`` and its ``legend`` under ``output``, and returns the written table unpivoted to one row per cell.
    """
    output = output or fresh_folder(spark, "pivot")
    pivot = discover_pivot(
        read_table(spark, data_dir, "person_records"), ["country"], "med"
    )
    stored_pivot = pivot._replace(
        table=store_result(pivot.table, f"{output}/wide"),
        legend=store_result(pivot.legend, f"{output}/legend"),
    )
    return stored_pivot.cells().selectExpr(
        "country", "column_no", "category", "rows AS people"
    )
