"""Reports that join person records to the country reference list.

Both sides are aggregated to one row per country before joining, which avoids join skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, rank, when

from tallyflow.functions.counts import nulls_as_zero
from tallyflow.functions.text import fold
from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.operators.pivot import category_report
from tallyflow.plans.population.inputs import get_listed_countries, read_locations
from tallyflow.plans.reports.pivots import status_pivot, vaccination_pivot
from tallyflow.plans.reports.tallies import count_aggregates_with_total
from tallyflow.sources.tables import read_table


def status_with_listed_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts for every reported country, with its continent from the reference list, if any."""
    continents = _read_listed_countries(spark, data_dir).select("country", "continent")
    return continents.join(status_pivot(spark, data_dir), "country", "right")


def listed_country_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vaccination counts for every listed country; counts are null if it has no records."""
    continents = _read_listed_countries(spark, data_dir).select("country", "continent")
    return continents.join(vaccination_pivot(spark, data_dir), "country", "left")


def country_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listed countries without records and unlisted countries, suggesting matches by normalized name."""
    listed = _read_listed_countries(spark, data_dir).select("country", "location_rows")
    reported = deduplicate_with_counts(
        read_table(spark, data_dir, "person_records").select("country").dropna(),
        "records",
    )
    name_lookup = listed.groupBy(fold("country").alias("folded")).agg(
        F.min("country").alias("likely_country")
    )
    is_unlisted = isnull("location_rows")
    coverage = (
        when(is_unlisted, "unlisted")
        .when(isnull("records"), "no_records")
        .otherwise("both")
    )
    return (
        listed.join(reported, "country", "full")
        .join(name_lookup, is_unlisted & (fold("country") == col("folded")), "left")
        .select(
            "country",
            "location_rows",
            "records",
            coverage.alias("coverage"),
            "likely_country",
        )
        .withColumns(nulls_as_zero(["location_rows", "records"]))
    )


def country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute death and vaccination shares for listed countries, ranked by death share within each continent.

    The ranking window processes one row per listed country, regardless of the number of records.
    """
    counts = category_report(
        read_table(spark, data_dir, "person_records"),
        ["country"],
        count_aggregates_with_total(),
    )
    return (
        _read_listed_countries(spark, data_dir)
        .join(counts, "country")
        .selectExpr(
            "continent",
            "country",
            "inhabitants",
            "records",
            "dead / records AS death_share",
            "vaccinated / records AS vaccinated_share",
            "100000D * dead / inhabitants AS deaths_per_100k",
        )
        .withColumn(
            "death_rank",
            rank().over(Window.partitionBy("continent").orderBy(desc("death_share"))),
        )
    )


def _read_listed_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_listed_countries(read_locations(spark, data_dir))
