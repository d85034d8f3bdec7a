"""Clean and audit the locations and names inputs before the expensive pairing step."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
)

from tallyflow.functions.counts import sum_counts
from tallyflow.operators.dedup import deduplicate_with_counts, first_per_key, key_counts
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import POPULATION_FRACTION
from tallyflow.workspace import measure

log = logging.getLogger(__name__)


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locations input, renaming ``location_name`` to ``country``."""
    return read_table(spark, data_dir, "locations").withColumnRenamed(
        "location_name", "country"
    )


def read_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the names input, renaming ``first_name`` to ``user_name``."""
    return read_table(spark, data_dir, "first_names").withColumnRenamed(
        "first_name", "user_name"
    )


def genders_and_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two columns of the names input needed to build a population."""
    return read_names(spark, data_dir).select("gender", "user_name")


def read_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ``user_name`` values, including null, using exact string comparison."""
    return read_names(spark, data_dir).select("user_name").distinct()


def drop_missing_continent(df: DataFrame) -> DataFrame:
    """Drop rows with a null continent. In the locations input, these are aggregates such as the world total."""
    return df.filter(isnotnull("continent"))


def get_listed_countries(locations: DataFrame) -> DataFrame:
    """Return one row per country, ignoring rows with a null country or continent.

    Each row has the minimum ``continent``, the ``location_rows`` count and the maximum positive
    ``inhabitants``, which is null if there is none.
    """
    return (
        drop_missing_continent(locations)
        .filter(isnotnull("country"))
        .groupBy("country")
        .agg(
            F.min("continent").alias("continent"),
            count("*").alias("location_rows"),
            expr("max(inhabitants) FILTER (WHERE inhabitants > 0)").alias(
                "inhabitants"
            ),
        )
    )


def deduplicate_names(names: DataFrame) -> DataFrame:
    """Deduplicate by ``user_name``, taking the minimum of each other column. Log row counts before and after."""
    name_counts = deduplicate_with_counts(names, "name_rows")
    # Remove exact duplicates with a hash aggregate first, because min() on strings needs a sort aggregate.
    if min_exprs := [
        F.min(column).alias(column) for column in names.columns if column != "user_name"
    ]:
        name_counts = name_counts.groupBy("user_name").agg(
            F.sum("name_rows").alias("name_rows"), *min_exprs
        )
    deduplicated, metrics = measure(
        name_counts, before=F.sum("name_rows"), after=count("*")
    )
    log.info(
        "Read %d name rows holding %d distinct names",
        metrics["before"] or 0,
        metrics["after"],
    )
    return deduplicated.select(*names.columns)


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative row per name, with the name's input row count."""
    detail_cols = ["gender", "birth_year", "district"]
    names = read_names(spark, data_dir).select("user_name", *detail_cols)
    return first_per_key(
        deduplicate_with_counts(names),
        ["user_name"],
        detail_cols,
        name_rows=F.sum("copies"),
    ).drop("copies")


def distinct_name_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names input with exact duplicate rows removed."""
    return read_names(spark, data_dir).distinct()


def name_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the name rows before and after deduplication."""
    return key_counts(read_names(spark, data_dir), ["user_name"])


def input_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with both inputs' counts before and after cleaning, and the expected population size."""
    location_counts = _count_location_rows(spark, data_dir).selectExpr(
        "kept_rows + dropped_rows AS location_rows",
        "kept_rows AS kept_location_rows",
        "bigint(kept_rows > 0) AS countries",
    )
    name_counts = name_key_counts(spark, data_dir).toDF("name_rows", "distinct_names")
    counts = location_counts.unionByName(name_counts, allowMissingColumns=True)
    pair_count = col("kept_location_rows") * col("distinct_names")
    return counts.agg(*sum_counts(counts.columns)).withColumns(
        {"pairs": pair_count, "expected_people": pair_count * POPULATION_FRACTION}
    )


def location_weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's expected population, flagging dropped, inflated or ambiguous countries.

    Location rows are not deduplicated, so listing a country twice doubles its expected population.
    """
    name_count = read_distinct_names(spark, data_dir).agg(count("*")).scalar()
    valid_row_count = col("kept_rows")
    audit_status = (
        when(valid_row_count == 0, "dropped")
        .when(col("continents") > 1, "ambiguous")
        .when(valid_row_count > 1, "inflated")
        .otherwise("ok")
    )
    expected_people = valid_row_count * name_count * POPULATION_FRACTION
    return _count_location_rows(spark, data_dir).withColumns(
        {"expected_people": expected_people, "verdict": audit_status}
    )


def _count_location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_locations(spark, data_dir)
        .groupBy("country")
        .agg(
            count("continent").alias("kept_rows"),
            count_if(isnull("continent")).alias("dropped_rows"),
            count_distinct("continent").alias("continents"),
        )
    )
