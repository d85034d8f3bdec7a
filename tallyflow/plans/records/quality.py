"""Validate the records against the population's rules and profile their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    nullif,
    when,
)

from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.operators.lookup import Lookup
from tallyflow.plans.population.inputs import get_listed_countries, read_locations
from tallyflow.plans.records.views import (
    PERSON_ATTRIBUTES,
    read_records,
    cast_numeric_columns,
)
from tallyflow.sources.stored_table import store_result
from tallyflow.vocabulary import AGES, BRANDS, DOSES, STATUSES
from tallyflow.workspace import fresh_folder


def with_validation_errors(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``faults``, a comma-separated list of null or invalid columns. It is null for valid records."""
    country_lookup = Lookup(
        get_listed_countries(locations).select("country", lit(True).alias("listed")),
        ["country"],
    )
    rules = {
        "continent": col("continent") != "",
        "country": col("listed"),
        "user_name": col("user_name") != "",
        "age": col("age").isin(*AGES),
        "status": col("status").isin(*STATUSES),
        "med": col("med").isin(*BRANDS),
        "med_count": col("med_count").isin(*DOSES),
    }
    errors = concat_ws(
        ",",
        *(when(is_valid, None).otherwise(column) for column, is_valid in rules.items()),
    )
    return (
        country_lookup.join(records, "left")
        .withColumn("faults", nullif(errors, lit("")))
        .drop("listed")
    )


def record_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation result for each distinct record.

    Under ``output``, valid records are written to ``valid`` with age and dose count cast to integers.
    Invalid records are written unchanged to ``quarantine``, along with their ``faults``.
    """
    output = output or fresh_folder(spark, "validation")
    validated = with_validation_errors(
        read_records(spark, data_dir), read_locations(spark, data_dir)
    )
    is_valid = isnull("faults")
    valid_records = store_result(
        cast_numeric_columns(validated.filter(is_valid).drop("faults").distinct()),
        f"{output}/valid",
    )
    invalid_records = store_result(
        validated.filter(~is_valid).distinct(), f"{output}/quarantine"
    )
    results = invalid_records.select("record_id", "faults").unionByName(
        valid_records.select("record_id"), allowMissingColumns=True
    )
    return results.select("record_id", is_valid.alias("valid"), "faults")


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts, maximum length and mode per column of an all-string DataFrame."""
    value_counts = deduplicate_with_counts(
        df.unpivot([], df.columns, "column_name", "value"), "rows"
    )
    # Add a zero-count null row per column so that every column appears even if the input is empty.
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, rows, 0)) AS null_rows"),
            expr("sum(if(value = '', rows, 0)) AS empty_rows"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min(struct(-rows AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .withColumns({"top_value": col("top.value"), "top_rows": -col("top.rarity")})
        .drop("top")
    )


def record_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the records' string columns in a single scan."""
    return profile_text_columns(
        read_records(spark, data_dir).select(*PERSON_ATTRIBUTES, "remark")
    )
