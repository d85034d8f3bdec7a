"""Export the country report with count columns derived from the categories in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, lit, nullif, posexplode

from tallyflow.functions.csv_lines import unquote
from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.operators.pivot import discover_pivot
from tallyflow.plans.population.attributes import vaccine_status
from tallyflow.plans.records.views import read_records
from tallyflow.sources.csv_files import read_csv_records, export_csv
from tallyflow.vocabulary import REPORT_FILE
from tallyflow.workspace import checkpoint, fresh_folder

_LOCATION_COLUMNS = ("continent", "country")


def write_dynamic_report(records_df: DataFrame, file: str) -> None:
    """Write one row per country, with a count column for each distinct status, then each vaccination label.

    Empty strings are treated as null, and a null status gets the header ``null``. A country with several
    continents uses the first in sort order. The null-country row contains only status counts.
    """
    normalized_cols = (
        nullif(name, lit("")).alias(name) for name in (*_LOCATION_COLUMNS, "status")
    )
    counts_df = checkpoint(
        deduplicate_with_counts(
            records_df.select(*normalized_cols, vaccine_status().alias("label")),
            "people",
        )
    )
    status_pivot, label_pivot = (
        discover_pivot(counts_df, ["country"], column, weight="people")
        for column in ("status", "label")
    )
    continents_df = counts_df.groupBy("country").agg(
        F.min("continent").alias("continent")
    )
    # Null join keys never match, so both joins leave the null-country row's other columns null.
    report_df = status_pivot.numbered("status").join(
        label_pivot.numbered("label"), "country", "left"
    )
    output_df = report_df.join(continents_df, "country", "left").select(
        "continent", *report_df.columns
    )
    headers = [
        "null" if value is None else value
        for value in (*_LOCATION_COLUMNS, *status_pivot.values, *label_pivot.values)
    ]
    export_csv(output_df, file, order_by=["country"], titles=headers)


def discovered_column_report(
    spark: SparkSession, data_dir: str, file: str | None = None
) -> DataFrame:
    """Write the dynamically pivoted report for all records and read it back in long format."""
    file = file or f"{fresh_folder(spark, 'outbound')}/{REPORT_FILE}"
    write_dynamic_report(read_records(spark, data_dir), file)
    csv_records = read_csv_records(spark, file)
    lines_df = csv_records.body(
        {name: name for name in _LOCATION_COLUMNS},
        csv_records.files.withColumn("titles", col("header")),
    )
    long_df = lines_df.select(
        *_LOCATION_COLUMNS, posexplode(arrays_zip("titles", "fields"))
    ).filter(col("pos") >= len(_LOCATION_COLUMNS))
    people_count = unquote(col("col.fields")).cast("bigint").alias("people")
    return long_df.select(
        *_LOCATION_COLUMNS,
        expr("pos + 1 AS column_no"),
        col("col.titles").alias("column_name"),
        people_count,
    )
