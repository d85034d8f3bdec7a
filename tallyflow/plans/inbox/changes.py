"""Diff resubmitted input files against their previous version in the same run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from tallyflow.operators.lookup import Lookup
from tallyflow.operators.ordering import slice_by_order, with_previous
from tallyflow.plans.inbox.validation import IS_USABLE, with_validation_verdicts
from tallyflow.sources.raw_files import good_lines
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import (
    LOCATIONS_FILE,
    LOCATIONS_HEADERS,
    NAME_HEADER,
    NAMES_FILE,
)

_ARRIVAL_ORDER = ("arrived_at", "file_id")


def resent_input_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and location rows added or removed between consecutive usable versions of a run's input."""
    lines_df = read_table(spark, data_dir, "inbound_lines")
    input_files_df = read_table(spark, data_dir, "inbound_files").filter(
        col("file_name").isin(NAMES_FILE, LOCATIONS_FILE)
    )
    usable_files_df = slice_by_order(
        with_validation_verdicts(input_files_df.drop("sender"), lines_df).filter(
            IS_USABLE
        ),
        _ARRIVAL_ORDER,
    )
    resent_df = with_previous(
        usable_files_df, ["run_id", "file_name"], _ARRIVAL_ORDER, ["file_id"]
    ).filter("previous IS NOT NULL")
    pairs_df = resent_df.selectExpr(
        "struct(run_id, file_name, file_id, previous.file_id AS previous_file_id) AS pair"
    )
    exploded_file_id = explode(array("pair.file_id", "pair.previous_file_id"))
    pair_lookup = Lookup(pairs_df.withColumn("file_id", exploded_file_id), ["file_id"])

    entries_df = pair_lookup.join(
        _extract_population_entries(
            pair_lookup.join(usable_files_df, "left_semi"), lines_df
        )
    )
    comparison_df = entries_df.groupBy("pair", "continent", "entry_name").agg(
        expr("sum(if(file_id = pair.file_id, 0, copies)) AS count_before"),
        expr("sum(if(file_id = pair.file_id, copies, 0)) AS count_after"),
    )
    return comparison_df.filter("count_before != count_after").select(
        "pair.*", *comparison_df.columns[1:]
    )


def _extract_population_entries(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each file's deduplicated names, or its location rows that have a continent, counted in ``copies``."""
    layouts_df = files_df.select(
        "file_id", "header", (col("file_name") == NAMES_FILE).alias("is_names")
    )
    parsed_df = good_lines(
        layouts_df, lines_df, {**LOCATIONS_HEADERS, NAME_HEADER: "user_name"}
    )
    entries_df = parsed_df.filter("is_names OR continent IS NOT NULL").selectExpr(
        "file_id",
        "is_names",
        "if(is_names, NULL, continent) AS continent",
        "if(is_names, user_name, country) AS entry_name",
    )
    return entries_df.groupBy(*entries_df.columns).agg(
        expr("if(is_names, 1, count(*)) AS copies")
    )
