"""Infer the column types of all inbound files in one pass."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tallyflow.functions.csv_lines import unquote
from tallyflow.functions.text import calendar_date, parse_timestamp, full_match
from tallyflow.sources.raw_files import good_lines, headers
from tallyflow.sources.tables import read_table
from tallyflow.workspace import checkpoint

# In order of precedence: a column gets the first type compatible with all its values, falling back to string.
TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return each column's name, inferred type and non-null count for every file with a parseable header.

    Each value maps to a bitmask of compatible types. Bitwise AND is associative and commutative,
    so each task partially aggregates its own lines and shuffles only one row per column.
    """
    file_headers = checkpoint(headers(lines))
    column_stats = (
        good_lines(file_headers, lines)
        .select("file_id", posexplode("fields").alias("place", "field"))
        .select("file_id", "place", unquote(col("field")).alias("value"))
        .withColumn("fits", _compatible_type_mask(col("value")))
        .groupBy("file_id", "place")
        .agg(bit_and("fits").alias("fits"), count("fits").alias("filled"))
    )
    candidate_types = (
        when(col("fits").bitwiseAND(_type_mask(name)) != 0, name) for name in TYPES
    )
    return (
        file_headers.select(
            "file_id", posexplode("header").alias("place", "column_name")
        )
        .join(column_stats.hint("merge"), ["file_id", "place"], "left")
        .select(
            "file_id",
            (col("place") + 1).alias("column_no"),
            "column_name",
            coalesce(*candidate_types, lit("string")).alias("column_type"),
            zeroifnull("filled").alias("filled"),
        )
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred schema of every inbound file, one row per column."""
    return infer_column_types(read_table(spark, data_dir, "inbound_lines"))


def _type_mask(*type_names: str) -> int:
    return reduce(operator.or_, (1 << TYPES.index(name) for name in type_names))


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types that ``value`` can be parsed as, or null if it is null."""
    integer_mask = (
        when(value.try_cast("int").isNotNull(), _type_mask("int", "bigint", "double"))
        .when(value.try_cast("bigint").isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    return (
        when(~value.rlike(r"\A[-+0-9tTfF]"), 0)
        .when(full_match(value, "[-+]?[0-9]++"), integer_mask)
        .when(
            full_match(value, r"[-+]?[0-9]++(\.[0-9]++)?([eE][-+]?[0-9]++)?"),
            _type_mask("double"),
        )
        .when(calendar_date(value).isNotNull(), _type_mask("date", "timestamp"))
        .when(parse_timestamp(value).isNotNull(), _type_mask("timestamp"))
        .when(full_match(value, "(?i)true|false"), _type_mask("boolean"))
        .when(value.isNotNull(), 0)
    )
