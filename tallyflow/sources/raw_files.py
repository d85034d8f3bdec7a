"""Parse raw CSV files in bulk, resolving columns from each file's header.

The input is a table of lines: ``file_id``, a 1-based ``line_no``, and ``line_text``. Lines are
parsed without grouping by file, so a file of any length can be processed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from tallyflow.functions.csv_lines import is_well_formed, split_raw_fields, unquote
from tallyflow.operators.lookup import Lookup

# Parse errors for data lines, in order of precedence. The first match is reported in ``fault``.
BLANK, MALFORMED, RAGGED = LINE_FAULTS = ("blank", "malformed", "ragged")


def headers(lines: DataFrame) -> DataFrame:
    """Return ``file_id`` and the ``header`` array for each file whose first line is non-empty and well formed."""
    text = col("line_text")
    header_lines = lines.filter(
        (col("line_no") == 1) & (text != "") & is_well_formed(text)
    )
    return header_lines.select(
        "file_id", transform(split_raw_fields(text), unquote).alias("header")
    )


def with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's ``header``, or null if it is missing or malformed."""
    return files.join(headers(lines), "file_id", "left")


def has_columns(names: Iterable[str]) -> Column:
    """Return a predicate that checks that ``header`` is non-null and contains all of ``names``."""
    return isnotnull("header") & (size(array_except(lit(list(names)), "header")) == 0)


def parse_body_lines(
    files: DataFrame, lines: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the data lines of ``files``, all of which must have a ``header``.

    Each row includes its file's other columns, the raw ``fields``, and a ``fault`` that is null if valid.
    ``column_map`` maps CSV headers to output column names. A duplicate header resolves to its first
    occurrence, and a missing header yields null.
    """
    column_map = column_map or {}
    return _parse_fields(
        Lookup(_with_column_positions(files, column_map), ["file_id"]).join(
            lines.filter("line_no > 1")
        ),
        column_map,
    )


def parse_inline_body_lines(
    files: DataFrame, lines_col: Column, column_map: Mapping[str, str]
) -> DataFrame:
    """Like ``parse_body_lines``, but read the data lines from the array column ``lines_col``, avoiding a join."""
    return _parse_fields(
        _with_column_positions(files, column_map).withColumn(
            "line_text", explode(lines_col)
        ),
        column_map,
    )


def good_lines(
    files: DataFrame, lines: DataFrame, column_map: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the rows from ``parse_body_lines`` that have no parse error."""
    return (
        parse_body_lines(files, lines, column_map).filter(isnull("fault")).drop("fault")
    )


def _with_column_positions(
    files: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    positions = {
        f"_at_{name}": (array_position("header", header) - 1).cast("int")
        for header, name in column_map.items()
    }
    return files.withColumns({"_width": size("header"), **positions}).drop("header")


def _parse_fields(body_df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    text = col("line_text")
    # Wrap the split in a generator so it runs once per line; a plain column would be re-evaluated in every filter.
    split_df = body_df.withColumn("fields", explode(array(split_raw_fields(text))))
    parse_error = (
        when(text == "", BLANK)
        .when(isnull("fields"), MALFORMED)
        .when(size("fields") != col("_width"), RAGGED)
    )
    value_cols = {
        name: unquote(get("fields", f"_at_{name}")) for name in column_map.values()
    }
    return split_df.withColumns({"fault": parse_error, **value_cols}).drop(
        "_width", *(f"_at_{name}" for name in value_cols)
    )
