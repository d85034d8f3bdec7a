"""Column expressions for per-category counts."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, nullifzero, zeroifnull


def count_name(value: object) -> str:
    """The column name for a category: ``Not Vaccinated`` is counted in ``not_vaccinated``."""
    return (
        "null" if value is None else re.sub(r"\W", "_", str(value).lower()) or "empty"
    )


def category_counts(
    column: Column | str, values: Sequence, prefix: str = ""
) -> dict[str, Column]:
    """Return one count aggregate per value, keyed by column name, so several categories can be counted in one pass."""
    category = col(column) if isinstance(column, str) else column
    counts = {
        prefix + count_name(value): count_if(category.eqNullSafe(value))
        for value in values
    }
    if len(counts) < len(values):
        raise ValueError(f"Some of the values {list(values)} would share a column name")
    return counts


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def sum_counts(column_names: Sequence[str]) -> list[Column]:
    """Sum each count column, keeping its name. The sum is 0 when there are no rows."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in column_names]


def zeros_as_null(column_names: Sequence[str]) -> dict[str, Column]:
    """Return expressions that replace zero counts with null, matching pivot output."""
    return {name: nullifzero(name) for name in column_names}


def nulls_as_zero(column_names: Sequence[str]) -> dict[str, Column]:
    """Return expressions that replace null counts with 0."""
    return {name: zeroifnull(name) for name in column_names}
