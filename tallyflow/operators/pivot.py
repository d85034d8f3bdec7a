"""Pivot tables with one row per key and one count column per category."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    split,
    struct,
)

from tallyflow.functions.counts import (
    category_counts,
    count_name,
    alias_columns,
    sum_counts,
    zeros_as_null,
)
from tallyflow.operators.lookup import Lookup
from tallyflow.operators.ordering import number_rows
from tallyflow.workspace import checkpoint


def category_report(
    df: DataFrame,
    keys: Sequence[str],
    count_exprs: dict[str, Column],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Aggregate additive ``count_exprs`` per key, keeping the most frequent combination of ``carry`` values.

    The ``carry`` columns are grouped on first and their mode is selected afterwards, the smallest on a tie.
    Aggregating strings alongside the counts would force a sort aggregate over all rows instead of a hash aggregate.
    """
    if not carry:
        return df.groupBy(*keys).agg(*alias_columns(count_exprs))
    counts_df = df.groupBy(*keys, *carry).agg(
        *alias_columns(count_exprs), (-F.count("*")).alias("_rarity")
    )
    most_frequent = min_by(struct(*carry), struct("_rarity", *carry)).alias("_usual")
    return (
        counts_df.groupBy(*keys)
        .agg(most_frequent, *sum_counts(list(count_exprs)))
        .select(*keys, "_usual.*", *count_exprs)
    )


def pivot_count(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: Column | str,
    values: Sequence | None = None,
    keep_zeros: bool = False,
) -> DataFrame:
    """Count rows per key and pivot value. Zero counts are null unless ``keep_zeros`` is set.

    Passing ``values`` requires only one shuffle. If omitted, every distinct value gets a column.
    """
    if values is None:
        pivot_df = discover_pivot(df, keys, pivot_col).table
        return (
            pivot_df.fillna(0, pivot_df.columns[len(keys) :])
            if keep_zeros
            else pivot_df
        )
    count_exprs = category_counts(pivot_col, values)
    pivot_df = category_report(df, keys, count_exprs)
    return (
        pivot_df
        if keep_zeros
        else pivot_df.withColumns(zeros_as_null(list(count_exprs)))
    )


def attach_counts(
    df: DataFrame, keys: Sequence[str], pivot_col: Column | str, values: Sequence
) -> DataFrame:
    """Join each key's ``pivot_count`` back onto its rows. Rows with a null key get null counts."""
    return Lookup(pivot_count(df, keys, pivot_col, values), keys).join(df, "left")


class WideCounts(NamedTuple):
    """A pivot table with one row per key and one count column for each of the ``values`` found in the data.

    Columns are named after their values. Name collisions, such as values differing only in case, get a
    numeric suffix. ``legend`` maps each ``column_no`` to its ``category`` and ``column_name``.
    """

    table: DataFrame
    legend: DataFrame
    keys: list[str]
    values: list

    def numbered(self, prefix: str) -> DataFrame:
        """Return the table with its count columns renamed to ``<prefix>_1``, ``<prefix>_2`` and so on."""
        return self.table.toDF(
            *self.keys, *(f"{prefix}_{i + 1}" for i in range(len(self.values)))
        )

    def cells(self) -> DataFrame:
        """Unpivot the table to long format: keys, ``column_no``, ``rows`` (null if none) and ``category``."""
        wide_df = self.numbered("_count")
        counts = array(*wide_df.columns[len(self.keys) :]).cast("array<bigint>")
        long_df = wide_df.select(*self.keys, posexplode(counts).alias("place", "rows"))
        category_lookup = Lookup(
            self.legend.select("column_no", "category"), ["column_no"]
        )
        return category_lookup.join(
            long_df.selectExpr(*self.keys, "place + 1 AS column_no", "rows")
        )


def discover_pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: Column | str,
    weight: str | None = None,
) -> WideCounts:
    """Count rows per key, pivoting on all distinct values of ``pivot_col`` in ascending order.

    ``weight`` names a column of pre-aggregated counts to sum instead of counting rows.
    """
    category = (col(pivot_col) if isinstance(pivot_col, str) else pivot_col).alias(
        "category"
    )
    counts_df = checkpoint(
        df.groupBy(*keys, category).agg(
            (F.sum(weight) if weight else F.count("*")).alias("rows")
        )
    )
    categories_df, num_categories = number_rows(
        counts_df.select("category").distinct(), ["category"], "index"
    )
    values = [
        value
        for _, value in sorted(categories_df.select("index", "category").collect())
    ]
    column_names = _make_unique_names(values, keys)
    grouped = (
        Lookup(categories_df, ["category"], match_nulls=True)
        .join(counts_df)
        .groupBy(*keys)
    )
    pivot_df = (
        grouped.pivot("index", list(range(num_categories))).sum("rows")
        if num_categories
        else counts_df.select(*keys)
    )
    name_col = get(
        split(lit(" ".join(column_names)), " "), col("index").cast("int")
    ).alias("column_name")
    legend_df = categories_df.select(
        expr("int(index + 1) AS column_no"), "category", name_col
    )
    return WideCounts(
        pivot_df.toDF(*keys, *column_names), legend_df, list(keys), values
    )


def _make_unique_names(values: Sequence, reserved_names: Sequence[str]) -> list[str]:
    names = []
    used_names = {name.casefold() for name in reserved_names}
    for base_name in map(count_name, values):
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        names.append(
            next(name for name in candidates if name.casefold() not in used_names)
        )
        used_names.add(names[-1].casefold())
    return names
