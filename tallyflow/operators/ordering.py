"""Skew-resistant operators for order-dependent computations.

A window partitioned by key sorts all rows for that key in a single task. These operators first
range-partition the data into slices of roughly equal size. Windows then run within each slice, and
only one or two rows per slice are exchanged to resolve values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyflow.operators.lookup import Lookup, size_metrics
from tallyflow.workspace import checkpoint, measure

SLICE = "_slice"
# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def slice_by_order(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly and add ``SLICE``, a partition ID that is non-decreasing in ``order_by``.

    The column is omitted if all rows fit in a single slice, as there are no boundaries to resolve.
    """
    sliced_df, metrics = _sort_into_slices(rows, order_by)
    return (
        sliced_df.drop("_position")
        if metrics["last_slice"]
        else sliced_df.drop("_position", SLICE)
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> NumberedRows:
    """Add a global 0-based row number as ``output_col``, sorted by ``order_by`` ascending, nulls first."""
    sliced_df, metrics = _sort_into_slices(rows, order_by, rows=count("*"))
    return NumberedRows(
        _add_row_numbers(sliced_df, metrics["last_slice"], output_col), metrics["rows"]
    )


def lookup_by_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> Lookup:
    """Like ``number_rows``, but return a lookup keyed by row number. Sorts, materializes and sizes it in one pass."""
    sliced_df, metrics = _sort_into_slices(
        rows, order_by, **size_metrics(rows.withColumn(output_col, lit(0)))
    )
    return Lookup(
        _add_row_numbers(sliced_df, metrics["last_slice"], output_col),
        [output_col],
        size=metrics,
    )


def with_previous(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    ``sliced_df`` must come from ``slice_by_order`` on ``order_by``, which must be unique within each key.
    """
    lagged = lag(struct(*columns))
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    if SLICE not in sliced_df.columns:
        return sliced_df.withColumn("previous", lagged.over(key_window))

    slice_window = key_window.partitionBy(*keys, SLICE)
    lagged_df = sliced_df.withColumns(
        {
            "previous": lagged.over(slice_window),
            "_last": lead(lit(0)).over(slice_window).isNull(),
        }
    )
    is_first_in_slice = isnull("previous")
    first_rows_df = (
        lagged_df.filter(is_first_in_slice | col("_last"))
        .withColumn("_carried", lagged.over(key_window))
        .filter(is_first_in_slice)
        .withColumn("previous", col("_carried"))
    )
    return (
        lagged_df.filter(~is_first_in_slice)
        .unionByName(first_rows_df.drop("_carried"))
        .drop("_last")
    )


def fill_forward(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each key. See ``with_previous`` for the input requirements."""

    def get_last_non_null(window: WindowSpec) -> dict[str, Column]:
        return {name: last(name, ignorenulls=True).over(window) for name in columns}

    if SLICE not in sliced_df.columns:
        return sliced_df.withColumns(
            get_last_non_null(Window.partitionBy(*keys).orderBy(*order_by))
        )
    last_values = (
        max_by(name, when(isnotnull(name), struct(*order_by))).alias(name)
        for name in columns
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_df = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(*last_values)
        .withColumns(get_last_non_null(preceding_window))
    )
    boundary_lookup = Lookup(
        boundary_df.select(*keys, SLICE, struct(*columns).alias("_carried")),
        [*keys, SLICE],
        match_nulls=True,
    )
    filled_df = boundary_lookup.join(
        sliced_df.withColumns(
            get_last_non_null(Window.partitionBy(*keys, SLICE).orderBy(*order_by))
        )
    )
    return filled_df.withColumns(
        {name: coalesce(name, f"_carried.{name}") for name in columns}
    ).drop("_carried")


def with_version_history(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add SCD Type 2 columns per key: a 1-based ``version_no``, ``valid_from`` and ``valid_to``.

    The first ``order_by`` column is the version's start time. Each version ends when the next starts;
    the latest is open-ended. Keys must be non-null. See ``with_previous`` for the other input requirements.
    """
    partition_cols = [*keys, SLICE] if SLICE in sliced_df.columns else list(keys)
    slice_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    version_cols = {
        "version_no": row_number().over(slice_window).cast("bigint"),
        "valid_from": col(order_by[0]),
        "valid_to": lead(order_by[0]).over(slice_window),
    }
    if SLICE not in partition_cols:
        return sliced_df.withColumns(version_cols)

    versions_df = checkpoint(sliced_df)
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    boundary_df = (
        versions_df.groupBy(*partition_cols)
        .agg(count("*").alias("size"), F.min(order_by[0]).alias("start"))
        .select(
            *partition_cols,
            (F.sum("size").over(key_window) - col("size")).alias("_earlier"),
            lead("start").over(key_window).alias("_next_start"),
        )
    )
    adjusted_cols = {
        "version_no": expr("_earlier + version_no"),
        "valid_to": coalesce("valid_to", "_next_start"),
    }
    return (
        versions_df.withColumns(version_cols)
        .join(boundary_df, partition_cols)
        .withColumns(adjusted_cols)
        .drop("_earlier", "_next_start")
    )


def exact_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` of each key's non-null values, averaging the middle two for even counts.

    Avoids Spark's built-in ``median``, which holds all values for a key in a single task's memory.
    """
    values_df = rows.select(*keys, value_col).filter(isnotnull(value_col))
    ranked_df = number_rows(values_df, [*keys, value_col], "_rank").rows
    middle_ranks_df = (
        ranked_df.groupBy(*keys)
        .agg((F.min("_rank") + F.max("_rank")).alias("ends"))
        .selectExpr("explode(sequence(ends div 2, (ends + 1) div 2)) AS _rank")
    )
    return (
        ranked_df.join(middle_ranks_df, "_rank", "left_semi")
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def _add_row_numbers(
    sliced_df: DataFrame, last_slice: int | None, output_col: str
) -> DataFrame:
    row_number_sql = "_position"
    if last_slice:
        slice_sizes = dict(sliced_df.groupBy(SLICE).count().collect())
        offsets = accumulate(
            (slice_sizes.get(slice_id, 0) for slice_id in range(last_slice)), initial=0
        )
        row_number_sql += (
            f" + array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}]"
        )
    return sliced_df.withColumn(output_col, expr(row_number_sql)).drop(
        SLICE, "_position"
    )


def _sort_into_slices(
    rows: DataFrame, order_by: Sequence[str], /, **metrics: Column
) -> tuple[DataFrame, dict]:
    # Use the source partition ID as a tiebreaker so that equal rows can be split across slices. Range
    # boundaries are sampled, so the checkpoint ensures all downstream readers see the same ones.
    partitioned_df = rows.withColumn(
        "_source", spark_partition_id()
    ).repartitionByRange(*order_by, "_source")
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_df = partitioned_df.sortWithinPartitions(*order_by).withColumns(
        {SLICE: spark_partition_id(), "_position": position}
    )
    return measure(sorted_df.drop("_source"), last_slice=F.max(SLICE), **metrics)
