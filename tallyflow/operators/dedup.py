"""Deduplicate rows or select the top N per key. Rows are reduced map-side before any shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyflow.functions.counts import alias_columns


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with the aggregates ``aggs`` over all rows for that key."""
    return _deduplicate_by_key(min_by, df, keys, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with the aggregates ``aggs`` over all rows for that key."""
    return _deduplicate_by_key(max_by, df, keys, order_by, aggs)


def deduplicate_with_counts(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row with ``total_rows`` and ``distinct_keys``. Null counts as a key."""
    counts_df = deduplicate_with_counts(df.select(*keys))
    return counts_df.agg(
        zeroifnull(F.sum("copies")).alias("total_rows"),
        count("*").alias("distinct_keys"),
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``."""
    # Spark only applies the limit per partition before the shuffle up to this threshold, so do it manually above it.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id_df = df.withColumn("_source", spark_partition_id())
        df = _rank_and_limit(
            with_partition_id_df, [*keys, "_source"], order_by, limit, rank_col
        ).drop("_source", rank_col)
    return _rank_and_limit(df, keys, order_by, limit, rank_col)


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row"),
        *alias_columns(aggs),
    )
    return deduped_df.select(*keys, "_row.*", *aggs).select(*df.columns, *aggs)
