"""Find frequent values (heavy hitters) in a single pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, spark_partition_id

from tallyflow.session import get_task_count

# The sketch's error is at most 3.5 / num_counters of all rows. This keeps it below a quarter of ``share``.
_COUNTERS_PER_VALUE = 16


def frequent_values(rows: DataFrame, value: Column, share: float) -> DataFrame:
    """Return every non-null ``value`` that occurs in at least ``share`` of the rows, and none below half of that.

    Each result includes its ``estimated_rows`` and ``total_rows``, the exact count of non-null values.
    Each task keeps a fixed number of counters regardless of cardinality, and the per-task sketches
    are merged in two stages so that no single task has to merge them all.
    """
    num_counters = math.ceil(_COUNTERS_PER_VALUE / share)
    max_values = math.ceil(2 / share)
    bucket = spark_partition_id() % math.isqrt(get_task_count(rows.sparkSession))
    partial_sketches_df = (
        rows.select(value.alias("value"))
        .dropna()
        .withColumn("lane", bucket)
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            count("*").alias("rows"),
        )
    )
    # Use a grouped rather than a global aggregation, because Spark fails to combine sketches on empty input.
    merged_df = partial_sketches_df.groupBy(isnull("lane")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_values}))", "total_rows"
        )
        .toDF("value", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * share))
    )
