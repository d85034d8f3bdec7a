"""Explode one row into many, distributing the output across tasks to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyflow.session import get_task_count

CHUNK_ROWS = 65_536


def repeat_rows(
    df: DataFrame,
    num_repeats: Column,
    index_col: str,
    partition_cols: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Repeat each row ``num_repeats`` times, numbering the copies from 0 in ``index_col``.

    Only one row per chunk of copies is shuffled. Chunks are repartitioned by ``partition_cols`` and
    their start index, then exploded after the shuffle.
    """
    chunk_starts = expr(
        f"explode(if(_times > 0, sequence(0L, _times - 1, {chunk_rows}L), NULL))"
    )
    chunks_df = df.withColumn("_times", num_repeats.cast("bigint")).withColumn(
        "_first", chunk_starts
    )
    repartitioned_df = chunks_df.repartition(
        get_task_count(df.sparkSession), *partition_cols, "_first"
    )
    repeat_indices = expr(
        f"explode(sequence(_first, least(_first + {chunk_rows}, _times) - 1))"
    )
    return repartitioned_df.withColumn(index_col, repeat_indices).drop(
        "_times", "_first"
    )
