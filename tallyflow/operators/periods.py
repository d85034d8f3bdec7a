"""Forward-fill missing dates with each key's last known row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    expr,
    lead,
    posexplode,
    size,
    sort_array,
)

from tallyflow.workspace import checkpoint


def carry_forward(
    changes_df: DataFrame, keys: Sequence[str], date_col: str, calendar: DataFrame
) -> DataFrame:
    """Repeat each row for every ``calendar`` date from its own date until the key's next change (exclusive).

    ``changes_df`` must have at most one row per key and date, and only dates in ``calendar``. This limits
    each window partition and the broadcast calendar to one row per day, regardless of data volume.
    """
    date_array_df = calendar.agg(sort_array(collect_set(date_col)).alias("dates"))
    date_index_df = checkpoint(
        date_array_df.select(
            posexplode("dates").alias("_day", date_col), size("dates").alias("_days")
        )
    )
    next_change_day = lead("_day").over(Window.partitionBy(*keys).orderBy("_day"))
    filled_df = (
        changes_df.join(broadcast(date_index_df), date_col)
        .withColumn("_until", coalesce(next_change_day, "_days"))
        .withColumn("_day", expr("explode(sequence(_day, _until - 1))"))
    )
    return (
        filled_df.drop(date_col)
        .join(broadcast(date_index_df.drop("_days")), "_day")
        .select(*changes_df.columns)
    )
