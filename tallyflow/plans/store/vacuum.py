"""Find the data parts of stored tables that are safe to vacuum. This module does not delete anything."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    explode,
    greatest,
    isnull,
    when,
)

from tallyflow.operators.ordering import slice_by_order, with_previous
from tallyflow.sources.tables import read_table

RETENTION = timedelta(hours=168)


def find_removable_parts(
    commits: DataFrame, parts: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Return parts that no retained commit references, as ``superseded`` or, if never referenced, ``orphaned``.

    The cutoff is the latest commit time across all tables minus ``retention``. A commit is retained if it is
    its table's latest, or if it or the next commit is after the cutoff. Parts with no timestamp or
    written after the cutoff may belong to an in-progress write, and are never returned.
    """
    cutoff = commits.agg(F.max("committed_at") - retention).scalar()
    newest_first = slice_by_order(
        commits.withColumn("age", bitwise_not("commit_no")), ["table_id", "age"]
    )
    with_next = with_previous(
        newest_first, ["table_id"], ["age"], ["committed_at"]
    ).withColumnRenamed("previous", "next")
    is_retained = isnull("next") | (
        greatest("committed_at", "next.committed_at") > cutoff
    )
    referenced_parts = (
        with_next.withColumn("is_retained", is_retained)
        .withColumn("part_no", explode("part_nos"))
        .groupBy("table_id", "part_no")
        .agg(
            F.max("commit_no").alias("last_commit_no"),
            bool_or("is_retained").alias("is_needed"),
        )
    )
    candidate_parts = parts.filter(col("written_at") <= cutoff).join(
        referenced_parts, ["table_id", "part_no"], "left"
    )
    reason = (
        when(isnull("last_commit_no"), "orphaned")
        .otherwise("superseded")
        .alias("reason")
    )
    removable_parts = candidate_parts.filter("is_needed IS NOT TRUE")
    return removable_parts.select(
        "table_id", "part_no", "part_path", "part_bytes", "last_commit_no", reason
    )


def store_vacuum_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parts of the stored tables that can be safely deleted."""
    return find_removable_parts(
        read_table(spark, data_dir, "store_commits"),
        read_table(spark, data_dir, "store_parts"),
    )
