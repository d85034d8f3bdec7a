"""Maintain report counts incrementally from a stream of records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, to_date, window

from tallyflow.functions.counts import (
    category_counts,
    alias_columns,
    sum_counts,
    zeros_as_null,
)
from tallyflow.functions.text import all_non_empty
from tallyflow.plans.reports.tallies import (
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    count_aggregates,
)
from tallyflow.sources.stored_table import AppendTable, KeyedTable, WriteId
from tallyflow.sources.tables import stream_table
from tallyflow.streaming.runner import foreach_batch, run
from tallyflow.streaming.sightings import deduplicate_new_records
from tallyflow.vocabulary import REPORT_COUNTS, STATUS_COUNTS, STATUSES
from tallyflow.workspace import checkpoint, fresh_folder

ALLOWED_DELAY = timedelta(hours=72)
_WEEKLY_COUNTS = ("records", *STATUS_COUNTS)


def _min_prefer_non_empty(name: str) -> Column:
    return coalesce(F.min(nullif(name, lit(""))), F.min(name))


_MERGE_AGGREGATES = {
    "continent": _min_prefer_non_empty,
    **dict.fromkeys(REPORT_COUNTS, F.sum),
    "last_arrived_at": F.max,
}


def maintain_country_report(
    records: DataFrame, path: str, every: str | None = None
) -> DataFrame:
    """Maintain a report table keyed by country from the ``records`` stream, and return it.

    Each micro-batch's counts are added to the stored totals exactly once, so the stream is stateless.
    """
    table = KeyedTable(records.sparkSession, f"{path}/countries", ["country"])
    table.create(f"{REPORT_SCHEMA}, last_arrived_at timestamp_ntz")

    def add_counts(batch_df: DataFrame, write_id: WriteId) -> None:
        table.accumulate(stream_country_counts(batch_df), _MERGE_AGGREGATES, write_id)

    input_df = records.select(
        "continent", "country", "status", "med_count", "arrived_at"
    )
    run(foreach_batch(input_df, add_counts, f"{path}/progress"), every=every)
    return table.read()


def stream_country_counts(records: DataFrame) -> DataFrame:
    """Return one report row per non-empty country, with its latest arrival time.

    Pre-aggregate by country and continent: mixing a string aggregate with the counts would make Spark sort all records.
    """
    aggregates = {**count_aggregates(), "last_arrived_at": F.max("arrived_at")}
    partial_counts = (
        records.filter(all_non_empty(["country"]))
        .groupBy("country", "continent")
        .agg(*alias_columns(aggregates))
    )
    merged = partial_counts.groupBy("country").agg(
        *(merge(name).alias(name) for name, merge in _MERGE_AGGREGATES.items())
    )
    return merged.withColumns(zeros_as_null(REPORT_COUNTS)).select(
        *REPORT_COLUMNS, "last_arrived_at"
    )


class WeeklyStatus:
    """Maintains status counts per country over seven-day sliding ``windows`` that start every midnight.

    Records that lack a timestamp, arrive before ``recorded_at`` or arrive too late go to ``set_aside``.
    This check uses only each record's event and arrival times. A watermark would depend on micro-batch
    boundaries, and would drop late records instead of routing them to a separate table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.windows = KeyedTable(
            spark, f"{path}/windows", ["window_start", "country"], nullable_keys=True
        )
        self.set_aside = AppendTable(spark, f"{path}/set_aside")
        self._counted = AppendTable(spark, f"{path}/counted")
        self._progress = f"{path}/progress"

    def follow(self, records: DataFrame, every: str | None = None) -> None:
        """Aggregate the ``records`` stream into the stored windows, including open ones. Duplicates count once."""
        self.windows.create(
            "window_start date, country string, "
            + ", ".join(f"{n} bigint" for n in _WEEKLY_COUNTS)
        )
        self.set_aside.create(records.schema)
        is_on_time = (
            (col("arrived_at") - col("recorded_at"))
            .between(timedelta(0), ALLOWED_DELAY)
            .eqNullSafe(True)
        )
        accepted = records.filter(is_on_time).select(
            "record_id", "country", "status", "recorded_at", "arrived_at"
        )
        run(
            foreach_batch(accepted, self._count, f"{self._progress}/windows"),
            foreach_batch(
                records.filter(~is_on_time),
                self.set_aside.append,
                f"{self._progress}/set_aside",
            ),
            every=every,
        )

    def _count(self, batch_df: DataFrame, write_id: WriteId) -> None:
        """Add new records to the windows, pre-aggregating by day so only daily counts expand into seven windows."""
        new_records = checkpoint(
            deduplicate_new_records(batch_df, self._counted).drop("arrived_at")
        )
        weekly_counts = (
            new_records.groupBy(window("recorded_at", "1 day"), "country")
            .agg(
                *alias_columns(
                    {"records": count("*"), **category_counts("status", STATUSES)}
                )
            )
            .groupBy(window("window.start", "7 days", "1 day"), "country")
            .agg(*sum_counts(_WEEKLY_COUNTS))
            .select(
                to_date("window.start").alias("window_start"),
                "country",
                *_WEEKLY_COUNTS,
            )
        )
        # Write the IDs last, so that a replay after a restart treats the same records as new.
        self.windows.accumulate(
            weekly_counts, dict.fromkeys(_WEEKLY_COUNTS, F.sum), write_id
        )
        self._counted.append(new_records.select("record_id", "arrived_on"), write_id)


def stream_country_report(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Stream all available records and return the report table keyed by country."""
    return maintain_country_report(
        stream_table(spark, data_dir, "person_records"),
        path or fresh_folder(spark, "live"),
    )


def stream_weekly_status(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Stream all available records and return the seven-day status counts, including open windows."""
    status = WeeklyStatus(spark, path or fresh_folder(spark, "weekly"))
    status.follow(stream_table(spark, data_dir, "person_records"))
    return status.windows.read()
