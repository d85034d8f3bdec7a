"""Tables that are updated incrementally without reprocessing the full history.

Records are merged by calendar month of arrival, and each table tracks the months it has applied. Given a
growing source table, ``catch_up`` skips those months, except for the latest one and a lookback window before
it, so a run can stop at any point, even between records with the same timestamp. ``add`` processes its entire
input. Both are idempotent: reprocessing a record has no effect.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date, trunc

from tallyflow.functions.text import all_non_empty
from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.pivot import category_report
from tallyflow.plans.records.views import read_records
from tallyflow.plans.reports.tallies import count_aggregates_with_total
from tallyflow.sources.files import Folder
from tallyflow.sources.stored_table import AppendTable, KeyedTable, WriteId
from tallyflow.streaming.sightings import deduplicate_new_records
from tallyflow.vocabulary import REPORT_COUNTS
from tallyflow.workspace import fresh_folder, measure, get_checkpoint_dir

# How far before a table's latest applied month ``catch_up`` still scans for new records.
LOOKBACK = timedelta(days=7)

_RUNS = "runs"
# Sorting compares the first column fastest, so the highest-cardinality column goes first.
_PERSON_KEY = ("user_name", "country")


class PersonRegistry:
    """Maintain the latest record per (country, name), and a ``quarantine`` table for rows with incomplete keys."""

    def __init__(self, spark: SparkSession, path: str):
        self.people = KeyedTable(
            spark,
            f"{path}/people",
            _PERSON_KEY,
            sequence_by=["arrived_at", "record_id"],
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine")

    def catch_up(self, records: DataFrame) -> None:
        """Upsert the rows added to the source table ``records`` since the last run."""
        self.add(filter_recent_records(records, self.people))

    def add(self, records: DataFrame) -> None:
        """Upsert ``records`` in monthly batches, oldest first.

        A single pass over all months selects the latest record per key and month, and partitions by month.
        """
        spark = records.sparkSession
        self.people.create(records.schema)
        with_month = records.withColumn("month", _arrival_month())
        has_key = all_non_empty(_PERSON_KEY)
        latest_records = last_per_key(
            with_month.filter(has_key), [*_PERSON_KEY, "month"], self.people.sequence_by
        )
        checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
        with checkpoint_dir.staging() as staging:
            latest_records.unionByName(with_month.filter(~has_key)).write.partitionBy(
                "month"
            ).parquet(f"{checkpoint_dir.path}/{staging}")
            for partition_dir in checkpoint_dir.names(staging, "month="):
                batch = spark.read.schema(records.schema).parquet(
                    f"{checkpoint_dir.path}/{staging}/{partition_dir}"
                )
                self._put(
                    batch.filter(has_key),
                    batch.filter(~has_key),
                    partition_dir.removeprefix("month="),
                )

    def _put(
        self, latest_records: DataFrame, invalid_records: DataFrame, month: str
    ) -> None:
        if month in self.quarantine.applied_sources():
            invalid_records = invalid_records.exceptAll(
                self.quarantine.read().filter(_arrived_since(month))
            )
        self.quarantine.append(invalid_records, self.quarantine.next_step(month))
        is_new_month = all(
            month > applied_month for applied_month in self.people.applied_sources()
        )
        self.people.upsert(
            latest_records,
            self.people.next_step(month),
            unique=True,
            newest=is_new_month,
        )


class DailyCounts:
    """Maintain counts per country and recording date, stored at ``path``.

    Each run appends its new records to ``journal``, a write-ahead log, and then aggregates them from there.
    The journal identifies previously seen records and lets the next run complete an interrupted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, ["recorded_on", "country"], nullable_keys=True
        )
        self.journal = AppendTable(spark, f"{path}/journal")

    def catch_up(self, records: DataFrame) -> None:
        """Update the counts with the rows added to the source table ``records`` since the last run."""
        self.add(filter_recent_records(records, self.table))

    def add(self, records: DataFrame) -> None:
        """Merge previously unseen records, including late arrivals, into the stored daily counts."""
        write_id = self.journal.next_step(_RUNS)
        if write_id.position:
            self._count(write_id.position - 1)
        columns = (
            "record_id",
            "to_date(recorded_at) AS recorded_on",
            "country",
            "status",
            "med_count",
            "arrived_at",
        )
        new_records = deduplicate_new_records(
            records.selectExpr(*columns), self.journal
        )
        self.journal.append(
            new_records.withColumn("run", lit(write_id.position)), write_id
        )
        self._count(write_id.position)

    def _count(self, run_id: int) -> None:
        run_records = (
            self.journal.read()
            .filter(col("run") == run_id)
            .withColumn("month", _arrival_month())
        )
        agg_exprs = {
            **count_aggregates_with_total(),
            "last_arrived_at": F.max("arrived_at"),
        }
        by_month = category_report(run_records, ["month", *self.table.keys], agg_exprs)
        counts, metrics = measure(by_month, months=collect_set("month"))

        merge_funcs = dict.fromkeys(("records", *REPORT_COUNTS), F.sum) | {
            "last_arrived_at": F.max
        }
        self.table.create(counts.drop("month").schema)
        for month in sorted(metrics["months"]):
            self.table.accumulate(
                counts.filter(col("month") == month).drop("month"),
                merge_funcs,
                WriteId(month, run_id),
            )


def person_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the records into the person registry month by month and return its contents."""
    registry = PersonRegistry(spark, output or fresh_folder(spark, "register"))
    registry.catch_up(read_records(spark, data_dir))
    return registry.people.read()


def incremental_report_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the records into the daily counts month by month and return the updated counts."""
    counts = DailyCounts(spark, output or fresh_folder(spark, "daily-counts"))
    counts.catch_up(read_records(spark, data_dir))
    return counts.table.read()


def filter_recent_records(records: DataFrame, table: KeyedTable) -> DataFrame:
    """Filter to records that may be missing from ``table``, using predicates that push down to the scan."""
    applied_months = sorted(map(date.fromisoformat, table.applied_sources()))
    for month in applied_months[:-1]:
        end = min(
            (month + timedelta(days=31)).replace(day=1), applied_months[-1] - LOOKBACK
        )
        records = records.filter(~_arrived_since(month) | _arrived_since(end))
    return records


def _arrived_since(start_date: date | str) -> Column:
    return col("arrived_at") >= lit(str(start_date)).cast("timestamp_ntz")


def _arrival_month() -> Column:
    """Return the first day of the arrival month as a date string."""
    return trunc(to_date("arrived_at"), "month").cast("string")
