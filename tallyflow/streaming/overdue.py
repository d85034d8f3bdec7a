"""Raise an alert for each uploaded report that is not marked ready in time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from tallyflow.sources.stored_table import AppendTable, KeyedTable, WriteId
from tallyflow.sources.tables import stream_table
from tallyflow.streaming.runner import foreach_update, run
from tallyflow.workspace import checkpoint, fresh_folder


class OverdueBatchMonitor:
    """Writes one row to ``alerts`` for each batch that missed its deadline.

    A marker may arrive arbitrarily long before its data, so a windowed stream-stream join won't work.
    Instead, the streams are unioned into one aggregation whose state is three timestamps per batch.
    Each micro-batch checks only the batches it updated and those still ``waiting`` for their deadline.
    """

    def __init__(
        self, spark: SparkSession, path: str, patience: timedelta = timedelta(hours=1)
    ):
        self.waiting = AppendTable(spark, f"{path}/waiting")
        self.alerts = KeyedTable(spark, f"{path}/alerts", ["batch_id"])
        self._deadline = col("published_at") + patience
        self._is_unmet = isnotnull("published_at") & ~(
            col("first_marked_at") <= self._deadline
        ).eqNullSafe(True)
        self._progress = f"{path}/progress"

    def follow(
        self, uploads: DataFrame, markers: DataFrame, every: str | None = None
    ) -> None:
        """Monitor both time-ordered streams and alert when the markers' event time passes a deadline.

        Only marker event time can guarantee that no on-time marker is still in flight.
        """
        marker_events = markers.selectExpr(
            "batch_id", "marked_at AS first_marked_at", "marked_at AS last_marked_at"
        )
        batches = _aggregate_batch_events(
            uploads.select("batch_id", "published_at").unionByName(
                marker_events, allowMissingColumns=True
            )
        )
        self.waiting.create(batches.schema)
        run(foreach_update(batches, self._advance, self._progress), every=every)

    def raise_alerts(self) -> None:
        """Raise alerts as if all deadlines had passed, e.g. once both streams have ended."""
        self._alert(self.waiting.read())

    def _advance(self, updates_df: DataFrame, _: WriteId) -> None:
        batches = checkpoint(
            _aggregate_batch_events(updates_df.unionByName(self.waiting.read()))
        )
        max_marked_at = batches.agg(F.max("last_marked_at")).scalar()
        is_expired = (self._deadline < max_marked_at).eqNullSafe(True)
        self._alert(batches.filter(is_expired))
        # Also retain the batch with the latest marker, since it holds the event-time high-water mark.
        self.waiting.replace(
            batches.filter(
                self._is_unmet & ~is_expired | (col("last_marked_at") == max_marked_at)
            )
        )

    def _alert(self, batches: DataFrame) -> None:
        """Upsert alerts for batches without an on-time marker. A late marker updates the existing alert."""
        columns = (
            "batch_id",
            "published_at",
            self._deadline.alias("deadline"),
            "first_marked_at",
        )
        self.alerts.upsert(batches.filter(self._is_unmet).select(*columns), unique=True)


def stream_overdue_batches(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return the overdue batches after both streams have ended, treating every deadline as passed."""
    monitor = OverdueBatchMonitor(spark, path or fresh_folder(spark, "overdue"))
    monitor.follow(
        stream_table(spark, data_dir, "report_lines"),
        stream_table(spark, data_dir, "ready_markers"),
    )
    monitor.raise_alerts()
    return monitor.alerts.read()


def _aggregate_batch_events(events: DataFrame) -> DataFrame:
    min_timestamps = (
        F.min(name).alias(name) for name in ("published_at", "first_marked_at")
    )
    return events.groupBy("batch_id").agg(
        *min_timestamps, F.max("last_marked_at").alias("last_marked_at")
    )
