"""For each ready marker, upsert its batch into a keyed table and record the marker as consumed."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.lookup import Lookup
from tallyflow.plans.reports.tallies import REPORT_SCHEMA
from tallyflow.plans.store.puts import LOAD_ORDER, deduplicate_markers, with_loaded_flag
from tallyflow.sources.publication import Publication
from tallyflow.sources.stored_table import KeyedTable
from tallyflow.sources.tables import SCHEMAS, read_table, stream_parquet, table_path
from tallyflow.streaming.batch_sources import (
    BatchSource,
    PublishedBatches,
    UploadedBatches,
)
from tallyflow.streaming.runner import foreach_batch, run
from tallyflow.workspace import checkpoint, fresh_folder

log = logging.getLogger(__name__)

PUT_ORDER = (*LOAD_ORDER, "line_no")
_LEDGER_SCHEMA = "batch_id bigint, marked_at timestamp_ntz, marker_id bigint, version bigint, loaded boolean"


class MarkerLoader:
    """Loads the marked batches of ``source`` into the table at ``path``.

    Each stored row records the marker that wrote it, so markers apply in load order regardless of
    arrival order, and any number of batches load in one atomic upsert. Lines that the source rejects
    are written to ``quarantine``.

    A marker is consumed by flagging it as ``loaded`` in the ``ledger``; the sender's files are never
    modified. If a batch cannot be loaded, its marker stays pending in the ledger with the batch's data
    version, and the batch is retried only after that version changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: BatchSource,
        keys: Sequence[str] = ("country",),
    ):
        self.table = KeyedTable(spark, path, keys, sequence_by=PUT_ORDER)
        self.ledger = KeyedTable(spark, f"{path}/ledger", ["marker_id"])
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", ["file_id", "line_no"]
        )
        self._source = source

    @classmethod
    def of_publication(
        cls, publication: Publication, path: str, keys: Sequence[str] = ("country",)
    ) -> MarkerLoader:
        """Return a loader for published CSV batches, creating the target table if needed."""
        loader = cls(publication.spark, path, PublishedBatches(publication, keys), keys)
        loader.table.create(publication.schema)
        return loader

    @classmethod
    def of_uploads(
        cls, spark: SparkSession, lines_path: str, path: str
    ) -> MarkerLoader:
        """Return a loader for batches in the Parquet table at ``lines_path``, creating the target table if needed."""
        loader = cls(spark, path, UploadedBatches(spark, lines_path))
        loader.table.create(REPORT_SCHEMA)
        return loader

    def follow(self, markers: DataFrame, every: str | None = None) -> None:
        """Retry pending markers, then process the ``markers`` stream."""
        if self.ledger.row_bound():
            self.load(self.pending())
        run(
            foreach_batch(
                markers,
                lambda batch_df, _: self.load(batch_df),
                f"{self.table.path}/progress",
            ),
            every=every,
        )

    def load(self, markers: DataFrame) -> None:
        """Load the batches for ``markers`` and any changed pending batches, then consume the successful markers."""
        due_markers = self._due(markers)
        if not due_markers.row_count:
            return
        loadable_batches, lines, rejected_lines = self._source.read(due_markers.only())
        latest_markers = last_per_key(
            due_markers.table.drop("version"), ["batch_id"], LOAD_ORDER
        )
        to_load = Lookup(
            latest_markers.join(loadable_batches, "batch_id").withColumn(
                "loaded", lit(True)
            ),
            ["batch_id"],
        )
        if rejected_lines is not None:
            self.quarantine.upsert(rejected_lines, unique=True)
        if to_load.row_count:
            self._put(to_load.join(lines).drop("loaded"))
        self.ledger.upsert(
            with_loaded_flag(due_markers.table, to_load.only("loaded")), unique=True
        )
        log.info(
            "Loaded %d batches for %d markers", to_load.row_count, due_markers.row_count
        )

    def pending(self) -> DataFrame:
        """Return the markers whose batch has not been loaded."""
        self.ledger.create(_LEDGER_SCHEMA)
        return self.ledger.read().filter("NOT loaded").drop("loaded")

    def read(self) -> DataFrame:
        """Return the table with the ``batch_id`` that last wrote each row (null for rows that predate any load)."""
        df = self.table.read().drop(*PUT_ORDER)
        return (
            df
            if "batch_id" in df.columns
            else df.withColumn("batch_id", lit(None).cast("bigint"))
        )

    def _put(self, lines: DataFrame) -> None:
        self.table.upsert(lines)

    def _due(self, markers: DataFrame) -> Lookup:
        """Return new and retryable markers, with the batch version captured before reading (0 if it has no data)."""
        unconsumed = deduplicate_markers(markers).withColumn(
            "tried", lit(None).cast("bigint")
        )
        if self.ledger.row_bound():
            new_markers = checkpoint(unconsumed).join(
                self.ledger.read(), "marker_id", "left_anti"
            )
            unconsumed = new_markers.unionByName(
                self.pending().withColumnRenamed("version", "tried"),
                allowMissingColumns=True,
            )
        candidates = Lookup(unconsumed, ["batch_id"])
        versioned = candidates.table.join(
            self._source.versions(candidates), "batch_id", "left"
        ).fillna(0, ["version"])
        return Lookup(
            versioned.filter("NOT version <=> tried").drop("tried"), ["batch_id"]
        )


def load_publication(
    publication: Publication,
    target_path: str,
    keys: Sequence[str] = ("country",),
    every: str | None = None,
) -> DataFrame:
    """Stream the markers of ``publication``, load its CSV batches into ``target_path``, and return that table."""
    loader = MarkerLoader.of_publication(publication, target_path, keys)
    loader.follow(publication.marker_stream(), every)
    return loader.read()


def load_marked_reports(
    spark: SparkSession,
    markers_path: str,
    lines_path: str,
    target_path: str,
    every: str | None = None,
) -> DataFrame:
    """Stream Parquet markers, load their batches from ``lines_path`` into ``target_path``, and return that table."""
    loader = MarkerLoader.of_uploads(spark, lines_path, target_path)
    loader.follow(stream_parquet(spark, markers_path, SCHEMAS["ready_markers"]), every)
    return loader.read()


def marked_report_load(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Initialize a table keyed by country from ``country_store``, process all markers, and return the table."""
    path = path or fresh_folder(spark, "store")
    KeyedTable(spark, path, ["country"]).create(
        read_table(spark, data_dir, "country_store")
    )
    return load_marked_reports(
        spark,
        table_path(data_dir, "ready_markers"),
        table_path(data_dir, "report_lines"),
        path,
    )
