"""Sources that read marked batches for the loader and validate which ones can be loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, coalesce, col, count, isnull, when

from tallyflow.functions.text import all_non_empty
from tallyflow.operators.lookup import Lookup
from tallyflow.plans.store.puts import find_loadable_batches
from tallyflow.sources.csv_records import QUARANTINE_COLUMNS, MISSING_KEY
from tallyflow.sources.publication import Publication
from tallyflow.sources.raw_files import has_columns
from tallyflow.sources.tables import SCHEMAS
from tallyflow.workspace import measure


class Batches(NamedTuple):
    """Read result: ``loadable`` batch ids, their ``lines`` (possibly a superset), and any ``refused`` lines."""

    loadable: DataFrame
    lines: DataFrame
    refused: DataFrame | None = None


class BatchSource(Protocol):
    """Interface for reading batches of report lines by ``batch_id``."""

    def versions(self, batch_lookup: Lookup) -> DataFrame:
        """Return a cheap change-detection ``version`` for each requested batch that has data. May include others."""

    def read(self, batch_lookup: Lookup) -> Batches:
        """Read the requested batches. The result may include other batches."""


@dataclass(frozen=True)
class UploadedBatches:
    """Reads a growing Parquet table of report lines. A batch fails if it is empty or any line has no country."""

    spark: SparkSession
    path: str

    def versions(self, batch_lookup: Lookup) -> DataFrame:
        return (
            self._lines(batch_lookup)
            .groupBy("batch_id")
            .agg(count("*").alias("version"))
        )

    def read(self, batch_lookup: Lookup) -> Batches:
        lines = self._lines(batch_lookup)
        return Batches(find_loadable_batches(lines).select("batch_id"), lines)

    def _lines(self, batch_lookup: Lookup) -> DataFrame:
        return batch_lookup.prune(
            self.spark.read.schema(SCHEMAS["report_lines"])
            .parquet(self.path)
            .drop("published_at")
        )


@dataclass(frozen=True)
class PublishedBatches:
    """Reads CSV batches using each file's header. A batch fails if it lacks a key column or has an unparseable line.

    A parseable line with a missing key is rejected without failing its batch. A header-only batch loads zero rows.
    """

    publication: Publication
    keys: Sequence[str]

    def versions(self, batch_lookup: Lookup) -> DataFrame:
        return self.publication.versions(batch_lookup)

    def read(self, batch_lookup: Lookup) -> Batches:
        records = self.publication.records(batch_lookup)
        header_by_column = self.publication.titles
        has_key_cols = has_columns(header_by_column[key] for key in self.keys)
        reason = coalesce(
            "fault",
            when(~all_non_empty([f"row.{key}" for key in self.keys]), MISSING_KEY),
        )
        body_df = records.typed(
            self.publication.schema,
            header_by_column,
            records.files.filter(has_key_cols),
        )
        lines = body_df.withColumn("reason", reason).unionByName(
            records.headers(has_key_cols), allowMissingColumns=True
        )
        validated_df, metrics = measure(lines, refused=count("reason"))

        is_loadable = bool_and(isnull("reason") | (col("reason") == MISSING_KEY)).alias(
            "may_load"
        )
        return Batches(
            validated_df.groupBy("batch_id")
            .agg(is_loadable)
            .filter("may_load")
            .select("batch_id"),
            validated_df.filter("reason IS NULL AND row IS NOT NULL").select(
                "batch_id", "line_no", "row.*"
            ),
            (
                validated_df.filter("reason IS NOT NULL").select(
                    "batch_id", *QUARANTINE_COLUMNS
                )
                if metrics["refused"]
                else None
            ),
        )
