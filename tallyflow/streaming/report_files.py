"""Load externally produced report files with arbitrary columns, and journal every upsert."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    nullif,
    transform,
    when,
)

from tallyflow.functions.csv_lines import unquote
from tallyflow.functions.text import parse_long
from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.lookup import Lookup
from tallyflow.plans.reports.tallies import REPORT_SCHEMA
from tallyflow.plans.store.puts import STORED_VALUES, with_stored_flag
from tallyflow.sources.csv_records import QUARANTINE_COLUMNS, MISSING_KEY
from tallyflow.sources.publication import Publication
from tallyflow.sources.raw_files import has_columns
from tallyflow.sources.stored_table import KeyedTable
from tallyflow.streaming.batch_sources import Batches
from tallyflow.streaming.loader import MarkerLoader
from tallyflow.vocabulary import REPORT_COUNTS, REPORT_HEADERS
from tallyflow.workspace import checkpoint

_ITEM_SCHEMA = f"batch_id bigint, {REPORT_SCHEMA}, extras string"


@dataclass(frozen=True)
class _ExternalReports:
    """Reads one file per batch. Rejects the whole file if it has no country column, otherwise only its bad lines."""

    publication: Publication

    def versions(self, batch_ids: Lookup) -> DataFrame:
        return self.publication.versions(batch_ids)

    def read(self, batch_ids: Lookup) -> Batches:
        records = self.publication.records(batch_ids, multi_line=False)
        has_key_column = has_columns(["country"])
        body = records.body(
            REPORT_HEADERS,
            records.files.filter(has_key_column).withColumn("titles", col("header")),
        )
        reason = coalesce("fault", when(isnull("country"), MISSING_KEY))
        counts = {name: parse_long(col(name)) for name in REPORT_COUNTS}
        parsed_df = body.withColumns(
            {**counts, "extras": _format_extra_fields(), "reason": reason}
        )
        validated_df = checkpoint(parsed_df.drop("fields", "titles"))
        return Batches(
            records.files.filter(has_key_column).select("batch_id").distinct(),
            validated_df.filter("reason IS NULL").select(
                "batch_id", "line_no", "country", *STORED_VALUES, "extras"
            ),
            validated_df.select("batch_id", *QUARANTINE_COLUMNS)
            .unionByName(records.headers(has_key_column))
            .filter("reason IS NOT NULL"),
        )


class ReportFileLoader(MarkerLoader):
    """Loads the files in ``<reports_dir>/batch_id=<id>`` that have a ready marker in ``markers``.

    Columns are resolved by name, counts that are not plain integers become null, and columns outside the
    schema are serialized into ``extras``. The ``journal`` records one upsert per file and country.
    """

    def __init__(self, spark: SparkSession, reports_dir: str, markers: str, path: str):
        self.publication = Publication(
            spark,
            reports_dir,
            REPORT_SCHEMA,
            REPORT_HEADERS,
            data=reports_dir,
            markers=markers,
        )
        super().__init__(spark, path, _ExternalReports(self.publication))
        self.journal = KeyedTable(spark, f"{path}/journal", ["batch_id", "country"])

    def catch_up(self, every: str | None = None) -> DataFrame:
        """Load the marked files and return all upserts, flagging those still in the table as ``stored``."""
        self.table.create(_ITEM_SCHEMA)
        self.journal.create(_ITEM_SCHEMA)
        self.follow(self.publication.marker_stream(), every)
        upserts = with_stored_flag(self.journal.read(), self.read())
        return upserts.selectExpr(
            "batch_id AS file_id", "country", *STORED_VALUES, "extras", "stored"
        )

    def _put(self, lines: DataFrame) -> None:
        upserts = checkpoint(last_per_key(lines, self.journal.keys, ["line_no"]))
        self.journal.upsert(upserts, unique=True)
        super()._put(upserts)


def _format_extra_fields() -> Column:
    """Format named, non-empty fields as ``name=value;name=value``, skipping each report column's first occurrence."""

    def format_field(name: Column, index: Column) -> Column:
        is_report_column = name.isin(*REPORT_HEADERS) & (
            array_position("titles", name) == index + 1
        )
        return when(
            ~is_report_column, concat(name, lit("="), unquote(get("fields", index)))
        )

    return nullif(array_join(transform("titles", format_field), ";"), lit(""))
