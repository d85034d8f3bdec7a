"""Load raw reports whose schema varies between runs into a schemaless keyed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    count,
    explode,
    isnull,
    lit,
    map_from_entries,
    transform,
)

from tallyflow.functions.csv_lines import split_raw_fields, unquote
from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.lookup import Lookup
from tallyflow.plans.inbox.validation import IS_USABLE, with_validation_verdicts
from tallyflow.sources.raw_files import good_lines
from tallyflow.sources.stored_table import KeyedTable
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import REPORT_FILE
from tallyflow.workspace import checkpoint, fresh_folder, measure

log = logging.getLogger(__name__)

_LOAD_ORDER = ("arrived_at", "file_id", "line_no")


class SchemalessStore:
    """A store with one item per country, holding the fields of its latest line in an ``attributes`` map."""

    def __init__(self, spark: SparkSession, path: str):
        self.items = KeyedTable(
            spark, f"{path}/items", ["country"], sequence_by=_LOAD_ORDER
        )
        self.failed_files = KeyedTable(spark, f"{path}/failed_files", ["file_id"])

    def load(self, files: DataFrame, lines: DataFrame) -> None:
        """Upsert the report files in ``files``. Loads are idempotent and order-independent.

        An entire file is rejected if it has no country column or any of its lines has a null country.
        """
        reports = checkpoint(
            with_validation_verdicts(
                files.filter(col("file_name") == REPORT_FILE), lines
            )
        )
        valid_files = reports.filter(IS_USABLE).select(
            "file_id", "arrived_at", "header"
        )
        parsed_lines = good_lines(valid_files, lines, {"country": "country"})
        updates = checkpoint(parsed_lines.select("country", *_LOAD_ORDER, "line_text"))
        invalid_files = reports.filter(f"NOT {IS_USABLE}").selectExpr(
            "file_id", "verdict AS reason"
        )
        null_key_files = (
            updates.filter(isnull("country"))
            .select("file_id", lit("missing_key"))
            .distinct()
        )
        failed, metrics = measure(invalid_files.union(null_key_files), files=count("*"))

        latest_lines = last_per_key(
            Lookup(failed, ["file_id"]).join(updates, "left_anti"),
            ["country"],
            _LOAD_ORDER,
        )
        lines_with_headers = Lookup(
            valid_files.select("file_id", "header"), ["file_id"]
        ).join(latest_lines)
        self.items.upsert(_lines_to_items(lines_with_headers), unique=True)
        self.failed_files.upsert(failed, unique=True)
        log.info(
            "%d report files failed; they are listed in %s",
            metrics["files"],
            self.failed_files.path,
        )

    def attributes(self) -> DataFrame:
        """Return one row per stored country and attribute, with its source file ID."""
        entries = explode("attributes").alias("attribute", "attribute_value")
        return self.items.read().select("country", entries, "file_id")


def open_schema_report_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all report files in the inbox and return the stored attributes."""
    store = SchemalessStore(spark, output or fresh_folder(spark, "open-store"))
    store.load(
        read_table(spark, data_dir, "inbound_files"),
        read_table(spark, data_dir, "inbound_lines"),
    )
    return store.attributes()


def _lines_to_items(lines: DataFrame) -> DataFrame:
    """Build an attribute map from each line's header and values, keeping the first of any duplicate columns."""
    values = transform(split_raw_fields(col("line_text")), unquote)
    attributes = F.filter(
        arrays_zip(col("header").alias("name"), values.alias("value")),
        lambda entry, index: (entry["name"] != "country")
        & entry["value"].isNotNull()
        & (array_position("header", entry["name"]) == index + 1),
    )
    return lines.select(
        "country", map_from_entries(attributes).alias("attributes"), *_LOAD_ORDER
    )
