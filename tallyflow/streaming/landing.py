"""Ingest incoming CSV files into a table exactly once, parsing each with its own header.

Bad file contents never fail the stream. Files missing a declared column and malformed lines go to
the table ``<path>/quarantine``. A value that cannot be cast to its type is loaded as null, and its
line is also quarantined, so the original text is never lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from tallyflow.sources.csv_files import stream_csv_lines
from tallyflow.sources.csv_records import (
    BAD_VALUE,
    QUARANTINE_COLUMNS,
    MISSING_KEY,
    CsvRecords,
)
from tallyflow.sources.raw_files import has_columns
from tallyflow.sources.stored_table import AppendTable, WriteId
from tallyflow.sources.tables import SCHEMAS
from tallyflow.streaming.runner import foreach_batch, run
from tallyflow.streaming.sightings import deduplicate_new_records
from tallyflow.workspace import checkpoint, measure


def ingest_files(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    path: str,
    every: str | None = None,
) -> DataFrame:
    """Append the rows of each CSV file in ``inbox`` to a table exactly once, and return that table."""
    table = AppendTable(spark, f"{path}/rows")
    table.create(schema)
    handler = _make_parsing_handler(
        table.append, table.read().schema, AppendTable(spark, f"{path}/quarantine")
    )
    run(
        foreach_batch(stream_csv_lines(spark, inbox), handler, f"{path}/progress"),
        every=every,
    )
    return table.read()


def ingest_records(
    spark: SparkSession,
    inbox: str,
    path: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the CSV records in ``inbox`` to a table, dropping duplicates no matter how late they arrive."""
    table = AppendTable(spark, f"{path}/records")
    table.create(f"{SCHEMAS['person_records']}, arrived_on date")

    def append_new_records(batch_df: DataFrame, write_id: WriteId) -> None:
        table.append(deduplicate_new_records(batch_df, table), write_id)

    schema = StructType.fromDDL(SCHEMAS["person_records"])
    handler = _make_parsing_handler(
        append_new_records,
        schema,
        AppendTable(spark, f"{path}/quarantine"),
        key="record_id",
    )
    run(
        foreach_batch(
            stream_csv_lines(spark, inbox, files_per_batch), handler, f"{path}/progress"
        ),
        every=every,
    )
    return table.read().drop("arrived_on")


def _make_parsing_handler(
    write_rows: Callable[[DataFrame, WriteId], None],
    schema: StructType,
    quarantine: AppendTable,
    key: str | None = None,
) -> Callable[[DataFrame, WriteId], None]:
    """Return a handler that parses raw lines for ``write_rows``, quarantining bad lines and rows with a null ``key``."""

    def process_batch(lines: DataFrame, write_id: WriteId) -> None:
        records = CsvRecords(lines)
        has_all_columns = has_columns(schema.names)
        is_well_formed = isnull("fault") | (col("fault") == BAD_VALUE)
        is_key_missing = isnull(f"row.{key}") if key else lit(False)
        files = checkpoint(records.files)
        body = records.typed(schema, files=files.filter(has_all_columns))
        reason = when(is_well_formed & is_key_missing, MISSING_KEY).otherwise(
            col("fault")
        )
        # Keep the raw text and file ID only for quarantined lines; valid rows don't need them.
        error_columns = {
            name: when(isnotnull("reason"), col(name))
            for name in ("file_id", "line_text")
        }
        validated_df, metrics = measure(
            body.withColumn("reason", reason).withColumns(error_columns),
            refused=count("reason"),
        )
        quarantine_candidates = records.headers(has_all_columns, files).select(
            *QUARANTINE_COLUMNS
        )
        if metrics["refused"]:
            quarantine_candidates = validated_df.select(*QUARANTINE_COLUMNS).union(
                quarantine_candidates
            )
        quarantine.append(quarantine_candidates.filter("reason IS NOT NULL"), write_id)
        write_rows(
            validated_df.filter(is_well_formed & ~is_key_missing).select("row.*"),
            write_id,
        )

    return process_batch
