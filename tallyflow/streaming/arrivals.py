"""Monitor the inbox, record runs whose inputs are ready, and ingest each names file exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, least, lit, when

from tallyflow.functions.times import seconds_between
from tallyflow.operators.lookup import Lookup
from tallyflow.plans.inbox.validation import IS_USABLE, with_validation_verdicts
from tallyflow.sources.raw_files import parse_body_lines
from tallyflow.sources.stored_table import AppendTable, KeyedTable, WriteId
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.streaming.runner import foreach_batch, run, upsert_updates
from tallyflow.vocabulary import LOCATIONS_FILE, NAMES_FILE, NAMES_HEADERS
from tallyflow.workspace import checkpoint, fresh_folder

_NAMES_SCHEMA = (
    "file_id bigint, run_id bigint, line_no bigint, gender string, user_name string"
)


def record_ready_runs(
    arrivals: DataFrame, path: str, every: str | None = None
) -> DataFrame:
    """Upsert each run in the ``arrivals`` stream once both its input files have arrived, and return the table.

    The files can arrive arbitrarily far apart, so no watermark is used. State holds two timestamps per run.
    """
    file_name = col("file_name")
    names_at, locations_at = (
        F.min(when(file_name == file, col("arrived_at")))
        for file in (NAMES_FILE, LOCATIONS_FILE)
    )
    first_arrival = least("names_at", "locations_at")
    last_arrival = greatest("names_at", "locations_at")
    ready_runs = (
        arrivals.filter(file_name.isin(NAMES_FILE, LOCATIONS_FILE))
        .groupBy("run_id")
        .agg(names_at.alias("names_at"), locations_at.alias("locations_at"))
        .dropna()
        .withColumns(
            {
                "ready_at": last_arrival,
                "wait_seconds": seconds_between(first_arrival, last_arrival),
            }
        )
    )
    table = KeyedTable(arrivals.sparkSession, f"{path}/ready_runs", ["run_id"])
    run(upsert_updates(ready_runs, table, f"{path}/progress"), every=every)
    return table.read()


class NameIngest:
    """Ingests valid lines from names files and sends unusable files and invalid lines to ``quarantine``.

    ``read_lines`` returns the current inbox lines. A file's lines must be available before its arrival event.
    """

    def __init__(
        self, spark: SparkSession, path: str, read_lines: Callable[[], DataFrame]
    ):
        self.names = AppendTable(spark, f"{path}/names")
        self.quarantine = AppendTable(spark, f"{path}/quarantine")
        self._progress = f"{path}/progress"
        self._read_lines = read_lines

    def follow(self, arrivals: DataFrame, every: str | None = None) -> None:
        """Ingest each names file in the ``arrivals`` stream exactly once, resolving columns from its header."""
        self.names.create(_NAMES_SCHEMA)
        names_files = arrivals.filter(col("file_name") == NAMES_FILE).select(
            "file_id", "run_id", "file_name"
        )
        run(foreach_batch(names_files, self._take_in, self._progress), every=every)

    def _take_in(self, batch_df: DataFrame, write_id: WriteId) -> None:
        file_lookup = Lookup(batch_df, ["file_id"])
        lines = file_lookup.prune(self._read_lines())
        files = checkpoint(with_validation_verdicts(file_lookup.table, lines))
        lineage_cols = ("file_id", "run_id", "line_no")
        body_df = parse_body_lines(
            files.filter(IS_USABLE).select("file_id", "run_id", "header"),
            lines,
            NAMES_HEADERS,
        )
        error_exprs = ("fault AS reason", "nvl2(fault, line_text, NULL) AS line_text")
        parsed_df = checkpoint(
            body_df.selectExpr(*lineage_cols, *NAMES_HEADERS.values(), *error_exprs)
        )

        rejected_lines = parsed_df.filter(isnotnull("reason")).drop(
            *NAMES_HEADERS.values()
        )
        unusable_files = files.filter(f"NOT {IS_USABLE}").withColumn("line_no", lit(1))
        rejected_files = unusable_files.selectExpr(*lineage_cols, "verdict AS reason")
        self.quarantine.append(
            rejected_lines.unionByName(rejected_files, allowMissingColumns=True),
            write_id,
        )
        self.names.append(
            parsed_df.filter(isnull("reason")).drop("reason", "line_text"), write_id
        )


def stream_inputs_ready(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return the inbox runs that have both input files, with their arrival times and the wait between them."""
    return record_ready_runs(
        stream_table(spark, data_dir, "inbound_files"),
        path or fresh_folder(spark, "ready"),
    )


def ingest_arriving_names(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest all names files in the inbox and return the gender and name from each valid line."""
    path = path or fresh_folder(spark, "names")
    ingest = NameIngest(
        spark, path, lambda: read_table(spark, data_dir, "inbound_lines")
    )
    ingest.follow(stream_table(spark, data_dir, "inbound_files"))
    return ingest.names.read()
