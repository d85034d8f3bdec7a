"""Watch the inbox and publish a new delivery whenever a run's input arrives or is corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyflow.operators.lookup import Lookup
from tallyflow.operators.ordering import fill_forward, slice_by_order
from tallyflow.plans.delivery.publishing import get_report_publication
from tallyflow.plans.inbox.validation import IS_USABLE, with_validation_verdicts
from tallyflow.plans.population.people import count_population
from tallyflow.plans.reports.tallies import REPORT_COLUMNS, format_report
from tallyflow.plans.store.puts import with_stored_flag
from tallyflow.sources.raw_files import parse_body_lines
from tallyflow.sources.stored_table import AppendTable, WriteId
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.streaming.loader import MarkerLoader
from tallyflow.streaming.runner import foreach_batch, run
from tallyflow.vocabulary import (
    DEFAULT_SEED,
    LOCATIONS_FILE,
    LOCATIONS_HEADERS,
    NAME_HEADER,
    NAMES_FILE,
    POPULATION_FRACTION,
)
from tallyflow.workspace import checkpoint, fresh_folder

_INPUT_IDS = {NAMES_FILE: "names_file_id", LOCATIONS_FILE: "locations_file_id"}
_INPUT_COLUMNS = {**LOCATIONS_HEADERS, NAME_HEADER: "user_name"}
_ARRIVAL_ORDER = ("arrived_at", "batch_id")
_ARRIVALS = "run_id bigint, arrived_at timestamp_ntz, batch_id bigint, names_file_id bigint, locations_file_id bigint"


class InboxWatcher:
    """Builds, publishes, marks and loads a report per delivery of ``inbox``, with internal tables under ``state``.

    Once a run has both inputs, each new input file triggers a delivery from the latest version of each.
    The batch uses that file's ID as its ID and its arrival time as the marker time, so deliveries from
    all runs are applied to the keyed table in order. A delivery with an invalid input gets no marker.
    Files must be registered in arrival order, each after its lines have been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_folder: str,
        table_path: str,
        state: str,
        seed: int = DEFAULT_SEED,
        fraction: float = POPULATION_FRACTION,
    ):
        self.publication = get_report_publication(spark, output_folder)
        self.loader = MarkerLoader.of_publication(self.publication, table_path)
        self.arrivals = AppendTable(spark, f"{state}/arrivals")
        self.bad_lines = AppendTable(spark, f"{output_folder}/bad_lines")
        self.keyless_rows = AppendTable(spark, f"{output_folder}/quarantine")
        self._spark = spark
        self._inbox = inbox
        self._progress = f"{state}/progress"
        self._seed, self._fraction = seed, fraction

    def follow(self, every: str | None = None) -> None:
        """Process all available inbox files, or keep polling at the trigger interval ``every``."""
        self.arrivals.create(_ARRIVALS)
        inputs = stream_table(self._spark, self._inbox, "inbound_files").filter(
            col("file_name").isin(*_INPUT_IDS)
        )
        run(
            foreach_batch(inputs.drop("sender"), self._deliver, self._progress),
            every=every,
        )

    def published(self) -> DataFrame:
        """Return the rows of all marked deliveries, flagging those currently in the keyed table as ``stored``."""
        df = Lookup(self.arrivals.read(), ["batch_id"]).join(
            with_stored_flag(self.publication.read(), self.loader.read())
        )
        return df.select("run_id", *_INPUT_IDS.values(), *REPORT_COLUMNS, "stored")

    def _deliver(self, files: DataFrame, write_id: WriteId) -> None:
        """Process a micro-batch of input files. All writes are idempotent, so a replay after a restart is safe."""
        new_files = Lookup(files, ["file_id"])
        if not new_files.row_count:
            return
        arrivals = checkpoint(self._with_latest_inputs(new_files.table))
        self.arrivals.append(arrivals, write_id)
        valid_file_ids, lines = self._parse_inputs(arrivals, new_files.only(), write_id)
        deliveries = arrivals
        for id_column in _INPUT_IDS.values():
            deliveries = deliveries.join(
                valid_file_ids.toDF(id_column), id_column, "left_semi"
            )
        deliveries = checkpoint(deliveries)

        def join_to_deliveries(id_column: str, df: DataFrame) -> DataFrame:
            return Lookup(
                deliveries.select("batch_id", col(id_column).alias("file_id")),
                ["file_id"],
            ).join(df)

        locations = join_to_deliveries(_INPUT_IDS[LOCATIONS_FILE], lines)
        names = join_to_deliveries(
            _INPUT_IDS[NAMES_FILE], lines.select("file_id", "user_name").distinct()
        )
        counts = count_population(
            locations, names, self._fraction, self._seed, within=["batch_id"]
        )
        reports = checkpoint(format_report(counts, ["batch_id"]))
        self.keyless_rows.append(reports.filter("country IS NULL"), write_id)
        markers = deliveries.selectExpr("batch_id", "arrived_at AS marked_at")
        self.publication.publish(reports.filter("country IS NOT NULL"), markers)
        self.loader.load(markers.withColumn("marker_id", col("batch_id")))

    def _with_latest_inputs(self, files: DataFrame) -> DataFrame:
        """Return one ``batch_id`` per new file, with its run's latest input IDs up to and including that file."""
        id_columns = (
            when(col("file_name") == name, col("file_id")).alias(alias)
            for name, alias in _INPUT_IDS.items()
        )
        new_df = files.select(
            "run_id", "arrived_at", col("file_id").alias("batch_id"), *id_columns
        )
        runs = Lookup(files.select("run_id").distinct(), ["run_id"])
        history_df = runs.join(runs.prune(self.arrivals.read()), "left_semi").join(
            new_df, "batch_id", "left_anti"
        )
        all_df = new_df.withColumn("is_new", lit(True)).unionByName(
            history_df, allowMissingColumns=True
        )
        filled_df = fill_forward(
            slice_by_order(all_df, _ARRIVAL_ORDER),
            ["run_id"],
            _ARRIVAL_ORDER,
            [*_INPUT_IDS.values()],
        )
        return filled_df.filter("is_new").select(*new_df.columns)

    def _parse_inputs(
        self, arrivals: DataFrame, new_files: Lookup, write_id: WriteId
    ) -> tuple[DataFrame, DataFrame]:
        """Return the valid file IDs in ``arrivals`` and their valid lines. Errors in new files are quarantined."""
        stack_args = ", ".join(
            f"{column}, '{name}'" for name, column in _INPUT_IDS.items()
        )
        input_files = arrivals.selectExpr(
            f"stack(2, {stack_args}) AS (file_id, file_name)"
        )
        file_lookup = Lookup(input_files.dropna().distinct(), ["file_id"])
        lines = file_lookup.prune(read_table(self._spark, self._inbox, "inbound_lines"))
        files = checkpoint(with_validation_verdicts(file_lookup.table, lines))
        body = parse_body_lines(
            files.filter(IS_USABLE).select("file_id", "header"), lines, _INPUT_COLUMNS
        )
        quarantine_exprs = (
            "file_id",
            "line_no",
            "fault AS reason",
            "nvl2(fault, line_text, NULL) AS line_text",
        )
        parsed = checkpoint(
            body.selectExpr(*quarantine_exprs, *_INPUT_COLUMNS.values())
        )

        bad_files = files.filter(f"NOT {IS_USABLE}").selectExpr(
            "file_id", "1L AS line_no", "verdict AS reason"
        )
        bad_lines = parsed.filter("reason IS NOT NULL").drop(*_INPUT_COLUMNS.values())
        self.bad_lines.append(
            new_files.join(
                bad_lines.unionByName(bad_files, allowMissingColumns=True), "left_semi"
            ),
            write_id,
        )
        return files.filter(IS_USABLE).select("file_id"), parsed.filter(
            "reason IS NULL"
        )


def stream_inbox_to_store(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Process the inbox and return all published rows, flagging those currently in the keyed table."""
    path = path or fresh_folder(spark, "deliveries")
    watcher = InboxWatcher(
        spark, data_dir, f"{path}/outbound", f"{path}/store", f"{path}/state", seed
    )
    watcher.follow()
    return watcher.published()
