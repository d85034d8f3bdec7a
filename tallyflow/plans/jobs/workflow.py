"""Build, publish and mark a report for every inbox run whose two inputs have arrived.

All pending runs are processed in one Spark job, keyed by ``run_id``, so thousands of small runs incur
no more scheduling overhead than one, and a single large run is still distributed across the cluster.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col, count, expr

from tallyflow.operators.dedup import last_per_key
from tallyflow.plans.delivery.publishing import get_report_publication
from tallyflow.plans.inbox.validation import IS_USABLE, with_validation_verdicts
from tallyflow.plans.population.people import count_population
from tallyflow.plans.reports.tallies import REPORT_COLUMNS, format_report
from tallyflow.sources.publication import Publication
from tallyflow.sources.raw_files import good_lines
from tallyflow.sources.stored_table import KeyedTable
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import (
    DEFAULT_SEED,
    LOCATIONS_FILE,
    LOCATIONS_HEADERS,
    NAME_HEADER,
    NAMES_FILE,
    POPULATION_FRACTION,
)
from tallyflow.workspace import checkpoint, fresh_folder, measure

log = logging.getLogger(__name__)

# Reports do not include gender, so that column is not required in the names file.
_INPUTS = {LOCATIONS_FILE: LOCATIONS_HEADERS, NAMES_FILE: {NAME_HEADER: "user_name"}}


def run_workflow(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    table_path: str,
    seed: int = DEFAULT_SEED,
    fraction: float = POPULATION_FRACTION,
) -> Publication:
    """Publish a report for each complete run in ``inbox`` that has no marker, using ``run_id`` as the batch ID.

    ``inbox`` contains the ``inbound_files`` and ``inbound_lines`` tables. The loader's target table is
    created at ``table_path`` if it does not exist. A run with an invalid input gets no marker; the input
    is recorded in ``<output_folder>/rejected_inputs``, and the run is retried on the next invocation.
    Reports are published unfiltered; the loader quarantines any row with no country and loads the rest.
    """
    publication = get_report_publication(spark, output_folder)
    KeyedTable(spark, table_path, ["country"]).create(publication.schema)

    lines = read_table(spark, inbox, "inbound_lines")
    files = read_table(spark, inbox, "inbound_files").withColumnRenamed(
        "run_id", "batch_id"
    )
    inputs, metrics = measure(
        _find_complete_inputs(publication, files, lines),
        unusable=expr(f"count_if(NOT {IS_USABLE})"),
    )
    if metrics["unusable"]:
        rejected = inputs.filter(f"NOT {IS_USABLE}").selectExpr(
            "file_id", "batch_id AS run_id", "file_name", "verdict"
        )
        KeyedTable(spark, f"{output_folder}/rejected_inputs", ["file_id"]).upsert(
            rejected, unique=True
        )

    runnable = inputs.filter("runnable")
    counts = count_population(
        *_parse_locations_and_names(runnable, lines),
        fraction,
        seed,
        within=["batch_id"],
    )
    num_published = publication.publish(
        format_report(counts, ["batch_id"]),
        batches=runnable.select("batch_id").distinct(),
    )
    log.info(
        "Published %d runs and rejected %d inputs", num_published, metrics["unusable"]
    )
    return publication


def report_workflow(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run the workflow on the inbox and return all published reports."""
    folder = fresh_folder(spark, "workflow")
    publication = run_workflow(
        spark, data_dir, f"{folder}/outbound", f"{folder}/store", seed
    )
    return publication.read().selectExpr("batch_id AS run_id", *REPORT_COLUMNS)


def _find_complete_inputs(
    publication: Publication, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the latest version of each input for unmarked runs that have both, with a ``runnable`` flag."""
    input_files = files.filter(col("file_name").isin(*_INPUTS)).drop("sender")
    latest_files = publication.unmarked(
        last_per_key(input_files, ["batch_id", "file_name"], ["arrived_at", "file_id"])
    )
    window = Window.partitionBy("batch_id")
    return (
        with_validation_verdicts(latest_files, lines, _INPUTS)
        .withColumns(
            {
                "arrived": count("*").over(window),
                "runnable": bool_and(expr(IS_USABLE)).over(window),
            }
        )
        .filter(col("arrived") == len(_INPUTS))
    )


def _parse_locations_and_names(
    inputs: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse each run's location rows and distinct names in a single pass over the lines."""
    files = inputs.select(
        "file_id",
        "batch_id",
        "header",
        (col("file_name") == NAMES_FILE).alias("is_name"),
    )
    column_mapping = _INPUTS[LOCATIONS_FILE] | _INPUTS[NAMES_FILE]
    # Null out line_no for names so that distinct() deduplicates them but preserves duplicate locations.
    select_exprs = (
        "batch_id",
        "is_name",
        "if(is_name, NULL, line_no) AS line_no",
        *column_mapping.values(),
    )
    parsed = checkpoint(
        good_lines(files, lines, column_mapping).selectExpr(*select_exprs).distinct()
    )
    return parsed.filter("NOT is_name"), parsed.filter("is_name")
