"""End-to-end pipeline: wait for inputs, build and publish the report, write a marker, load, and consume the marker.

Every step is atomic and skips completed work. Rerunning the pipeline on the same inputs after an
interruption at any point therefore produces the same table.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tallyflow.plans.delivery.publishing import (
    publish_by_run_date,
    get_report_publication,
    resolve_todays_batch_id,
)
from tallyflow.plans.jobs.report import ReportJob
from tallyflow.plans.records.views import read_records
from tallyflow.sources.stored_table import AppendTable, WriteId
from tallyflow.streaming.loader import load_publication
from tallyflow.vocabulary import REPORT_FILE
from tallyflow.workspace import fresh_folder

log = logging.getLogger(__name__)

POLL_SECONDS = 30
TIMEOUT_SECONDS = 24 * 3600


def wait_for_inputs(
    spark: SparkSession, job: ReportJob, timeout_seconds: float, poll_seconds: float
) -> None:
    """Poll until both inputs are available, or raise ``TimeoutError``."""
    deadline = time.monotonic() + timeout_seconds
    while missing := job.missing_inputs(spark):
        remaining_seconds = deadline - time.monotonic()
        if remaining_seconds <= 0:
            raise TimeoutError(
                f"{' and '.join(missing)} did not arrive in {job.input_folder}"
            )
        log.info("Waiting for %s", " and ".join(missing))
        time.sleep(min(poll_seconds, remaining_seconds))


def refresh_store(
    spark: SparkSession,
    job: ReportJob,
    output_folder: str,
    table_path: str,
    batch_id: int | None = None,
    timeout_seconds: float = TIMEOUT_SECONDS,
    poll_seconds: float = POLL_SECONDS,
) -> DataFrame:
    """Run the pipeline and return the keyed table, with ``refreshed`` flagging the countries in this report.

    A report that differs from today's latest becomes a new batch; an identical one is a no-op. An
    explicit ``batch_id`` is published at most once. A report row with a null country has no key, so it
    is written to ``<output_folder>/quarantine`` instead.
    """
    publication = get_report_publication(spark, output_folder)
    if batch_id is not None and publication.is_marked(batch_id):
        log.warning(
            "Batch %d is already published, so the inputs are not read", batch_id
        )
    else:
        wait_for_inputs(spark, job, timeout_seconds, poll_seconds)
        report = job.build(spark)
        valid_rows = report.filter(isnotnull("country"))
        batch_id = (
            resolve_todays_batch_id(publication, valid_rows)
            if batch_id is None
            else batch_id
        )
        null_key_rows = report.filter(isnull("country")).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        AppendTable(spark, f"{output_folder}/quarantine").append(
            null_key_rows, WriteId(f"batch {batch_id}")
        )
        publication.publish_file(
            valid_rows, batch_id, REPORT_FILE, order_by=["country"]
        )

    table_df = load_publication(publication, table_path)
    return table_df.withColumn("refreshed", col("batch_id").eqNullSafe(batch_id)).drop(
        "batch_id"
    )


def daily_reports_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one report per run date, load the marked batches, and return each country's latest daily report."""
    folder = fresh_folder(spark, "daily-chain")
    publication = publish_by_run_date(
        read_records(spark, data_dir), f"{folder}/outbound"
    )
    return load_publication(publication, f"{folder}/store")
