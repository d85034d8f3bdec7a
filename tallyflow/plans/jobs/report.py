"""Batch job that reads two CSV inputs and writes the report to a single named CSV file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans.delivery.publishing import write_report
from tallyflow.plans.population.inputs import deduplicate_names
from tallyflow.plans.population.people import count_population
from tallyflow.plans.population.replay import count_replayable_population
from tallyflow.plans.reports.tallies import format_report, materialize_and_log_counts
from tallyflow.session import run_concurrently
from tallyflow.sources.csv_files import read_csv_columns
from tallyflow.sources.files import Folder
from tallyflow.vocabulary import (
    DEFAULT_SEED,
    LOCATIONS_FILE,
    LOCATIONS_HEADERS,
    NAMES_FILE,
    NAMES_HEADERS,
    POPULATION_FRACTION,
)
from tallyflow.workspace import checkpoint


@dataclass(frozen=True)
class ReportJob:
    """Input paths and population sampling settings for a report. Each input is a CSV file or a folder of them.

    ``replayable`` uses sampling that an auditor can reproduce on any system, at several times the cost.
    Disabling ``multi_line`` makes large files splittable, but is only safe if no value contains a newline.
    """

    input_folder: str
    names_file: str = NAMES_FILE
    locations_file: str = LOCATIONS_FILE
    seed: int = DEFAULT_SEED
    fraction: float = POPULATION_FRACTION
    replayable: bool = False
    multi_line: bool = True

    def missing_inputs(self, spark: SparkSession) -> list[str]:
        """Return the names of inputs that are missing or still being written by another Spark job."""
        folder = Folder(spark, self.input_folder)
        file_names = (self.locations_file, self.names_file)
        return [
            name
            for name in file_names
            if not folder.exists(name) or folder.exists(f"{name}/_temporary")
        ]

    def build(self, spark: SparkSession) -> DataFrame:
        """Compute the report, logging the counts of name rows, distinct names, sampled pairs and report rows."""
        if missing := self.missing_inputs(spark):
            raise FileNotFoundError(
                f"{self.input_folder} lacks {' and '.join(missing)}"
            )

        def read_input(file_name: str, column_mapping: Mapping[str, str]) -> DataFrame:
            return read_csv_columns(
                spark,
                f"{self.input_folder}/{file_name}",
                column_mapping,
                self.multi_line,
            )

        locations, names = run_concurrently(
            spark,
            lambda: checkpoint(read_input(self.locations_file, LOCATIONS_HEADERS)),
            lambda: deduplicate_names(
                read_input(self.names_file, NAMES_HEADERS).select("user_name")
            ),
        )
        count_fn = count_replayable_population if self.replayable else count_population
        population_counts = count_fn(locations, names, self.fraction, self.seed)
        return format_report(
            materialize_and_log_counts(population_counts, "kept pairs")
        )

    def run(self, spark: SparkSession, output_file: str) -> None:
        """Write the report to ``output_file``. On failure, any existing report is left intact."""
        write_report(self.build(spark), output_file)
