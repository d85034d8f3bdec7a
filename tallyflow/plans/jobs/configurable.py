"""Build, publish and load a report with configurable grouping keys and categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyflow.functions.counts import category_counts
from tallyflow.functions.text import all_non_empty
from tallyflow.operators.pivot import category_report
from tallyflow.plans.delivery.publishing import resolve_todays_batch_id
from tallyflow.plans.population.attributes import vaccine_status
from tallyflow.plans.records.views import read_records
from tallyflow.sources.publication import Publication
from tallyflow.sources.stored_table import AppendTable, WriteId
from tallyflow.streaming.loader import load_publication
from tallyflow.vocabulary import BRANDS, STATUSES, VACCINE_STATUSES
from tallyflow.workspace import checkpoint, fresh_folder


@dataclass(frozen=True)
class ReportSpec:
    """Specification of a report grouped by ``keys``, with the most frequent ``carry`` values in each group.

    ``categories`` maps each categorical column to its expected values. Every value gets the count column
    ``<column>_<value>``, and ``<column>_unlisted`` counts the rest, so each column's counts sum to ``total_rows``.
    """

    keys: Sequence[str]
    categories: Mapping[str, Sequence]
    carry: Sequence[str] = ()

    def count(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` into the report in a single pass, regardless of the number of categories."""
        if not self.keys:
            raise ValueError("A report needs at least one key")
        if missing_columns := sorted(
            {*self.keys, *self.carry, *self.categories} - set(df.columns)
        ):
            raise ValueError(f"The input has no column {', '.join(missing_columns)}")
        count_exprs = [("total_rows", F.count("*"))]
        for column, values in self.categories.items():
            value_counts = category_counts(column, values, prefix=f"{column}_")
            count_exprs += [
                *value_counts.items(),
                (f"{column}_unlisted", F.count("*") - sum(value_counts.values())),
            ]
        output_columns = [*self.keys, *self.carry, *(name for name, _ in count_exprs)]
        if len({name.lower() for name in output_columns}) < len(output_columns):
            raise ValueError(
                f"The report's columns {output_columns} are not all different"
            )
        return category_report(df, self.keys, dict(count_exprs), self.carry)

    def run(
        self,
        df: DataFrame,
        output_folder: str,
        table_path: str,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Aggregate, publish as ``batch_id`` and load into the table keyed by ``keys``; return that table.

        If ``batch_id`` is omitted, a report that differs from today's latest becomes a new batch. Report
        rows with a null or empty key column are written to ``<output_folder>/quarantine``.
        """
        spark = df.sparkSession
        has_key = all_non_empty(self.keys)
        report = checkpoint(self.count(df))
        publication = Publication(spark, output_folder, report.schema)
        batch_id = (
            resolve_todays_batch_id(publication, report.filter(has_key))
            if batch_id is None
            else batch_id
        )
        batch = report.withColumn("batch_id", lit(batch_id).cast("bigint"))
        AppendTable(spark, f"{output_folder}/quarantine").append(
            batch.filter(~has_key), WriteId(f"batch {batch_id}")
        )
        publication.publish(batch.filter(has_key))
        return load_publication(publication, table_path, self.keys).drop("batch_id")


BY_COUNTRY_AND_GENDER = ReportSpec(
    keys=("country", "gender"),
    categories={"status": STATUSES, "vaccine_status": VACCINE_STATUSES, "med": BRANDS},
    carry=("continent",),
)


def configurable_category_report(
    spark: SparkSession, data_dir: str, spec: ReportSpec = BY_COUNTRY_AND_GENDER
) -> DataFrame:
    """Add ``vaccine_status`` to the records, run ``spec`` on them, and return the keyed table."""
    folder = fresh_folder(spark, "category-report")
    records = read_records(spark, data_dir).withColumn(
        "vaccine_status", vaccine_status()
    )
    return spec.run(records, f"{folder}/outbound", f"{folder}/store")
