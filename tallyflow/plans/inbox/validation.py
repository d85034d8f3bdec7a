"""Validate every inbound file before a run uses it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from tallyflow.sources.raw_files import (
    LINE_FAULTS,
    MALFORMED,
    RAGGED,
    parse_body_lines,
    has_columns,
    with_headers,
)
from tallyflow.sources.stored_table import store_result
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import (
    LOCATIONS_FILE,
    LOCATIONS_HEADERS,
    NAMES_FILE,
    NAMES_HEADERS,
    REPORT_FILE,
)
from tallyflow.workspace import checkpoint, fresh_folder

REQUIRED_COLUMNS = {
    NAMES_FILE: list(NAMES_HEADERS),
    LOCATIONS_FILE: list(LOCATIONS_HEADERS),
    REPORT_FILE: ["country"],
}
IS_USABLE = "verdict = 'ok'"


def with_validation_verdicts(
    files: DataFrame,
    lines: DataFrame,
    required_columns: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Add each file's ``header`` and ``verdict``: unexpected, no_header, missing_column or ok.

    ``required_columns`` maps each expected file name to the columns its header must contain.
    """
    file_name_col = col("file_name")
    verdict = when(~file_name_col.isin(*required_columns), "unexpected").when(
        isnull("header"), "no_header"
    )
    for file_name, columns in required_columns.items():
        verdict = verdict.when(
            (file_name_col == file_name) & has_columns(columns), "ok"
        )
    return with_headers(files, lines).withColumn(
        "verdict", verdict.otherwise("missing_column")
    )


def inbound_file_validation(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return each file's verdict and, for valid files, line counts by category.

    Malformed and ragged lines are written to ``quarantine`` with their file ID, line number and reason.
    Only that pass parses data lines; the valid line count is derived by subtraction.
    """
    lines = read_table(spark, data_dir, "inbound_lines")
    inbound_files = read_table(spark, data_dir, "inbound_files").select(
        "file_id", "run_id", "file_name"
    )
    validated_files = checkpoint(with_validation_verdicts(inbound_files, lines))
    quarantined_lines = store_result(
        parse_body_lines(
            validated_files.filter(IS_USABLE).select("file_id", "header"), lines
        )
        .filter(col("fault").isin(MALFORMED, RAGGED))
        .selectExpr("file_id", "line_no", "fault AS reason", "line_text"),
        quarantine or fresh_folder(spark, "bad-lines"),
    )
    quarantine_counts = quarantined_lines.groupBy("file_id").agg(
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in (MALFORMED, RAGGED)
        )
    )
    line_counts = (
        lines.filter("line_no > 1")
        .groupBy("file_id")
        .agg(count("*").alias("lines"), count_if(col("line_text") == "").alias("blank"))
    )
    file_stats = (
        validated_files.join(line_counts, "file_id", "left")
        .join(quarantine_counts, "file_id", "left")
        .fillna(0, ["lines", *LINE_FAULTS])
        .withColumn("good", expr(" - ".join(["lines", *LINE_FAULTS])))
    )
    count_exprs = (
        f"if({IS_USABLE}, {category}, NULL) AS {category}_lines"
        for category in (*LINE_FAULTS, "good")
    )
    return file_stats.selectExpr(*inbound_files.columns, "verdict", *count_exprs)
