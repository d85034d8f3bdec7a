"""Compute category shares from uploaded reports and track how they change across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    least,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tallyflow.functions.counts import count_name, alias_columns
from tallyflow.operators.ordering import exact_medians, slice_by_order, with_previous
from tallyflow.plans.delivery.audits import read_report_lines
from tallyflow.plans.store.puts import get_last_line_per_country
from tallyflow.vocabulary import (
    STATUS_COUNTS,
    STATUSES,
    VACCINATION_COUNTS,
    VACCINE_STATUSES,
)
from tallyflow.workspace import checkpoint

_CATEGORY_GROUPS = {"status": STATUSES, "vaccination": VACCINE_STATUSES}


def share_denominator(count_cols: Sequence[str]) -> Column:
    """Return the sum of ``count_cols``, or null if shares are undefined because it is 0 or a count is negative."""
    total = expr(" + ".join(f"double({name})" for name in count_cols))
    return when((least(*count_cols) >= 0) & (total > 0), total)


def report_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per uploaded line and category, with the category's share of its ``family`` total."""
    denominators = {
        "status": share_denominator(STATUS_COUNTS),
        "vaccination": share_denominator(VACCINATION_COUNTS),
    }
    stack_rows = [
        f"'{family}', '{category}', {count_name(category)}, {count_name(category)} / {family}"
        for family, categories in _CATEGORY_GROUPS.items()
        for category in categories
    ]
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (family, category, people, share)"
    lines_df = read_report_lines(spark, data_dir).withColumns(denominators)
    return lines_df.selectExpr("batch_id", "line_no", "country", stack_sql)


def report_drift(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Return reports with a statistically significant change in a country's death share.

    Each report is compared with the country's previous report using a two-proportion z-test.
    """
    order_by = ["published_at", "batch_id"]
    reports_df = (
        get_last_line_per_country(
            read_report_lines(spark, data_dir).select(
                "country", *order_by, "line_no", *STATUS_COUNTS
            )
        )
        .select(
            "country",
            *order_by,
            col("dead").cast("double"),
            share_denominator(STATUS_COUNTS).alias("total"),
        )
        .dropna()
    )
    pooled_share = expr("(dead + previous.dead) / (total + previous.total)")
    standard_error = sqrt(
        pooled_share * (1 - pooled_share) * expr("1 / total + 1 / previous.total")
    )
    share = expr("dead / total")
    previous_share = expr("previous.dead / previous.total")
    drift_cols = {
        "previous_batch_id": col("previous.batch_id"),
        "death_share": share,
        "previous_share": previous_share,
        "z_score": try_divide(share - previous_share, standard_error),
    }
    return (
        with_previous(
            slice_by_order(reports_df, ["country", *order_by]),
            ["country"],
            order_by,
            ["batch_id", "dead", "total"],
        )
        .select("country", "batch_id", *alias_columns(drift_cols))
        .filter(F.abs("z_score") > threshold)
    )


def report_run_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, min, max and standard deviation of each country's death and vaccination shares."""
    measures = {
        "death_share": col("dead") / share_denominator(STATUS_COUNTS),
        "vaccinated_share": col("vaccinated") / share_denominator(VACCINATION_COUNTS),
    }
    lines_df = get_last_line_per_country(
        read_report_lines(spark, data_dir).select(
            "batch_id", "country", "line_no", *alias_columns(measures)
        )
    )
    shares_df = checkpoint(
        lines_df.unpivot("country", list(measures), "measure", "share").dropna()
    )
    group_cols = ["country", "measure"]
    stats_df = shares_df.groupBy(*group_cols).agg(
        count("*").alias("runs"),
        avg("share").alias("mean_share"),
        F.min("share").alias("min_share"),
        F.max("share").alias("max_share"),
        stddev_samp("share").alias("deviation"),
    )
    return stats_df.join(
        exact_medians(shares_df, group_cols, "share"), group_cols
    ).selectExpr(
        *group_cols,
        "runs",
        "mean_share",
        "median AS median_share",
        "min_share",
        "max_share",
        "CASE WHEN runs = 1 THEN NULL WHEN min_share = max_share THEN 0D ELSE deviation END AS sd_share",
    )
