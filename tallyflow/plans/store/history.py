"""Country store history: row versions, per-load change counts and month-end snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    last_day,
    pmod,
    to_date,
    when,
    xxhash64,
)

from tallyflow.functions.counts import alias_columns, nulls_as_zero
from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.fanout import repeat_rows
from tallyflow.operators.lookup import Lookup
from tallyflow.operators.ordering import (
    with_version_history,
    slice_by_order,
    with_previous,
)
from tallyflow.operators.periods import carry_forward
from tallyflow.plans.store.puts import (
    LOAD_ORDER,
    STORED_VALUES,
    deduplicate_markers,
    get_last_line_per_country,
    find_loadable_batches,
    with_loaded_flag,
)
from tallyflow.sources.stored_table import store_result
from tallyflow.sources.tables import read_table
from tallyflow.workspace import fresh_folder

_MARKERS_PER_BUCKET = 256


def store_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each country's stored values, with a validity interval per version.

    A no-op upsert does not create a version. The history is written to ``output``.
    """
    _, upserts = read_markers_and_puts(spark, data_dir)
    lagged = with_previous(
        upserts.drop("published_at"), ["country"], LOAD_ORDER, STORED_VALUES
    )
    changes = lagged.filter(isnull("previous") | ~_matches_previous_values()).drop(
        "previous"
    )
    versions = with_version_history(changes, ["country"], LOAD_ORDER)
    history = versions.select(
        "country", "version_no", "batch_id", *STORED_VALUES, "valid_from", "valid_to"
    )
    return store_result(history, output or fresh_folder(spark, "history"))


def store_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, changed and unchanged countries per marker, plus overwrites of newer data."""
    loads, upserts = read_markers_and_puts(spark, data_dir)
    # The initial rows have no marker, so they sort before every upsert.
    states = upserts.drop("batch_id").unionByName(
        _read_initial_rows(spark, data_dir), allowMissingColumns=True
    )
    has_previous = isnotnull("previous")
    change_counts = {
        "inserted": count_if(~has_previous),
        "changed": count_if(has_previous & ~_matches_previous_values()),
        "unchanged": count_if(has_previous & _matches_previous_values()),
        "overwrote_newer": expr("count_if(previous.published_at > published_at)"),
    }
    marker_counts = (
        with_previous(states, ["country"], LOAD_ORDER, [*STORED_VALUES, "published_at"])
        .groupBy("marker_id")
        .agg(*alias_columns(change_counts))
    )
    country_count = count_distinct("country").alias("countries")
    batch_sizes = Lookup(
        read_table(spark, data_dir, "report_lines")
        .groupBy("batch_id")
        .agg(country_count),
        ["batch_id"],
    )
    # A loaded marker with no upserts repeats the previous load, so all of its countries count as unchanged.
    unchanged = coalesce("unchanged", when(col("loaded"), col("countries")))
    audit = (
        batch_sizes.join(loads, "left")
        .join(marker_counts, "marker_id", "left")
        .withColumn("unchanged", unchanged)
    )
    return audit.select(
        "marker_id",
        "batch_id",
        "loaded",
        *alias_columns(nulls_as_zero(list(change_counts))),
    )


def store_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct a month-end snapshot of the country store for every month that has a marker."""
    lines = read_table(spark, data_dir, "report_lines").drop("published_at")
    markers = read_table(spark, data_dir, "ready_markers")
    month_end = last_day(to_date("marked_at")).alias("month_end")
    latest_markers = last_per_key(
        markers.select("batch_id", month_end, *LOAD_ORDER),
        ["batch_id", "month_end"],
        LOAD_ORDER,
    )
    loads = latest_markers.join(find_loadable_batches(lines), "batch_id").drop("loaded")
    # The initial rows have no marker, so they sort before every upsert in the first month.
    initial = _read_initial_rows(spark, data_dir).withColumn(
        "month_end", markers.agg(F.min(month_end)).scalar()
    )
    states = (
        Lookup(loads, ["batch_id"])
        .join(lines)
        .unionByName(initial, allowMissingColumns=True)
    )
    monthly_states = last_per_key(
        states, ["country", "month_end"], [*LOAD_ORDER, "line_no"]
    )
    changes = monthly_states.select("month_end", "country", *STORED_VALUES, "batch_id")
    return carry_forward(
        changes, ["country"], "month_end", calendar=markers.select(month_end)
    )


def read_markers_and_puts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all markers and their puts (per-country upserts).

    A marker upserts each country at most once, so slicing the markers by load order also slices the upserts.
    Reloading the most recently loaded batch is a no-op, so those markers are not joined to their report lines.
    """
    lines = read_table(spark, data_dir, "report_lines")
    markers = deduplicate_markers(read_table(spark, data_dir, "ready_markers"))
    loads = slice_by_order(
        with_loaded_flag(markers, Lookup(find_loadable_batches(lines), ["batch_id"])),
        LOAD_ORDER,
    )
    lagged_loads = with_previous(
        loads.filter("loaded").drop("loaded"), [], LOAD_ORDER, ["batch_id"]
    )
    effective_loads = lagged_loads.filter("NOT batch_id <=> previous.batch_id").drop(
        "previous"
    )
    # Salt the join to avoid skew: hash each batch's markers into buckets and replicate its lines to a task per bucket.
    bucket_count = ceil(count("*") / _MARKERS_PER_BUCKET).alias("lanes")
    bucket_lookup = Lookup(
        effective_loads.groupBy("batch_id").agg(bucket_count), ["batch_id"]
    )
    salted_loads = (
        bucket_lookup.join(effective_loads)
        .withColumn("lane", pmod(xxhash64("marker_id"), "lanes"))
        .drop("lanes")
    )
    batch_lines = bucket_lookup.join(get_last_line_per_country(lines).drop("line_no"))
    salted_lines = repeat_rows(
        batch_lines, col("lanes"), "lane", ["batch_id", "country"], chunk_rows=1
    ).drop("lanes")
    return loads, Lookup(salted_loads, ["batch_id", "lane"]).join(salted_lines).drop(
        "lane"
    )


def _read_initial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_store").select(
        "country", *STORED_VALUES
    )


def _matches_previous_values() -> Column:
    return expr(" AND ".join(f"{name} <=> previous.{name}" for name in STORED_VALUES))
