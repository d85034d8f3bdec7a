"""Two ways to deduplicate a stream. Unlike ``dropDuplicates``, both use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    expr,
    isnull,
    to_date,
)

from tallyflow.operators.lookup import Lookup
from tallyflow.session import is_local
from tallyflow.sources.stored_table import AppendTable
from tallyflow.workspace import measure

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def emit_first_occurrences(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit each key with its ``aggregates`` only in the micro-batch where it first appears.

    Keys are kept in the state store. A key is new as long as all its occurrences share one batch timestamp.
    """
    is_new = expr("min(_batch_time) = max(_batch_time) AS _is_new")
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    return (
        timestamped_df.groupBy(*keys)
        .agg(is_new, *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


def large_state_settings(spark: SparkSession) -> dict[str, object]:
    """Return RocksDB settings that move state from the heap to disk, unless running locally or a provider is set."""
    return (
        {}
        if is_local(spark) or spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else _ROCKSDB_SETTINGS
    )


def deduplicate_new_records(batch_df: DataFrame, seen_table: AppendTable) -> DataFrame:
    """Deduplicate a micro-batch, drop records whose ``record_id`` is in ``seen_table``, and add ``arrived_on``.

    There are too many records for the state store, so a table tracks them. Duplicates share an arrival
    date, and Parquet statistics on ``arrived_on`` limit the scan to the batch's dates.
    """
    records = batch_df.distinct().withColumn("arrived_on", to_date("arrived_at"))
    if not seen_table.row_bound():
        return records
    records, metrics = measure(records, days=collect_set("arrived_on"))
    candidates = seen_table.read().filter(
        col("arrived_on").isin(list(metrics["days"])) | isnull("arrived_on")
    )
    existing_ids = Lookup(records.select("record_id"), ["record_id"]).join(
        candidates.select("record_id"), "left_semi"
    )
    return records.join(existing_ids, "record_id", "left_anti")
