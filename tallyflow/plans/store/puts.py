"""Loader rules, applied to all markers as set operations instead of one load at a time.

Markers are applied in ``LOAD_ORDER``. Each upserts its batch's last line for every country. A batch
that is empty, or has any line with a missing key, writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from tallyflow.functions.text import all_non_empty
from tallyflow.operators.dedup import last_per_key
from tallyflow.operators.lookup import Lookup
from tallyflow.vocabulary import REPORT_COUNTS

LOAD_ORDER = ("marked_at", "marker_id")
STORED_VALUES = ("continent", *REPORT_COUNTS)


def get_last_line_per_country(lines: DataFrame) -> DataFrame:
    """Return the last line per batch and country, ignoring lines without a country."""
    return last_per_key(
        lines.filter(all_non_empty(["country"])), ["batch_id", "country"], ["line_no"]
    )


def find_loadable_batches(lines: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of each batch with no missing keys, with ``loaded`` set to true."""
    return (
        lines.groupBy("batch_id")
        .agg(bool_and(all_non_empty(["country"])).alias("loaded"))
        .filter("loaded")
    )


def deduplicate_markers(markers: DataFrame) -> DataFrame:
    """Return the distinct markers with their ``batch_id`` and load order columns."""
    return markers.select("batch_id", *LOAD_ORDER).distinct()


def with_loaded_flag(markers: DataFrame, loadable_batches: Lookup) -> DataFrame:
    """Add a ``loaded`` flag indicating whether the marker's batch is in ``loadable_batches``."""
    return loadable_batches.join(markers, "left").fillna(False, ["loaded"])


def with_stored_flag(upserts: DataFrame, table: DataFrame) -> DataFrame:
    """Add a ``stored`` flag indicating whether the keyed ``table`` has a row for this batch and country."""
    stored_keys = Lookup(
        table.select("batch_id", "country", lit(True).alias("stored")),
        ["batch_id", "country"],
    )
    return stored_keys.join(upserts, "left").fillna(False, ["stored"])
