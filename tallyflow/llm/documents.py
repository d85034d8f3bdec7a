"""Build document keys and filter document tables by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, lit, struct, xxhash64

from tallyflow.session import get_broadcast_threshold
from tallyflow.workspace import measure

_BYTES_PER_KEY = 96


def document_key() -> Column:
    """Build the ``key`` column: a struct of ``doc_id`` and a hash of the text.

    Duplicate rows share a key, while distinct texts with the same or a null id get different keys.
    """
    return struct(
        "doc_id", xxhash64(coalesce("text", lit(""))).alias("text_hash")
    ).alias("key")


def keep_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is in ``selected``, deduplicated by key and with all columns."""
    return (
        _join_on_key(docs, selected, "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``rejected``."""
    return _join_on_key(docs, rejected, "left_anti").select("row.*")


def _join_on_key(docs: DataFrame, filter_keys: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``filter_keys`` on ``key``, broadcasting the keys if they fit within the threshold.

    The keys are counted first because Spark would otherwise start shuffling the texts before it knew
    that the keys were small enough to broadcast.
    """
    keys, stats = measure(filter_keys.select("key"), rows=count("*"))
    can_broadcast = stats["rows"] * _BYTES_PER_KEY <= get_broadcast_threshold(
        docs.sparkSession
    )
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return keyed_docs.join(
        keys.hint("broadcast" if can_broadcast else "merge"), "key", how
    )
