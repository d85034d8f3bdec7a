"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from tallyflow.sources.stored_table import KeyedTable, WriteId
from tallyflow.workspace import measure

_POLL_SECONDS = 1


def foreach_batch(
    df: DataFrame, handler: Callable[[DataFrame, WriteId], None], checkpoint_path: str
) -> DataStreamWriter:
    """Return a sink that calls ``handler`` on each micro-batch of a stateless stream, checkpointed at ``checkpoint_path``.

    A batch may be replayed after a restart. It keeps the same ``WriteId``, so stored tables can detect the replay.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, WriteId(f"stream {query_id}", batch_id))

    return df.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        on_batch
    )


def foreach_update(
    df: DataFrame, handler: Callable[[DataFrame, WriteId], None], checkpoint_path: str
) -> DataStreamWriter:
    """Like ``foreach_batch``, but for the updated rows of a streaming aggregation. Empty batches are skipped.

    Updates are materialized exactly once regardless of what ``handler`` does, because evaluating them commits the state.
    """

    def on_update(batch_df: DataFrame, write_id: WriteId) -> None:
        updates_df, metrics = measure(batch_df, rows=count("*"))
        if metrics["rows"]:
            handler(updates_df, write_id)

    return foreach_batch(df, on_update, checkpoint_path).outputMode("update")


def upsert_updates(
    df: DataFrame, table: KeyedTable, checkpoint_path: str
) -> DataStreamWriter:
    """Return a sink that keeps ``table`` in sync with a streaming aggregation. The upserts are idempotent."""
    table.create(df.schema)
    return foreach_update(
        df, lambda updates_df, _: table.upsert(updates_df, unique=True), checkpoint_path
    )


def run(
    *sinks: DataStreamWriter,
    every: str | None = None,
    starting: AbstractContextManager | None = None,
) -> None:
    """Run the streaming queries concurrently until all terminate. If one fails, the others are stopped.

    The ``starting`` context is active only during startup, when each query copies the session configuration.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries = []
    try:
        with starting or nullcontext():
            for sink in sinks:
                active_queries.append(sink.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
