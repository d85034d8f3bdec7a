"""Format conversations for training with a loss mask, escaping content to prevent turn injection.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by turn
number (nulls last), then role and text. Duplicate rows are kept as separate turns. A null role or text is
treated as empty, and all rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit

from tallyflow.llm.batches import iter_rows, map_to_rows
from tallyflow.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate, Turn
from tallyflow.llm.text import sanitize_text
from tallyflow.operators.lookup import Lookup

_LAST_SEGMENT = 2**63 - 1
_CHARS_PER_TURN = 32
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_escaped": pa.int64(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormatter:
    """Renders conversations with ``template``, producing one row per conversation unless it is very long.

    Conversations are split into segments of ``segment_turns`` turn numbers, which can be formatted in
    parallel. A segment starts a new part after ``part_chars`` characters. Turns are never split or dropped.
    """

    template: ChatTemplate = INSTRUCTION_TEMPLATE
    segment_turns: int = 256
    part_chars: int = 2**22

    def format(self, turns_df: DataFrame) -> DataFrame:
        """Return ``conv_id``, ``segment``, ``part``, ``text``, ``loss_spans`` (in code points) and ``n_escaped``."""
        return self._formatted(self._segmented(turns_df))

    def audit(self, turns_df: DataFrame) -> DataFrame:
        """Format each conversation, then parse the result and compute counts and checksums.

        ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
        and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so a
        multi-segment conversation is streamed through a single task, one part at a time.
        """
        df = self._segmented(turns_df)
        flags_df = df.groupBy("conv_id").agg(
            (F.min("segment") < F.max("segment")).alias("is_long")
        )
        long_convs = Lookup(
            flags_df.filter("is_long").select("conv_id"), ["conv_id"], match_nulls=True
        )
        partitioned_df = self._formatted(long_convs.join(df, "left_semi")).repartition(
            "conv_id"
        )
        sorted_df = partitioned_df.sortWithinPartitions("conv_id", "segment", "part")
        return self._read_back(
            self._formatted(long_convs.join(df, "left_anti"))
        ).unionByName(self._read_back(sorted_df))

    def _segmented(self, turns_df: DataFrame) -> DataFrame:
        return turns_df.select(
            col("conv_id").cast("bigint"),
            coalesce(expr(f"turn div {self.segment_turns}"), lit(_LAST_SEGMENT)).alias(
                "segment"
            ),
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )

    def _formatted(self, segmented_df: DataFrame) -> DataFrame:
        def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
            for (conv_id, segment), group in groupby(
                iter_rows(batches, "text"), itemgetter("conv_id", "segment")
            ):
                for part, turns in enumerate(self._parts(group)):
                    rendered = self.template.render(turns)
                    yield {
                        "conv_id": conv_id,
                        "segment": segment,
                        "part": part,
                        **rendered._asdict(),
                    }

        partitioned_df = segmented_df.repartition("conv_id", "segment")
        sorted_df = partitioned_df.sortWithinPartitions(
            "conv_id", "segment", asc_nulls_last("turn"), "role", "text"
        )
        return map_to_rows(sorted_df, render_partition, _FORMATTED_SCHEMA, "text")

    def _parts(self, rows: Iterable[dict]) -> Iterator[list[Turn]]:
        turns, size = [], 0
        for row in rows:
            if size >= self.part_chars:
                yield turns
                turns, size = [], 0
            turns.append(Turn(row["role"], row["text"]))
            size += len(row["role"]) + len(row["text"]) + _CHARS_PER_TURN
        yield turns

    def _read_back(self, formatted_df: DataFrame) -> DataFrame:
        def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
            for conv_id, parts in groupby(
                iter_rows(batches, "text"), itemgetter("conv_id")
            ):
                yield dict(zip(_AUDIT_SCHEMA.names, (conv_id, *self._digests(parts))))

        return map_to_rows(formatted_df, audit_partition, _AUDIT_SCHEMA, "turns_sha256")

    def _digests(self, parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in self.template.parse(part["text"]):
                turns_digest.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = self.template.unescape(
                    part["text"][span["start"] : span["end"]]
                )
                loss_digest.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            n_turns,
            turns_digest.hexdigest(),
            loss_chars,
            loss_digest.hexdigest(),
            formatted_chars,
        )
