"""Parquet tables with atomic commits, for sinks that must tolerate restarts and replays.

Each write goes to a new directory (a part) under ``data``. It becomes visible once a commit file under
``commits`` references that part, so readers never see a partial write. Files are never modified or
deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tallyflow.operators.dedup import last_per_key
from tallyflow.sources.files import Folder
from tallyflow.workspace import checkpoint, attach_observation

# Delta part thresholds for a keyed table: never auto-compact below the minimum, always compact at the maximum.
_MIN_PENDING_PARTS, _MAX_PENDING_PARTS = 3, 16
# An append table compacts its latest parts once there are this many and they total this many times the first one's rows.
_PARTS_PER_MERGE = 8


class WriteId(NamedTuple):
    """Idempotency key for a write: a ``source`` and a ``position`` that increases with each of its writes."""

    source: str
    position: int = 0


@dataclass(frozen=True)
class _Commit:
    """A table version: its parts with their row counts, oldest first, and each source's last committed position."""

    number: int
    schema: dict
    parts: dict[str, int]
    steps: dict[str, int]


class _TransactionalTable:
    """Base class implementing the commit protocol for ``AppendTable`` and ``KeyedTable``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = Folder(spark, f"{self.path}/commits")
        self._known: _Commit | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._latest() is not None

    def create(self, df_or_schema: DataFrame | StructType | str) -> None:
        """Create the table from a DataFrame, or an empty table from a schema. Does nothing if it already exists."""
        if self.exists():
            return
        if isinstance(df_or_schema, DataFrame):
            self._commit(None, df_or_schema.schema, self._write_part(df_or_schema))
        else:
            self._commit(
                None,
                (
                    StructType.fromDDL(df_or_schema)
                    if isinstance(df_or_schema, str)
                    else df_or_schema
                ),
                {},
            )

    def row_bound(self) -> int:
        """Return an upper bound on the row count from commit metadata, without scanning the table."""
        commit = self._latest()
        return sum(commit.parts.values()) if commit else 0

    def has_applied(self, write_id: WriteId | None) -> bool:
        """Return whether ``write_id`` has already been committed."""
        return (
            write_id is not None
            and write_id.position < self.next_step(write_id.source).position
        )

    def next_step(self, source: str) -> WriteId:
        """Return the next uncommitted write id for ``source``."""
        commit = self._latest()
        return WriteId(source, commit.steps.get(source, -1) + 1 if commit else 0)

    def applied_sources(self) -> list[str]:
        """Return the sources that have at least one committed write."""
        commit = self._latest()
        return list(commit.steps) if commit else []

    def _latest(self) -> _Commit | None:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""
        version = self._known.number if self._known else -1
        stride = 1
        while stride:
            if self._commits.exists(f"{version + stride}.json"):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version >= 0 and (self._known is None or version > self._known.number):
            self._known = _Commit(
                **json.loads(self._commits.read_text(f"{version}.json"))
            )
        return self._known

    def _existing(self) -> _Commit:
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return commit

    def _read_parts(self, commit: _Commit, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(*(f"{self.path}/data/{part}" for part in parts))

    def _write_part(self, df: DataFrame) -> dict[str, int]:
        """Write an uncommitted part and return ``{name: row_count}``, or an empty dict if it has no rows."""
        part = uuid.uuid4().hex
        observed_df, observation = attach_observation(df, rows=count("*"))
        observed_df.write.parquet(f"{self.path}/data/{part}")
        row_count = observation.get["rows"]
        return {part: row_count} if row_count else {}

    def _commit(
        self,
        prev_commit: _Commit | None,
        schema: StructType,
        parts: dict[str, int],
        write_id: WriteId | None = None,
    ) -> None:
        positions = dict(prev_commit.steps) if prev_commit else {}
        if write_id:
            positions[write_id.source] = write_id.position
        if prev_commit:
            schema = _merge_schemas(StructType.fromJson(prev_commit.schema), schema)
        commit = _Commit(
            prev_commit.number + 1 if prev_commit else 0,
            schema.jsonValue(),
            parts,
            positions,
        )
        self._commits.write_new_text(
            f"{commit.number}.json", json.dumps(asdict(commit))
        )
        self._known = commit


class AppendTable(_TransactionalTable):
    """A table with no primary key. Small parts are compacted, so the part count grows only logarithmically."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._existing()
        return self._read_parts(commit, list(commit.parts))

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Append ``df`` unless ``write_id`` is already committed. Creates the table if it does not exist."""
        if self.has_applied(write_id):
            return
        prev_commit = self._latest()
        self._commit(
            prev_commit,
            df.schema,
            {
                **(self._tidied(prev_commit) if prev_commit else {}),
                **self._write_part(df),
            },
            write_id,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``. Creates the table if it does not exist."""
        prev_commit = self._latest()
        empty_commit = prev_commit and _Commit(
            prev_commit.number, StructType().jsonValue(), {}, prev_commit.steps
        )
        self._commit(empty_commit, df.schema, self._write_part(df))

    def _tidied(self, commit: _Commit) -> dict[str, int]:
        names = list(commit.parts)
        row_counts = list(commit.parts.values())
        for start in range(len(names) - _PARTS_PER_MERGE + 1):
            if row_counts[start] * _PARTS_PER_MERGE <= sum(row_counts[start:]):
                return dict(zip(names[:start], row_counts)) | self._write_part(
                    self._read_parts(commit, names[start:])
                )
        return commit.parts


def store_result(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = AppendTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


class KeyedTable(_TransactionalTable):
    """A merge-on-read table with one row per key, where an upsert inserts or fully replaces a row.

    Each batch is stored as a delta part, so an upsert writes only its own rows. Reads merge the deltas
    with the base, and once several deltas total half its size they are compacted into a new base.

    With ``sequence_by``, an upsert never replaces a row with a higher sequence value, so batches can
    arrive out of order. Null keys are rejected unless ``nullable_keys`` allows null as a regular key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence_by: Sequence[str] = (),
        nullable_keys: bool = False,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.sequence_by = list(sequence_by)
        self.nullable_keys = nullable_keys

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._snapshot(self._existing())

    def upsert(
        self,
        df: DataFrame,
        write_id: WriteId | None = None,
        unique: bool = False,
        newest: bool = False,
    ) -> None:
        """Upsert ``df`` unless ``write_id`` is already committed. Creates the table if it does not exist.

        Columns missing from ``df`` become null and new columns are added. Rows are deduplicated to the latest
        per key by ``sequence_by``; without it, duplicate keys are an error. Null keys require ``nullable_keys``.
        Set ``unique`` if keys are guaranteed unique, to avoid a shuffle. Set ``newest`` if no stored row is
        newer than any row in ``df``, to avoid reading the stored keys.
        """
        if self.has_applied(write_id):
            return
        if self._needs_compacting():
            self.compact()
        prev_commit = self._latest()
        parts = prev_commit.parts if prev_commit else {}
        if unique:
            updates_df = df.withColumn("_puts", lit(1))
        else:
            updates_df = last_per_key(
                df, self.keys, self.sequence_by or self.keys, _puts=count("*")
            )
        if parts and self.sequence_by and not newest:
            updates_df = self._without_outdated(updates_df, self._snapshot(prev_commit))
        self._commit(
            prev_commit,
            df.schema,
            {**parts, **self._write_checked(updates_df)},
            write_id,
        )

    def compact(self) -> None:
        """Merge the base and all delta parts into a new base without changing the table's contents."""
        prev_commit = self._existing()
        merged_df = self._snapshot(prev_commit)
        self._commit(prev_commit, merged_df.schema, self._write_part(merged_df))

    def accumulate(
        self,
        totals: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        write_id: WriteId,
    ) -> None:
        """Merge ``totals``, which has one row per key, into the stored aggregates exactly once.

        ``agg_funcs`` maps each non-key column to its aggregate function, such as ``F.sum``. Only the
        keys in ``totals`` are written.
        """
        if self.has_applied(write_id):
            return
        if self.row_bound():
            totals = checkpoint(totals)
            combined_df = self._match(self.read(), totals, "left_semi").unionByName(
                totals
            )
            totals = combined_df.groupBy(*self.keys).agg(
                *(func(name).alias(name) for name, func in agg_funcs.items())
            )
        self.upsert(totals, write_id, unique=True)

    def _snapshot(self, commit: _Commit) -> DataFrame:
        parts = list(commit.parts)
        base_df = self._read_parts(commit, parts[:1])
        deltas = [self._read_parts(commit, [part]) for part in parts[1:]]
        if len(deltas) > 1:
            indexed_deltas = (
                delta.withColumn("_layer", lit(index))
                for index, delta in enumerate(deltas)
            )
            deltas = [
                last_per_key(
                    reduce(DataFrame.union, indexed_deltas), self.keys, ["_layer"]
                ).drop("_layer")
            ]
        return self._overlay(base_df, deltas[0]) if deltas else base_df

    def _overlay(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return self._match(existing_df, updates_df, "left_anti").unionByName(
            updates_df, allowMissingColumns=True
        )

    def _without_outdated(
        self, updates_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        if not set(self.sequence_by) <= set(existing_df.columns):
            return updates_df
        update_seq, existing_seq = (
            struct(*(f"{side}.{name}" for name in self.sequence_by))
            for side in ("l", "r")
        )
        return self._match(
            updates_df, existing_df, "left_anti", existing_seq > update_seq
        )

    def _match(
        self, left: DataFrame, right: DataFrame, join_type: str, *conditions: Column
    ) -> DataFrame:
        key_conditions = [
            col(f"l.{key}").eqNullSafe(col(f"r.{key}")) for key in self.keys
        ]
        return left.alias("l").join(
            right.alias("r"), [*key_conditions, *conditions], join_type
        )

    def _write_checked(self, updates_df: DataFrame) -> dict[str, int]:
        has_null_key = array_contains(array(*map(isnull, self.keys)), True)
        observed_df, violations = attach_observation(
            updates_df,
            null=count_if(has_null_key),
            repeated=expr("count_if(_puts > 1)"),
        )
        part = self._write_part(observed_df.drop("_puts"))
        if violations.get["null"] and not self.nullable_keys:
            raise ValueError(
                f"A put into {self.path} has a null in its key {self.keys}"
            )
        if violations.get["repeated"] and not self.sequence_by:
            raise ValueError(
                f"{violations.get['repeated']} keys are put into {self.path} more than once"
            )
        return part

    def _needs_compacting(self) -> bool:
        commit = self._latest()
        if commit is None or len(commit.parts) <= _MIN_PENDING_PARTS:
            return False
        base_size, *delta_sizes = commit.parts.values()
        return (
            len(delta_sizes) >= _MAX_PENDING_PARTS or 2 * sum(delta_sizes) >= base_size
        )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raises ``TypeError`` if a column's type changes."""
    existing_types = {field.name: field.dataType.simpleString() for field in existing}
    for field in incoming:
        if existing_types.get(field.name) not in (None, field.dataType.simpleString()):
            raise TypeError(
                f"Column {field.name} is stored as {existing_types[field.name]}"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing_types)]
    )
