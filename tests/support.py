"""Helpers for building small test inputs and comparing results."""

import itertools
import math
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyflow.sources.tables import SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def create_arrow_table(schema, rows):
    """Build an Arrow table from ``rows``: tuples in column order, or dicts whose missing columns become null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in (column.split() for column in schema.split(","))
        ]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def append_table_file(data_dir, table_name, rows):
    """Append a Parquet file to ``table_name``, simulating a new file arriving at a streaming source."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def split_into_chunks(rows, num_chunks):
    chunk_size = math.ceil(len(rows) / num_chunks)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def collect_multiset(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert ``df`` and the SQL result have the same columns, types and rows, ignoring row order and float error."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_table_rows(actual), _sorted_table_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_within_binomial_bounds(count, trials, probability):
    """Assert ``count`` is within six standard deviations, plus 3, of the binomial mean."""
    assert (
        abs(count - trials * probability)
        <= 6 * math.sqrt(trials * probability * (1 - probability)) + 3
    )


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@contextmanager
def tasks_per_stage(spark):
    """Yield a list that is populated on exit with the completed task count of each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    task_counts = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield task_counts
    jvm_context.listenerBus().waitUntilEmpty()
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, jvm_context.dagScheduler().nextStageId()),
    )
    task_counts.extend(
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    )


@contextmanager
def stopped_at(owner, method, call=1, completed=False):
    """Simulate a crash on invocation number ``call`` of ``method`` and assert that the block fails with it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if completed:
            original(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def _sorted_table_rows(table):
    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
