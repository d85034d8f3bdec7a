"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from tallyflow.plans.reports import estimates
from tallyflow.plans.sql import COUNT_AGGREGATES
from tallyflow.vocabulary import REPORT_COUNTS
from tests.awkward_tables import BASE_TIME
from tests.support import (
    collect_multiset,
    append_table_file,
    split_into_chunks,
    run_sql,
    read_table_rows,
)

DATASET_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def crowded_records():
    """Return records with more distinct names than any sketch stores exactly, a few near the frequency thresholds."""
    names = (
        [f"rare {i}" for i in range(79_501)]
        + ["hot"] * 20_000
        + ["in"] * 200
        + ["out"] * 99
        + [""] * 200
    )
    common_fields = {"country": "Alba", "arrived_at": BASE_TIME}
    return [
        {"record_id": record_id, "user_name": name, **common_fields}
        for record_id, name in enumerate(names)
    ]


@pytest.fixture(scope="module")
def crowded_dir(crowded_records, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("crowded")
    for file_index in range(4):
        append_table_file(data_dir, "person_records", crowded_records[file_index::4])
    return str(data_dir)


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_sampled_report_approximates_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates_by_country = {
        row.country: row
        for row in estimates.sampled_report_estimate(spark, data_dir).collect()
    }
    for exact in run_sql(
        data_dir,
        f"SELECT country, count(*) AS n, {COUNT_AGGREGATES} FROM person_records GROUP BY 1",
    ).to_pylist():
        row = estimates_by_country.pop(exact["country"], None)
        assert row or exact["n"] < 100
        if row:
            assert all(
                abs(row[column] - exact[column]) <= 15 + 12 * math.sqrt(exact[column])
                for column in REPORT_COUNTS
            )
            assert row.not_vaccinated + row.vaccinated == 5 * row.sampled_rows
            assert row.standard_error == pytest.approx(math.sqrt(20 * row.sampled_rows))
    assert not estimates_by_country


@pytest.mark.parametrize("tables", [*DATASET_FIXTURES, "crowded_dir"])
def test_distinct_name_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    names_by_area = {("world", None): []}
    for row in read_table_rows(data_dir, "person_records"):
        for area in (
            ("country", row["country"]),
            ("continent", row["continent"]),
            ("world", None),
        ):
            names_by_area.setdefault(area, []).append(row["user_name"])
    actual = estimates.approx_distinct_names(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*area, len(names)) for area, names in names_by_area.items()
    )
    for row in actual:
        assert row.distinct_names == pytest.approx(
            len(set(names_by_area[row[:2]]) - {None}), rel=0.05
        )


def test_duplicate_rows_do_not_change_distinct_name_counts(
    spark, crowded_records, crowded_dir, tmp_path
):
    for chunk in split_into_chunks(crowded_records[::-1] * 2, 3):
        append_table_file(tmp_path, "person_records", chunk)
    baseline_df, duplicated_df = (
        estimates.approx_distinct_names(spark, str(data_dir))
        for data_dir in (crowded_dir, tmp_path)
    )
    assert collect_multiset(baseline_df.drop("records")) == collect_multiset(
        duplicated_df.drop("records")
    )


@pytest.mark.parametrize("tables", [*DATASET_FIXTURES, "crowded_dir"])
def test_reports_frequent_names_and_excludes_rare_names(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = Counter(
        row["user_name"]
        for row in read_table_rows(data_dir, "person_records")
        if row["user_name"] is not None
    )
    total = exact_counts.total()
    actual = estimates.approx_frequent_names(spark, data_dir).collect()
    assert {name for name, count in exact_counts.items() if count >= 0.002 * total} <= {
        row.user_name for row in actual
    }
    for name, estimated_rows, named_rows in actual:
        assert (
            exact_counts[name]
            >= 0.001 * total
            >= abs(estimated_rows - exact_counts[name])
        )
        assert named_rows == total


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_delay_quantiles_are_within_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    delays_by_country = {}
    for row in read_table_rows(data_dir, "person_records"):
        if row["recorded_at"] and row["recorded_at"] <= row["arrived_at"]:
            seconds = (row["arrived_at"] - row["recorded_at"]) // timedelta(seconds=1)
            delays_by_country.setdefault(row["country"], []).append(seconds)
    actual = estimates.approx_arrival_delays(spark, data_dir).collect()
    assert {row.country: row.records for row in actual} == {
        country: len(delays) for country, delays in delays_by_country.items()
    }
    for row in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert (
                sum(delay < estimate for delay in delays_by_country[row.country])
                <= (quantile + 0.005) * row.records
            )
            assert (
                sum(delay <= estimate for delay in delays_by_country[row.country])
                >= (quantile - 0.005) * row.records
            )
