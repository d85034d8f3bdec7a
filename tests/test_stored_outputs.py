"""Test the tables and files that batch queries write in addition to the rows they return."""

from collections import Counter
from unittest import mock

import pytest

from tallyflow.plans.delivery.publishing import publish_daily_reports
from tallyflow.plans.inbox.open_schema import SchemalessStore, open_schema_report_load
from tallyflow.plans.inbox.sql import OPEN_SCHEMA_REPORT_LOAD
from tallyflow.plans.inbox.validation import inbound_file_validation
from tallyflow.plans.records import sql
from tallyflow.plans.records.archive import (
    archive_records,
    read_archive,
    records_csv_overwrite,
)
from tallyflow.plans.records.increments import (
    DailyCounts,
    PersonRegistry,
    incremental_report_merge,
    person_upsert,
    filter_recent_records,
)
from tallyflow.plans.records.quality import record_validation
from tallyflow.plans.records.views import read_records
from tallyflow.plans.reports.pivots import discovered_category_pivot
from tallyflow.plans.store.history import (
    read_markers_and_puts,
    store_history,
    store_load_changes,
)
from tallyflow.plans.store.sql import STORE_LOAD_CHANGES
from tallyflow.session import overridden
from tallyflow.sources.files import Folder
from tallyflow.sources.stored_table import AppendTable
from tallyflow.sources.tables import read_table
from tests.awkward_tables import BASE_TIME, EDGE_CASE_STRINGS, MICROSECOND
from tests.support import (
    NO_PARTITION_COALESCING,
    assert_matches_sql,
    collect_multiset,
    capture_plan,
    stopped_at,
    read_table_rows,
    tasks_per_stage,
    write_tables,
)


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_person_registry_recovers_from_failure_and_quarantines_missing_keys_once(
    spark, awkward_dir, tmp_path
):
    with stopped_at(Folder, "write_new_text", call=5):
        person_upsert(spark, awkward_dir, str(tmp_path))
    registry = PersonRegistry(spark, str(tmp_path))
    assert {
        row.arrived_at.strftime("%Y-%m") for row in registry.people.read().collect()
    } == {"2023-12"}
    assert_matches_sql(
        person_upsert(spark, awkward_dir, str(tmp_path)), awkward_dir, sql.PERSON_UPSERT
    )
    missing_key_sql = "SELECT * FROM person_records WHERE (country <> '' AND user_name <> '') IS NOT TRUE"
    assert_matches_sql(registry.quarantine.read(), awkward_dir, missing_key_sql)
    registry.add(read_records(spark, awkward_dir))
    assert_matches_sql(registry.people.read(), awkward_dir, sql.PERSON_UPSERT)


def test_incremental_merge_does_not_double_count_on_retry(spark, awkward_dir, tmp_path):
    with stopped_at(Folder, "write_new_text", call=4):
        incremental_report_merge(spark, awkward_dir, str(tmp_path))
    counts_df = incremental_report_merge(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(counts_df, awkward_dir, sql.INCREMENTAL_REPORT_MERGE)


def test_catch_up_resumes_mid_month_or_within_tied_timestamps_without_data_loss(
    spark, awkward_dir, tmp_path, capsys
):
    records_df = read_records(spark, awkward_dir)
    cutoff = "TIMESTAMP_NTZ '2024-03-10 02:30:00'"
    registry = PersonRegistry(spark, f"{tmp_path}/register")
    counts = DailyCounts(spark, f"{tmp_path}/counts")
    for predicate in (
        "arrived_at < '2024-03-10'",
        f"(arrived_at, record_id) < ({cutoff}, 0L)",
        "true",
    ):
        registry.catch_up(records_df.filter(predicate))
        counts.catch_up(records_df.filter(predicate))
    assert_matches_sql(registry.people.read(), awkward_dir, sql.PERSON_UPSERT)
    assert_matches_sql(counts.table.read(), awkward_dir, sql.INCREMENTAL_REPORT_MERGE)
    assert collect_multiset(registry.quarantine.read()) == collect_multiset(
        records_df.filter("(country <> '' AND user_name <> '') IS NOT TRUE")
    )
    assert "GreaterThanOrEqual(arrived_at" in capture_plan(
        filter_recent_records(records_df, counts.table), capsys
    )


def test_rerunning_date_overwrites_only_its_partition(spark, awkward_dir, tmp_path):
    records_df = read_records(spark, awkward_dir)
    archive_records(records_df, str(tmp_path))
    mtimes_before = get_part_file_mtimes(tmp_path)
    archive_records(
        records_df.filter("to_date(arrived_at) = '2024-03-10'").limit(1), str(tmp_path)
    )
    assert {
        path.parent.name
        for path, _ in mtimes_before.items() ^ get_part_file_mtimes(tmp_path).items()
    } == {"asof_date=20240310"}
    assert (
        read_archive(spark, str(tmp_path)).filter("asof_date = '20240310'").count() == 1
    )


def test_republishing_daily_reports_does_not_rewrite_files(
    spark, awkward_dir, tmp_path
):
    published = collect_multiset(
        publish_daily_reports(spark, awkward_dir, str(tmp_path))
    )
    mtimes_before = get_part_file_mtimes(tmp_path)
    assert (
        collect_multiset(publish_daily_reports(spark, awkward_dir, str(tmp_path)))
        == published
    )
    assert get_part_file_mtimes(tmp_path) == mtimes_before


def test_validation_casts_valid_records_and_quarantines_invalid_records_unchanged(
    spark, awkward_dir, tmp_path
):
    with stopped_at(Folder, "write_new_text", call=2):
        record_validation(spark, awkward_dir, str(tmp_path))
    record_validation(spark, awkward_dir, str(tmp_path))
    validated_sql = f"(SELECT DISTINCT * FROM person_records) JOIN ({sql.RECORD_VALIDATION}) USING (record_id)"
    cast_clause = "REPLACE (age::INT AS age, med_count::INT AS med_count)"
    expected = {
        "valid": f"SELECT * EXCLUDE (valid, faults) {cast_clause} FROM {validated_sql} WHERE valid",
        "quarantine": f"SELECT * EXCLUDE (valid) FROM {validated_sql} WHERE NOT valid",
    }
    for table_name, statement in expected.items():
        df = AppendTable(spark, str(tmp_path / table_name)).read()
        assert not df.isEmpty()
        assert_matches_sql(df, awkward_dir, statement)


def test_invalid_lines_are_quarantined_with_line_number_and_reason(
    spark, awkward_dir, tmp_path
):
    files = inbound_file_validation(spark, awkward_dir, str(tmp_path / "bad")).collect()
    quarantined = AppendTable(spark, str(tmp_path / "bad")).read().collect()
    reasons = ("malformed", "ragged")
    reported_counts = {
        (file.file_id, reason): file[f"{reason}_lines"] or 0
        for file in files
        for reason in reasons
    }
    assert Counter((line.file_id, line.reason) for line in quarantined) == Counter(
        reported_counts
    )
    source_lines = {
        tuple(line.values()) for line in read_table_rows(awkward_dir, "inbound_lines")
    }
    assert (
        quarantined
        and {(line.file_id, line.line_no, line.line_text) for line in quarantined}
        <= source_lines
    )


def test_report_load_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    files_df, lines_df = (
        read_table(spark, awkward_dir, name)
        for name in ("inbound_files", "inbound_lines")
    )
    store = SchemalessStore(spark, str(tmp_path))
    for predicate in ("arrived_at >= '2024-03-10'", "arrived_at < '2024-03-10'"):
        store.load(files_df.filter(predicate), lines_df)
    assert_matches_sql(store.attributes(), awkward_dir, OPEN_SCHEMA_REPORT_LOAD)
    assert_matches_sql(
        open_schema_report_load(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        OPEN_SCHEMA_REPORT_LOAD,
    )
    assert Counter(row.reason for row in store.failed_files.read().collect()) == {
        "missing_key": 3,
        "missing_column": 3,
    }


def test_pivot_has_column_for_each_mapped_category(spark, awkward_dir, tmp_path):
    discovered_category_pivot(spark, awkward_dir, str(tmp_path))
    pivot_rows, column_mapping = (
        AppendTable(spark, str(tmp_path / name)).read().collect()
        for name in ("wide", "legend")
    )
    cells = {
        (row.country, entry.category): row[entry.column_name] or 0
        for row in pivot_rows
        for entry in column_mapping
    }
    assert Counter(cells) == Counter(
        (row["country"], row["med"])
        for row in read_table_rows(awkward_dir, "person_records")
    )
    assert len(cells) == len(pivot_rows) * len(column_mapping)


def test_batch_with_many_markers_creates_one_version_even_on_rerun(spark, tmp_path):
    markers = [(i, 1, BASE_TIME + i * MICROSECOND) for i in range(3_000)]
    data_dir = write_tables(
        tmp_path,
        ready_markers=markers,
        report_lines=[(1, 1, "N", "Alba"), (1, 2, None, "Brill")],
    )
    for _ in range(2):
        versions_df = store_history(spark, data_dir, f"{tmp_path}/history").select(
            "country", "version_no", "valid_from"
        )
        assert sorted(versions_df.collect()) == [
            ("Alba", 1, BASE_TIME),
            ("Brill", 1, BASE_TIME),
        ]


@pytest.mark.parametrize(
    "settings", [{}, NO_PARTITION_COALESCING], ids=["one slice", "many slices"]
)
def test_consecutive_batch_reloads_are_audited_without_joining_their_lines(
    spark, tmp_path, settings
):
    countries_by_batch = {1: ["Alba", "Brill", "Alba"], 2: ["Alba"], 3: ["Brill", None]}
    lines = [
        {
            "batch_id": batch_id,
            "line_no": line_no,
            "country": country,
            "dead": batch_id,
            "published_at": BASE_TIME,
        }
        for batch_id, countries in countries_by_batch.items()
        for line_no, country in enumerate(countries, 1)
    ]
    marker_batch_ids = [1] * 100 + [3, 4] + [1] * 100 + [2] * 50 + [1] * 50
    markers = [
        (i, batch_id, BASE_TIME + i * MICROSECOND)
        for i, batch_id in enumerate(marker_batch_ids)
    ]
    data_dir = write_tables(tmp_path, report_lines=lines, ready_markers=markers)
    with overridden(spark, settings):
        assert read_markers_and_puts(spark, data_dir)[1].count() == 2 + 1 + 2
        assert_matches_sql(
            store_load_changes(spark, data_dir), data_dir, STORE_LOAD_CHANGES
        )


def test_overwritten_export_has_size_limited_files_with_headers_and_no_stale_rows(
    spark, tmp_path
):
    records = [
        {
            "record_id": i,
            "continent": ["North", "", None][i % 3],
            "arrived_at": BASE_TIME + i * MICROSECOND,
            "remark": text,
        }
        for i, text in enumerate(EDGE_CASE_STRINGS * 90)
    ]
    data_dir = write_tables(tmp_path / "tables", person_records=records)
    export_dir = tmp_path / "export"
    with mock.patch(
        "tallyflow.plans.records.archive.fresh_folder", return_value=str(export_dir)
    ):
        with mock.patch("tallyflow.sources.csv_files._BYTES_PER_FILE", 5_000):
            assert_matches_sql(
                records_csv_overwrite(spark, data_dir),
                data_dir,
                sql.RECORDS_CSV_OVERWRITE,
            )
    file_contents = [file.read_bytes() for file in export_dir.glob("*.csv")]
    assert max(map(len, file_contents)) <= 5_000
    assert all(content.startswith(b"record_id,continent,") for content in file_contents)


def test_consecutive_long_remarks_are_spread_across_export_files(spark, tmp_path):
    remarks = [None] * 9_000 + ['a "b",\n' + "x" * 5_000] * 1_000 + ["NA"] * 20_000
    records = [
        {
            "record_id": i,
            "continent": "North" if i % 9 else "",
            "arrived_at": BASE_TIME,
            "remark": text,
        }
        for i, text in enumerate(remarks)
    ]
    data_dir = write_tables(tmp_path / "tables", person_records=records)
    export_dir = tmp_path / "export"
    with mock.patch(
        "tallyflow.plans.records.archive.fresh_folder", return_value=str(export_dir)
    ):
        with mock.patch("tallyflow.sources.csv_files._BYTES_PER_FILE", 500_000):
            assert_matches_sql(
                records_csv_overwrite(spark, data_dir),
                data_dir,
                sql.RECORDS_CSV_OVERWRITE,
            )
    assert max(file.stat().st_size for file in export_dir.glob("*.csv")) <= 500_000


def test_both_export_sizes_are_computed_in_single_scan(spark, tmp_path):
    records = [
        {
            "record_id": i,
            "continent": ["North", "", None][i % 3],
            "arrived_at": BASE_TIME,
        }
        for i in range(9_000)
    ]
    data_dir = write_tables(tmp_path, person_records=records)
    with overridden(
        spark, {"spark.sql.files.maxPartitionBytes": 2_000}
    ), tasks_per_stage(spark) as task_counts:
        num_partitions = read_records(spark, data_dir).rdd.getNumPartitions()
        exported_df = records_csv_overwrite(spark, data_dir)
    assert task_counts.count(num_partitions) == 3
    assert_matches_sql(exported_df, data_dir, sql.RECORDS_CSV_OVERWRITE)


@pytest.mark.parametrize("continents", [[], [None, ""], ["North", None, "", " "]])
def test_export_preserves_duplicates_and_null_ids_and_allows_empty_overwrite(
    spark, tmp_path, continents
):
    records = [
        {"record_id": record_id, "continent": continent}
        for record_id in (1, 1, None)
        for continent in continents
    ]
    data_dir = write_tables(tmp_path, person_records=records)
    assert_matches_sql(
        records_csv_overwrite(spark, data_dir), data_dir, sql.RECORDS_CSV_OVERWRITE
    )


def test_overwrite_splits_files_by_size_of_new_rows(spark, tmp_path):
    records = [
        {"record_id": 1, "continent": "North", "remark": "x" * 2_000},
        *[{"record_id": 2}] * 19,
    ] * 100
    data_dir = write_tables(tmp_path / "tables", person_records=records)
    export_dir = tmp_path / "export"
    with mock.patch(
        "tallyflow.plans.records.archive.fresh_folder", return_value=str(export_dir)
    ):
        with mock.patch("tallyflow.sources.csv_files._BYTES_PER_FILE", 20_000):
            assert_matches_sql(
                records_csv_overwrite(spark, data_dir),
                data_dir,
                sql.RECORDS_CSV_OVERWRITE,
            )
    assert max(file.stat().st_size for file in export_dir.glob("*.csv")) <= 20_000
