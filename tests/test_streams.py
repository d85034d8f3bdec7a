"""Streaming jobs produce the same tables regardless of how input is batched or where a run fails."""

import os
import random
from datetime import datetime, timedelta
from operator import itemgetter
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, substring_index

from tallyflow.cli import main
from tallyflow.plans.delivery.publishing import get_report_publication
from tallyflow.plans.population.people import synthetic_population
from tallyflow.plans.records.sql import RECORDS_CSV_ROUND_TRIP
from tallyflow.session import overridden
from tallyflow.sources.csv_files import write_csv
from tallyflow.sources.files import Folder
from tallyflow.sources.publication import Publication
from tallyflow.sources.stored_table import AppendTable
from tallyflow.sources.tables import SCHEMAS, stream_table, table_path
from tallyflow.streaming import runner, sql
from tallyflow.streaming.arrivals import ingest_arriving_names, stream_inputs_ready
from tallyflow.streaming.deliveries import InboxWatcher
from tallyflow.streaming.growth import stream_population_growth
from tallyflow.streaming.landing import ingest_files, ingest_records
from tallyflow.streaming.loader import MarkerLoader, marked_report_load
from tallyflow.streaming.overdue import OverdueBatchMonitor
from tallyflow.streaming.report_files import ReportFileLoader
from tallyflow.streaming.reports import (
    WeeklyStatus,
    stream_country_report,
    stream_weekly_status,
)
from tallyflow.streaming.runner import foreach_batch
from tallyflow.streaming.sightings import large_state_settings
from tests.awkward_tables import HOUR, BASE_TIME
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    collect_multiset,
    append_table_file,
    create_df,
    split_into_chunks,
    stopped_at,
    read_table_rows,
    tasks_per_stage,
    write_tables,
)


def shuffled(rows):
    return random.Random(1).sample(rows, len(rows))


def run_batches_with_failures(chunks, write_chunk, run_stream):
    """Write three chunks and run after each: successfully, failing before a commit, and failing just after one."""
    first, second, third = chunks
    write_chunk(first)
    run_stream()
    write_chunk(second)
    with stopped_at(Folder, "write_new_text"):
        run_stream()
    write_chunk(third)
    with stopped_at(Folder, "write_new_text", completed=True):
        run_stream()
    return run_stream()


def stream_table_with_failures(spark, source_dir, work_dir, query, streamed_table):
    for name in SCHEMAS.keys() - {streamed_table}:
        append_table_file(work_dir, name, read_table_rows(source_dir, name))
    return run_batches_with_failures(
        split_into_chunks(shuffled(read_table_rows(source_dir, streamed_table)), 3),
        lambda chunk: append_table_file(work_dir, streamed_table, chunk),
        lambda: query(spark, str(work_dir), str(work_dir / "job")),
    )


@pytest.mark.parametrize(
    ("query", "streamed", "expected"),
    [
        (marked_report_load, "ready_markers", sql.MARKED_REPORT_LOAD),
        (stream_inputs_ready, "inbound_files", sql.STREAM_INPUTS_READY),
        (ingest_arriving_names, "inbound_files", sql.INGEST_ARRIVING_NAMES),
        (stream_country_report, "person_records", sql.STREAM_COUNTRY_REPORT),
    ],
    ids=["loader", "ready runs", "names", "report"],
)
def test_output_is_independent_of_order_batching_and_failures(
    spark, awkward_dir, tmp_path, query, streamed, expected
):
    assert_matches_sql(
        stream_table_with_failures(spark, awkward_dir, tmp_path, query, streamed),
        awkward_dir,
        expected,
    )


def test_open_windows_survive_restarts_and_late_rows_are_quarantined(
    spark, awkward_dir, tmp_path
):
    windows_df = stream_table_with_failures(
        spark, awkward_dir, tmp_path, stream_weekly_status, "person_records"
    )
    assert_matches_sql(windows_df, awkward_dir, sql.STREAM_WEEKLY_STATUS)
    rejected_sql = "SELECT * FROM person_records WHERE (arrived_at - recorded_at BETWEEN '0s' AND '72h') IS NOT TRUE"
    assert_matches_sql(
        WeeklyStatus(spark, str(tmp_path / "job")).set_aside.read(),
        awkward_dir,
        rejected_sql,
    )


def test_incremental_population_matches_batch_result(spark, awkward_dir, tmp_path):
    streamed_df = stream_table_with_failures(
        spark, awkward_dir, tmp_path, stream_population_growth, "first_names"
    )
    assert collect_multiset(streamed_df.drop("gender")) == collect_multiset(
        synthetic_population(spark, awkward_dir).drop("gender")
    )
    name_gender_pairs = {
        (row["first_name"], row["gender"])
        for row in read_table_rows(awkward_dir, "first_names")
    }
    assert (
        set(collect_multiset(streamed_df.select("user_name", "gender")))
        <= name_gender_pairs
    )


@pytest.mark.parametrize("once_per_record", [True, False])
def test_incoming_files_are_ingested_exactly_once(
    spark, awkward_dir, tmp_path, once_per_record
):
    schema = SCHEMAS["person_records"]
    inbox = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    ingested_df = run_batches_with_failures(
        split_into_chunks(read_table_rows(awkward_dir, "person_records"), 3),
        lambda chunk: write_csv(
            create_df(spark, schema, chunk).coalesce(2), inbox, mode="append"
        ),
        lambda: (
            ingest_records(spark, inbox, job_dir)
            if once_per_record
            else ingest_files(spark, inbox, schema, job_dir)
        ),
    )
    assert_matches_sql(
        ingested_df,
        awkward_dir,
        f"SELECT {'DISTINCT' * once_per_record} * FROM ({RECORDS_CSV_ROUND_TRIP})",
    )


def test_invalid_names_files_and_bad_lines_are_quarantined(spark, tmp_path):
    append_table_file(
        tmp_path,
        "inbound_files",
        [(1, 9, "names.csv", BASE_TIME), (2, 9, "names.csv", BASE_TIME)],
    )
    # The malformed lines are synthetic test data.
    lines = ["Gender,Child's First Name", "", '"', "x", "F,Al"]
    append_table_file(
        tmp_path, "inbound_lines", [(1, *line) for line in enumerate(lines, 1)]
    )
    assert ingest_arriving_names(
        spark, str(tmp_path), str(tmp_path / "job")
    ).collect() == [(1, 9, 5, "F", "Al")]
    assert sorted(
        AppendTable(spark, f"{tmp_path}/job/quarantine").read().drop("run_id").collect()
    ) == [
        (1, 2, "blank", ""),
        (1, 3, "malformed", '"'),
        (1, 4, "ragged", "x"),
        (2, 1, "no_header", None),
    ]


def test_early_marker_stays_pending_until_its_data_arrives(spark, tmp_path):
    def run_loader():
        loader = MarkerLoader.of_uploads(
            spark, table_path(str(tmp_path), "report_lines"), str(tmp_path / "store")
        )
        loader.follow(stream_table(spark, str(tmp_path), "ready_markers"))
        pending_ids = sorted(row.marker_id for row in loader.pending().collect())
        return dict(loader.read().select("country", "batch_id").collect()), pending_ids

    append_table_file(
        tmp_path,
        "ready_markers",
        [(10, 1, BASE_TIME), (20, 2, BASE_TIME + HOUR), (30, 3, BASE_TIME + 2 * HOUR)],
    )
    append_table_file(
        tmp_path,
        "report_lines",
        [(2, 1, "North", "Alba"), (3, 1, "North", "Alba"), (3, 2, "North", "")],
    )
    assert run_loader() == ({"Alba": 2}, [10, 30])
    append_table_file(
        tmp_path, "report_lines", [(1, 1, "North", "Alba"), (1, 2, "North", "Brill")]
    )
    assert run_loader() == ({"Alba": 2, "Brill": 1}, [30])


def test_published_batches_use_own_headers_and_failed_batches_retry_only_when_changed(
    spark, tmp_path
):
    def write_batch(batch_id, text):
        (tmp_path / f"data/batch_id={batch_id}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"data/batch_id={batch_id}/report.csv").write_text(text)

    def run_loader():
        loader.follow(publication.marker_stream())
        stored_rows = sorted(
            loader.read().select("country", "affected", "dead", "batch_id").collect()
        )
        return stored_rows, sorted(row.batch_id for row in loader.pending().collect())

    # Batches 2 and 4 are intentionally corrupt, and batch 3 has no data.
    write_batch(1, "country,Other,Dead,Affected\nAlba,x,0,1\nAlba,x,2,5\n,x,9,9\n")
    write_batch(2, "country,Affected\nAlba,1\nBrill,five\n")
    write_batch(4, "a,b,c,d,e,f,g\nNorth,Alba,1,,,,\n")
    write_batch(5, "country,Dead\n")
    publication = get_report_publication(spark, str(tmp_path))
    publication.add_markers(
        create_df(
            spark,
            SCHEMAS["ready_markers"],
            [(batch_id, batch_id, BASE_TIME) for batch_id in range(1, 6)],
        )
    )
    loader = MarkerLoader.of_publication(publication, str(tmp_path / "store"))
    assert run_loader() == ([("Alba", 5, 2, 1)], [2, 3, 4])
    reasons = dict(loader.quarantine.read().select("batch_id", "reason").collect())
    assert reasons == {1: "missing_key", 2: "bad_value", 4: "missing_column"}
    with mock.patch.object(
        Publication,
        "records",
        side_effect=AssertionError("an unchanged batch was read"),
    ):
        run_loader()
    write_batch(2, "country,Affected\nBrill,5\n")
    assert run_loader() == ([("Alba", 5, 2, 1), ("Brill", 5, None, 2)], [3, 4])


def test_external_report_files_load_once_by_column_name_and_are_logged(spark, tmp_path):
    # The malformed lines and the header without a country column are synthetic test data.
    files = {
        1: 'Dead,x,country,Dead\n1,a,Alba,2\nmany,,NA,\n3,b,,4\n"cut',
        2: "country\r\nAlba\r\n",
        3: "land\nAlba",
    }
    for batch_id, text in files.items():
        (tmp_path / f"reports/batch_id={batch_id}").mkdir(parents=True)
        (tmp_path / f"reports/batch_id={batch_id}/report.csv").write_text(text)
    paths = [str(tmp_path / name) for name in ("reports", "markers", "store")]
    loader = ReportFileLoader(spark, *paths)
    loader.publication.add_markers(
        create_df(
            spark,
            SCHEMAS["ready_markers"],
            [(file_id, file_id, BASE_TIME) for file_id in files],
        )
    )
    main(["load-files", *paths])
    assert sorted(
        loader.catch_up()
        .select("file_id", "country", "dead", "extras", "stored")
        .collect()
    ) == [
        (1, "Alba", 1, "x=a;Dead=2", False),
        (1, "NA", None, None, True),
        (2, "Alba", None, None, True),
    ]
    reasons = sorted(row.reason for row in loader.quarantine.read().collect())
    assert (reasons, loader.pending().first().batch_id) == (
        ["malformed", "missing_column", "missing_key"],
        3,
    )


def test_bad_values_lines_and_files_do_not_fail_ingestion(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    header = ",".join(
        column.split()[0] for column in SCHEMAS["person_records"].split(",")
    )
    inbox.mkdir()
    # These files are intentionally corrupt.
    (inbox / "1.csv").write_text(
        f'{header}\n1,,,,,,,,,never,,\nx,,,,,,,,,,,\n2,"stray,,,,,,,,,,\n3,,,,,,,,,,,\n'
    )
    (inbox / "2.csv").write_text("other,columns\n4,5\n")
    main(["land", str(inbox), job_dir])
    (inbox / "3.csv").write_text(f"{header}\n3,,,,,,,,,,,\n6,,,,,,,,,,,\n")
    assert sorted(
        row.record_id for row in ingest_records(spark, str(inbox), job_dir).collect()
    ) == [1, 3, 6]
    reasons = sorted(
        row.reason
        for row in AppendTable(spark, f"{job_dir}/quarantine").read().collect()
    )
    assert reasons == ["bad_value", "malformed", "missing_column", "missing_key"]


def test_ingestion_scan_count_is_bounded_for_valid_file(spark, tmp_path):
    remarks = ['one\n"two"\nthree', *[None] * 99] * 20
    records = [
        {"record_id": i, "arrived_at": BASE_TIME, "remark": text}
        for i, text in enumerate(remarks)
    ]
    source_df = create_df(spark, SCHEMAS["person_records"], records)
    inbox = str(tmp_path / "inbox")
    write_csv(source_df.coalesce(1), inbox)
    with overridden(
        spark, {"spark.sql.files.maxPartitionBytes": 4_096}
    ), tasks_per_stage(spark) as task_counts:
        num_partitions = spark.read.text(inbox).rdd.getNumPartitions()
        ingested_df = ingest_records(spark, inbox, str(tmp_path / "job"))
    assert 0 < sum(num_tasks >= num_partitions for num_tasks in task_counts) <= 7
    assert collect_multiset(ingested_df) == collect_multiset(source_df)


@pytest.mark.parametrize(
    "settings", [{}, {"spark.sql.files.maxPartitionBytes": 64, **NO_BROADCAST}]
)
def test_multiline_and_edge_case_records_are_ingested_or_quarantined_with_raw_text(
    spark, tmp_path, settings
):
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    commas = "," * 11
    header = ",".join(
        column.split()[0] for column in SCHEMAS["person_records"].split(",")
    )
    # The missing keys, the short line and the unclosed quote are synthetic test data.
    files = {
        "spanning.csv": f'\n{header}\n1{commas}"a\n\nb"\n\n{commas}"c\nd"\n2{commas}\n1{commas}"a\n\nb"\n3\n',
        "plain.csv": f'{header}\r\n2{commas}""\r\n{commas}\r\n',
        "stray.csv": f'{header}\n4{commas}"e\n5{commas}f\n',
        "header_only.csv": header,
        "empty.csv": "",
    }
    inbox.mkdir()
    for name, text in files.items():
        (inbox / name).write_bytes(text.encode())
    with overridden(spark, settings):
        ingested_df = ingest_records(spark, str(inbox), job_dir)
    assert sorted(ingested_df.select("record_id", "remark").collect()) == [
        (1, "a\n\nb"),
        (2, None),
        (5, "f"),
    ]
    quarantine_df = AppendTable(spark, f"{job_dir}/quarantine").read()
    assert sorted(
        quarantine_df.select(
            substring_index("file_id", "/", -1), "reason", "line_text"
        ).collect()
    ) == [
        ("plain.csv", "missing_key", commas),
        ("spanning.csv", "missing_key", f'{commas}"c\nd"'),
        ("spanning.csv", "ragged", "3"),
        ("stray.csv", "malformed", f'4{commas}"e'),
    ]


def test_resent_files_trigger_new_deliveries_regardless_of_batching(spark, tmp_path):
    name_lines = ["Gender,Child's First Name", "F,Al", "F,Bo", "M,Bo", "F,Cy"]
    location_lines = ["continent,location", "N,Alba"]
    # The malformed line and the invalid header are synthetic test data.
    uploads = [
        (1, "names.csv", [*name_lines, '"']),
        (1, "locations.csv", [*location_lines, "S,Brill", "S,", ",World"]),
        (2, "locations.csv", [*location_lines, "N,Alba"]),
        (1, "names.csv", name_lines[:2]),
        (2, "names.csv", name_lines[:4]),
        (2, "locations.csv", ["land", "Alba"]),
    ]
    files = [
        (9 - i, run_id, name, BASE_TIME + i * HOUR)
        for i, (run_id, name, _) in enumerate(uploads)
    ]
    lines = [
        (file[0], *line)
        for file, (*_, content) in zip(files, uploads)
        for line in enumerate(content, 1)
    ]
    append_table_file(tmp_path, "inbound_lines", lines)
    watcher = InboxWatcher(
        spark,
        str(tmp_path),
        *(f"{tmp_path}/{name}" for name in ("out", "store", "state")),
        fraction=1,
    )
    run_batches_with_failures(
        split_into_chunks(files, 3),
        lambda chunk: append_table_file(tmp_path, "inbound_files", chunk),
        watcher.follow,
    )
    actual = [
        (*row[:3], row.country, sum(filter(None, row[5:8])), row.stored)
        for row in watcher.published().collect()
    ]
    assert sorted(actual) == [
        (1, 6, 8, "Alba", 1, False),
        (1, 6, 8, "Brill", 1, True),
        (1, 9, 8, "Alba", 3, False),
        (1, 9, 8, "Brill", 3, False),
        (2, 5, 7, "Alba", 4, True),
    ]
    assert sorted(row.batch_id for row in watcher.publication.markers().collect()) == [
        5,
        6,
        8,
    ]
    assert collect_multiset(watcher.bad_lines.read().select("file_id", "reason")) == {
        (9, "malformed"): 1,
        (4, "missing_column"): 1,
    }
    assert watcher.keyless_rows.read().count() == 2


def test_overdue_alerts_are_raised_while_streaming_without_false_positives(
    spark, awkward_dir, tmp_path
):
    time_cols = {"report_lines": "published_at", "ready_markers": "marked_at"}
    chunks = [
        split_into_chunks(
            sorted(read_table_rows(awkward_dir, name), key=itemgetter(time_cols[name])),
            3,
        )
        for name in time_cols
    ]
    monitor = OverdueBatchMonitor(
        spark, str(tmp_path / "job"), patience=timedelta(hours=1)
    )

    def write_chunk(rows_per_table):
        for name, rows in zip(time_cols, rows_per_table):
            append_table_file(tmp_path, name, rows)

    run_batches_with_failures(
        zip(*chunks),
        write_chunk,
        lambda: monitor.follow(
            *(stream_table(spark, str(tmp_path), name) for name in time_cols)
        ),
    )
    streamed_alerts = collect_multiset(monitor.alerts.read())
    monitor.raise_alerts()
    assert_matches_sql(monitor.alerts.read(), awkward_dir, sql.STREAM_OVERDUE_BATCHES)
    last_marker_time = lit(chunks[1][-1][-1]["marked_at"].isoformat()).cast(
        "timestamp_ntz"
    )
    assert streamed_alerts and streamed_alerts == collect_multiset(
        monitor.alerts.read().filter(col("deadline") < last_marker_time)
    )


def test_pre_epoch_records_are_not_treated_as_late(spark, tmp_path):
    timestamps = [datetime(1969, 12, 30, 23), datetime(1970, 1, 1)]
    records = [
        {"record_id": i, "recorded_at": ts, "arrived_at": ts}
        for i, ts in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path, person_records=records)
    assert_matches_sql(
        stream_weekly_status(spark, data_dir), data_dir, sql.STREAM_WEEKLY_STATUS
    )


def test_backlog_can_be_ingested_one_file_per_batch_regardless_of_file_age(
    spark, tmp_path
):
    schema = SCHEMAS["person_records"]
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")

    def write_records(*ids):
        records_df = create_df(
            spark,
            schema,
            [{"record_id": record_id, "arrived_at": BASE_TIME} for record_id in ids],
        )
        write_csv(records_df.coalesce(1), str(inbox), mode="append")

    write_records(1, 2)
    write_records(2, 3)
    assert ingest_records(spark, str(inbox), job_dir, files_per_batch=1).count() == 3
    assert (tmp_path / "job/progress/commits/1").exists()
    write_records(3, 4)
    for file in inbox.glob("*.csv"):
        os.utime(file, (BASE_TIME.timestamp(),) * 2)
    assert sorted(
        row.record_id for row in ingest_records(spark, str(inbox), job_dir).collect()
    ) == [1, 2, 3, 4]


def test_polling_streams_pick_up_new_files_and_all_stop_when_one_fails(spark, tmp_path):
    seen = []

    def append_file_then_fail(batch_df, step):
        seen.extend((step.position, row.first_name) for row in batch_df.collect())
        if step.position:
            raise RuntimeError("simulated stop")
        append_table_file(tmp_path, "first_names", [("Bo",)])

    append_table_file(tmp_path, "first_names", [("Al",)])
    append_table_file(tmp_path, "locations", [("Alba",)])
    failing_stream = foreach_batch(
        stream_table(spark, str(tmp_path), "first_names"),
        append_file_then_fail,
        f"{tmp_path}/a",
    )
    idle_stream = foreach_batch(
        stream_table(spark, str(tmp_path), "locations"),
        lambda *_: None,
        f"{tmp_path}/b",
    )
    with pytest.raises(Exception, match="simulated stop"):
        runner.run(idle_stream, failing_stream, every="200 milliseconds")
    assert seen == [(0, "Al"), (1, "Bo")] and not spark.streams.active


@pytest.mark.parametrize(
    ("master", "chosen_store", "on_disk"),
    [("yarn", None, True), ("yarn", "Custom", False), ("local[2]", None, False)],
)
def test_cluster_uses_rocksdb_unless_state_store_is_configured(
    master, chosen_store, on_disk
):
    session = mock.Mock(
        **{"sparkContext.master": master, "conf.get.return_value": chosen_store}
    )
    assert ("RocksDB" in str(large_state_settings(session))) == on_disk
