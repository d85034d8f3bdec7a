"""End-to-end tests for the CLI jobs, including failure handling and restarts."""

import csv
import logging
import threading
from collections import Counter
from datetime import timedelta

import pytest

from tallyflow.cli import main
from tallyflow.plans.delivery.publishing import read_report, get_report_publication
from tallyflow.plans.inbox.sql import PARSED_LINES, field
from tallyflow.plans.jobs.chain import refresh_store, wait_for_inputs
from tallyflow.plans.jobs.configurable import ReportSpec
from tallyflow.plans.jobs.report import ReportJob
from tallyflow.plans.jobs.workflow import report_workflow, run_workflow
from tallyflow.sources.publication import Publication
from tallyflow.sources.stored_table import AppendTable, KeyedTable
from tallyflow.sources.tables import SCHEMAS, table_path
from tallyflow.streaming.loader import MarkerLoader
from tallyflow.streaming.sql import MARKED_REPORT_LOAD
from tests.awkward_tables import BASE_TIME
from tests.support import (
    assert_matches_sql,
    assert_within_binomial_bounds,
    collect_multiset,
    create_df,
    run_sql,
    stopped_at,
    write_tables,
)

NAMES = [
    "Child's First Name,Gender",
    *(f"name {number % 300},FEMALE" for number in range(400)),
    ",MALE",
]
LOCATIONS = [
    "location,x,continent",
    "Alba,1,North",
    "Alba,2,North",
    '"Cap d\'Or, NA",3,South',
    "World,4,",
    ",5,South",
]


@pytest.fixture
def inbound(tmp_path):
    inbound_dir = tmp_path / "inbound"
    inbound_dir.mkdir()
    (inbound_dir / "names.csv").write_text("\n".join(NAMES))
    (inbound_dir / "locations.csv").write_text("\n".join(LOCATIONS))
    return inbound_dir


def people(row):
    return sum(row[column] or 0 for column in ("affected", "dead", "recovered"))


def stored(spark, path, keys=("country",)):
    return KeyedTable(spark, str(path), keys).read()


def read_quarantine(spark, outbound_dir):
    return AppendTable(spark, f"{outbound_dir}/quarantine").read()


def write_inbox(inbox_dir, files):
    """Write the inbox tables from ``files``, a list of (run_id, file_name, lines) in arrival order."""
    file_rows = [
        (file_id, run_id, name, BASE_TIME + timedelta(hours=file_id // 2))
        for file_id, (run_id, name, _) in enumerate(files)
    ]
    line_rows = [
        (file_id, *line)
        for file_id, (*_, content) in enumerate(files)
        for line in enumerate(content, 1)
    ]
    return write_tables(inbox_dir, inbound_files=file_rows, inbound_lines=line_rows)


def test_report_job_writes_single_named_file_and_logs_counts(
    spark, inbound, tmp_path, caplog
):
    output_path = tmp_path / "outbound" / "final.csv"
    with caplog.at_level(logging.INFO, "tallyflow"):
        main(["report", str(inbound), str(output_path), "--fraction", "1"])
    header, *_ = csv.reader(output_path.read_text().splitlines())
    assert header == [
        "continent",
        "country",
        "Affected",
        "Dead",
        "Recovered",
        "Not Vaccinated",
        "Vaccinated",
    ]
    report = {
        row.country: row for row in read_report(spark, str(output_path)).collect()
    }
    assert {country: people(row) for country, row in report.items()} == {
        "Alba": 602,
        "Cap d'Or, NA": 301,
        None: 301,
    }
    assert report["Alba"].not_vaccinated + report["Alba"].vaccinated == 602
    assert (
        report[None].continent,
        report[None].not_vaccinated,
        report[None].vaccinated,
    ) == (None, None, None)
    assert "401 name rows holding 301 distinct names" in caplog.text
    assert "1204 kept pairs into 3 report rows" in caplog.text

    main(["report", str(inbound), str(output_path), "--fraction", "0"])
    assert output_path.read_text().splitlines() == [",".join(header)]
    assert [path.name for path in output_path.parent.iterdir()] == ["final.csv"]


def test_missing_file_or_column_preserves_previous_report(spark, inbound, tmp_path):
    output_path = tmp_path / "final.csv"
    output_path.write_text("earlier")
    (inbound / "empty.csv").write_text("")
    with pytest.raises(FileNotFoundError, match="other.csv"):
        ReportJob(str(inbound), names_file="other.csv").run(spark, str(output_path))
    for file_name in ("locations.csv", "empty.csv"):
        with pytest.raises(ValueError, match="Gender"):
            ReportJob(str(inbound), names_file=file_name).run(spark, str(output_path))
    assert output_path.read_text() == "earlier"


def test_wait_for_inputs_blocks_until_late_input_arrives(spark, inbound):
    job = ReportJob(str(inbound), names_file="late.csv")
    with pytest.raises(TimeoutError, match="late.csv"):
        wait_for_inputs(spark, job, timeout_seconds=0.1, poll_seconds=0.05)
    threading.Timer(0.3, (inbound / "late.csv").touch).start()
    wait_for_inputs(spark, job, timeout_seconds=30, poll_seconds=0.05)


def test_uncommitted_directory_counts_as_missing_input(spark, inbound):
    (inbound / "parts.csv" / "_temporary").mkdir(parents=True)
    assert ReportJob(str(inbound), names_file="parts.csv").missing_inputs(spark) == [
        "parts.csv"
    ]


def test_refresh_store_recovers_from_failure_at_each_step(spark, inbound, tmp_path):
    job = ReportJob(str(inbound))
    outbound_dir = str(tmp_path / "outbound")
    store_dir = str(tmp_path / "store")
    initial_rows = [
        ("Alba", "Old", 1, 1, 1, 1, 2, "by hand"),
        ("Gone", None, 1, None, 0, 0, 1, "stays"),
    ]
    KeyedTable(spark, store_dir, ["country"]).create(
        create_df(spark, SCHEMAS["country_store"], initial_rows)
    )
    for failure_point in [
        (Publication, "publish_file"),
        (Publication, "add_markers"),
        (KeyedTable, "upsert"),
    ]:
        with stopped_at(*failure_point):
            refresh_store(spark, job, outbound_dir, store_dir, batch_id=7)
        assert collect_multiset(stored(spark, store_dir)) == Counter(initial_rows)
    with stopped_at(KeyedTable, "upsert", call=2):
        refresh_store(spark, job, outbound_dir, store_dir, batch_id=7)
    main(["refresh", str(inbound), outbound_dir, store_dir, "--batch-id", "7"])

    report = job.build(spark).collect()
    expected = [
        (row.country, row.continent, *row[2:], None, True)
        for row in report
        if row.country
    ]
    assert collect_multiset(
        refresh_store(spark, job, outbound_dir, store_dir, batch_id=7)
    ) == Counter([*expected, (*initial_rows[1], False)])
    assert read_quarantine(spark, outbound_dir).collect() == [
        (*row, 7) for row in report if not row.country
    ]
    assert [
        path.name for path in (tmp_path / "outbound/data/batch_id=7").iterdir()
    ] == ["report.csv"]
    publication = get_report_publication(spark, outbound_dir)
    assert publication.markers().select("batch_id", "declared_rows").collect() == [
        (7, 2)
    ]
    assert MarkerLoader.of_publication(publication, store_dir).pending().isEmpty()


def test_same_day_refresh_republishes_only_when_inputs_change(spark, inbound, tmp_path):
    def run_refresh():
        store_df = refresh_store(
            spark, ReportJob(str(inbound)), f"{tmp_path}/outbound", f"{tmp_path}/store"
        )
        return dict(store_df.select("country", "refreshed").collect())

    assert run_refresh() == {"Alba": True, "Cap d'Or, NA": True}
    (inbound / "locations.csv").write_text(
        "location,continent\nAlba,North\nBrill,South"
    )
    assert (
        run_refresh()
        == run_refresh()
        == {"Alba": True, "Brill": True, "Cap d'Or, NA": False}
    )
    assert get_report_publication(spark, f"{tmp_path}/outbound").markers().count() == 2


def test_workflow_publishes_complete_runs_and_defers_incomplete_runs(spark, tmp_path):
    files = [
        (1, "names.csv", NAMES),
        (1, "names.csv", [*NAMES[:4], "", 'stray"quote,MALE', "too,many,fields"]),
        (1, "locations.csv", LOCATIONS),
        (2, "names.csv", NAMES),
        (3, "names.csv", ["Child's First Name", "Al", "Bo"]),
        (3, "locations.csv", ["location,land mass", "Alba,North"]),
        (4, "names.csv", NAMES[:1]),
        (4, "locations.csv", LOCATIONS),
    ]
    outbound_dir = str(tmp_path / "outbound")
    store_dir = str(tmp_path / "store")
    publication = run_workflow(
        spark,
        write_inbox(tmp_path / "monday", files),
        outbound_dir,
        store_dir,
        fraction=1,
    )
    assert dict(
        publication.markers().select("batch_id", "declared_rows").collect()
    ) == {1: 3, 4: 0}
    rejected_df = stored(spark, f"{outbound_dir}/rejected_inputs", ["file_id"])
    assert rejected_df.collect() == [(5, 3, "locations.csv", "missing_column")]
    assert stored(spark, store_dir).isEmpty()
    main(["load", outbound_dir, store_dir])

    files += [
        (2, "locations.csv", LOCATIONS[:2]),
        (3, "locations.csv", LOCATIONS[:3]),
        (1, "names.csv", NAMES),
    ]
    main(
        [
            "workflow",
            write_inbox(tmp_path / "tuesday", files),
            outbound_dir,
            store_dir,
            "--fraction",
            "1",
        ]
    )
    assert sorted(row.batch_id for row in publication.markers().collect()) == [
        1,
        2,
        3,
        4,
    ]
    alba_rows = publication.read().filter("country = 'Alba'").collect()
    assert {row.batch_id: people(row) for row in alba_rows} == {1: 6, 2: 301, 3: 4}
    main(["load", outbound_dir, store_dir])
    assert {row.country: people(row) for row in stored(spark, store_dir).collect()} == {
        "Alba": 4,
        "Cap d'Or, NA": 3,
    }
    assert MarkerLoader.of_publication(publication, store_dir).pending().isEmpty()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_workflow_samples_20_percent_of_pairs_per_run(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    name = field("Child's First Name")
    country = field("location")
    continent = field("continent")
    sql = f"""{PARSED_LINES}, used AS (
        SELECT * FROM good JOIN (SELECT * FROM inbound_files QUALIFY row_number() OVER (
            PARTITION BY run_id, file_name ORDER BY arrived_at DESC, file_id DESC) = 1) USING (file_id))
    SELECT run_id, country, count(*) AS pairs, list(DISTINCT continent) AS continents
    FROM (SELECT DISTINCT run_id, {name} FROM used
          WHERE file_name = 'names.csv' AND list_contains(header, 'Child''s First Name'))
    JOIN (SELECT run_id, {country} AS country, {continent} AS continent FROM used
          WHERE file_name = 'locations.csv' AND list_contains(header, 'location') AND continent NOTNULL) USING (run_id)
    GROUP BY ALL"""
    reports = {
        (row.run_id, row.country): row
        for row in report_workflow(spark, data_dir).collect()
    }
    pair_counts = run_sql(data_dir, sql).to_pylist()
    assert_within_binomial_bounds(
        sum(map(people, reports.values())),
        sum(group["pairs"] for group in pair_counts),
        0.2,
    )
    for group in pair_counts:
        row = reports.pop((group["run_id"], group["country"]), None)
        assert_within_binomial_bounds(people(row) if row else 0, group["pairs"], 0.2)
        if row and row.country:
            assert row.continent in group["continents"] and 0 not in row[3:]
            assert (
                people(row)
                == (row.not_vaccinated or 0) + (row.vaccinated or 0)
                <= group["pairs"]
            )
    assert not reports


def test_count_command_aggregates_publishes_and_loads_custom_categories(
    spark, tmp_path
):
    source_dir, outbound_dir, store_dir = (
        str(tmp_path / name) for name in ("source", "outbound", "store")
    )
    visits = [
        (1, "x", "red"),
        (1, "x", "blue"),
        (1, "y", None),
        (2, "z", "red"),
        (None, "z", "red"),
    ]
    create_df(spark, "ward int, town string, colour string", visits).write.parquet(
        source_dir
    )
    options = [
        "--keys",
        "ward",
        "--carry",
        "town",
        "--category",
        "colour",
        "red",
        "green",
    ]
    main(["count", source_dir, outbound_dir, store_dir, *options])
    columns = [
        "ward",
        "town",
        "total_rows",
        "colour_red",
        "colour_green",
        "colour_unlisted",
    ]
    wards_df = stored(spark, store_dir, ["ward"]).select(*columns)
    assert sorted(wards_df.collect()) == [(1, "x", 3, 1, 0, 2), (2, "z", 1, 1, 0, 0)]
    assert read_quarantine(spark, outbound_dir).select(*columns).collect() == [
        (None, "z", 1, 1, 0, 0)
    ]


@pytest.mark.parametrize(
    ("spec", "complaint"),
    [
        (ReportSpec([], {"id": [1]}), "at least one key"),
        (ReportSpec(["id"], {"colour": ["red"]}), "no column colour"),
        (ReportSpec(["id"], {"id": ["unlisted"]}), "not all different"),
    ],
)
def test_invalid_report_spec_raises(spark, spec, complaint):
    with pytest.raises(ValueError, match=complaint):
        spec.count(spark.range(1))


def test_cli_loads_uploads_and_runs_queries(spark, small_dir, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    main(
        [
            "load-uploads",
            table_path(small_dir, "ready_markers"),
            table_path(small_dir, "report_lines"),
            store_dir,
        ]
    )
    expected_sql = f"SELECT country, dead, batch_id FROM ({MARKED_REPORT_LOAD}) WHERE batch_id IS NOT NULL"
    assert_matches_sql(
        stored(spark, store_dir).select("country", "dead", "batch_id"),
        small_dir,
        expected_sql,
    )
    main(["query", "report_sixth_row", small_dir, "--output", str(tmp_path / "row")])
    assert spark.read.parquet(str(tmp_path / "row")).count() == 1
    main(["query", "input_count_audit", small_dir])
    assert "expected_people" in capsys.readouterr().out
