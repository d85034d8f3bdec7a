"""Very many small batches are written, listed and read by tasks, with the same files and rows as a few."""

import bz2
import gzip
import zlib
from collections import Counter
from contextlib import contextmanager
from unittest import mock

import pytest

from tallyflow.operators.frequent import frequent_values
from tallyflow.operators.lookup import Lookup
from tallyflow.operators.pairing import SLOT
from tallyflow.plans.delivery.publishing import published_report_scan
from tallyflow.plans.delivery.sql import PUBLISHED_REPORT_SCAN
from tallyflow.plans.jobs.workflow import run_workflow
from tallyflow.plans.population.people import count_population
from tallyflow.session import overridden, get_task_count
from tallyflow.sources.publication import Publication
from tallyflow.sources.tables import SCHEMAS
from tallyflow.streaming.deliveries import InboxWatcher
from tallyflow.streaming.report_files import ReportFileLoader
from tests.awkward_tables import BASE_TIME, EDGE_CASE_STRINGS, MICROSECOND
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    create_df,
    stopped_at,
    tasks_per_stage,
    write_tables,
)

NUM_BATCHES = 600
COUNTS_SCHEMA = "country string, n bigint"


def patch_batch_threshold(batches):
    return mock.patch("tallyflow.sources.publication._FEW_BATCHES", batches)


@contextmanager
def only_in_tasks():
    refuse = mock.Mock(
        side_effect=AssertionError("the folders went through Spark's file sources")
    )
    with mock.patch.multiple(
        "tallyflow.sources.publication",
        replace_partitions=refuse,
        read_partition_range=refuse,
    ):
        yield


def write_many_runs(folder):
    """Every run has two names and two countries, of which it shares one with all the others."""
    files, lines = [], []
    for run in range(NUM_BATCHES):
        inputs = {
            "names.csv": ["Gender,Child's First Name", "F,Al", "M,Bo"],
            "locations.csv": ["continent,location", "N,Alba", f"S,Isle {run}"],
        }
        for file_id, (name, content) in enumerate(inputs.items(), len(files)):
            files.append((file_id, run, name, BASE_TIME + file_id * MICROSECOND))
            lines += [(file_id, *line) for line in enumerate(content, 1)]
    return write_tables(folder, inbound_files=files, inbound_lines=lines)


def contents(root):
    return sorted(
        (file.parent.name, file.read_bytes()) for file in root.glob("data/batch_id=*/*")
    )


def test_many_deliveries_each_get_their_own_file_and_load_in_order(spark, tmp_path):
    paths = (f"{tmp_path}/{name}" for name in ("out", "store", "state"))
    watch = InboxWatcher(spark, write_many_runs(tmp_path / "inbox"), *paths, fraction=1)
    with only_in_tasks():
        watch.follow()
        found = collect_multiset(
            watch.published().select("run_id", "country", "stored")
        )
    shared = Counter(
        (run, "Alba", run == NUM_BATCHES - 1) for run in range(NUM_BATCHES)
    )
    assert found == shared + Counter(
        (run, f"Isle {run}", True) for run in range(NUM_BATCHES)
    )
    assert (
        len(contents(tmp_path / "out"))
        == watch.publication.markers().count()
        == NUM_BATCHES
    )
    assert watch.loader.pending().isEmpty()


def test_many_uploads_are_all_laid_out_and_only_the_marked_ones_read(spark, tmp_path):
    lines = [
        {
            "batch_id": batch_id,
            "line_no": line_no,
            "country": text,
            "dead": batch_id or None,
            "published_at": BASE_TIME,
        }
        for batch_id in range(-5, NUM_BATCHES)
        for line_no, text in enumerate(
            [EDGE_CASE_STRINGS[batch_id % len(EDGE_CASE_STRINGS)], "NA", None], 1
        )
    ]
    marked = [*range(-5, NUM_BATCHES + 9, 2), *range(0, NUM_BATCHES, 3)]
    markers = [
        (place, batch_id, BASE_TIME - place * MICROSECOND)
        for place, batch_id in enumerate(marked)
    ]
    folder = write_tables(
        tmp_path / "tables", report_lines=lines, ready_markers=markers
    )
    with only_in_tasks(), mock.patch(
        "tallyflow.plans.delivery.publishing.fresh_folder", return_value=str(tmp_path)
    ):
        assert_matches_sql(
            published_report_scan(spark, folder), folder, PUBLISHED_REPORT_SCAN
        )
    assert [
        text.startswith(b"line_no,continent,") for _, text in contents(tmp_path)
    ] == [True] * (NUM_BATCHES + 5)


def test_many_runs_are_finished_after_a_stop_also_those_with_an_empty_report(
    spark, tmp_path
):
    arguments = (
        spark,
        write_many_runs(tmp_path / "inbox"),
        f"{tmp_path}/out",
        f"{tmp_path}/store",
    )
    with only_in_tasks():
        with stopped_at(Publication, "add_markers"):
            run_workflow(*arguments)
        publication = run_workflow(*arguments)
        read = Counter(row.batch_id for row in publication.read().collect())
    declared = dict(publication.markers().select("batch_id", "declared_rows").collect())
    assert read == Counter(declared) and set(declared.values()) == {0, 1, 2}
    written = [
        (folder, text.count(b"\n") - 1) for folder, text in contents(tmp_path / "out")
    ]
    assert written == sorted(
        (f"batch_id={run}", declared[run]) for run in range(NUM_BATCHES)
    )


def test_people_are_drawn_once_also_when_their_places_are_too_many_to_broadcast(spark):
    locations = spark.range(90).selectExpr(
        "id % 3 AS batch_id", "'N' AS continent", "string(id % 7) AS country"
    )
    names = spark.range(60).selectExpr("id % 3 AS batch_id", "string(id) AS user_name")
    expected = collect_multiset(
        count_population(locations, names, 0.2, 1, ["batch_id"])
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with mock.patch(
            "tallyflow.operators.lookup.frequent_values", wraps=frequent_values
        ) as extra_pass:
            assert (
                collect_multiset(
                    count_population(locations, names, 0.2, 1, ["batch_id"])
                )
                == expected
            )
    assert not [
        call for call in extra_pass.call_args_list if SLOT in call.args[0].columns
    ]


def test_tasks_write_the_same_bytes_as_sparks_writer(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, "\r", "\ufeff", '\x00"\x00,', "x" * 100_000, None]
    schema = "first string, at timestamp_ntz, last string"
    rows = create_df(
        spark,
        f"batch_id bigint, {schema}",
        [(at, text, BASE_TIME + MICROSECOND, text) for at, text in enumerate(texts)],
    )
    read = []
    for name, limit in (("tasks", 0), ("spark", NUM_BATCHES)):
        publication = Publication(
            spark, str(tmp_path / name), schema, {'#A "b", c': "first"}
        )
        with patch_batch_threshold(limit):
            assert (
                publication.publish(rows, spark.range(-2, len(texts)).toDF("batch_id"))
                == len(texts) + 2
            )
            read.append(collect_multiset(publication.read().drop("first_marked_at")))
    assert contents(tmp_path / "tasks") == contents(tmp_path / "spark")
    assert read == [collect_multiset(rows)] * 2


@pytest.mark.parametrize("multi_line", [True, False])
def test_tasks_see_the_same_files_and_lines_as_sparks_reader(
    spark, tmp_path, multi_line
):
    # The stray quote and the broken UTF-8 are made up for the test.
    files = {
        "batch_id=0/a b%.csv": b'\xef\xbb\xbfcountry,n\r\n"Al\r\nba",1\r\n\r\nBr\rill,2',
        "batch_id=0/_hidden.csv": b"country,n\nHidden,1\n",
        "batch_id=0/more/nested.csv": b"n,country\n3,Corve\n",
        "batch_id=1/packed.csv.gz": gzip.compress(b"country,n\nDune,4\n"),
        "batch_id=1/plain.csv": b"country,n\nEsk,5\n",
        "batch_id=2/empty.csv": b"",
        "batch_id=3/broken.csv": b'country,n\n"Fal,6\nG\xff,7\n',
        "batch_id=3.tmp/stray.csv": b"country,n\nStray,1\n",
        "batch_id=9/unwanted.csv": b"country,n\nUnwanted,1\n",
    }
    for name, content in files.items():
        (tmp_path / "data" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "data" / name).write_bytes(content)
    publication = Publication(spark, tmp_path.as_uri(), COUNTS_SCHEMA)
    wanted = Lookup(spark.range(5).toDF("batch_id"), ["batch_id"])

    def seen(limit):
        with patch_batch_threshold(limit):
            body = publication.records(wanted, multi_line).body()
            lines = body.selectExpr(
                "batch_id", "file_id", "line_no - header_no", "hex(line_text)", "fault"
            )
            return collect_multiset(lines), collect_multiset(
                publication.versions(wanted)
            )

    lines, versions = seen(0)
    assert (lines.total(), len(versions)) == (7 if multi_line else 9, 3)
    assert (lines, versions) == seen(NUM_BATCHES)


@pytest.mark.parametrize("name", ["report.txt", "REPORT.CSV", "000000_0"])
def test_small_files_share_a_few_tasks_whatever_they_are_called(spark, tmp_path, name):
    for number in range(NUM_BATCHES):
        (tmp_path / f"data/batch_id={number}").mkdir(parents=True)
        (tmp_path / f"data/batch_id={number}/{name}").write_text("country,n\nAlba,1\n")
    wanted = Lookup(spark.range(NUM_BATCHES).toDF("batch_id"), ["batch_id"])
    with tasks_per_stage(spark) as stages:
        body = (
            Publication(spark, str(tmp_path), COUNTS_SCHEMA)
            .records(wanted, multi_line=False)
            .body()
        )
        assert collect_multiset(body.select("batch_id", "line_text")) == Counter(
            (number, "Alba,1") for number in range(NUM_BATCHES)
        )
    assert max(stages) <= get_task_count(spark)


@pytest.mark.parametrize("limit", [0, NUM_BATCHES])
def test_odd_report_lines_load_alike_under_any_file_name_and_compression(
    spark, tmp_path, limit
):
    # The repeated country, the missing one and the broken lines are made up for the test.
    text = (
        b'\xef\xbb\xbfDead,country,x\r\n1,Alba,a\r2,Alba,\n\n3,,b\n4\n"5\nmany,NA,"c,d"'
    )
    files = {
        "report.txt": text,
        "report": text,
        "report.txt.gz": gzip.compress(text),
        "report.GZIP": gzip.compress(text),
        "report.bz2": bz2.compress(text),
        "report.deflate": zlib.compress(text),
    }
    for number, (name, content) in enumerate({**files, "empty.txt": b""}.items()):
        (tmp_path / f"reports/batch_id={number}").mkdir(parents=True)
        (tmp_path / f"reports/batch_id={number}/{name}").write_bytes(content)
    loader = ReportFileLoader(
        spark, *(str(tmp_path / name) for name in ("reports", "markers", "store"))
    )
    markers = [(number, number, BASE_TIME) for number in range(len(files) + 1)]
    loader.publication.add_markers(
        create_df(spark, SCHEMAS["ready_markers"], markers * 2)
    )
    with patch_batch_threshold(limit):
        puts = collect_multiset(loader.catch_up().select("country", "dead", "extras"))
    assert puts == dict.fromkeys([("Alba", 2, None), ("NA", None, "x=c,d")], len(files))
    refused = collect_multiset(loader.quarantine.read().select("reason", "line_text"))
    assert refused == dict.fromkeys(
        [("missing_key", "3,,b"), ("ragged", "4"), ("malformed", '"5')], len(files)
    )
    assert [row.batch_id for row in loader.pending().collect()] == [len(files)]


def test_small_files_are_parsed_without_joining_their_lines_to_their_headers(
    spark, tmp_path
):
    rows = spark.range(3 * NUM_BATCHES).selectExpr(
        """concat('"A", ', id) country""", "nullif(id, 4) n", "id div 3 batch_id"
    )
    publication = Publication(spark, str(tmp_path), COUNTS_SCHEMA)
    publication.publish(rows)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with mock.patch(
            "tallyflow.sources.raw_files.Lookup",
            side_effect=AssertionError("the lines were joined"),
        ):
            assert collect_multiset(
                publication.read().select(*rows.columns)
            ) == collect_multiset(rows)


def test_files_parsed_as_a_whole_give_the_same_rows_as_their_lines(spark, tmp_path):
    # The stray quotes, the misfits and the broken UTF-8 are made up for the test.
    files = {
        "batch_id=0/blanks.csv": b'\xef\xbb\xbf\n\r\n"n",country\r\n1,Alba\r\n\r\n2,Br\rill\r\r\n\r\r\n3,G\xff',
        "batch_id=0/misfits.csv": b'country,n\nCorve,x\nDune\nE"s"k,4\n"",\n',
        "batch_id=0/spanning.csv": b'country,n\n"Fal\n\nmouth",5\n',
        "batch_id=1/packed.csv.gz": gzip.compress(b"country,n\nHoy,6\n"),
        "batch_id=2/other_columns.csv": b"more,country,country\n1,Iona,Jura\n1,Iona,Jura\n",
        "batch_id=2/stray.csv": b'country,n\n"Kyle,7\nLuss,8\n',
        "batch_id=3/bad_header.csv": b'c"ountr"y,n\nMull,9\n',
        "batch_id=4/header_only.csv": b"country,n\n",
        "batch_id=4/no_header.csv": b"\n\r\n",
    }
    for name, content in files.items():
        (tmp_path / "data" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "data" / name).write_bytes(content)
    publication = Publication(spark, str(tmp_path), COUNTS_SCHEMA)

    def seen(limit):
        with patch_batch_threshold(limit):
            lines = publication.lines(
                spark.range(6).selectExpr("id AS batch_id", "-id AS note")
            )
            return collect_multiset(
                lines.selectExpr("batch_id", "note", "hex(country)", "n")
            )

    rows = seen(0)
    assert rows.total() == 15
    assert rows == seen(NUM_BATCHES)


def test_a_restart_replaces_many_unmarked_batches_and_still_splits_a_large_one(
    spark, tmp_path
):
    def rows(n):
        return spark.range(NUM_BATCHES + 999).selectExpr(
            "string(id) country", f"{n}L n", "greatest(id - 999, 0) batch_id"
        )

    publication = Publication(spark, str(tmp_path), COUNTS_SCHEMA)
    with mock.patch("tallyflow.sources.publication._ROWS_PER_FILE", 100):
        publication.lay_out(rows(0).filter("batch_id = 7"))
        with stopped_at(Publication, "add_markers"):
            publication.publish(rows(1))
        assert publication.read().isEmpty()
        assert publication.publish(rows(2)) == NUM_BATCHES
    assert collect_multiset(
        publication.read().select("country", "n", "batch_id")
    ) == collect_multiset(rows(2))
    files = Counter(folder for folder, _ in contents(tmp_path))
    assert files.pop("batch_id=0") > 2 and set(files.values()) == {1}
