"""Test CSV I/O, stored tables, batch publication and the shared checkpoint directory."""

import json
import re
from collections import Counter
from datetime import datetime
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from tallyflow.session import overridden
from tallyflow.sources.csv_files import (
    read_csv_records,
    export_csv,
    read_csv,
    read_csv_columns,
    write_csv,
)
from tallyflow.sources.csv_records import CsvRecords
from tallyflow.sources.files import Folder
from tallyflow.sources.partitioned import range_glob
from tallyflow.sources.publication import Publication
from tallyflow.sources.stored_table import AppendTable, KeyedTable, WriteId
from tallyflow.workspace import fresh_folder, get_checkpoint_dir
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import (
    NO_BROADCAST,
    collect_multiset,
    create_df,
    capture_plan,
    stopped_at,
)

COUNTS_SCHEMA = "country string, n bigint"


def list_dir(directory):
    return sorted(path.name for path in directory.iterdir())


def test_edge_case_values_round_trip_through_csv(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    texts = [*EDGE_CASE_STRINGS, "\r", "\ufeff", '\x00"\x00,', "x" * 100_000, None]
    df = create_df(
        spark,
        "first string, at timestamp_ntz, last string",
        [(text, timestamp, text) for text in texts],
    )
    write_csv(df, str(tmp_path / "out"))
    assert collect_multiset(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_multiset(df)


def test_schema_is_inferred_by_default_and_enforced_when_provided(spark, tmp_path):
    file = tmp_path / "in.csv"
    file.write_text("Code,Size,Day\n#0004,1,2024-01-02\n#0001,2.5,")
    assert read_csv(spark, str(file)).dtypes == [
        ("Code", "string"),
        ("Size", "double"),
        ("Day", "date"),
    ]
    for mismatched_schema in (
        "Code string, Size int, Day date",
        "Size string, Code string, Day date",
    ):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_csv(spark, str(file), mismatched_schema).collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_columns_are_matched_by_exact_header_name(spark, tmp_path, multi_line):
    file = tmp_path / "in.csv"
    file.write_bytes("\ufeffa.b,gender,,Gender,Gender\r\n007,x,y,MALE,z\r\n".encode())
    result_df = read_csv_columns(
        spark, str(file), {"Gender": "gender", "a.b": "code"}, multi_line
    )
    assert [row.asDict() for row in result_df.collect()] == [
        {"gender": "MALE", "code": "007"}
    ]
    with pytest.raises(ValueError, match="GENDER"):
        read_csv_columns(spark, str(file), {"GENDER": "gender"}, multi_line)


def test_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text(",a,b\nx,1,2\n")
    (tmp_path / "2.csv").write_text(",b,a\nx,2,1\n")
    assert (
        read_csv_columns(spark, str(tmp_path), {"a": "a", "b": "b"}).collect()
        == [("1", "2")] * 2
    )
    (tmp_path / "3.csv").write_text("b\n2\n")
    with pytest.raises(ValueError, match="no column 'a'"):
        read_csv_columns(spark, str(tmp_path), {"a": "a", "b": "b"})


@pytest.mark.parametrize("broken", [[10], [10, 500]])
def test_stray_quote_is_reported_without_consuming_later_rows(spark, tmp_path, broken):
    # Deliberately inject stray quotes.
    lines = ("MALE," + '"' * (i in broken) + f"n{i}" for i in range(1_000))
    (tmp_path / "in.csv").write_text("\n".join(["a,b", *lines]))
    with pytest.raises(ValueError, match="stray quote"):
        read_csv(spark, str(tmp_path))
    with pytest.raises(Exception, match="stray quote"):
        read_csv_columns(spark, str(tmp_path), {"a": "a"}).count()
    error_counts = collect_multiset(
        read_csv_records(spark, str(tmp_path)).body().select("fault")
    )
    assert error_counts == {(None,): 1_000 - len(broken), ("malformed",): len(broken)}


def test_single_file_is_split_across_tasks_even_within_multiline_values(
    spark, tmp_path
):
    texts = [*EDGE_CASE_STRINGS, "\n\n", 'a,b\n"c",d\n' * 900]
    df = create_df(
        spark,
        "a string, b string",
        [(f"{i}\n", text) for i in range(3) for text in texts],
    )
    write_csv(df.coalesce(1), str(tmp_path / "spanning"))
    write_csv(spark.range(0, 9_000, 1, 1), str(tmp_path / "plain"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 4_096}):
        assert collect_multiset(
            read_csv_columns(spark, str(tmp_path / "spanning"), {"a": "a", "b": "b"})
        ) == collect_multiset(df)
        for plain_df in (
            read_csv(spark, f"{tmp_path}/plain"),
            read_csv_columns(spark, f"{tmp_path}/plain", {"id": "id"}),
        ):
            partition_sizes = collect_multiset(plain_df.select(spark_partition_id()))
            assert len(partition_sizes) > 5 and partition_sizes.total() == 9_000


@pytest.mark.parametrize("split_bytes", [150, 2**20])
def test_multiline_values_are_parsed_in_multi_file_partitions_and_after_shuffle(
    spark, tmp_path, split_bytes
):
    texts = ["plain", "a\nb", "\n" * 400, 'c\n"d",e\nf', None, "a\nb"]
    df = create_df(
        spark, COUNTS_SCHEMA, [(text, i) for i, text in enumerate(texts)]
    ).toDF("two\nlines", "n")
    batch_dir = tmp_path / "data/batch_id=0"
    for _ in range(3):
        write_csv(df.coalesce(1), str(batch_dir), mode="append")
    # Deliberately inject a stray quote. Its file is the largest, so a task reads it before the others.
    (batch_dir / "stray.csv").write_text('"' + "x" * 1_000)
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 1,
    }
    with overridden(
        spark, {**settings, "spark.sql.files.minPartitionNum": 1, **NO_BROADCAST}
    ):
        ordered_df = (
            read_csv_records(spark, str(batch_dir)).typed(df.schema).select("row.*")
        )
        shuffled_df = Publication(spark, str(tmp_path), df.schema).lines(
            spark.range(1).toDF("batch_id")
        )
        assert (
            collect_multiset(ordered_df)
            == collect_multiset(shuffled_df.drop("batch_id"))
            == Counter(dict.fromkeys(collect_multiset(df), 3))
        )


@pytest.mark.parametrize("width", [100, 5_000])
def test_multiline_export_is_read_in_bounded_partitions_without_copying(
    spark, tmp_path, width
):
    text_col = lit('a "b",\n' + "x" * width)
    df = spark.range(0, 500_000 // width, 1, 1).withColumn("text", text_col)
    with mock.patch("tallyflow.sources.csv_files._BYTES_PER_FILE", 50_000):
        write_csv(df, str(tmp_path / "out"))
    assert max(file.stat().st_size for file in tmp_path.glob("out/*.csv")) <= 50_000
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        with mock.patch(
            "tallyflow.sources.csv_files.CsvRecords",
            side_effect=AssertionError("lines were copied"),
        ):
            result_df = read_csv(spark, str(tmp_path / "out"), df.schema)
        assert collect_multiset(result_df) == collect_multiset(df)
        assert (
            max(collect_multiset(result_df.select(spark_partition_id())).values())
            * width
            <= 50_000
        )


@pytest.mark.parametrize(
    "stray", ['1,"open', '1,a"b"', '1,"a\nb"c', '1,"a\n"b"\nc"', '1,a"\nb"']
)
def test_stray_quote_is_detected_when_values_span_input_splits(spark, tmp_path, stray):
    # Deliberately inject stray quotes.
    valid_records = ['1,"' + 'x,""y""\n' * 200 + '"'] * 3
    (tmp_path / "in.csv").write_text(
        "\n".join(["a,b", *valid_records, stray, *valid_records])
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        with pytest.raises(ValueError, match="stray quote"):
            read_csv(spark, str(tmp_path))


def test_rerun_cleans_up_after_interrupted_export(spark, tmp_path):
    with stopped_at(Folder, "put_in_place"):
        export_csv(spark.range(9), str(tmp_path / "report.csv"))
    export_csv(spark.range(1), str(tmp_path / "report.csv"))
    assert (list_dir(tmp_path), (tmp_path / "report.csv").read_text()) == (
        ["report.csv"],
        "id\n0\n",
    )


def test_export_writes_single_file_and_overwrites_only_on_success(spark, tmp_path):
    file = tmp_path / "report.csv"
    df = create_df(spark, COUNTS_SCHEMA, [("b, c", None), ("a", 1)])
    export_csv(df, str(file), order_by=["country"])
    assert file.read_text() == 'country,n\na,1\n"b, c",\n'
    with pytest.raises(Exception, match="broken row"):
        export_csv(df.withColumn("n", raise_error("broken row").cast("int")), str(file))
    assert file.read_text() == 'country,n\na,1\n"b, c",\n'
    export_csv(df.limit(0), str(file))
    assert file.read_text() == "country,n\n"
    assert list_dir(tmp_path) == ["report.csv"]


def test_export_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(IsADirectoryError):
        export_csv(spark.range(1), str(tmp_path / "taken"))
    assert list_dir(tmp_path) == ["taken"]


def test_staged_file_replaces_target_when_rename_cannot_overwrite(spark, tmp_path):
    class HdfsLikeFolder(Folder):
        def _rename(self, source, target):
            return False

    for name in ("staged", "final"):
        (tmp_path / name).write_text(name)
    HdfsLikeFolder(spark, str(tmp_path)).put_in_place("staged", "final")
    assert (list_dir(tmp_path), (tmp_path / "final").read_text()) == (
        ["final"],
        "staged",
    )


def test_write_new_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_new_text("note", "é")
    with pytest.raises(FileExistsError):
        folder.write_new_text("note", "other")
    assert (folder.read_text("note"), list_dir(tmp_path)) == ("é", ["note"])


def test_upsert_inserts_or_replaces_entire_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["country"])
    table.upsert(
        create_df(
            spark,
            f"{COUNTS_SCHEMA}, remark string",
            [("Alba", 1, "kept"), ("Brill", 2, "lost")],
        )
    )
    snapshot_df = table.read()
    updates_df = create_df(
        spark, f"extra int, {COUNTS_SCHEMA}", [(7, "Brill", None), (8, "Corve", 3)]
    )
    for batch_df in (updates_df, updates_df, updates_df.limit(0)):
        table.upsert(batch_df)
        assert collect_multiset(
            KeyedTable(spark, str(tmp_path), ["country"]).read()
        ) == Counter(
            [("Alba", 1, "kept", None), ("Brill", None, None, 7), ("Corve", 3, None, 8)]
        )
    assert snapshot_df.count() == 2


@pytest.mark.parametrize(
    ("schema", "rows", "complaint"),
    [
        (COUNTS_SCHEMA, [(None, 4)], "null in its key"),
        (COUNTS_SCHEMA, [("Alba", 5), ("Alba", 6)], "more than once"),
        ("country string, n string", [("Alba", "5")], "stored as bigint"),
    ],
)
def test_rejected_upsert_leaves_table_unchanged(
    spark, tmp_path, schema, rows, complaint
):
    table = KeyedTable(spark, str(tmp_path), ["country"])
    table.create(create_df(spark, COUNTS_SCHEMA, [("Alba", 1)]))
    with pytest.raises((ValueError, TypeError), match=complaint):
        table.upsert(create_df(spark, schema, rows))
    assert table.read().collect() == [("Alba", 1)]


def test_small_upserts_match_dict_updates_with_bounded_write_amplification(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(1_000).withColumn("n", lit(-1)))
    expected = dict.fromkeys(range(1_000), -1)
    for i in range(20):
        table.upsert(
            spark.range(995 + i, 999 + i, 1, 1).withColumn("n", lit(i)), unique=True
        )
        expected |= dict.fromkeys(range(995 + i, 999 + i), i)
    assert collect_multiset(table.read()) == Counter(expected.items())
    assert spark.read.parquet(f"{tmp_path}/data/*").count() < 2_200


def test_out_of_order_upserts_keep_highest_sequence_value(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["country"], sequence_by=["n"])
    for batch in (
        [("Alba", 5), ("Alba", 4)],
        [("Alba", 3), ("Brill", 1)],
        [("Brill", 2), ("Alba", 1)],
    ):
        table.upsert(create_df(spark, COUNTS_SCHEMA, batch))
    assert dict(table.read().collect()) == {"Alba": 5, "Brill": 2}


def test_failure_before_commit_preserves_state_and_retry_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["country"], nullable_keys=True)
    totals_df = create_df(spark, COUNTS_SCHEMA, [("Alba", 1), (None, 10)])
    table.accumulate(totals_df, {"n": F.sum}, WriteId("february"))
    with stopped_at(Folder, "write_new_text"):
        table.accumulate(totals_df, {"n": F.sum}, WriteId("january"))
    assert dict(table.read().collect()) == {"Alba": 1, None: 10}
    for label in ("january", "february", "january"):
        table.accumulate(totals_df, {"n": F.sum}, WriteId(label))
    assert collect_multiset(table.read()) == Counter([("Alba", 2), (None, 20)])


def test_append_is_idempotent_per_write_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for write_id in (
        WriteId("a", 0),
        WriteId("a", 0),
        WriteId("a", 1),
        WriteId("a", 0),
        WriteId("b", 0),
        None,
    ):
        table.append(spark.range(0, 1, 1, 1), write_id)
    assert AppendTable(spark, str(tmp_path)).read().count() == 4


def test_small_appends_are_compacted(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for i in range(25):
        table.append(spark.range(i, i + 1, 1, 1))
    assert sorted(row.id for row in table.read().collect()) == list(range(25))
    assert len(json.loads((tmp_path / "commits/24.json").read_text())["parts"]) == 4


@pytest.mark.parametrize("marked", [10, 300])
def test_partition_pruning_handles_any_batch_count_and_ignores_unrelated_directories(
    spark, tmp_path, capsys, marked
):
    for name in [
        *(f"batch_id={batch_id}" for batch_id in range(310)),
        "batch_id=999.tmp",
        "old",
    ]:
        (tmp_path / "data" / name).mkdir(parents=True)
        (tmp_path / "data" / name / "report.csv").write_text("n,country\n1,Alba\n")
    with mock.patch(
        "tallyflow.sources.publication.CsvRecords", wraps=CsvRecords
    ) as reader:
        lines_df = Publication(spark, str(tmp_path), COUNTS_SCHEMA).lines(
            spark.range(marked).toDF("batch_id")
        )
    assert re.search(
        rf"PartitionFilters: .*<= {marked - 1}\)",
        capture_plan(reader.call_args.args[0], capsys),
    )
    assert collect_multiset(lines_df) == Counter(
        (batch_id, "Alba", 1) for batch_id in range(marked)
    )


@given(st.integers(-1_200, 1_200), st.integers(-1_200, 1_200))
def test_range_glob_matches_exact_range(low, high):
    pattern = re.compile(range_glob(low, high).strip("{}").replace(",", "|"))
    assert [
        number for number in range(-1_300, 1_300) if pattern.fullmatch(str(number))
    ] == list(range(low, high + 1))


def test_partitions_outside_requested_range_are_not_listed(spark, tmp_path):
    publication = Publication(spark, str(tmp_path), COUNTS_SCHEMA)
    publication.lay_out(
        spark.range(-20, 130).selectExpr(
            "'Alba' AS country", "id AS n", "id AS batch_id"
        )
    )
    for batch_ids, expected_file_count in [
        ((-3, 2), 6),
        ((98, 121), 24),
        ((500, 600), 0),
        ((), 0),
    ]:
        with mock.patch(
            "tallyflow.sources.publication.CsvRecords", wraps=CsvRecords
        ) as reader:
            lines_df = publication.lines(
                create_df(spark, "batch_id bigint", zip(batch_ids))
            )
        assert len(reader.call_args.args[0].inputFiles()) == expected_file_count
        assert collect_multiset(lines_df) == Counter(
            (batch_id, "Alba", batch_id) for batch_id in batch_ids if batch_id < 130
        )


def test_large_batch_is_split_into_files_without_changing_session_config(
    spark, tmp_path
):
    df = spark.range(1_010).selectExpr(
        "string(id) AS country", "id AS n", "id div 1000 AS batch_id"
    )
    publication = Publication(spark, str(tmp_path), COUNTS_SCHEMA)
    with mock.patch("tallyflow.sources.publication._ROWS_PER_FILE", 100):
        with mock.patch.object(type(spark.conf), "set", side_effect=AssertionError):
            publication.publish(df)
            assert collect_multiset(
                publication.read().select(*df.columns)
            ) == collect_multiset(df)
    large_batch_file_count, small_batch_file_count = (
        len(list(tmp_path.glob(f"data/batch_id={batch_id}/*.csv")))
        for batch_id in (0, 1)
    )
    assert large_batch_file_count > 2 and small_batch_file_count == 1


def test_uncommitted_batches_are_hidden_and_overwritten_while_committed_batches_are_preserved(
    spark, tmp_path
):
    def create_batches(n, *batch_ids):
        return create_df(
            spark,
            f"{COUNTS_SCHEMA}, batch_id bigint",
            [("Alba", n, batch_id) for batch_id in batch_ids],
        )

    publication = Publication(spark, str(tmp_path), COUNTS_SCHEMA, {"People": "n"})
    assert publication.read().isEmpty()
    assert publication.publish(create_batches(1, 1)) == 1
    with stopped_at(Publication, "add_markers"):
        publication.publish(create_batches(2, 1, 2))
    assert publication.read().select("batch_id", "n").collect() == [(1, 1)]
    assert publication.publish(create_batches(3, 1, 2)) == 1
    assert publication.publish(create_batches(4, 1, 2)) == 0
    assert sorted(publication.read().select("batch_id", "n").collect()) == [
        (1, 1),
        (2, 3),
    ]
    assert [file.read_text() for file in tmp_path.glob("data/batch_id=2/*.csv")] == [
        "country,People\nAlba,3\n"
    ]


def test_empty_batch_is_published_as_header_only_file(spark, tmp_path):
    publication = Publication(spark, str(tmp_path), COUNTS_SCHEMA)
    publication.publish(
        create_df(spark, f"{COUNTS_SCHEMA}, batch_id bigint", [("Alba", 1, 1)]),
        spark.range(2).toDF("batch_id"),
    )
    assert dict(
        publication.markers().select("batch_id", "declared_rows").collect()
    ) == {0: 0, 1: 1}
    assert [file.read_text() for file in tmp_path.glob("data/batch_id=0/*.csv")] == [
        "country,n\n"
    ]


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert fresh_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
