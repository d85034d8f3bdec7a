"""Tests for column expressions."""

import csv
import io
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, transform

from tallyflow.functions import draws
from tallyflow.functions.counts import category_counts
from tallyflow.functions.csv_lines import split_raw_fields, unquote
from tallyflow.functions.text import calendar_date, fold, whole_number
from tallyflow.functions.times import asof_stamp, seconds_between, utc_now
from tests.support import assert_within_binomial_bounds, create_df


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in sorted(df.select("place", expression(col("value"))).collect())
    ]


def split(line):
    return transform(split_raw_fields(line), unquote)


def test_whole_number_accepts_only_ascii_digits(spark):
    valid_cases = {"0": 0, " 1": 1, "02 ": 2, "999999999": 999999999}
    invalid_inputs = [
        "",
        " ",
        "x",
        "0.5",
        "-1",
        "+1",
        "1\n",
        "\t1",
        "１",
        "1000000000",
        "/",
        ":",
        None,
    ]
    assert evaluate_expression(
        spark, whole_number, [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_calendar_date_accepts_only_valid_iso_dates(spark):
    date_strings = ["2024-02-29", "2023-02-29", "2024-2-9", "0000-01-01", "2024-02-29 "]
    assert evaluate_expression(spark, calendar_date, date_strings) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_fold_trims_only_spaces_and_lowercases_unicode(spark):
    assert evaluate_expression(spark, fold, ["  ÉVA ", "\tAl", "ДАНА", "ΟΔΟΣ"]) == [
        "éva",
        "\tal",
        "дана",
        "οδος",
    ]


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    start = expr("TIMESTAMP_NTZ '2024-03-10 02:30:00'")
    timestamps = [
        dst_gap_time + timedelta(hours=1),
        dst_gap_time - timedelta(microseconds=1),
        datetime(987, 6, 5, 23, 59),
    ]
    assert evaluate_expression(
        spark, lambda end: seconds_between(start, end), timestamps[:2], "timestamp_ntz"
    ) == [3600, -1]
    assert evaluate_expression(spark, asof_stamp, timestamps, "timestamp_ntz") == [
        "20240310",
        "20240310",
        "09870605",
    ]


def test_utc_now_returns_current_utc_time(spark):
    actual = spark.range(1).select(utc_now()).first()[0]
    assert abs(
        actual.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)


def test_portable_draw_matches_published_values(spark):
    actual = evaluate_expression(
        spark,
        lambda _: draws.portable_draw(["value"], "status"),
        ["Customer#000000000", None],
    )
    assert actual == [3285200667, 3769059583]


@pytest.mark.parametrize("fraction", [0, 0.2, 0.75, 1])
def test_in_portable_sample_matches_draw_threshold(spark, fraction):
    is_below_threshold = draws.portable_draw(["id"], "sample") < int(
        fraction * draws.PORTABLE_RANGE
    )
    assert (
        spark.range(5_000)
        .filter(
            draws.in_portable_sample(fraction, ["id"], "sample") != is_below_threshold
        )
        .isEmpty()
    )


def test_keyed_hash_distinguishes_null_positions(spark):
    df = create_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), (None, None), ("", None), ("", "")],
    )
    assert df.select(draws.keyed_hash(["a", "b"], "salt")).distinct().count() == 5


def test_random_choice_is_independent_across_salts_and_seeds(spark):
    choice_cols = [
        draws.random_choice("abc", ["id"], salt, seed)
        for salt, seed in [("one", 1), ("two", 1), ("one", 2)]
    ]
    combination_counts = Counter(
        map(tuple, spark.range(27_000).select(*choice_cols).collect())
    )
    assert len(combination_counts) == 27
    for count in combination_counts.values():
        assert_within_binomial_bounds(count, 27_000, 1 / 27)


def test_category_counts_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="share a column"):
        category_counts("med", ["Covaxin", "covaxin"])


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é\n', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_round_trip(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate_expression(spark, split, map(to_csv_line, records)) == [
        [field or None for field in fields] for fields in records
    ]


def test_malformed_csv_lines_parse_to_null(spark):
    assert (
        evaluate_expression(
            spark, split, ['a"b', '"a', '"a"b', ' "a"', 'a,"b""', '"a"\n']
        )
        == [None] * 6
    )


def test_long_csv_line_is_parsed_without_truncation(spark):
    (fields,) = evaluate_expression(
        spark, split, ['"' + 'x""' * 100_000 + '"' + ',"y"' * 50_000]
    )
    assert fields == ['x"' * 100_000] + ["y"] * 50_000
