"""Test the distributions and seeded reproducibility of random attributes, populations and samples."""

import logging
from collections import Counter
from itertools import combinations, product

import pytest

from tallyflow.operators.sampling import sample_rows
from tallyflow.plans.population import attributes
from tallyflow.plans.population.inputs import read_distinct_names, read_locations
from tallyflow.plans.population.people import (
    PERSON_COLUMNS,
    build_population,
    count_population,
    synthetic_population,
    weighted_population,
)
from tallyflow.plans.records.samples import (
    country_quota_sample,
    sample_by_record_id,
    record_sample,
)
from tallyflow.plans.records.views import read_records
from tallyflow.plans.reports.pivots import population_medicine_pivot
from tallyflow.plans.reports.tallies import count_by_country
from tallyflow.session import overridden
from tallyflow.sources.tables import SCHEMAS
from tallyflow.vocabulary import AGES, BRANDS, DOSES, STATUSES
from tests.support import (
    NO_PARTITION_COALESCING,
    NO_BROADCAST,
    assert_within_binomial_bounds,
    collect_multiset,
    append_table_file,
    create_df,
    split_into_chunks,
    read_table_rows,
)

COLUMN_VALUES = {"status": STATUSES, "age": AGES, "med": BRANDS, "med_count": DOSES}


@pytest.fixture(scope="module")
def reordered_dir(awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reordered")
    for table_name in SCHEMAS:
        for chunk in split_into_chunks(
            read_table_rows(awkward_dir, table_name)[::-1], 3
        ):
            append_table_file(data_dir, table_name, chunk)
    return str(data_dir)


def test_attributes_are_uniform_and_pairwise_independent(spark, medium_dir):
    rows = attributes.name_attributes(spark, medium_dir).collect()
    expected_names = {
        row["first_name"] for row in read_table_rows(medium_dir, "first_names")
    }
    assert Counter(row.user_name for row in rows) == Counter(expected_names)
    assert all(
        (row.vaccine_status == "Not Vaccinated") == (row.med_count == "0")
        for row in rows
    )
    for col_a, col_b in combinations(COLUMN_VALUES, 2):
        pair_counts = Counter((row[col_a], row[col_b]) for row in rows)
        possible_pairs = set(product(COLUMN_VALUES[col_a], COLUMN_VALUES[col_b]))
        assert set(pair_counts) <= possible_pairs
        for pair in possible_pairs:
            assert_within_binomial_bounds(
                pair_counts[pair], len(rows), 1 / len(possible_pairs)
            )
    assert {row.age for row in rows} == set(AGES)


@pytest.mark.parametrize(
    "query",
    [
        attributes.name_statuses,
        attributes.name_ages,
        attributes.name_brands,
        attributes.name_doses,
    ],
)
def test_name_attribute_does_not_depend_on_other_names(spark, awkward_dir, query):
    all_names_df = query(spark, awkward_dir)
    single_name_df = attributes.with_attributes(
        create_df(spark, "user_name string", [("Robin",)])
    ).select(*all_names_df.columns)
    assert (
        all_names_df.filter("user_name = 'Robin'").collect() == single_name_df.collect()
    )


def test_full_population_is_cross_product_of_valid_locations_and_distinct_names(
    spark, caplog
):
    valid_locations = [
        ("North", "Alba"),
        ("North", "Alba"),
        ("South", "Cap d'Or (isle)"),
        ("South", None),
    ]
    locations_df = create_df(
        spark,
        "continent string, country string",
        [*valid_locations, (None, "Everywhere")],
    )
    people = [("FEMALE", "Robin"), ("FEMALE", "ROBIN"), ("FEMALE", None)]
    names_df = create_df(
        spark,
        "gender string, user_name string",
        [("MALE", "Robin"), *people, ("MALE", None)],
    )
    with caplog.at_level(logging.INFO, "tallyflow"):
        population_df = build_population(locations_df, names_df, fraction=1).select(
            *PERSON_COLUMNS[:4]
        )
    assert collect_multiset(population_df) == Counter(
        location + person for location, person in product(valid_locations, people)
    )
    assert "5 name rows holding 3 distinct names" in caplog.text
    empty_df = build_population(locations_df, names_df, fraction=0)
    assert empty_df.isEmpty() and empty_df.columns == list(PERSON_COLUMNS)


def test_population_samples_20_percent_of_location_name_pairs(spark, small_dir):
    location_counts = Counter(
        row["location_name"]
        for row in read_table_rows(small_dir, "locations")
        if row["continent"] is not None
    )
    name_gender_pairs = {
        (row["first_name"], row["gender"])
        for row in read_table_rows(small_dir, "first_names")
    }
    names = {name for name, _ in name_gender_pairs}
    people = synthetic_population(spark, small_dir).collect()
    assert_within_binomial_bounds(
        len(people), location_counts.total() * len(names), 0.2
    )
    country_counts = Counter(row.country for row in people)
    name_counts = Counter(row.user_name for row in people)
    for country, row_count in location_counts.items():
        assert_within_binomial_bounds(
            country_counts[country], row_count * len(names), 0.2
        )
    for name in names:
        assert_within_binomial_bounds(name_counts[name], location_counts.total(), 0.2)
    assert len({row[2:] for row in people}) == len(names)
    assert {(row.user_name, row.gender) for row in people} <= name_gender_pairs


def test_report_counts_match_generated_population(spark, awkward_dir):
    population_df = synthetic_population(spark, awkward_dir)
    counts_df = count_population(
        read_locations(spark, awkward_dir),
        read_distinct_names(spark, awkward_dir),
        0.2,
        42,
    )
    assert collect_multiset(counts_df.drop("continent")) == collect_multiset(
        count_by_country(population_df).drop("continent")
    )
    brand_counts = collect_multiset(population_df.select("country", "med"))
    expected = {
        (country, *(brand_counts.get((country, brand)) for brand in BRANDS))
        for country, _ in brand_counts
    }
    assert collect_multiset(population_medicine_pivot(spark, awkward_dir)) == Counter(
        expected
    )


def test_weighted_population_is_proportional_to_inhabitants(spark, medium_dir):
    inhabitants = {}
    for row in read_table_rows(medium_dir, "locations"):
        if (
            None not in (row["location_name"], row["continent"])
            and (row["inhabitants"] or 0) > 0
        ):
            inhabitants[row["location_name"]] = max(
                row["inhabitants"], inhabitants.get(row["location_name"], 0)
            )
    probabilities = {
        country: 0.2 * count / max(inhabitants.values())
        for country, count in inhabitants.items()
    }
    name_count = read_distinct_names(spark, medium_dir).count()
    people = weighted_population(spark, medium_dir).collect()
    assert len({row[:2] for row in people}) == len(people)
    assert all(
        row.chance == pytest.approx(probabilities[row.country]) for row in people
    )
    assert_within_binomial_bounds(
        len(people),
        name_count * len(probabilities),
        sum(probabilities.values()) / len(probabilities),
    )
    country_counts = Counter(row.country for row in people)
    for country, probability in probabilities.items():
        assert_within_binomial_bounds(country_counts[country], name_count, probability)


@pytest.mark.parametrize(
    "query",
    [
        attributes.name_attributes,
        synthetic_population,
        weighted_population,
        record_sample,
        country_quota_sample,
    ],
)
def test_same_seed_gives_same_rows_regardless_of_input_order_and_partitioning(
    spark, awkward_dir, reordered_dir, query
):
    expected = collect_multiset(query(spark, awkward_dir, seed=3))
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": 5, **NO_BROADCAST, **NO_PARTITION_COALESCING},
    ):
        assert collect_multiset(query(spark, reordered_dir, seed=3)) == expected
    assert collect_multiset(query(spark, awkward_dir, seed=4)) != expected


def test_record_sample_contains_nested_10_percent_sample(spark, medium_dir):
    records_df = read_records(spark, medium_dir)
    all_rows = collect_multiset(records_df)
    sample_df = record_sample(spark, medium_dir)
    sample_20_pct = collect_multiset(sample_df.drop("in_tenth"))
    sample_10_pct = collect_multiset(sample_df.filter("in_tenth").drop("in_tenth"))
    assert sample_10_pct == collect_multiset(
        sample_rows(records_df, ["record_id"], 0.1).drop("draw")
    )
    assert sample_10_pct <= sample_20_pct <= all_rows
    assert_within_binomial_bounds(sample_20_pct.total(), all_rows.total(), 0.2)
    assert_within_binomial_bounds(sample_10_pct.total(), all_rows.total(), 0.1)


def test_duplicate_rows_are_sampled_independently(spark):
    assert_within_binomial_bounds(
        sample_rows(spark.range(200_000).selectExpr("7 AS id"), ["id"], 0.2).count(),
        200_000,
        0.2,
    )


def test_sample_by_id_keeps_all_duplicates_or_none(spark, small_dir):
    all_rows = collect_multiset(read_records(spark, small_dir))
    sample = collect_multiset(sample_by_record_id(spark, small_dir))
    assert all(count == all_rows[row] for row, count in sample.items())
    assert_within_binomial_bounds(len(sample), len(all_rows), 0.2)


def test_quota_sample_weights_sum_to_country_totals(spark, awkward_dir):
    records_by_id = {
        row["record_id"]: row for row in read_table_rows(awkward_dir, "person_records")
    }
    country_counts = Counter(row["country"] for row in records_by_id.values())
    sample = country_quota_sample(spark, awkward_dir, quota=25).collect()
    assert len({row.record_id for row in sample}) == len(sample)
    assert Counter(row.country for row in sample) == {
        country: min(count, 25) for country, count in country_counts.items()
    }
    for row in sample:
        assert row[:5] == tuple(
            records_by_id[row.record_id][name] for name in row.__fields__[:5]
        )
        assert (row.country_records, row.weight) == (
            country_counts[row.country],
            max(country_counts[row.country] / 25, 1),
        )
