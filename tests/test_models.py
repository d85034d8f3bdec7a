"""Tests for iterative algorithms and fitted models, using brute-force references or held-out accuracy."""

import logging
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from tallyflow.plans.models.death_risk import DeathRiskModel, death_risk_model
from tallyflow.plans.models.fitted_attributes import fitted_name_attributes
from tallyflow.plans.models.gender import gender_from_name_model
from tallyflow.plans.models.profiles import country_profile_clusters
from tallyflow.plans.models.raking import raked_weights
from tallyflow.plans.names.variants import name_variant_clusters
from tallyflow.sources.stored_table import AppendTable
from tallyflow.vocabulary import AGES, BRANDS, DOSES, GENDERS, STATUSES
from tests.awkward_tables import BASE_TIME
from tests.support import (
    assert_within_binomial_bounds,
    create_df,
    read_table_rows,
    write_tables,
)

PROFILE_VALUES = {"status": STATUSES, "med": BRANDS, "med_count": DOSES}


def as_records(rows):
    return [
        {"record_id": record_id, "arrived_at": BASE_TIME, **row}
        for record_id, row in enumerate(rows)
    ]


def one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize(
    "query",
    [
        raked_weights,
        country_profile_clusters,
        death_risk_model,
        gender_from_name_model,
        fitted_name_attributes,
        name_variant_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_variant_clusters_match_brute_force_pairwise_comparison(spark, tmp_path):
    rng = random.Random(2)
    random_names = [
        "".join(rng.choices("abcé𝔘", k=rng.choice([5, 6, 6, 7]))) for _ in range(900)
    ]
    long_name = "".join(rng.choices("xyz", k=700))
    chain = ["q" * length for length in range(4, 60)]
    names = [
        *random_names,
        *chain,
        long_name,
        long_name[:-1],
        "w" + long_name,
        " MARLOWE ",
        "marlow",
        "marlo",
        "amrlowe",
        "",
        " ",
        None,
    ]
    normalized_names = {name.strip(" ").lower() for name in names if name} - {""}
    clusters = {name: {name} for name in normalized_names}
    for first, second in combinations(
        [name for name in normalized_names if len(name) >= 6], 2
    ):
        if abs(len(first) - len(second)) <= 1 and one_edit_apart(first, second):
            merged = clusters[first] | clusters[second]
            clusters |= dict.fromkeys(merged, merged)
    data_dir = write_tables(
        tmp_path, first_names=[{"first_name": name} for name in names]
    )
    expected = [
        (name, min(cluster), len(cluster)) for name, cluster in clusters.items()
    ]
    assert sorted(name_variant_clusters(spark, data_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_raked_weights_match_row_level_raking(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    locations = pd.DataFrame(read_table_rows(data_dir, "locations")).dropna(
        subset="continent"
    )
    targets = (
        locations[locations.inhabitants > 0].groupby("location_name").inhabitants.max()
    )
    records = pd.DataFrame(read_table_rows(data_dir, "person_records"))
    records = records[
        records.country.isin(targets.index)
        & records.gender.isin(GENDERS)
        & records.age.isin(AGES)
    ]
    records = records.assign(
        age_from=(records.age.astype(int) - 5) // 9 * 9 + 5, weight=1.0
    )
    total_population = targets[records.country.unique()].sum()
    margins = {"country": records.country.map(targets)}
    margins |= {
        column: total_population / records[column].nunique()
        for column in ("gender", "age_from")
    }
    for _, (margin, target) in product(range(20), margins.items()):
        records["weight"] *= target / records.groupby(margin).weight.transform("sum")
    cell_weights = records.groupby(list(margins)).weight
    actual = raked_weights(spark, data_dir).collect()
    assert {row[:3]: row.records for row in actual} == cell_weights.size().to_dict()
    assert {row[:3]: row.weight for row in actual} == pytest.approx(
        cell_weights.first().to_dict(), rel=1e-9
    )


def test_profile_clusters_minimize_within_cluster_sum_of_squares(spark, tmp_path):
    rng = random.Random(4)
    sizes = {
        "": 40,
        "Alba": 300,
        "Brill": 30,
        "Corve": 55,
        "Dun": 31,
        "Éire": 90,
        "Fal": 35,
        "Small": 29,
        None: 50,
    }
    rows = [
        {
            "country": country,
            **{
                column: rng.choice([*values, None])
                for column, values in PROFILE_VALUES.items()
            },
        }
        for country, size in sizes.items()
        for _ in range(size)
    ]
    actual = sorted(
        country_profile_clusters(
            spark, write_tables(tmp_path, person_records=as_records(rows))
        ).collect()
    )
    assert {row.country: row.records for row in actual} == {
        c: n for c, n in sizes.items() if c is not None and n >= 30
    }
    value_counts = Counter(
        (row["country"], column, row[column])
        for row in rows
        for column in PROFILE_VALUES
    )
    features = [
        (column, value) for column, values in PROFILE_VALUES.items() for value in values
    ]
    profiles = np.array(
        [
            [
                value_counts[(row.country, *feature)] / row.records
                for feature in features
            ]
            for row in actual
        ]
    )

    def compute_centroid_distances(labels):
        labels = np.array(labels)
        return np.linalg.norm(
            profiles - [profiles[labels == cluster].mean(axis=0) for cluster in labels],
            axis=1,
        )

    actual_labels = [row.cluster_no for row in actual]
    assert list(dict.fromkeys(actual_labels)) == [1, 2, 3, 4]
    assert [row.distance for row in actual] == pytest.approx(
        compute_centroid_distances(actual_labels)
    )
    min_inertia = min(
        (compute_centroid_distances((0, *labels)) ** 2).sum()
        for labels in product(range(4), repeat=len(actual) - 1)
    )
    assert (compute_centroid_distances(actual_labels) ** 2).sum() == pytest.approx(
        min_inertia
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_death_risk_model_maximizes_likelihood(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    allowed_values = {
        "status": STATUSES,
        "gender": GENDERS,
        "med_count": DOSES,
        "age": AGES,
    }
    records = {
        row["record_id"]: row for row in read_table_rows(data_dir, "person_records")
    }.values()
    valid_records = [
        row
        for row in records
        if all(row[column] in values for column, values in allowed_values.items())
    ]
    outcome_counts = Counter(
        (int(row["age"]), int(row["med_count"]), row["gender"], row["status"] == "Dead")
        for row in valid_records
    )
    cells = death_risk_model(spark, data_dir, str(tmp_path)).collect()
    assert sum(row.records for row in cells) == len(valid_records)
    for row in cells:
        assert (row.deaths, row.records - row.deaths) == (
            outcome_counts[(*row[:3], True)],
            outcome_counts[(*row[:3], False)],
        )
    features = np.array(
        [(1, row.age, row.doses, row.gender == "MALE") for row in cells]
    )
    assert features.T @ [
        row.deaths - row.records * row.risk for row in cells
    ] == pytest.approx(0, abs=1e-4)
    scoring_df = create_df(spark, "age int, doses int, gender string", [cells[0][:3]])
    assert (
        scoring_df.select(DeathRiskModel.load(spark, str(tmp_path)).risk()).first()[0]
        == cells[0].risk
    )


@pytest.mark.parametrize(
    "deaths", [(0, 0), (0, 10), (1, 7)], ids=["nobody", "separable", "mixed"]
)
def test_death_risk_model_handles_constant_features(spark, tmp_path, deaths):
    rows = [
        {
            "gender": "MALE",
            "med_count": "1",
            "age": age,
            "status": "Dead" if i < death_count else "Affected",
        }
        for age, death_count in zip(("20", "70"), deaths)
        for i in range(10)
    ]
    cells = sorted(
        death_risk_model(
            spark, write_tables(tmp_path, person_records=as_records(rows))
        ).collect()
    )
    assert [row.risk for row in cells] == pytest.approx(
        [death_count / 10 for death_count in deaths], abs=1e-6
    )


def test_gender_model_meets_baseline_accuracy_within_tolerance(
    spark, medium_dir, caplog
):
    with caplog.at_level(logging.INFO, "tallyflow"):
        predictions = gender_from_name_model(spark, medium_dir).collect()
    name_rows = read_table_rows(medium_dir, "first_names")
    gender_counts = Counter(
        ((row["first_name"] or "").strip(" ").lower(), row["gender"])
        for row in name_rows
    )
    male_margins = {
        name: gender_counts[name, "MALE"] - gender_counts[name, "FEMALE"]
        for name, _ in gender_counts
        if name
    }
    labels = {
        name: GENDERS[margin > 0] if margin else None
        for name, margin in male_margins.items()
    }
    assert {row.folded_name: row.label for row in predictions} == labels
    for row in predictions:
        assert (
            0 <= row.male_probability <= 1
            and row.predicted == GENDERS[row.male_probability > 0.5]
        )

    labeled_rows = [row for row in predictions if row.label]
    suffix_counts = Counter((row.folded_name[-2:], row.label) for row in labeled_rows)

    def predict_baseline(row):
        female_count, male_count = (
            suffix_counts[row.folded_name[-2:], gender] - (row.label == gender)
            for gender in GENDERS
        )
        return GENDERS[male_count > female_count]

    accuracy = np.mean([row.predicted == row.label for row in labeled_rows])
    baseline_accuracy = np.mean(
        [predict_baseline(row) == row.label for row in labeled_rows]
    )
    assert accuracy >= baseline_accuracy - 0.02
    assert (
        f"is {accuracy:.3f}; the baseline's is {baseline_accuracy:.3f}" in caplog.text
    )


def test_gender_model_has_no_label_leakage(spark, tmp_path):
    other_names = [
        ("Mara", "FEMALE"),
        ("Tara", "FEMALE"),
        ("Bek", "MALE"),
        ("a", "MALE"),
        ("Ara", None),
    ]
    scores = set()
    for gender in (*GENDERS, None):
        data_dir = write_tables(
            tmp_path / str(gender), first_names=[*other_names, ("Sara", gender)]
        )
        scores.add(
            gender_from_name_model(spark, data_dir)
            .where("folded_name = 'sara'")
            .first()
            .male_probability
        )
    assert len(scores) == 1 and scores.pop() < 0.5


def test_fitted_attributes_follow_empirical_distribution(spark, tmp_path):
    profile_counts = {
        ("Dead", "Sputnik", "0"): 1,
        ("Affected", "Covaxin", "2"): 6,
        ("Affected", "Sputnik", "1"): 3,
    }
    invalid_profiles = [("Dead", None, "0"), ("dead", "Covaxin", "1")]
    rows = [
        dict(zip(PROFILE_VALUES, values))
        for values in [*Counter(profile_counts).elements(), *invalid_profiles]
    ]
    names = [None, *(f"name {i}" for i in range(2_999))]
    data_dir = write_tables(
        tmp_path,
        person_records=as_records(rows),
        first_names=[(name,) for name in names * 2],
    )
    sampled_rows = fitted_name_attributes(
        spark, data_dir, str(tmp_path / "chances")
    ).collect()
    assert Counter(row.user_name for row in sampled_rows) == Counter(names)
    expected = {(*values, count / 10) for values, count in profile_counts.items()}
    assert (
        {row[1:] for row in sampled_rows}
        == expected
        == set(AppendTable(spark, f"{tmp_path}/chances").read().collect())
    )
    for values, count in Counter(row[1:] for row in sampled_rows).items():
        assert_within_binomial_bounds(count, len(names), values[-1])
