"""Build populations by randomly sampling the Cartesian product of locations and names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallyflow.functions.counts import alias_columns
from tallyflow.operators.pairing import SLOT, Partners
from tallyflow.plans.population.attributes import with_attributes
from tallyflow.plans.population.inputs import (
    genders_and_names,
    get_listed_countries,
    read_distinct_names,
    deduplicate_names,
    read_locations,
    drop_missing_continent,
)
from tallyflow.plans.reports.tallies import merge_counts
from tallyflow.vocabulary import (
    DEFAULT_SEED,
    POPULATION_FRACTION,
    REPORT_COUNTS,
    STATUSES,
    VACCINE_STATUSES,
)
from tallyflow.workspace import measure

PERSON_COLUMNS = (
    "continent",
    "country",
    "gender",
    "user_name",
    "status",
    "med",
    "med_count",
    "vaccine_status",
)


def prepare_locations(locations: DataFrame, within: Sequence[str] = ()) -> Partners:
    """Prepare location rows for pairing with names. Duplicate rows count as separate locations."""
    return Partners(
        drop_missing_continent(locations).select(*within, "continent", "country"),
        within,
    )


def assign_people_to_locations(
    location_sampler: Partners, names: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Sample (location, name) pairs as people. ``names`` must have a unique ``user_name`` and a ``gender``."""
    return location_sampler.sample(
        with_attributes(names, seed), ["user_name"], fraction, seed
    ).select(*PERSON_COLUMNS)


def build_population(
    locations: DataFrame,
    names: DataFrame,
    fraction: float = POPULATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a population by sampling each (location row, distinct name) pair with probability ``fraction``."""
    return assign_people_to_locations(
        prepare_locations(locations), deduplicate_names(names), fraction, seed
    )


def count_population(
    locations: DataFrame,
    names: DataFrame,
    fraction: float,
    seed: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute per-country counts for the population sampled from the distinct ``names``.

    Person rows are aggregated in the task that samples them, so they are never joined, shuffled or stored.
    If given, ``within`` lists the grouping columns that identify separate populations in both inputs.
    """
    location_sampler = prepare_locations(locations, within)
    categories = [("status", value) for value in STATUSES] + [
        ("vaccine_status", value) for value in VACCINE_STATUSES
    ]
    flags = {
        name: col(column) == value
        for name, (column, value) in zip(REPORT_COUNTS, categories)
    }
    people = with_attributes(names, seed, [*within, "user_name"]).select(
        *within, "user_name", *alias_columns(flags)
    )
    location_counts = (
        location_sampler.draw(people, ["user_name"], fraction, seed)
        .groupBy(*within, SLOT)
        .agg(*(count_if(name).alias(name) for name in REPORT_COUNTS))
    )
    return merge_counts(location_sampler.attach(location_counts, unique=True), within)


def synthetic_population(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a 20% sample of all (location row, name) pairs, with each name's attributes."""
    return build_population(
        read_locations(spark, data_dir), genders_and_names(spark, data_dir), seed=seed
    )


def weighted_population(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample (country, name) pairs with probability ``chance``, proportional to inhabitants and at most 20%."""
    populations = (
        get_listed_countries(read_locations(spark, data_dir))
        .select("country", "inhabitants")
        .dropna()
    )
    countries, metrics = measure(populations, largest=F.max("inhabitants"))
    probability = POPULATION_FRACTION * col("inhabitants") / (metrics["largest"] or 1)
    country_sampler = Partners(countries.select("country", probability.alias("chance")))
    pairs = country_sampler.sample(
        read_distinct_names(spark, data_dir), ["user_name"], "chance", seed
    )
    return pairs.select("country", "user_name", "chance")
