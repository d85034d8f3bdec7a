"""Build the population incrementally from a stream of names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.plans.population.inputs import read_locations
from tallyflow.plans.population.people import (
    PERSON_COLUMNS,
    assign_people_to_locations,
    prepare_locations,
)
from tallyflow.session import overridden
from tallyflow.sources.stored_table import AppendTable, WriteId
from tallyflow.sources.tables import stream_table
from tallyflow.streaming.runner import foreach_update, run
from tallyflow.streaming.sightings import emit_first_occurrences, large_state_settings
from tallyflow.vocabulary import DEFAULT_SEED, POPULATION_FRACTION
from tallyflow.workspace import fresh_folder


def grow_population(
    names: DataFrame,
    locations: DataFrame,
    path: str,
    fraction: float = POPULATION_FRACTION,
    seed: int = DEFAULT_SEED,
    every: str | None = None,
) -> DataFrame:
    """Append people for the first occurrence of each ``user_name`` in the ``names`` stream; return the full table.

    The result matches the batch job's sample for the same seed.
    """
    spark = names.sparkSession
    prepared_locations = prepare_locations(locations)
    people = AppendTable(spark, f"{path}/people")
    people.create(", ".join(f"{column} string" for column in PERSON_COLUMNS))

    def append_people(new_names: DataFrame, write_id: WriteId) -> None:
        people.append(
            assign_people_to_locations(prepared_locations, new_names, fraction, seed),
            write_id,
        )

    unique_names = emit_first_occurrences(
        names, ["user_name"], F.min("gender").alias("gender")
    )
    state_overrides = overridden(spark, large_state_settings(spark))
    run(
        foreach_update(unique_names, append_people, f"{path}/progress"),
        every=every,
        starting=state_overrides,
    )
    return people.read()


def stream_population_growth(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Stream all available names and return the resulting population."""
    names = stream_table(spark, data_dir, "first_names").withColumnRenamed(
        "first_name", "user_name"
    )
    return grow_population(
        names, read_locations(spark, data_dir), path or fresh_folder(spark, "growth")
    )
