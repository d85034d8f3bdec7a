"""Generate a population whose random draws an auditor can reproduce using only MD5.

Each (location row, name) pair has its own draw by definition, so unlike in ``people``, every pair
must be hashed. Names are hashed against packed blocks of locations in the task that aggregates
the results, so pairs are never shuffled or stored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count_if, expr, inline, lit, struct

from tallyflow.functions.counts import alias_columns
from tallyflow.functions.draws import portable_draw, in_portable_sample
from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.operators.fanout import repeat_rows
from tallyflow.operators.lookup import Lookup
from tallyflow.operators.ordering import number_rows
from tallyflow.operators.pivot import category_report
from tallyflow.plans.population.inputs import (
    read_distinct_names,
    read_locations,
    drop_missing_continent,
)
from tallyflow.plans.reports.tallies import format_report, merge_counts
from tallyflow.vocabulary import (
    DEFAULT_SEED,
    DOSES,
    POPULATION_FRACTION,
    STATUS_COUNTS,
    STATUSES,
)

_LOCATIONS_PER_BLOCK = 256
_BLOCKS_PER_CHUNK = 1024


def count_replayable_population(
    locations: DataFrame, names: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Compute per-country counts for the distinct ``names``, using ``portable_draw`` for all randomness.

    A name's status uses the salt ``status`` and its dose count uses ``dose``, both modulo 3. Pairs are
    sampled with the salt ``sample``, keyed by continent, country, the 1-based row number among
    duplicate location rows, and name.
    """
    blocks, block_count = _build_location_blocks(locations)
    status = portable_draw(["user_name"], "status", seed) % len(STATUSES)
    doses = portable_draw(["user_name"], "dose", seed) % len(DOSES)
    people = names.select(
        "user_name", *alias_columns({"status_no": status, "doses": doses})
    )
    person_blocks = repeat_rows(
        people, lit(block_count), "block", ["user_name"], _BLOCKS_PER_CHUNK
    )
    sampled_pairs = (
        blocks.join(person_blocks)
        .select(*people.columns, inline("places"))
        .filter(
            in_portable_sample(
                fraction,
                ["continent", "country", "number", "user_name"],
                "sample",
                seed,
            )
        )
    )
    count_exprs = {
        name: count_if(col("status_no") == i) for i, name in enumerate(STATUS_COUNTS)
    }
    count_exprs |= {
        "not_vaccinated": count_if(col("doses") == 0),
        "vaccinated": count_if(col("doses") > 0),
    }
    return merge_counts(
        category_report(sampled_pairs, ["continent", "country"], count_exprs)
    )


def replayable_country_report(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the country report for the replayable population."""
    locations = read_locations(spark, data_dir)
    names = read_distinct_names(spark, data_dir)
    return format_report(
        count_replayable_population(locations, names, POPULATION_FRACTION, seed)
    )


def _build_location_blocks(locations: DataFrame) -> tuple[Lookup, int]:
    keys = ["continent", "country"]
    expanded = repeat_rows(
        deduplicate_with_counts(drop_missing_continent(locations).select(*keys)),
        col("copies"),
        "copy",
        keys,
    )
    indexed_locations, location_count = number_rows(expanded, [*keys, "copy"], "slot")
    blocks = indexed_locations.groupBy(
        expr(f"slot div {_LOCATIONS_PER_BLOCK}").alias("block")
    ).agg(
        collect_list(struct(*keys, expr("string(copy + 1) AS number"))).alias("places")
    )
    return Lookup(blocks, ["block"]), math.ceil(location_count / _LOCATIONS_PER_BLOCK)
