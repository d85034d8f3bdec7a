"""Deterministic sampling: a given seed selects the same rows regardless of input order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, log2, when

from tallyflow.functions.draws import validate_probability, uniform
from tallyflow.operators.dedup import deduplicate_with_counts, top_per_key
from tallyflow.operators.fanout import repeat_rows
from tallyflow.operators.lookup import Lookup
from tallyflow.vocabulary import DEFAULT_SEED


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample keys with probability ``fraction``, keeping all their rows. A smaller fraction yields a subset."""
    return df.filter(uniform(keys, "sample", seed) < validate_probability(fraction))


def sample_rows(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, treating duplicate rows independently.

    ``keys`` must be unique apart from exact duplicates. Adds ``draw``, the row's random value, which is
    below ``fraction``. Filtering it by a smaller fraction yields exactly the sample for that fraction.

    Duplicates are counted on the key columns only. Unique rows are sampled during the scan, and only
    duplicated rows are shuffled and resampled.
    """
    random_value = uniform([*keys, "_copy"], "sample", seed)
    is_sampled = random_value < validate_probability(fraction)
    duplicate_lookup = Lookup(
        deduplicate_with_counts(df.select(*keys), "_copies").filter("_copies > 1"),
        keys,
        match_nulls=True,
    )
    unique_sample_df = duplicate_lookup.join(
        df.withColumn("_copy", lit(0).cast("bigint")).filter(is_sampled), "left_anti"
    )
    duplicates_df = repeat_rows(
        duplicate_lookup.join(df).distinct(), col("_copies"), "_copy", keys
    ).drop("_copies")
    return unique_sample_df.unionByName(duplicates_df.filter(is_sampled)).select(
        *df.columns, random_value.alias("draw")
    )


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    keys: Sequence[str],
    quota: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``quota`` distinct rows per stratum without replacement, or all of them if there are fewer.

    ``keys`` must be unique apart from exact duplicates. Adds ``stratum_rows`` and a sampling ``weight``
    that sums to it. The rows with the lowest random values are selected. A log2 histogram of those
    values gives a cutoff per stratum, so only about twice the quota needs to be sorted.
    """
    if quota < 1:
        raise ValueError(f"A quota is at least 1, which {quota} is not")
    randomized_df = df.withColumn("_lot", uniform(keys, "quota", seed)).withColumn(
        "_power", floor(log2("_lot"))
    )
    histogram_df = deduplicate_with_counts(
        randomized_df.select(*strata, *keys, "_power").distinct().drop(*keys), "_rows"
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*strata).orderBy("_power")
    ) - col("_rows")
    cutoffs_df = (
        histogram_df.withColumn("_needed", when(preceding_count < quota, col("_power")))
        .groupBy(*strata)
        .agg(F.max("_needed").alias("_reach"), F.sum("_rows").alias("stratum_rows"))
    )
    candidates_df = (
        Lookup(cutoffs_df, strata, match_nulls=True)
        .join(randomized_df)
        .filter("_lot = 0 OR _power <= _reach")
        .distinct()
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(quota))
    sampled_df = top_per_key(candidates_df, strata, ["_lot", *keys], quota, "_place")
    return sampled_df.select(*df.columns, "stratum_rows", weight.alias("weight"))
