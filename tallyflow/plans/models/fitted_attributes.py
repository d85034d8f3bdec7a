"""Sample attributes for names from the delivered records' joint distribution, not uniformly and independently."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from tallyflow.functions.draws import weighted_index, uniform
from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.plans.population.inputs import read_distinct_names
from tallyflow.plans.records.views import read_records
from tallyflow.sources.stored_table import store_result
from tallyflow.vocabulary import BRANDS, DEFAULT_SEED, DOSES, STATUSES
from tallyflow.workspace import fresh_folder, measure

_ALLOWED_VALUES = {"status": STATUSES, "med": BRANDS, "med_count": DOSES}
_COMBINATIONS = list(product(*_ALLOWED_VALUES.values()))


def fit_joint_distribution(records: DataFrame) -> DataFrame:
    """Return each valid observed combination of status, brand and doses, with its probability as ``chance``."""
    for column, values in _ALLOWED_VALUES.items():
        records = records.filter(col(column).isin(*values))
    counts, metrics = measure(
        deduplicate_with_counts(records.select(*_ALLOWED_VALUES), "rows"),
        total=F.sum("rows"),
    )
    return counts.select(
        *_ALLOWED_VALUES, (col("rows") / (metrics["total"] or 1)).alias("chance")
    )


def sample_combinations(
    names: DataFrame, probs_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one row of ``probs_df`` per ``user_name``, weighted by ``chance``; return no rows if it is empty."""
    rows = sorted(probs_df.select(*_ALLOWED_VALUES, "chance").take(len(_COMBINATIONS)))
    if not rows:
        return names.limit(0).unionByName(probs_df, allowMissingColumns=True)
    sampled_index = weighted_index([row.chance for row in rows], "draw")
    attributes = (
        get(lit(list(values)), "drawn").alias(column)
        for column, *values in zip(probs_df.columns, *rows)
    )
    return (
        names.withColumn("draw", uniform(["user_name"], "fitted", seed))
        .withColumn("drawn", sampled_index)
        .select(*names.columns, *attributes)
    )


def fitted_name_attributes(
    spark: SparkSession,
    data_dir: str,
    chances_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the joint distribution, save it to ``chances_path``, and sample attributes for every name."""
    distribution = fit_joint_distribution(read_records(spark, data_dir))
    probs_df = store_result(
        distribution, chances_path or fresh_folder(spark, "chances")
    )
    return sample_combinations(read_distinct_names(spark, data_dir), probs_df, seed)
