"""Raking weights that match the records to country populations, an even gender split and uniform ages.

Raking (iterative proportional fitting) rescales the weights to each marginal in turn, so a weight is
always the product of a country, a gender and an age band factor. Country factors are derived row by
row from the other two, so each iteration is a single aggregation over countries returning 18 values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.plans.population.inputs import get_listed_countries, read_locations
from tallyflow.plans.records.views import read_records
from tallyflow.vocabulary import AGES, GENDERS, MAX_AGE, MIN_AGE
from tallyflow.workspace import checkpoint

_BAND_YEARS = 9
_BANDS = range(MIN_AGE, MAX_AGE + 1, _BAND_YEARS)
_CELLS = [(gender, band) for gender in GENDERS for band in _BANDS]


def raked_weights(spark: SparkSession, data_dir: str, sweeps: int = 20) -> DataFrame:
    """Compute the per-record weight for each country, gender and nine-year age band."""
    targets = (
        get_listed_countries(read_locations(spark, data_dir))
        .select("country", "inhabitants")
        .dropna()
    )
    countries = checkpoint(
        _count_records_per_cell(read_records(spark, data_dir)).join(targets, "country")
    )
    cell_weights_sql = ", ".join(
        f"zeroifnull(sum(factor * counts[{i}]))" for i in range(len(_CELLS))
    )

    factors = prev_factors = np.ones((len(GENDERS), len(_BANDS)))
    for _ in range(sweeps):
        scaled = countries.selectExpr("counts", _country_factor(factors)).selectExpr(
            f"array({cell_weights_sql})"
        )
        prev_factors, factors = factors, _balance_factors(
            factors, np.reshape(scaled.collect()[0][0], factors.shape)
        )

    stack_args = ", ".join(
        f"'{gender}', {band}, counts[{i}], factor * {cell_factor!r}D"
        for i, ((gender, band), cell_factor) in enumerate(
            zip(_CELLS, factors.ravel().tolist())
        )
    )
    return (
        countries.selectExpr("country", "counts", _country_factor(prev_factors))
        .selectExpr(
            "country",
            f"stack({len(_CELLS)}, {stack_args}) AS (gender, age_from, records, weight)",
        )
        .filter("records > 0")
    )


def _count_records_per_cell(records: DataFrame) -> DataFrame:
    """Count each country's records with a valid gender and age, as a ``counts`` array in ``_CELLS`` order."""
    band = expr(
        f"{MIN_AGE} + (try_cast(age AS int) - {MIN_AGE}) div {_BAND_YEARS} * {_BAND_YEARS} AS band"
    )
    valid_records = records.filter(
        col("gender").isin(*GENDERS) & col("age").isin(*AGES)
    )
    counts_sql = ", ".join(
        f"sum(if(gender = '{gender}' AND band = {start}, rows, 0))"
        for gender, start in _CELLS
    )
    cell_counts = deduplicate_with_counts(
        valid_records.select("country", "gender", band), "rows"
    )
    return cell_counts.groupBy("country").agg(expr(f"array({counts_sql}) AS counts"))


def _country_factor(cell_factors: np.ndarray) -> str:
    """Build the SQL for the ``factor`` that scales a country to its population, given the cell factors."""
    factors_sql = ", ".join(f"{factor!r}D" for factor in cell_factors.ravel().tolist())
    total_sql = f"aggregate(zip_with(counts, array({factors_sql}), (n, f) -> n * f), 0D, (total, part) -> total + part)"
    return f"inhabitants / {total_sql} AS factor"


def _balance_factors(factors: np.ndarray, scaled_counts: np.ndarray) -> np.ndarray:
    """Rescale the cell factors to equalize the non-zero marginals, first by gender and then by age band."""
    for summed_axis in (1, 0):
        marginals = (factors * scaled_counts).sum(axis=summed_axis, keepdims=True)
        target = marginals.sum() / max(np.count_nonzero(marginals), 1)
        factors = factors * np.divide(
            target, marginals, out=np.ones_like(marginals), where=marginals > 0
        )
    return factors
