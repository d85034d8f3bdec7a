"""Unregularized logistic regression of death risk on age, doses and gender.

The features have 81 x 3 x 2 combinations, so the records aggregate to at most 486 rows of sufficient
statistics. One pass over the data gives the exact fit, whereas a general-purpose solver would need
one pass per iteration.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, exp

from tallyflow.plans.records.views import read_records
from tallyflow.sources.files import Folder
from tallyflow.vocabulary import AGES, DOSES, GENDERS, STATUSES
from tallyflow.workspace import checkpoint, fresh_folder

_MODEL_FILE = "death_risk.json"
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class DeathRiskModel:
    """Intercept and coefficients (age in years, dose count, male indicator) for the log-odds of death."""

    intercept: float
    per_year: float
    per_dose: float
    if_male: float

    @classmethod
    def fit(cls, training_df: DataFrame) -> DeathRiskModel:
        """Fit the model to the output of ``aggregate_training_data`` by maximum likelihood."""
        rows = training_df.selectExpr(
            "1", "age", "doses", "int(gender = 'MALE')", "records", "deaths"
        ).collect()
        matrix = np.array(rows, dtype=float).reshape(-1, 6)
        return cls(
            *_maximise_likelihood(matrix[:, :4], matrix[:, 4], matrix[:, 5]).tolist()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeathRiskModel:
        """Load a saved model from the folder ``path``."""
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the folder ``path``, which must not already contain one."""
        Folder(spark, path).write_new_text(_MODEL_FILE, json.dumps(asdict(self)))

    def risk(self) -> Column:
        """Return the probability of death from the numeric ``age`` and ``doses`` and string ``gender`` columns."""
        male = (col("gender") == "MALE").cast("int")
        logit = (
            self.intercept
            + col("age") * self.per_year
            + col("doses") * self.per_dose
            + male * self.if_male
        )
        return 1 / (1 + exp(-logit))


def aggregate_training_data(records: DataFrame) -> DataFrame:
    """Count distinct valid ``records`` and ``deaths`` by ``age``, ``doses`` and ``gender``."""
    allowed_values = {
        "status": STATUSES,
        "gender": GENDERS,
        "med_count": DOSES,
        "age": AGES,
    }
    for column, values in allowed_values.items():
        records = records.filter(col(column).isin(*values))
    return (
        records.selectExpr(
            "record_id",
            "try_cast(age AS int) AS age",
            "try_cast(med_count AS int) AS doses",
            "gender",
            "status = 'Dead' AS died",
        )
        .distinct()
        .groupBy("age", "doses", "gender")
        .agg(count("*").alias("records"), count_if("died").alias("deaths"))
    )


def death_risk_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit the model, save it to ``model_path``, and score the aggregated training data with the reloaded model."""
    model_path = model_path or fresh_folder(spark, "death-risk")
    training_df = checkpoint(aggregate_training_data(read_records(spark, data_dir)))
    DeathRiskModel.fit(training_df).save(spark, model_path)
    return training_df.withColumn("risk", DeathRiskModel.load(spark, model_path).risk())


def _maximise_likelihood(
    features: np.ndarray, trials: np.ndarray, deaths: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method, using least squares to handle constant features and step halving on overshoot."""

    def log_likelihood(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return -(
            deaths @ np.logaddexp(0, -logits)
            + (trials - deaths) @ np.logaddexp(0, logits)
        )

    beta = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        risk = np.exp(-np.logaddexp(0, -features @ beta))
        neg_hessian = features.T * (trials * risk * (1 - risk)) @ features
        step = np.linalg.lstsq(
            neg_hessian, features.T @ (deaths - trials * risk), rcond=None
        )[0]
        # Near the maximum, rounding error can mask an improvement, so allow a small decrease before halving.
        min_log_likelihood = log_likelihood(beta) * (1 + _TOLERANCE)
        while log_likelihood(beta + step) < min_log_likelihood:
            step /= 2
        beta = beta + step
        if np.abs(step).max() < _TOLERANCE:
            break
    return beta
