"""Predict gender from name suffixes.

The model is the proportion of male names per suffix. Each proportion is smoothed towards that of the
next shorter suffix, so frequent long suffixes dominate and rare ones back off to shorter suffixes.
Because the model is count-based, leave-one-out scoring only requires subtracting each name's own
label from the counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, right

from tallyflow.operators.lookup import Lookup
from tallyflow.plans.names.spelling import aggregate_normalized_names
from tallyflow.plans.population.inputs import read_names
from tallyflow.workspace import checkpoint, measure

log = logging.getLogger(__name__)

_LENGTHS = range(5)
_BASELINE_LENGTH = 2
# Pseudocount: a suffix needs this many labelled names to carry the same weight as the next shorter suffix.
_SMOOTHING = 4


def score_leave_one_out(names: DataFrame) -> DataFrame:
    """Score each ``folded_name`` with its own ``label`` (FEMALE, MALE or null) held out.

    Adds ``male_probability``, ``predicted``, and a ``baseline`` for comparison: the majority label
    among the other names with the same two-character suffix.
    """
    suffixes = (
        checkpoint(names)
        .withColumn("length", explode(lit(list(_LENGTHS))))
        .withColumn("ending", right("folded_name", "length"))
    )
    suffix_counts = suffixes.groupBy("length", "ending").agg(
        count("label").alias("labelled"), F.expr("count_if(label = 'MALE') AS male")
    )
    leave_one_out_counts = [
        F.expr(f"sum({expr}) FILTER (WHERE length = {length}) AS {name}_{length}")
        for length in _LENGTHS
        for name, expr in [
            ("labelled", "labelled - int(label IS NOT NULL)"),
            ("male", "male - int(label <=> 'MALE')"),
        ]
    ]
    probability_sql = "0.5D"
    for length in _LENGTHS:
        probability_sql = f"(male_{length} + {_SMOOTHING} * {probability_sql}) / (labelled_{length} + {_SMOOTHING})"
    return (
        Lookup(suffix_counts, ["length", "ending"])
        .join(suffixes)
        .groupBy("folded_name", "label")
        .agg(*leave_one_out_counts)
        .selectExpr(
            "folded_name",
            "label",
            f"{probability_sql} AS male_probability",
            "if(male_probability > 0.5, 'MALE', 'FEMALE') AS predicted",
            f"if(2 * male_{_BASELINE_LENGTH} > labelled_{_BASELINE_LENGTH}, 'MALE', 'FEMALE') AS baseline",
        )
    )


def gender_from_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized name's majority and predicted gender, and log model and baseline accuracy."""
    label = "CASE WHEN female_rows > male_rows THEN 'FEMALE' WHEN male_rows > female_rows THEN 'MALE' END AS label"
    predictions, metrics = measure(
        score_leave_one_out(
            aggregate_normalized_names(read_names(spark, data_dir)).selectExpr(
                "folded_name", label
            )
        ),
        labelled=count("label"),
        model=F.expr("avg(int(predicted = label))"),
        baseline=F.expr("avg(int(baseline = label))"),
    )
    if metrics["labelled"]:
        log.info(
            "Held-out accuracy on %(labelled)d names is %(model).3f; the baseline's is %(baseline).3f",
            metrics,
        )
    return predictions.drop("baseline")
