"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyflow.session import is_local


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyflow-"))
    return configured_dir or sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def attach_observation(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``rows`` that collects ``metrics`` during the next action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def measure(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and return them with the named ``metrics``, computed in the same pass."""
    observed_df, observation = attach_observation(rows, **metrics)
    return checkpoint(observed_df), observation.get


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and return a DataFrame that reads them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
