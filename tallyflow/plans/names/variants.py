"""Cluster names that are transitively connected by an edit distance of one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, length

from tallyflow.operators.components import connected_components
from tallyflow.operators.fanout import repeat_rows
from tallyflow.operators.lookup import Lookup
from tallyflow.operators.ordering import number_rows
from tallyflow.plans.names.spelling import aggregate_normalized_names
from tallyflow.plans.population.inputs import read_names
from tallyflow.workspace import checkpoint

# Shorter names are within one edit of too many unrelated names.
MIN_LINKED_LENGTH = 6
_SPLITS_PER_CHUNK = 256


def build_typo_edges(names: DataFrame) -> DataFrame:
    """Build edges between ``node`` IDs that connect all ``folded_name`` values one edit apart.

    Each name is split into a prefix and suffix around every character and at every character boundary.
    Names that share both differ by one substitution, insertion or deletion. Linking each to the group's
    smallest node connects them without enumerating all pairs. The prefix and suffix are shuffled as a
    128-bit hash, so the key size does not depend on the name's length.
    """
    eligible_names = names.filter(length("folded_name") >= MIN_LINKED_LENGTH)
    split_hashes = (
        repeat_rows(
            eligible_names,
            length("folded_name") * 2 + 1,
            "gap",
            ["node"],
            _SPLITS_PER_CHUNK,
        )
        .selectExpr(
            "node",
            "left(folded_name, int(gap div 2)) AS head",
            "substring(folded_name, int((gap + 3) div 2)) AS tail",
        )
        .selectExpr(
            "node", "xxhash64(1, head, tail) AS high", "xxhash64(2, tail, head) AS low"
        )
    )
    shared_hashes = (
        split_hashes.groupBy("high", "low")
        .agg(F.min("node").alias("first"), count("*").alias("names"))
        .filter("names > 1")
        .drop("names")
    )
    return (
        Lookup(shared_hashes, ["high", "low"])
        .join(split_hashes)
        .select("first", "node")
    )


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized name with its typo cluster's lexicographically smallest name and size."""
    normalized_names = aggregate_normalized_names(read_names(spark, data_dir)).select(
        "folded_name"
    )
    nodes = number_rows(normalized_names, ["folded_name"], "node").rows
    members = checkpoint(
        nodes.join(connected_components(build_typo_edges(nodes)), "node", "left")
    )
    clusters = (
        members.filter(isnotnull("component"))
        .groupBy("component")
        .agg(F.min("folded_name").alias("smallest"), count("*").alias("size"))
    )
    return (
        Lookup(clusters, ["component"])
        .join(members, "left")
        .selectExpr(
            "folded_name",
            "coalesce(smallest, folded_name) AS cluster_name",
            "nvl(size, 1) AS cluster_size",
        )
    )
