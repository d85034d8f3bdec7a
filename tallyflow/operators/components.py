"""Connected components by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each node is mapped to the node with the lowest pseudorandom rank among itself and its neighbours.
This shrinks the graph by a constant factor on average, so even a long chain is fully contracted in
a logarithmic number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyflow.operators.lookup import Lookup
from tallyflow.workspace import fresh_folder, attach_observation, write_table


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its connected ``component``.

    ``edges_df`` must have two non-null ``bigint`` columns. Edge direction, duplicate edges and
    self-loops are ignored. Each component is labelled with the ID of one of its nodes.
    """
    graph_df, edge_count = _materialize_edges(_normalize_edges(edges_df.toDF("a", "b")))
    mappings = []
    while edge_count:
        mapping = Lookup(_find_min_neighbours(graph_df, len(mappings)), ["node"])
        mappings.append(mapping.table)
        src_mapped_df = mapping.join(graph_df.toDF("node", "b")).selectExpr(
            "component AS a", "b AS node"
        )
        graph_df, edge_count = _materialize_edges(
            _normalize_edges(
                mapping.join(src_mapped_df).selectExpr("a", "component AS b")
            )
        )
    if not mappings:
        return graph_df.toDF("node", "component")

    labels_df = mappings.pop()
    for mapping in reversed(mappings):
        label_lookup = Lookup(labels_df.toDF("component", "final"), ["component"])
        labels_df = label_lookup.join(mapping, "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(graph_df: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by node ID, so a star centred on its smallest node contracts immediately.
    """

    def get_rank(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col) if iteration else col(node_col)

    min_endpoint = when(get_rank("a") < get_rank("b"), col("a")).otherwise(col("b"))
    candidates_df = graph_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        min_by("offer", get_rank("offer")).alias("component")
    )


def _materialize_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Write the edges to a table and return it with its row count.

    A checkpoint is avoided because it inherits size estimates that multiply with every iteration.
    """
    observed_df, observation = attach_observation(edges_df, rows=count("*"))
    return (
        write_table(observed_df, fresh_folder(edges_df.sparkSession, "edges")),
        observation.get["rows"],
    )
