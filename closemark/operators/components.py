"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in few
iterations even on long chains, never increases the edge count, and never collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.operators.lookup import Lookup
from closemark.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``id`` with its component's minimum id as ``root``, given edges with ``low_id`` < ``high_id``.

    Root nodes have no row of their own.
    """
    edges = materialize(edges.select("low_id", "high_id").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.selectExpr("high_id AS id", "low_id AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether all components are stars: no node has two lower neighbours, or a lower and a higher one."""
    endpoints = edges.selectExpr(
        "stack(2, high_id, true, low_id, false) AS (id, has_lower)"
    )
    nodes = endpoints.groupBy("id").agg(
        F.expr("bool_or(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> Lookup:
    min_neighbours = edges.groupBy(F.col("high_id").alias(node_alias)).agg(
        F.min(edges["low_id"]).alias("lowest")
    )
    return Lookup(min_neighbours, [node_alias])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = _get_min_neighbours(edges, "low_id").attach(edges, "left")
    return joined.selectExpr("coalesce(lowest, low_id) AS low_id", "high_id").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = _get_min_neighbours(edges, "high_id").attach(edges)
    return (
        joined.selectExpr("lowest", "if(low_id = lowest, high_id, low_id)")
        .toDF("low_id", "high_id")
        .distinct()
    )
