"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join


def _with_lowest_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add `lowest`, the minimum of the endpoint in `node_col` and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.expr("min(low) AS lowest")
    )
    return lookup_join(edges, min_neighbours, [node_col]).withColumn(
        "lowest", F.coalesce("lowest", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_lowest_neighbour(edges, "low").selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    return _with_lowest_neighbour(edges, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, identified by the component's lowest node."""
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
        if _is_star_forest(edges):
            return edges.selectExpr(
                "explode(array(high, low)) AS node", "low AS component"
            ).distinct()
