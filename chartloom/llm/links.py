"""Group near duplicates into connected components from their pairwise edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.toolkit.components import connected_components
from chartloom.toolkit.scratch import materialize
from chartloom.toolkit.skew import lookup_join


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and, for each, the smallest node in its connected component.

    This preserves connectivity with one edge per node, so a task doesn't have to emit every pair it finds.
    """
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def with_component_min(
    df: DataFrame, edges: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add `output_column`: the minimum of `value_column` over the connected component of each row's `node`."""
    joined = lookup_join(
        df, connected_components(materialize(edges, "links")), ["node"]
    )
    with_components = materialize(
        joined.withColumn("component", F.coalesce("component", "node")), "groups"
    )
    component_mins = with_components.groupBy("component").agg(
        F.min(value_column).alias(output_column)
    )
    return lookup_join(with_components, component_mins, ["component"]).drop("component")
