"""Connected components of many independent graphs, one per value of a graph key column.

Graphs that fit in a single task are solved locally in batches, with one shuffle. Larger ones are contracted with the
alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
which need a logarithmic number of iterations regardless of graph diameter.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.operators.batches import get_group_ids, map_groups
from tracklore.operators.sequences import oversized_group_condition
from tracklore.sources.scratch import materialize


def connected_components(edges: DataFrame, graph_key: str) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with the minimum node in its ``component``."""
    edges = materialize(edges.select(graph_key, "a", "b").distinct())
    is_large = oversized_group_condition(edges, [graph_key])
    if is_large is None:
        return _solve_local(edges, graph_key)
    local_components = _solve_local(edges.where(~is_large), graph_key)
    return local_components.unionByName(
        _contract_stars(edges.where(is_large), graph_key)
    )


def index_nodes(
    edges: pd.DataFrame, bounds: np.ndarray
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return a batch's nodes sorted by ``graph`` and ``node``, and the node indexes of each edge's endpoints."""
    codes, labels = pd.factorize(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]), sort=True
    )
    node_keys, node_indexes = np.unique(
        np.tile(get_group_ids(bounds), 2) * len(labels) + codes, return_inverse=True
    )
    nodes = pd.DataFrame(
        {"graph": node_keys // len(labels), "node": labels[node_keys % len(labels)]}
    )
    return nodes, node_indexes[: len(edges)], node_indexes[len(edges) :]


def _solve_local(edges: DataFrame, graph_key: str) -> DataFrame:
    def label_components(pdf: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        nodes, a, b = index_nodes(pdf, bounds)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        labels = nodes["node"].to_numpy()
        graph_ids = pdf[graph_key].to_numpy()[bounds[nodes["graph"]]]
        return pd.DataFrame(
            {graph_key: graph_ids, "node": labels, "component": labels[root]}
        )

    schema = edges.selectExpr(graph_key, "a AS node", "b AS component").schema.toDDL()
    return map_groups(edges, [graph_key], [], label_components, schema)


def _contract_stars(edges: DataFrame, graph_key: str) -> DataFrame:
    directed_edges = edges.where("a != b").selectExpr(
        graph_key, "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        directed_edges = materialize(
            _small_star(_large_star(directed_edges, graph_key), graph_key)
        )
        if _is_star_forest(directed_edges, graph_key):
            break
    nodes = edges.select(
        graph_key, F.explode(F.array("a", "b")).alias("high")
    ).distinct()
    with_roots = nodes.join(directed_edges.hint("merge"), [graph_key, "high"], "left")
    return with_roots.selectExpr(
        graph_key, "high AS node", "coalesce(low, high) AS component"
    )


def _min_neighbours(edges: DataFrame, graph_key: str) -> DataFrame:
    """Return the minimum neighbour of each ``high`` node.

    The result is as large as the graph and changes every iteration, so it is never broadcast.
    """
    return (
        edges.groupBy(graph_key, "high").agg(F.min("low").alias("lowest")).hint("merge")
    )


def _large_star(edges: DataFrame, graph_key: str) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, graph_key).withColumnRenamed("high", "low")
    joined = edges.join(min_neighbours, [graph_key, "low"], "left")
    return joined.selectExpr(
        graph_key, "high", "coalesce(lowest, low) AS low"
    ).distinct()


def _small_star(edges: DataFrame, graph_key: str) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges, graph_key), [graph_key, "high"])
    return joined.selectExpr(
        graph_key, "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame, graph_key: str) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        graph_key, "stack(2, high, true, low, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy(graph_key, "node").agg(
        F.count("*").alias("links"), F.bool_or("points_down").alias("leaf")
    )
    return degrees.where("leaf AND links > 1").isEmpty()
