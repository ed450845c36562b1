"""Strongly connected components of independent directed graphs, one per value of a scope column.

A node is in the same component as its minimum descendant if that descendant is also an ancestor. Each iteration
finds every node's minimum ancestor and minimum descendant, and resolves the nodes where the two are equal. Edges
whose endpoints differ in either label are dropped, since they cannot be part of a cycle. Graphs that fit in a
single task are solved locally instead.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.operators.batches import map_groups
from tracklore.operators.components import index_nodes
from tracklore.operators.sequences import oversized_group_condition
from tracklore.sources.scratch import materialize


def strongly_connected_components(edges: DataFrame, scope: str) -> DataFrame:
    """Label each ``node`` of the edges from ``a`` to ``b`` with its ``component``, identified by its minimum node."""
    edges = materialize(edges.select(scope, "a", "b").distinct())
    assignments = [
        edges.select(scope, F.explode(F.array("a", "b")).alias("node")).withColumn(
            "component", F.col("node")
        )
    ]
    while (is_oversized := oversized_group_condition(edges, [scope])) is not None:
        assignments.append(
            _find_components_per_group(edges.where(~is_oversized), scope)
        )
        edges = edges.where(is_oversized)
        ancestors = _find_min_reachable_nodes(
            edges.toDF(scope, "b", "a"), scope
        ).withColumnRenamed("lowest", "ancestor")
        labels = _find_min_reachable_nodes(edges, scope).join(
            ancestors, [scope, "node"]
        )
        assignments.append(
            labels.where("lowest = ancestor").select(scope, "node", "lowest")
        )
        unresolved = labels.where("lowest != ancestor")
        labeled_edges = edges.join(
            unresolved.withColumnRenamed("node", "a"), [scope, "a"]
        )
        remaining_edges = labeled_edges.join(
            unresolved.withColumnRenamed("node", "b"),
            [scope, "b", "lowest", "ancestor"],
        )
        edges = materialize(remaining_edges.select(scope, "a", "b"))
    assignments.append(_find_components_per_group(edges, scope))
    return (
        reduce(DataFrame.union, assignments)
        .groupBy(scope, "node")
        .agg(F.min("component").alias("component"))
    )


def _find_min_reachable_nodes(edges: DataFrame, scope: str) -> DataFrame:
    """Find the minimum node (``lowest``) reachable from each ``node``, including itself.

    Uses pointer jumping so that long chains converge in few iterations: in addition to its edges, each node follows
    one shortcut whose length doubles every iteration.
    """
    successors = edges.selectExpr(scope, "stack(2, a, b, b, null) AS (node, ahead)")
    state = successors.groupBy(scope, "node").agg(
        F.coalesce(F.min("ahead"), "node").alias("ahead")
    )
    state = materialize(state.withColumn("lowest", F.col("node")))
    while True:
        augmented_edges = edges.selectExpr(scope, "a", "b", "false AS is_shortcut")
        augmented_edges = augmented_edges.union(
            state.selectExpr(scope, "node", "ahead", "true")
        )
        messages = augmented_edges.join(
            state.withColumnRenamed("node", "b"), [scope, "b"]
        ).withColumnRenamed("a", "node")
        min_messages = messages.groupBy(scope, "node").agg(
            F.min("lowest").alias("heard"),
            F.min(F.when(F.col("is_shortcut"), F.col("ahead"))).alias("ahead"),
        )
        updates = {
            "fell": F.col("heard") < F.col("lowest"),
            "lowest": F.least("heard", "lowest"),
        }
        state = materialize(
            state.drop("ahead")
            .join(min_messages, [scope, "node"])
            .withColumns(updates)
            .drop("heard")
        )
        if state.where("fell").isEmpty():
            return state.select(scope, "node", "lowest")


def _find_components_per_group(edges: DataFrame, scope: str) -> DataFrame:
    def find_components(pdf: pd.DataFrame, group_offsets: np.ndarray) -> pd.DataFrame:
        """Run Kosaraju's algorithm: a DFS, then a second DFS on the transposed graph in reverse postorder."""
        nodes, src, dst = index_nodes(pdf, group_offsets)
        postorder, _ = _depth_first_search(src, dst, range(len(nodes)))
        _, roots = _depth_first_search(dst, src, postorder[::-1])
        _, min_indexes, components = np.unique(
            roots, return_index=True, return_inverse=True
        )
        node_ids = nodes["node"].to_numpy()
        scopes = pdf[scope].to_numpy()[group_offsets[nodes["graph"]]]
        return pd.DataFrame(
            {
                scope: scopes,
                "node": node_ids,
                "component": node_ids[min_indexes[components]],
            }
        )

    return map_groups(
        edges,
        [scope],
        [],
        find_components,
        edges.toDF(scope, "node", "component").schema.toDDL(),
    )


def _depth_first_search(
    src: np.ndarray, dst: np.ndarray, start_nodes: list[int] | range
) -> tuple[list[int], list[int]]:
    """Run a DFS from each unvisited start node. Return the nodes in postorder and the DFS root of each node."""
    order = np.argsort(src)
    offsets = np.searchsorted(src[order], np.arange(len(start_nodes) + 1)).tolist()
    targets = dst[order].tolist()
    postorder = []
    roots = [-1] * len(start_nodes)
    next_edge = offsets[:-1]
    for start in (start for start in start_nodes if roots[start] < 0):
        roots[start], stack = start, [start]
        while stack:
            node = stack[-1]
            if next_edge[node] == offsets[node + 1]:
                postorder.append(stack.pop())
                continue
            target, next_edge[node] = targets[next_edge[node]], next_edge[node] + 1
            if roots[target] < 0:
                roots[target] = start
                stack.append(target)
    return postorder, roots
