"""Weighted PageRank over independent graphs, one per value of a scope column.

Graphs that fit in a single task are batched and computed locally. Larger graphs use iterative joins.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.operators.batches import map_groups
from tracklore.operators.components import index_nodes
from tracklore.operators.picks import with_group_share
from tracklore.operators.sequences import oversized_group_condition
from tracklore.sources.scratch import materialize


def page_rank(
    edges: DataFrame, scope: str, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, given edges from ``a`` to ``b`` with a positive ``weight``.

    The random walk follows an edge with probability ``damping``. Otherwise, and at dangling nodes, it teleports to a
    random node of the same graph. Iteration stops once the L1 change in every graph's scores is within ``tolerance``.
    """
    edges = edges.select(scope, "a", "b", F.col("weight").cast("double"))
    is_oversized = oversized_group_condition(edges, [scope])
    if is_oversized is None:
        return _iterate_local(edges, scope, damping, tolerance)
    local_scores = _iterate_local(edges.where(~is_oversized), scope, damping, tolerance)
    return local_scores.unionByName(
        _iterate_distributed(edges.where(is_oversized), scope, damping, tolerance)
    )


def _required_iterations(damping: float, tolerance: float) -> int:
    """Return the number of iterations needed to converge. Each shrinks the error by at least the damping factor."""
    return math.ceil(math.log(tolerance / 2, damping))


def _iterate_local(
    edges: DataFrame, scope: str, damping: float, tolerance: float
) -> DataFrame:
    def compute_scores(pdf: pd.DataFrame, group_offsets: np.ndarray) -> pd.DataFrame:
        nodes, src, dst = index_nodes(pdf, group_offsets)
        graph_ids = nodes["graph"].to_numpy()
        weights = pdf["weight"].to_numpy()
        transition_probs = damping * weights / np.bincount(src, weights)[src]
        scores = uniform_probs = 1 / np.bincount(graph_ids)[graph_ids]
        for _ in range(_required_iterations(damping, tolerance)):
            link_scores = np.bincount(
                dst, scores[src] * transition_probs, minlength=len(nodes)
            )
            scores = (
                link_scores
                + (1 - np.bincount(graph_ids, link_scores))[graph_ids] * uniform_probs
            )
        scopes = pdf[scope].to_numpy()[group_offsets[graph_ids]]
        return pd.DataFrame({scope: scopes, "node": nodes["node"], "score": scores})

    schema = edges.selectExpr(scope, "a AS node", "weight AS score").schema.toDDL()
    return map_groups(edges, [scope], [], compute_scores, schema)


def _iterate_distributed(
    edges: DataFrame, scope: str, damping: float, tolerance: float
) -> DataFrame:
    transitions = materialize(
        with_group_share(edges, [scope, "a"], "weight", "chance").withColumnRenamed(
            "a", "node"
        )
    )
    nodes = edges.select(
        scope, F.explode(F.array("a", "b")).alias("node"), F.lit(1).alias("one")
    ).distinct()
    scores = materialize(with_group_share(nodes, [scope], "one", "score"))
    for _ in range(_required_iterations(damping, tolerance)):
        scores = _run_iteration(scores, transitions, scope, damping)
        deltas = scores.groupBy(scope).agg(
            F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved")
        )
        if deltas.where(F.col("moved") > tolerance).isEmpty():
            break
    return scores.select(scope, "node", "score")


def _run_iteration(
    scores: DataFrame, transitions: DataFrame, scope: str, damping: float
) -> DataFrame:
    contribution = (F.col("score") * F.col("chance") * damping).alias("followed")
    contributions = transitions.join(scores, [scope, "node"]).select(
        scope, F.col("b").alias("node"), contribution
    )
    previous_scores = scores.selectExpr(
        scope, "node", "0D AS followed", "score AS before"
    )
    link_scores = materialize(
        previous_scores.unionByName(contributions, allowMissingColumns=True)
        .groupBy(scope, "node")
        .agg(F.sum("followed").alias("followed"), F.max("before").alias("before"))
    )
    teleport_scores = link_scores.groupBy(scope).agg(
        ((1 - F.sum("followed")) / F.count("*")).alias("jumped")
    )
    return link_scores.join(teleport_scores, scope).selectExpr(
        scope, "node", "before", "followed + jumped AS score"
    )
