"""Find the minimum-cost chain of candidates for a trip of any length, using the Viterbi algorithm.

A chain selects at most one candidate per point. It may start and end anywhere and skip a few points. A trip that fits
in one block is solved in a single pass. For a longer trip, each block first computes the minimum cost from every entry
state to every exit state. This small set of costs determines where the optimal chain crosses each block boundary, and
each block then reconstructs its part of the chain. The result does not depend on the block size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.operators.batches import (
    get_group_ids,
    argmin_per_group,
    map_groups,
    expand_ranges,
)
from tracklore.operators.sequences import Sequences
from tracklore.session import get_block_rows
from tracklore.sources.scratch import materialize

TransitionCostFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Sentinel state before the start of a chain and after its end.
_BOUNDARY_STATE = 0
# Maximum hash-based jitter added to a candidate's cost. It breaks ties so that summation order does not matter.
_TIE_BREAK = 1e-4

# A deliberately high estimate, used to size blocks.
_CANDIDATES_PER_POINT = 16

_BLOCK_KEY = ["trip_id", "block"]
_BLOCK_PATH_SCHEMA = (
    "trip_id string, block bigint, entry bigint, exit bigint, cost double"
)


@dataclass(frozen=True)
class ChainModel:
    """A Viterbi model. ``moves`` maps a batch of candidates to a transition cost function over two index arrays."""

    moves: Callable[[pd.DataFrame], TransitionCostFn]
    max_skipped: int

    def ways_through(self, pdf: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        """Compute the minimum cost from each entry of a block to each exit, replicating the block once per entry."""
        block_paths = []
        for block in (pdf.iloc[start:end] for start, end in pairwise(bounds)):
            entries = np.append(_BOUNDARY_STATE, block.loc[block["is_entry"], "state"])
            copies = pd.concat(
                [block.assign(entry=entry) for entry in entries], ignore_index=True
            )
            copy_bounds = np.arange(len(entries) + 1) * len(block)
            copies["cost"], _ = self._forward(copies, copy_bounds)
            end_rows = argmin_per_group(
                copies["cost"].to_numpy(), get_group_ids(copy_bounds)
            )
            block_paths += [
                copies.assign(exit=copies["state"])[copies["is_exit"]],
                copies.iloc[end_rows].assign(exit=_BOUNDARY_STATE),
            ]
        return pd.concat(
            [
                paths.loc[
                    np.isfinite(paths["cost"]), [*_BLOCK_KEY, "entry", "exit", "cost"]
                ]
                for paths in block_paths
            ]
        )

    def chosen(self, pdf: pd.DataFrame, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates on the minimum-cost chain from each block's ``entry`` to its ``exit``."""
        cost, backpointers = self._forward(pdf, bounds)
        is_valid_end = (pdf["exit"] == _BOUNDARY_STATE) | (pdf["exit"] == pdf["state"])
        is_selected = np.zeros(len(pdf), bool)
        rows = argmin_per_group(
            np.where(is_valid_end, cost, np.inf), get_group_ids(bounds)
        )
        while len(rows):
            is_selected[rows] = True
            rows = backpointers[rows][backpointers[rows] >= 0]
        return is_selected & ~pdf["is_entry"].to_numpy()

    def _forward(
        self, pdf: pd.DataFrame, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, vectorized across blocks, and return each candidate's minimum cost and backpointer."""
        block_ids = get_group_ids(bounds)
        emission_cost = pdf["own_cost"].to_numpy()
        is_entry = pdf["is_entry"].to_numpy()
        is_point_start = (np.diff(pdf["point_no"].to_numpy(), prepend=-1) != 0) | (
            np.diff(block_ids, prepend=-1) != 0
        )
        point_ids = np.cumsum(is_point_start) - 1
        point_starts = np.flatnonzero(is_point_start)
        depth = point_ids - point_ids[bounds[:-1]][block_ids]
        lookback_starts = point_starts[
            point_ids - np.minimum(depth, self.max_skipped + 1)
        ]

        start_conditions = [
            pdf["entry"] == pdf["state"],
            (pdf["entry"] == _BOUNDARY_STATE) & ~is_entry,
        ]
        cost = np.select(start_conditions, [0.0, emission_cost], np.inf)
        backpointers = np.full(len(pdf), -1)
        transition_cost = self.moves(pdf)
        target_rows = np.flatnonzero((depth > 0) & ~is_entry)
        by_depth = target_rows[np.argsort(depth[target_rows], kind="stable")]
        for rows in np.split(
            by_depth, np.flatnonzero(np.diff(depth[by_depth], prepend=0))
        )[1:]:
            sources, group_ids = expand_ranges(
                lookback_starts[rows],
                point_starts[point_ids[rows]] - lookback_starts[rows],
            )
            targets = rows[group_ids]
            path_cost = (
                cost[sources]
                + transition_cost(sources, targets)
                + emission_cost[targets]
            )
            best = argmin_per_group(path_cost, group_ids)
            best = best[path_cost[best] < cost[rows]]
            cost[targets[best]], backpointers[targets[best]] = (
                path_cost[best],
                sources[best],
            )
        return cost, backpointers


def find_min_cost_chains(
    candidates: DataFrame,
    trips: Sequences,
    model: ChainModel,
    output_columns: list[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the ``output_columns`` of the candidates on each trip's minimum-cost chain.

    A candidate has a ``trip_id``, a ``point_no`` (consecutive from 0), an identifying hash ``state``, and an emission
    cost ``own_cost``, which is negative when selecting it is better than skipping its point. Short trips already
    partitioned by trip into ``num_partitions`` are solved without another shuffle.
    """
    jitter = F.pmod("state", F.lit(2**40)) * (_TIE_BREAK / 2**40)
    candidates = candidates.withColumn("own_cost", F.col("own_cost") + jitter)
    single_block_defaults = {
        "is_entry": False,
        "entry": _BOUNDARY_STATE,
        "exit": _BOUNDARY_STATE,
    }
    sort_columns = ["point_no", "state"]
    schema = candidates.select(output_columns).schema.toDDL()

    def solve_trips(pdf: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        return pdf.loc[
            model.chosen(pdf.assign(**single_block_defaults), bounds), output_columns
        ]

    def solve_blocks(pdf: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        return pdf.loc[model.chosen(pdf, bounds), output_columns]

    short_trip_candidates = (
        candidates if trips.is_long is None else candidates.where(~trips.is_long)
    )
    short_trip_chains = map_groups(
        short_trip_candidates,
        ["trip_id"],
        sort_columns,
        solve_trips,
        schema,
        num_partitions,
    )
    if trips.is_long is None:
        return short_trip_chains
    block_candidates = materialize(
        _assign_blocks(candidates.where(trips.is_long), model.max_skipped + 1)
    )
    block_paths = map_groups(
        block_candidates,
        _BLOCK_KEY,
        sort_columns,
        model.ways_through,
        _BLOCK_PATH_SCHEMA,
    )
    best_paths = map_groups(
        block_paths,
        ["trip_id"],
        ["block"],
        _select_best_block_paths,
        _BLOCK_PATH_SCHEMA,
    ).drop("cost")
    blocks = block_candidates.drop("is_exit").join(best_paths, _BLOCK_KEY)
    return short_trip_chains.union(
        map_groups(blocks, _BLOCK_KEY, sort_columns, solve_blocks, schema)
    )


def _assign_blocks(candidates: DataFrame, overlap: int) -> DataFrame:
    """Assign candidates to blocks, copying those in a block's last ``overlap`` points into the next as entries."""
    point_no = F.col("point_no")
    block_size = max(
        overlap, get_block_rows(candidates.sparkSession) // _CANDIDATES_PER_POINT
    )
    first_block = F.floor(point_no / block_size)
    last_block = F.floor((point_no + overlap) / block_size)
    exploded = candidates.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    return exploded.withColumns(
        {
            "is_entry": F.col("block") > first_block,
            "is_exit": F.col("block") < last_block,
        }
    )


def _select_best_block_paths(ways: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
    """Select each trip's minimum-cost sequence of block paths, from start to end. ``ways`` must be in block order."""
    entries, exits, costs = (ways[name].tolist() for name in ("entry", "exit", "cost"))
    selected = []
    for start, end in pairwise(bounds):
        min_cost, backpointers = {}, {}
        for i in range(start, end):
            cost = costs[i] + (
                0.0 if entries[i] == _BOUNDARY_STATE else min_cost[entries[i]]
            )
            if cost < min_cost.get(exits[i], np.inf):
                min_cost[exits[i]], backpointers[exits[i]] = cost, i
        selected.append(backpointers[_BOUNDARY_STATE])
        while entries[selected[-1]] != _BOUNDARY_STATE:
            selected.append(backpointers[entries[selected[-1]]])
    return ways.iloc[selected]
