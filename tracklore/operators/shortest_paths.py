"""Batched shortest-path search on a road network of any size.

The network is partitioned into overlapping map tiles. In each iteration, every search runs A* within the tiles it
has reached, and its exit junctions form the next frontier. Iteration stops when no junction's cost improves. The
iteration count therefore scales with tiles crossed rather than edges traversed, and each task holds one tile.

A *label* records a search's lowest-cost known path to one such junction. It stores only the last leg and a pointer
to its parent label, and is written once. Full paths are reconstructed at the end, for the best goal labels only.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tracklore.functions.geo import Position
from tracklore.functions.turns import TURN_DEG, U_TURN_DEG
from tracklore.functions.vectors import Vector
from tracklore.operators.components import connected_components
from tracklore.operators.picks import keep_first
from tracklore.sources.scratch import materialize

TILE_DEGREES = 0.25

# Tiles overlap by this fraction of their width, so a path along a boundary does not need one iteration per crossing.
TILE_MARGIN = 0.25

# Searches in a hot tile are sharded across several tasks, each with its own copy of the tile's roads.
SEARCHES_PER_TASK = 500

SEARCH_KEY = ["profile", "origin", "destination"]

_TILE_COLUMNS = {"tile_x": "lon", "tile_y": "lat"}
_TASK_KEY = [*_TILE_COLUMNS, "shard"]
_LABEL_KEY = ["search", "node", "heading"]


class _SearchContext(NamedTuple):
    """State shared by all labels of a search. ``roads`` and ``turns`` are the profile's optional preferences."""

    search: int
    profile: str
    goal: int
    goal_x: float
    goal_y: float
    goal_z: float
    bound: float
    roads: list[tuple[str, float]] | None
    turns: list[tuple[str, float]] | None


class _EntryLabel(NamedTuple):
    """A label at which a search enters a tile."""

    node: int
    heading: float | None
    lon: float
    lat: float
    cost: float
    at_x: float
    at_y: float
    at_z: float


class _ReachedLabel(NamedTuple):
    """A label at which a search exits a tile or reaches its goal."""

    search: int
    node: int
    heading: float | None
    cost: float
    is_goal: bool
    lon: float
    lat: float
    parent_node: int
    parent_heading: float | None
    leg: list[str]


def cheapest_paths(
    searches: DataFrame,
    edges: DataFrame,
    factors: DataFrame | None = None,
    min_factor: float = 1.0,
    habits: DataFrame | None = None,
    tile_degrees: float = TILE_DEGREES,
) -> DataFrame:
    """Return the minimum ``cost`` and its ``path`` of edge ids for each distinct search that has a path.

    A search has a ``profile`` and the junctions ``origin`` and ``destination``, which are structs with ``lon`` and
    ``lat``. If it has a ``max_cost``, more expensive paths are pruned; otherwise it runs only if both endpoints are
    in the same connected component. A directed edge has ``edge_id``, ``segment_id``, ``from_junction`` and
    ``to_junction``, and its base cost is ``length_m``.

    ``factors`` scales that cost by a ``factor`` per profile and segment. The scaled cost must be at least
    ``min_factor`` times the distance between the edge's junctions. ``habits`` has two maps per profile: ``roads``
    scales the cost further by the edge's ``road_type``, and ``turns`` adds a penalty in meters for a left, right or
    U-turn into the edge's ``heading``.
    """
    queries = materialize(_prepare_searches(searches, edges, habits))
    roads = _partition_roads_by_tile(edges, tile_degrees)
    frontier = queries.selectExpr(
        "search",
        "xxhash64(origin) AS node",
        "double(null) AS heading",
        "origin.lon",
        "origin.lat",
        "0D AS cost",
    )
    best_costs = frontier.select(*_LABEL_KEY, "cost").limit(0)
    label_history = []
    while True:
        entries = _replicate_to_tiles(
            _with_cost_bounds(frontier, queries, best_costs),
            Position.named("lat", "lon"),
            tile_degrees,
        )
        candidates = _search_tiles(
            entries, frontier.count(), roads, factors, min_factor
        )
        label_history.append(
            materialize(_filter_improved_labels(candidates, best_costs))
        )
        frontier = label_history[-1].where("NOT is_goal").select(frontier.columns)
        if frontier.isEmpty():
            return queries.join(_reconstruct_paths(label_history), "search").select(
                *SEARCH_KEY, "cost", "path"
            )
        active_costs = best_costs.union(
            label_history[-1].select(best_costs.columns)
        ).join(frontier, "search", "left_semi")
        best_costs = materialize(
            active_costs.groupBy(_LABEL_KEY).agg(F.min("cost").alias("cost"))
        )


def _prepare_searches(
    searches: DataFrame, edges: DataFrame, habits: DataFrame | None
) -> DataFrame:
    """Deduplicate searches, keeping the highest ``max_cost``, and add a search id and goal columns."""
    searches = searches.dropna(subset=SEARCH_KEY)
    if "max_cost" not in searches.columns:
        graph_edges = edges.selectExpr(
            "0 AS map", "xxhash64(from_junction) AS a", "xxhash64(to_junction) AS b"
        )
        components = materialize(connected_components(graph_edges, "map").drop("map"))
        for endpoint in ("origin", "destination"):
            searches = searches.withColumn("node", F.xxhash64(endpoint)).join(
                components.toDF("node", f"{endpoint}_island"), "node"
            )
        searches = searches.where("origin_island = destination_island").withColumn(
            "max_cost", F.lit(math.inf)
        )
    queries = searches.groupBy(SEARCH_KEY).agg(F.max("max_cost").alias("max_cost"))
    queries = queries if habits is None else queries.join(habits, "profile", "left")
    goal_cols = {
        "goal": F.xxhash64("destination"),
        **Vector.at(Position.of("destination")).columns("goal"),
    }
    return queries.withColumns({"search": F.monotonically_increasing_id(), **goal_cols})


def _partition_roads_by_tile(edges: DataFrame, tile_degrees: float) -> DataFrame:
    node_cols = {
        "from_node": F.xxhash64("from_junction"),
        "to_node": F.xxhash64("to_junction"),
    }
    roads = edges.withColumns(
        node_cols | Vector.at(Position.of("to_junction")).columns("at")
    )
    roads = _replicate_to_tiles(
        roads, Position.of("from_junction"), tile_degrees, TILE_MARGIN
    )
    return roads.select("*", "to_junction.lon", "to_junction.lat").drop(
        "from_junction", "to_junction"
    )


def _replicate_to_tiles(
    df: DataFrame, at: Position, tile_degrees: float, margin: float = 0.0
) -> DataFrame:
    """Replicate each row to the tiles within ``margin`` of its position. Tile indexes wrap around the globe."""
    for name, axis in _TILE_COLUMNS.items():
        tile_coord = getattr(at, axis) / tile_degrees
        df = df.withColumn(
            name,
            F.explode(
                F.sequence(F.floor(tile_coord - margin), F.floor(tile_coord + margin))
            ),
        )
        df = df.withColumn(name, F.pmod(name, F.lit(round(360 / tile_degrees))))
    return df


def _with_cost_bounds(
    frontier: DataFrame, queries: DataFrame, best_costs: DataFrame
) -> DataFrame:
    """Join each label to its search and add the cost ``bound`` above which paths are pruned."""
    goal_costs = best_costs.selectExpr("search", "node AS goal", "cost AS best")
    enriched_df = frontier.join(queries.drop("origin", "destination"), "search").join(
        goal_costs, ["search", "goal"], "left"
    )
    position_cols = Vector.at(Position.named("lat", "lon")).columns("at")
    return enriched_df.withColumns(
        {"bound": F.least("max_cost", "best"), **position_cols}
    )


def _filter_improved_labels(candidates: DataFrame, best_costs: DataFrame) -> DataFrame:
    """Keep the labels that improve on the best known cost. Existing labels win ties, as their null leg sorts first."""
    best_labels = keep_first(
        candidates.unionByName(best_costs, allowMissingColumns=True),
        _LABEL_KEY,
        ["cost", "leg", "parent_heading"],
    )
    return best_labels.where("leg IS NOT NULL")


def _reconstruct_paths(label_history: list[DataFrame]) -> DataFrame:
    """Follow parent pointers from each search's best goal label. A parent is always from the previous iteration."""
    goal_labels = (
        labels.where("is_goal").withColumn("pass", F.lit(iteration))
        for iteration, labels in enumerate(label_history)
    )
    best_goals = keep_first(reduce(DataFrame.union, goal_labels), ["search"], ["cost"])
    best_goals = best_goals.selectExpr(
        "pass", "search", "cost", "parent_node", "parent_heading", "leg AS path"
    )
    paths = best_goals.where(F.col("pass") == len(label_history) - 1)
    for iteration in reversed(range(len(label_history) - 1)):
        parent_key = F.struct(
            "search",
            F.col("parent_node").alias("node"),
            F.col("parent_heading").alias("heading"),
        )
        parents = label_history[iteration].select(
            F.struct(_LABEL_KEY).alias("label"), "parent_node", "parent_heading", "leg"
        )
        extended_paths = paths.select(
            "pass", "search", "cost", "path", parent_key.alias("label")
        ).join(parents, "label")
        extended_paths = extended_paths.withColumn(
            "path", F.concat("leg", "path")
        ).select(best_goals.columns)
        paths = materialize(
            extended_paths.union(best_goals.where(F.col("pass") == iteration))
        )
    return paths


def _search_tiles(
    frontier: DataFrame,
    labels: int,
    roads: DataFrame,
    factors: DataFrame | None,
    min_factor: float,
) -> DataFrame:
    tile_keys = list(_TILE_COLUMNS)
    shard_counts = frontier.groupBy(tile_keys).agg(
        F.ceil(F.count("*") / SEARCHES_PER_TASK).alias("shards")
    )
    entries = frontier.join(shard_counts, tile_keys).withColumn(
        "shard", F.pmod(F.xxhash64("search"), "shards")
    )

    # Each task receives its tile's roads, plus one row per cost factor that its profiles have on those roads.
    profiles = (
        entries.select(*_TASK_KEY, "profile").toDF(*_TASK_KEY, "profile").distinct()
    )
    # Broadcast the task keys (one row per task) to avoid shuffling the roads of inactive tiles.
    network = F.broadcast(profiles.select(_TASK_KEY).distinct()).join(roads, tile_keys)
    if factors is not None:
        tile_factors = factors.join(
            roads.select("segment_id", *tile_keys).distinct(), "segment_id"
        )
        network = network.unionByName(
            profiles.join(tile_factors, [*tile_keys, "profile"]),
            allowMissingColumns=True,
        )

    path_exprs = [
        "node AS parent_node",
        "heading AS parent_heading",
        "array('') AS leg",
        "true AS is_goal",
    ]
    schema = frontier.selectExpr(
        *_LABEL_KEY, "lon", "lat", "cost", *path_exprs
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def search_tile(entry_table: pa.Table, network_table: pa.Table) -> pa.Table:
        graph = _TileGraph(network_table, min_factor)
        sorted_entries = entry_table.sort_by(
            [(name, "ascending") for name in _LABEL_KEY]
        )
        offsets = np.unique(sorted_entries["search"].to_numpy(), return_index=True)[
            1
        ].tolist()
        entries = _to_named_tuples(sorted_entries, _EntryLabel)
        contexts = _to_named_tuples(sorted_entries.take(offsets), _SearchContext)
        spans = zip(contexts, offsets, [*offsets[1:], len(entries)])
        results = [
            label
            for context, start, end in spans
            for label in graph.search(context, entries[start:end])
        ]
        return (
            pa.table(dict(zip(_ReachedLabel._fields, zip(*results))), arrow_schema)
            if results
            else arrow_schema.empty_table()
        )

    # Searches are small but CPU-intensive, so their partitions must not be coalesced by size.
    num_partitions = max(
        frontier.sparkSession.sparkContext.defaultParallelism,
        math.ceil(labels / SEARCHES_PER_TASK),
    )
    left, right = (
        df.repartition(num_partitions, *_TASK_KEY).groupBy(_TASK_KEY)
        for df in (entries, network)
    )
    return left.cogroup(right).applyInArrow(search_tile, schema)


def _to_named_tuples[T](table: pa.Table, kind: type[T]) -> list[T]:
    """Convert a table to named tuples column by column, reading only their fields. Missing columns become ``None``."""
    columns = (
        table[name].to_pylist() if name in table.schema.names else [None] * len(table)
        for name in kind._fields
    )
    return list(map(kind, *columns))


class _TileGraph:
    """Adjacency array of the roads that start in one tile. A junction with no outgoing edges is a tile exit."""

    def __init__(self, network: pa.Table, min_factor: float):
        roads = network.filter(network["edge_id"].is_valid())
        factors = network.filter(network["edge_id"].is_null())
        roads = roads.sort_by([("from_node", "ascending"), ("edge_id", "ascending")])

        def to_tuples(table: pa.Table, *names: str) -> list[tuple]:
            nulls = [None] * len(table)
            columns = (
                table[name].to_numpy().tolist() if name in table.schema.names else nulls
                for name in names
            )
            return list(zip(*columns))

        nodes, offsets, out_degrees = np.unique(
            roads["from_node"].to_numpy(), return_index=True, return_counts=True
        )
        self._leaving = dict(
            zip(
                nodes.tolist(),
                map(range, offsets.tolist(), (offsets + out_degrees).tolist()),
            )
        )
        self._roads = to_tuples(
            roads, "to_node", "heading", "segment_id", "length_m", "road_type"
        )
        self._ends = to_tuples(roads, "lon", "lat")
        self._spots = to_tuples(roads, "at_x", "at_y", "at_z")
        self._edge_ids = roads["edge_id"].to_numpy()
        self._min_factor = min_factor
        self._factors: dict[str, dict[str, float]] = defaultdict(dict)
        for profile, segment_id, factor in to_tuples(
            factors, "profile", "segment_id", "factor"
        ):
            self._factors[profile][segment_id] = factor

    def search(
        self, context: _SearchContext, entries: list[_EntryLabel]
    ) -> Iterator[_ReachedLabel]:
        """Resume one A* search, yielding labels for its goal and for tile exits that may lead to a cheaper path."""
        goal = context.goal
        goal_xyz = (context.goal_x, context.goal_y, context.goal_z)
        bound = context.bound
        factors = self._factors[context.profile]
        road_weights = dict(context.roads or ())
        turn_penalties = dict(context.turns or ())
        min_cost_per_meter = self._min_factor * min([1.0, *road_weights.values()])
        queue, best_costs, tiebreaker = [], {}, count()

        def relax(
            node: int, heading: float | None, xyz: tuple, cost: float, path: tuple
        ) -> None:
            # The heading is part of the search state only if a turn penalty can still apply.
            state = node, heading if turn_penalties and node != goal else None
            if cost < best_costs.get(state, math.inf):
                best_costs[state] = cost
                # The heuristic is admissible because no road is shorter than the chord distance.
                estimated_cost = cost + min_cost_per_meter * math.dist(xyz, goal_xyz)
                heapq.heappush(
                    queue, (estimated_cost, next(tiebreaker), cost, state, path)
                )

        for entry in entries:
            relax(
                entry.node,
                entry.heading,
                (entry.at_x, entry.at_y, entry.at_z),
                entry.cost,
                entry,
            )
        while queue and queue[0][0] <= bound:
            _, _, cost, (node, heading), path = heapq.heappop(queue)
            if cost > best_costs[node, heading]:
                continue
            if node == goal or node not in self._leaving:
                yield _ReachedLabel(
                    context.search,
                    node,
                    heading,
                    cost,
                    node == goal,
                    *self._unwind(path),
                )
            if node == goal:
                return
            for edge_index in self._leaving.get(node, ()):
                next_node, next_heading, segment_id, length_m, road_type = self._roads[
                    edge_index
                ]
                edge_cost = (
                    length_m
                    * factors.get(segment_id, 1.0)
                    * road_weights.get(road_type, 1.0)
                )
                turn_cost = (
                    0.0
                    if heading is None
                    else turn_penalties.get(_turn_direction(heading, next_heading), 0.0)
                )
                relax(
                    next_node,
                    next_heading,
                    self._spots[edge_index],
                    cost + turn_cost + edge_cost,
                    (path, edge_index),
                )

    def _unwind(self, path: tuple) -> tuple:
        """Return a path's end coordinates, its start node and heading, and its edge ids.

        A path is a linked list: the tile's entry label, nested in one ``(path, edge_index)`` pair per edge traversed.
        """
        edge_indexes = []
        while not isinstance(path, _EntryLabel):
            path, edge_index = path
            edge_indexes.append(edge_index)
        lon, lat = self._ends[edge_indexes[0]] if edge_indexes else (path.lon, path.lat)
        return (
            lon,
            lat,
            path.node,
            path.heading,
            self._edge_ids[edge_indexes[::-1]].tolist(),
        )


def _turn_direction(before: float, after: float) -> str:
    turn_angle = (after - before + 540) % 360 - 180
    if TURN_DEG <= abs(turn_angle) < U_TURN_DEG:
        return "left" if turn_angle < 0 else "right"
    return "straight" if abs(turn_angle) < TURN_DEG else "u_turn"
