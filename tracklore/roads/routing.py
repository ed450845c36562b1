"""Batch trip routing using each user's segment preferences or learned habits."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, haversine_m
from tracklore.navigation.preferences import is_avoided, is_preferred
from tracklore.operators.shortest_paths import cheapest_paths
from tracklore.roads.network import (
    build_directed_edges,
    snap_to_junctions,
    snap_to_road_endpoints,
    segment_of,
)
from tracklore.schemas import ROAD_TYPES
from tracklore.sources.scratch import materialize

# Columns of the routing weights table: a length multiplier per road type and a penalty in meters per turn.
ROAD_WEIGHTS = {road_type: f"{road_type}_weight" for road_type in ROAD_TYPES}
TURN_COSTS = {"left": "left_turn_m", "right": "right_turn_m", "u_turn": "u_turn_m"}
MIN_ROAD_WEIGHT = 0.1

SNAP_RADIUS_M = 500.0

# Cost multipliers for roads that the user prefers or avoids, or that match their usual road type.
PREFERRED_FACTOR = 0.5
AVOIDED_FACTOR = 3.0
USUAL_TYPE_FACTOR = 0.8

_ENDPOINT_COLUMNS = ["origin", "destination"]
_DEFAULT_PROFILE = "shortest"


def find_preferred_routes(
    requests: DataFrame,
    lines: DataFrame,
    preferences: DataFrame,
    preferred_factor: float = PREFERRED_FACTOR,
    avoided_factor: float = AVOIDED_FACTOR,
    snap_m: float = SNAP_RADIUS_M,
) -> DataFrame:
    """Return each trip's lowest-cost route under its user's preferences, its cost and the shortest-path length.

    All three are null if either endpoint has no junction within ``snap_m``, or if no path connects the endpoints.
    """
    factors = preferences.select(
        _user_profile_key(),
        "segment_id",
        _preference_cost_factor(preferred_factor, avoided_factor),
    ).dropna()
    search_fn = partial(
        cheapest_paths,
        factors=factors,
        min_factor=min(preferred_factor, avoided_factor, 1.0),
    )
    return _route_trips(requests, lines, search_fn, snap_m)


def habit_routes(
    requests: DataFrame,
    lines: DataFrame,
    weights: DataFrame,
    snap_m: float = SNAP_RADIUS_M,
) -> DataFrame:
    """Route trips like ``find_preferred_routes``, using road type and turn weights that generalize to unseen roads.

    ``lines`` must include each segment's road type. Weights are per user; users without any get the shortest route.
    """
    habits = weights.select(_user_profile_key(), *_profile_cost_maps())
    return _route_trips(requests, lines, partial(cheapest_paths, habits=habits), snap_m)


def find_preferred_paths(
    searches: DataFrame, edges: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Find the path and preference-weighted ``cost`` for each search between two road map junctions.

    Searches with no path are dropped. If ``user_id`` is null, the cost is the path length.
    """
    with_profile = searches.withColumn(
        "profile", F.coalesce(_user_profile_key(), F.lit(_DEFAULT_PROFILE))
    )
    factors = preferences.select(
        _user_profile_key(), "segment_id", _preference_cost_factor()
    ).dropna()
    return _search_road_graph(with_profile, edges, factors).drop("profile")


def find_personalized_paths(
    requests: DataFrame,
    lines: DataFrame,
    edges: DataFrame,
    preferences: DataFrame,
    weights: DataFrame,
) -> DataFrame:
    """Return ``id``, ``cost`` and ``path`` for routable trips, using weights, preferences and ``usual_road_type``."""
    requests = requests.withColumn(
        "profile", F.to_json(F.struct("user_id", "usual_road_type"))
    )
    profiles = requests.select("profile", "user_id", "usual_road_type").distinct()
    factors = (
        preferences.join(profiles, "user_id")
        .select("profile", "segment_id", _preference_cost_factor())
        .dropna()
    )

    usual_type_map = F.when(
        F.isnotnull("usual_road_type"),
        F.create_map("usual_road_type", F.lit(USUAL_TYPE_FACTOR)),
    )
    factor_maps = (
        F.coalesce(factors_by_type, F.create_map())
        for factors_by_type in (F.col("roads"), usual_type_map)
    )
    road_weights = F.map_zip_with(
        *factor_maps,
        lambda _, weight, factor: F.coalesce(weight * factor, weight, factor),
    ).alias("roads")
    learned_costs = weights.select("user_id", *_profile_cost_maps())
    habits = profiles.join(learned_costs, "user_id", "left").select(
        "profile", road_weights, "turns"
    )

    snapped = snap_stops(
        requests,
        _ENDPOINT_COLUMNS,
        lambda points: snap_to_road_endpoints(points, lines, SNAP_RADIUS_M),
    )
    searches = materialize(snapped.join(requests.select("id", "profile"), "id"))
    return _search_road_graph(searches, edges, factors, habits).select(
        "id", "cost", "path"
    )


def snap_stops(
    trips: DataFrame, stops: Sequence[str], snap_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each trip's ``id`` and ``user_id``, with each stop snapped to a junction, or null if unmatched.

    ``snap_fn`` maps a ``point`` column to a ``junction`` column.
    """
    points = trips.select("id", F.posexplode(F.array(*stops)).alias("stop_no", "point"))
    junctions = (
        F.max(F.when(F.col("stop_no") == i, F.col("junction"))).alias(stop)
        for i, stop in enumerate(stops)
    )
    return trips.select("id", "user_id").join(
        snap_fn(points).groupBy("id").agg(*junctions), "id", "left"
    )


def _search_road_graph(
    searches: DataFrame,
    edges: DataFrame,
    factors: DataFrame,
    habits: DataFrame | None = None,
) -> DataFrame:
    # A road whose geometry stops short of its junctions can be shorter than the distance between them, so scale
    # down the lower bound on cost accordingly.
    span_m = haversine_m(Position.of("from_junction"), Position.of("to_junction"))
    min_ratio = edges.agg(
        F.least(F.min(F.try_divide("length_m", span_m)), F.lit(1.0))
    ).first()[0]
    paths = cheapest_paths(
        searches.filter("origin != destination"),
        edges,
        factors,
        PREFERRED_FACTOR * min_ratio,
        habits,
    )
    zero_length_paths = searches.filter("origin = destination").selectExpr(
        "*", "0D AS cost", "array() AS path"
    )
    return searches.join(paths, ["profile", *_ENDPOINT_COLUMNS]).unionByName(
        zero_length_paths
    )


def _preference_cost_factor(
    preferred: float = PREFERRED_FACTOR, avoided: float = AVOIDED_FACTOR
) -> Column:
    return F.when(is_preferred(), preferred).when(is_avoided(), avoided).alias("factor")


def _profile_cost_maps() -> list[Column]:
    maps = {"roads": ROAD_WEIGHTS, "turns": TURN_COSTS}
    return [
        F.map_from_arrays(F.lit(list(cols)), F.array(*cols.values())).alias(name)
        for name, cols in maps.items()
    ]


def _user_profile_key() -> Column:
    return F.concat(F.lit("user:"), "user_id").alias("profile")


def _route_trips(
    trips: DataFrame,
    lines: DataFrame,
    search_fn: Callable[[DataFrame, DataFrame], DataFrame],
    snap_m: float,
) -> DataFrame:
    edges = materialize(build_directed_edges(lines))
    snapped = snap_stops(
        trips,
        _ENDPOINT_COLUMNS,
        lambda points: snap_to_junctions(points, edges, snap_m),
    )
    requests = materialize(snapped).select("*", _user_profile_key())
    paths = search_fn(
        requests.unionByName(requests.withColumn("profile", F.lit(_DEFAULT_PROFILE))),
        edges,
    )
    shortest = paths.filter(F.col("profile") == _DEFAULT_PROFILE).selectExpr(
        *_ENDPOINT_COLUMNS, "cost AS shortest_m"
    )
    routes = requests.join(paths, ["profile", *_ENDPOINT_COLUMNS], "left").join(
        shortest, _ENDPOINT_COLUMNS, "left"
    )
    segment_ids = F.transform("path", segment_of).alias("segment_ids")
    return routes.select(
        F.col("id").alias("trip_id"), "user_id", "cost", "shortest_m", segment_ids
    )
