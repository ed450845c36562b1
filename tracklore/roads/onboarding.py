"""Onboarding job: infer initial road preferences from how users edit proposed routes by dragging them.

For each user and pair of endpoints, the latest directions call is the saved route, and the latest call without a
waypoint is the proposed route. Roads only on the saved route count as chosen, and roads only on the proposed route
count as dropped. Existing preferences from real trips and votes are never overwritten.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, is_valid_line
from tracklore.functions.text import name_based_uuid
from tracklore.maps.directions import get_routed_calls
from tracklore.navigation.preferences import derive_signal
from tracklore.operators.changes import fill_defaults
from tracklore.operators.spatial import join_near_lines
from tracklore.roads.road_map import filter_valid_roads
from tracklore.schemas import (
    ROAD_NETWORK,
    SAVED_ROUTES,
    SEGMENT_PREFERENCES,
    USER_SEGMENT,
)
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

ON_ROUTE_TOLERANCE_M = 10.0


def saved_routes(calls: DataFrame) -> DataFrame:
    """Return the latest call from ``get_routed_calls`` for each user and pair of endpoints.

    If there is no call without a waypoint, ``proposal_id`` falls back to the route's own ``response_id``.
    """
    sort_key = F.struct("requested_at", "response_id")
    latest, latest_direct = (
        F.max(key)["response_id"]
        for key in (sort_key, F.when(F.isnull("waypoint"), sort_key))
    )
    latest_ids = calls.groupBy(*SAVED_ROUTES.key).agg(
        latest.alias("response_id"),
        F.coalesce(latest_direct, latest).alias("proposal_id"),
    )
    route_columns = {
        "label": F.col("chosen_label"),
        "waypoints": F.array_compact(F.array("waypoint")),
    }
    return calls.join(
        latest_ids.select("response_id", "proposal_id"), "response_id"
    ).withColumns(route_columns)


def find_roads_on_routes(
    calls: DataFrame, road_map: DataFrame, tolerance_m: float = ON_ROUTE_TOLERANCE_M
) -> DataFrame:
    """Pair each ``response_id`` with every ``segment_id`` whose vertices are all within tolerance of its route."""
    vertices = filter_valid_roads(road_map).select(
        "segment_id",
        F.size("geometry").alias("vertices"),
        F.posexplode("geometry").alias("vertex_no", "vertex"),
    )
    lines = calls.filter(is_valid_line(F.col("geometry"))).select(
        "response_id", "geometry"
    )
    matches = join_near_lines(vertices, Position.of("vertex"), lines, tolerance_m)
    counts = matches.groupBy("response_id", "segment_id", "vertices").agg(
        F.count_distinct("vertex_no").alias("near")
    )
    return counts.filter("near = vertices").select("response_id", "segment_id")


def aggregate_road_choices(
    saved: DataFrame, calls: DataFrame, road_map: DataFrame
) -> DataFrame:
    """Count the saved routes on which each user kept, chose or dropped each road, and derive its ``signal``."""
    roles = saved.selectExpr(
        "user_id",
        "response_id AS route",
        "stack(2, true, response_id, false, proposal_id) AS (is_saved, response_id)",
    )
    segments = roles.join(
        find_roads_on_routes(calls.join(roles, "response_id", "left_semi"), road_map),
        "response_id",
    )
    per_route = segments.groupBy(*USER_SEGMENT, "route").agg(
        F.bool_or("is_saved").alias("saved"),
        F.bool_or(~F.col("is_saved")).alias("proposed"),
    )
    counts = per_route.groupBy(USER_SEGMENT).agg(
        F.count_if(F.col("saved") & F.col("proposed")).alias("kept_routes"),
        F.count_if(~F.col("proposed")).alias("chosen_routes"),
        F.count_if(~F.col("saved")).alias("dropped_routes"),
    )
    return counts.withColumn(
        "signal", derive_signal(F.col("chosen_routes"), F.col("dropped_routes"))
    )


def run_onboarding(store: TableStore, responses: DataFrame, now: datetime) -> DataFrame:
    """Upsert the saved routes from ``responses`` and insert a preference for each user-road pair that has none.

    Returns the result of ``aggregate_road_choices``, with ``is_new`` marking the inserts. A rerun inserts nothing.
    """
    with store.change() as change:
        calls = materialize(get_routed_calls(responses))
        saved = change.upsert(SAVED_ROUTES, saved_routes(calls))
        existing = change.read_or_empty(SEGMENT_PREFERENCES, near=saved).selectExpr(
            *USER_SEGMENT, "false AS is_new"
        )
        choices = aggregate_road_choices(saved, calls, change.read(ROAD_NETWORK)).join(
            existing.distinct(), USER_SEGMENT, "left"
        )
        choices = materialize(choices.fillna({"is_new": True}))
        inserts = choices.filter("is_new").withColumn(
            "id", name_based_uuid(SEGMENT_PREFERENCES.name, *USER_SEGMENT)
        )
        change.append(
            SEGMENT_PREFERENCES, fill_defaults(inserts, SEGMENT_PREFERENCES, now)
        )
    return choices
