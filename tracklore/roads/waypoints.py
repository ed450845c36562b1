"""Find road map routes through the waypoints that users add by dragging a route.

There are no turn costs, so the lowest-cost route is the lowest-cost path to the waypoint followed by the lowest-cost
path from it. The legs of all requests, and the direct paths used for comparison, are deduplicated and searched in one
batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import drop_consecutive_duplicates
from tracklore.operators.sequences import collect_ordered_list
from tracklore.roads.network import (
    build_directed_edges,
    orient_geometry,
    snap_to_road_endpoints,
    segment_of,
)
from tracklore.roads.routing import SNAP_RADIUS_M, find_preferred_paths, snap_stops
from tracklore.schemas import LINE
from tracklore.sources.scratch import materialize

_STOPS = ["origin", "waypoint", "destination"]
_LEGS = {
    "direct": ("origin", "destination"),
    "first": ("origin", "waypoint"),
    "second": ("waypoint", "destination"),
}


def routes_through_waypoints(
    requests: DataFrame,
    lines: DataFrame,
    preferences: DataFrame,
    snap_m: float = SNAP_RADIUS_M,
) -> DataFrame:
    """Route each request (``id``, ``user_id``, ``origin``, nullable ``waypoint``, ``destination``) on the road map.

    Adds the preference-weighted ``cost``, the ``direct_cost`` without the waypoint, ``length_m``,
    ``roads_to_waypoint``, the ``segment_ids`` in driving order and their ``geometry``. All but the direct cost are null
    if a stop is unreachable or has no road endpoint within ``snap_m``. A ``waypoints`` array replaces ``waypoint``.
    """
    stops = snap_stops(
        requests, _STOPS, lambda points: snap_to_road_endpoints(points, lines, snap_m)
    )
    stack_args = ", ".join(
        f"'{leg}', {start}, {end}" for leg, (start, end) in _LEGS.items()
    )
    legs = stops.selectExpr(
        "id",
        "user_id",
        f"stack({len(_LEGS)}, {stack_args}) AS (leg, origin, destination)",
    )
    paths = find_preferred_paths(
        materialize(legs), materialize(build_directed_edges(lines)), preferences
    )
    leg_columns = (
        F.max(F.when(F.col("leg") == leg, F.struct("cost", "path"))).alias(leg)
        for leg in _LEGS
    )

    def waypoint_or_direct(via_waypoint: Column, direct_col: str) -> Column:
        return F.when(F.isnull("waypoint"), F.col(direct_col)).otherwise(via_waypoint)

    routes = materialize(
        requests.join(paths.groupBy("id").agg(*leg_columns), "id", "left").select(
            *requests.drop("waypoint").columns,
            F.array_compact(F.array("waypoint")).alias("waypoints"),
            waypoint_or_direct(
                F.col("first.cost") + F.col("second.cost"), "direct.cost"
            ).alias("cost"),
            F.col("direct.cost").alias("direct_cost"),
            F.when(F.isnotnull("second"), F.array_size("first.path")).alias(
                "roads_to_waypoint"
            ),
            waypoint_or_direct(
                F.concat("first.path", "second.path"), "direct.path"
            ).alias("path"),
        )
    )
    defaults = {"length_m": F.lit(0.0), "geometry": F.array().cast(LINE)}
    path_columns = {
        name: F.when(F.isnotnull("path"), F.coalesce(name, default))
        for name, default in defaults.items()
    }
    enriched = routes.join(
        _with_route_geometry(routes, lines), "id", "left"
    ).withColumns(path_columns)
    return enriched.withColumn("segment_ids", F.transform("path", segment_of)).drop(
        "path"
    )


def _with_route_geometry(routes: DataFrame, lines: DataFrame) -> DataFrame:
    path_edges = routes.select("id", F.posexplode("path").alias("road_no", "edge_id"))
    segments = path_edges.withColumn("segment_id", segment_of(F.col("edge_id"))).join(
        lines, "segment_id"
    )
    geometries = collect_ordered_list(
        orient_geometry(F.col("geometry"), F.col("edge_id")), ["road_no"]
    )
    merged = segments.groupBy("id").agg(
        F.sum("length_m").alias("length_m"), F.flatten(geometries).alias("geometry")
    )
    return merged.withColumn("geometry", drop_consecutive_duplicates(F.col("geometry")))
