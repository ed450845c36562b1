"""Frequented places, inferred from where a user's tracks start and end."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, map_cell
from tracklore.functions.vectors import Vector
from tracklore.operators.components import connected_components
from tracklore.operators.spatial import voxel_id_for_point, join_within_radius
from tracklore.operators.touching import find_connected_voxel_pairs
from tracklore.sources.scratch import materialize

_ENDPOINT_FIELDS = ("point_index", "recorded_at", "latitude", "longitude")
_POSITION_KEY = ["user_id", "latitude", "longitude"]


def collect_endpoints() -> Column:
    """Aggregate a track into an array of its first and last points; a single-point track yields one element."""

    def endpoint_struct(agg_func) -> Column:
        return F.struct(
            *(agg_func(name, "recorded_at").alias(name) for name in _ENDPOINT_FIELDS)
        )

    return F.array_distinct(
        F.array(endpoint_struct(F.min_by), endpoint_struct(F.max_by))
    )


def extract_endpoints(traces: DataFrame) -> DataFrame:
    """Return the first and last point of each track."""
    endpoints = traces.groupBy("source_file", "user_id").agg(
        collect_endpoints().alias("ends")
    )
    return endpoints.select("source_file", "user_id", F.inline("ends"))


def cluster_places_by_grid(endpoints: DataFrame, min_visits: int = 3) -> DataFrame:
    """Return each user's map cells with at least ``min_visits`` endpoints, along with the endpoints' centroid."""
    return (
        endpoints.withColumns(map_cell(Position.named()))
        .groupBy("user_id", "cell_y", "cell_x")
        .agg(
            F.count("*").alias("visit_count"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            F.max("recorded_at").alias("last_visited"),
        )
        .filter(F.col("visit_count") >= min_visits)
    )


def cluster_places_by_density(
    endpoints: DataFrame, radius_m: float = 50.0, min_neighbours: int = 3
) -> DataFrame:
    """Run exact DBSCAN per user, labelling each endpoint with its role and its cluster's minimum core point ID.

    Uses the grid method of Gan and Tao, "DBSCAN Revisited" (2015). All points in a voxel whose diagonal is the
    radius are neighbours, so every point in a dense voxel is a core point without any distance checks. Only points
    in sparse voxels need a neighbour search, so the cost stays linear even for a place with a million visits.
    """
    endpoints = materialize(endpoints)
    voxel_size_m = 0.999 * radius_m / math.sqrt(3)
    points = materialize(_aggregate_positions(endpoints, voxel_size_m))
    neighbours = materialize(
        _find_neighbours(
            points.filter(F.col("cube_weight") < min_neighbours), points, radius_m
        )
    )
    non_core = neighbours.groupBy(_POSITION_KEY).agg(
        F.sum("weight").alias("neighbours")
    )
    non_core = non_core.filter(F.col("neighbours") < min_neighbours)
    core_points = materialize(points.join(non_core, _POSITION_KEY, "left_anti"))

    clustered = _assign_places(core_points, radius_m, voxel_size_m)
    core_lookup = clustered.selectExpr(
        "user_id", "latitude AS near_lat", "longitude AS near_lon", "lowest", "place"
    )
    border_points = (
        neighbours.join(non_core, _POSITION_KEY, "left_semi")
        .join(core_lookup, ["user_id", "near_lat", "near_lon"])
        .groupBy(_POSITION_KEY)
        .agg(
            F.min_by("place", F.struct("distance_m", "lowest")).alias("place"),
            F.lit("border").alias("role"),
        )
    )
    members = clustered.select(
        *_POSITION_KEY, "place", F.lit("core").alias("role")
    ).unionByName(border_points)
    return endpoints.join(members, _POSITION_KEY, "left").selectExpr(
        "source_file",
        "point_index",
        "user_id",
        "coalesce(role, 'noise') AS role",
        "place.source_file AS place_file",
        "place.point_index AS place_point_index",
    )


def _aggregate_positions(endpoints: DataFrame, voxel_size_m: float) -> DataFrame:
    """Return one row per user and position, with its endpoint count, minimum endpoint ID and voxel's total count."""
    positions = (
        endpoints.groupBy(_POSITION_KEY)
        .agg(
            F.count("*").alias("weight"),
            F.min(F.struct("source_file", "point_index")).alias("lowest"),
        )
        .withColumn(
            "cube", voxel_id_for_point(Vector.at(Position.named()), voxel_size_m)
        )
    )
    voxel_totals = positions.groupBy("user_id", "cube").agg(
        F.sum("weight").alias("cube_weight")
    )
    return positions.join(voxel_totals, ["user_id", "cube"])


def _find_neighbours(
    centres: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    candidates = points.selectExpr(
        "user_id", "latitude AS near_lat", "longitude AS near_lon", "weight"
    )
    coords = Position.named("near_lat", "near_lon")
    return join_within_radius(
        candidates,
        coords,
        centres.select(_POSITION_KEY),
        Position.named(),
        radius_m,
        ["user_id"],
    )


def _assign_places(
    core_points: DataFrame, radius_m: float, voxel_size_m: float
) -> DataFrame:
    """Add ``place``, the minimum endpoint ID in each connected component of core points."""
    components = connected_components(
        find_connected_voxel_pairs(core_points, "user_id", voxel_size_m, radius_m),
        "user_id",
    )
    labelled = core_points.join(
        components.withColumnRenamed("node", "cube"), ["user_id", "cube"], "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "cube"))
    )
    places = labelled.groupBy("user_id", "component").agg(
        F.min("lowest").alias("place")
    )
    return labelled.join(places, ["user_id", "component"])
