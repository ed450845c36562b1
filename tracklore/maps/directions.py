"""Parse routes from directions responses and measure detours from user-added waypoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, is_valid, line_length_m, make_point
from tracklore.functions.json_text import read_json
from tracklore.functions.times import SECONDS_PER_HOUR, time_slot
from tracklore.operators.asof import asof_join
from tracklore.sources.scratch import materialize

DIRECTIONS_BODY_SCHEMA = "struct<routes:array<string>>"
ROUTE_SCHEMA = "struct<geometry:struct<coordinates:array<array<double>>>>"

_REQUEST_KEY = ["user_id", "origin_lon", "origin_lat", "dest_lon", "dest_lat"]


def extract_first_routes(responses: DataFrame) -> DataFrame:
    """Deduplicate directions calls and add the first route's ``coordinates`` and ``length_m`` (null if no route)."""
    first_route_coords = read_json(
        F.get(read_json(F.col("body"), DIRECTIONS_BODY_SCHEMA)["routes"], 0),
        ROUTE_SCHEMA,
    )["geometry"]["coordinates"]
    coords = F.col("coordinates")
    is_valid_line = (F.size(coords) > 0) & F.forall(
        coords, lambda pair: F.isnotnull(F.get(pair, 0) + F.get(pair, 1))
    )
    return (
        responses.filter(F.col("kind") == "directions")
        .withColumn(
            "coordinates",
            F.when(F.col("http_status").between(200, 299), first_route_coords),
        )
        .drop("kind", "query_text", "http_status", "body")
        .dropDuplicates(["response_id"])
        .withColumn("coordinates", F.when(is_valid_line, coords))
        .withColumn("length_m", line_length_m(_to_line(coords)))
    )


def saved_routes(responses: DataFrame) -> DataFrame:
    """Return the first route of each directions call, with its length and bounding box (no antimeridian wrapping)."""
    routes = extract_first_routes(responses).withColumn(
        "line", _to_line(F.col("coordinates"))
    )
    return routes.select(
        "response_id",
        F.isnotnull("waypoint").cast("int").alias("waypoint_count"),
        F.isnotnull("coordinates").alias("has_route"),
        "coordinates",
        "length_m",
        F.array_min("line.lon").alias("min_lon"),
        F.array_min("line.lat").alias("min_lat"),
        F.array_max("line.lon").alias("max_lon"),
        F.array_max("line.lat").alias("max_lat"),
    )


def get_routed_calls(responses: DataFrame) -> DataFrame:
    """Return signed-in users' calls that have valid endpoints and a route, with the first route as ``geometry``."""
    valid_endpoints = is_valid(Position.of("origin")) & is_valid(
        Position.of("destination")
    )
    routed = extract_first_routes(
        responses.filter(F.isnotnull("user_id") & valid_endpoints)
    ).filter("length_m IS NOT NULL")
    return routed.withColumn("geometry", _to_line(F.col("coordinates"))).drop(
        "coordinates"
    )


def compute_detours(responses: DataFrame) -> DataFrame:
    """Compare each route through a waypoint with the user's latest direct route between the same endpoints."""
    calls = materialize(
        get_routed_calls(responses)
        .select(
            "user_id",
            "origin.*",
            "destination.*",
            "requested_at",
            "response_id",
            "length_m",
            "waypoint",
        )
        .toDF(*_REQUEST_KEY, "requested_at", "response_id", "length_m", "waypoint")
    )
    direct_calls = calls.filter("waypoint IS NULL").selectExpr(
        *_REQUEST_KEY,
        "requested_at",
        "response_id AS direct_response_id",
        "length_m AS direct_length_m"
    )
    hour_bucket = time_slot(F.col("requested_at"), SECONDS_PER_HOUR)
    waypoint_calls = calls.filter("waypoint IS NOT NULL")
    return asof_join(
        waypoint_calls,
        direct_calls,
        _REQUEST_KEY,
        "requested_at",
        "direct_response_id",
        hour_bucket,
    ).select(
        "response_id",
        "user_id",
        "length_m",
        "direct_response_id",
        "direct_length_m",
        F.try_divide("length_m", "direct_length_m").alias("detour_ratio"),
    )


def _to_line(coords: Column) -> Column:
    return F.transform(
        coords,
        lambda pair: make_point(Position(lat=F.get(pair, 1), lon=F.get(pair, 0))),
    )
