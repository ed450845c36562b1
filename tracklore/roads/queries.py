"""Road network jobs that run on a directory of exported tables."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.functions.geo import is_valid_line
from tracklore.navigation.post_trip import run_post_trip
from tracklore.navigation.trips import in_progress
from tracklore.operators.changes import BATCH_TIME
from tracklore.roads import (
    driving,
    guidance,
    matching,
    network,
    preference_lines,
    road_map,
    routing,
)
from tracklore.roads.onboarding import run_onboarding
from tracklore.roads.waypoints import routes_through_waypoints
from tracklore.schemas import (
    GPS_TRACES,
    MAP_RESPONSES,
    ROAD_NETWORK,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    TRIPS,
    USER_SEGMENT,
)
from tracklore.sources.scratch import materialize
from tracklore.sources.store import scratch_store
from tracklore.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def road_segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the road segments found in route steps, with their usage counts, geometry and road type."""
    return network.build_segment_catalog(read_table(spark, data_dir, ROUTE_STEPS))


def route_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each completed trip followed its generated route."""
    return driving.route_adherence(
        *read_tables(spark, data_dir, TRIPS, ROUTE_STEPS, GPS_TRACES)
    )


def segment_speed_context(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Compute each user's speed per segment and write it to the context of their stored preferences."""
    store = scratch_store(spark, seed_dir=data_dir)
    speeds = materialize(
        driving.compute_segment_speeds(
            *read_tables(spark, data_dir, TRIPS, ROUTE_STEPS, GPS_TRACES)
        )
    )
    updated = driving.with_speed_context(
        store.read(SEGMENT_PREFERENCES), speeds, batch_time
    )
    with store.change() as change:
        stored = change.upsert(SEGMENT_PREFERENCES, updated).selectExpr(
            *USER_SEGMENT, "true AS is_stored"
        )
    return speeds.join(stored, USER_SEGMENT, "left").fillna({"is_stored": False})


def breadcrumb_segment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each breadcrumb to the nearest known road segment within 30 m."""
    breadcrumbs, steps = read_tables(spark, data_dir, GPS_TRACES, ROUTE_STEPS)
    return matching.find_nearest_segments(
        breadcrumbs, materialize(network.segment_lines(steps))
    )


def trace_path_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the connected sequence of road segments driven on each trip, and report unmatched trips."""
    breadcrumbs, steps = read_tables(spark, data_dir, GPS_TRACES, ROUTE_STEPS)
    store = scratch_store(spark)
    lines = materialize(network.segment_lines(steps))
    paths = store.save(
        "driven_paths", matching.driven_paths(breadcrumbs, lines).drop("edge_id")
    )
    unmatched = store.save(
        "unmatched_trips", matching.unmatched_trips(breadcrumbs, paths)
    )
    log.info(
        "matching: %d trips have no breadcrumb near a known road", unmatched.count()
    )
    return paths


def plan_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive implicit feedback from the planned roads each user skips and the unplanned roads they take."""
    trips, steps, breadcrumbs = read_tables(
        spark, data_dir, TRIPS, ROUTE_STEPS, GPS_TRACES
    )
    paths = matching.driven_paths(
        breadcrumbs, materialize(network.segment_lines(steps))
    )
    return driving.plan_deviations(
        trips, steps, materialize(paths.select("trip_id", "segment_id"))
    )


def preferred_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost route for each in-progress trip using its user's segment preferences."""
    trips, steps, preferences = read_tables(
        spark, data_dir, TRIPS, ROUTE_STEPS, SEGMENT_PREFERENCES
    )
    return routing.find_preferred_routes(
        in_progress(trips), network.segment_lines(steps), preferences
    )


def road_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road with its island (weakly connected component) and zone (strongly connected component)."""
    return road_map.compute_connectivity(read_table(spark, data_dir, ROAD_NETWORK))


def preference_geometry_update(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Count traversals, backfill missing geometry as of a day later, and return every preference's geometry."""
    store = scratch_store(spark, seed_dir=data_dir)
    run_post_trip(store, store.read(TRIPS), batch_time, ["traversals"])
    filled = preference_lines.run_geometry_update(
        store, batch_time + timedelta(days=1)
    ).select("id", "geometry_source")
    source = F.coalesce(
        "geometry_source",
        F.when(is_valid_line(F.col("geometry")), "stored").otherwise("none"),
    )
    stored = store.read(SEGMENT_PREFERENCES).join(filled, "id", "left")
    return stored.select(
        *USER_SEGMENT, "geometry", source.alias("geometry_source"), "updated_at"
    )


def step_guidance_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing instructions, planned durations and attributes from the road map, and return all steps."""
    store = scratch_store(spark, seed_dir=data_dir)
    filled = guidance.run_step_guidance(store).select("id", *guidance.FILLED_FLAGS)
    stored = store.read(ROUTE_STEPS).select(
        "id", "trip_id", "instruction", "duration_seconds", "attributes"
    )
    return stored.join(filled, "id", "left").fillna(False)


def waypoint_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost route through each directions call's waypoint using its user's segment preferences."""
    responses, roads, preferences = read_tables(
        spark, data_dir, MAP_RESPONSES, ROAD_NETWORK, SEGMENT_PREFERENCES
    )
    calls = responses.filter("kind = 'directions'").dropDuplicates(["response_id"])
    requests = materialize(
        calls.selectExpr(
            "response_id AS id", "user_id", "origin", "waypoint", "destination"
        )
    )
    routes = routes_through_waypoints(
        requests, materialize(road_map.build_road_lines(roads)), preferences
    )
    stored = scratch_store(spark).save(
        "waypoint_routes", routes.withColumnRenamed("id", "response_id")
    )
    route_columns = [
        "cost",
        "direct_cost",
        "length_m",
        "roads_to_waypoint",
        "segment_ids",
    ]
    return stored.select("response_id", "user_id", *route_columns)


def onboarding_run(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Store initial preferences for the roads each user kept, chose or dropped by dragging proposed routes."""
    store = scratch_store(spark, seed_dir=data_dir)
    return run_onboarding(store, store.read(MAP_RESPONSES), batch_time)
