"""Route generation job: build personalized route steps for all in-progress trips.

An edge's cost is its length times the user's learned road type weight times the factor for their preference signal,
discounted if the road type matches the profile of the trip's source route. Turn costs are also learned. Step ids are
derived from the trip and edge, so a rerun preserves unchanged steps along with their guidance and feedback.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import heading_change_deg
from tracklore.functions.json_text import json_field
from tracklore.functions.text import name_based_uuid
from tracklore.functions.turns import change_kind
from tracklore.navigation.lookups import STEP_LINKS, TRIP_OWNERS
from tracklore.navigation.places import link_places
from tracklore.navigation.preferences import compute_match_scores
from tracklore.navigation.trips import completed, in_progress, join_trip_columns
from tracklore.operators.changes import fill_defaults
from tracklore.operators.sequences import Sequences, collect_ordered_list
from tracklore.roads.network import build_directed_edges, orient_geometry
from tracklore.roads.routing import find_personalized_paths
from tracklore.schemas import (
    FREQUENTED_ROUTES,
    KNOWN_PLACES,
    PLACE_PAIR,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    STEP_FEEDBACK,
    TRIPS,
)
from tracklore.sources.scratch import materialize
from tracklore.sources.store import Change, TableStore

log = logging.getLogger(__name__)

# step_index is stored as a signed 16-bit integer.
MAX_STEPS = 2**15

_STEP_OUTPUT_COLUMNS = (
    "step_index",
    "segment_id",
    "maneuver",
    "geometry",
    "distance_meters",
)


def generate_routes(
    store: TableStore, lines: DataFrame, weights: DataFrame, now: datetime
) -> DataFrame:
    """Route the in-progress trips over ``lines``, commit atomically, and return one row per in-progress trip.

    Each routed trip gets new steps, place references, a source route and a match score, and feedback on its replaced
    steps is deleted. The remaining trips, including those whose route exceeds ``MAX_STEPS``, are left unchanged and
    listed in ``unrouted_trips``. Steps whose distance overflows its column are listed in ``oversized_steps``, and the
    weights used are saved to ``routing_weights``.
    """
    with store.change() as change:
        trips = change.read(TRIPS)
        preferences = change.read_or_empty(SEGMENT_PREFERENCES)
        trips_with_places = link_places(
            in_progress(trips), change.read_or_empty(KNOWN_PLACES)
        )
        requests = materialize(
            _with_source_routes(
                trips_with_places, change.read_or_empty(FREQUENTED_ROUTES)
            )
        )
        edges = materialize(build_directed_edges(lines))
        paths = find_personalized_paths(
            requests, lines, edges, preferences, change.save("routing_weights", weights)
        )
        paths = materialize(paths.filter(F.size("path") <= MAX_STEPS))
        steps = materialize(
            fill_defaults(_build_route_steps(paths, edges, lines), ROUTE_STEPS, now)
        )

        scores = _compute_match_scores(
            requests, steps, trips, change.read_or_empty(ROUTE_STEPS), preferences
        )
        results = requests.drop("behavior_match_score").join(
            paths.select("id", "cost"), "id", "left"
        )
        results = materialize(results.join(scores, "id", "left"))
        _replace_steps(change, paths, steps)
        TRIP_OWNERS.upsert(change, results.filter("cost IS NOT NULL"))
        unrouted = change.save(
            "unrouted_trips", results.filter("cost IS NULL").select("id", "user_id")
        )
        oversized = change.save(
            "oversized_steps",
            steps.filter("distance_meters IS NULL").select("id", "length_m"),
        )
    log.info(
        "routing: %d trips without a route, %d steps too long to store",
        unrouted.count(),
        oversized.count(),
    )

    steps_by_trip = steps.groupBy("trip_id").agg(
        collect_ordered_list(F.struct(*_STEP_OUTPUT_COLUMNS), ["step_index"]).alias(
            "steps"
        )
    )
    report = results.withColumnRenamed("id", "trip_id").join(
        steps_by_trip, "trip_id", "left"
    )
    steps_or_empty = F.coalesce("steps", F.array()).alias("steps")
    return report.select(
        "trip_id",
        *PLACE_PAIR,
        "source_route_id",
        "cost",
        steps_or_empty,
        "behavior_match_score",
    )


def _with_source_routes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each trip's source route and its road type. Match by place pair, else use the user's most driven route."""
    pair_routes = routes.groupBy(PLACE_PAIR).agg(F.min("id").alias("of_pair"))
    most_driven_routes = routes.groupBy("user_id").agg(
        F.min_by("id", F.struct(-F.col("trip_count"), "id")).alias("usual")
    )
    road_type = json_field(F.col("behavior_profile"), "road_type").alias(
        "usual_road_type"
    )
    return (
        trips.join(pair_routes, PLACE_PAIR, "left")
        .join(most_driven_routes, "user_id", "left")
        .withColumn("source_route_id", F.coalesce("of_pair", "usual"))
        .join(
            routes.select(F.col("id").alias("source_route_id"), road_type),
            "source_route_id",
            "left",
        )
    )


def _build_route_steps(
    paths: DataFrame, edges: DataFrame, lines: DataFrame
) -> DataFrame:
    path_edges = paths.selectExpr(
        "id AS trip_id",
        "size(path) AS step_count",
        "posexplode(path) AS (step_index, edge_id)",
    )
    sequences = Sequences.of(
        path_edges, ["trip_id"], ["step_index"], F.floor(F.col("step_index") / 1_000)
    )
    with_prev_heading = sequences.look_back(
        path_edges.join(edges, "edge_id"), previous={"arriving": F.col("heading")}
    )
    return with_prev_heading.join(
        lines.select("segment_id", "geometry"), "segment_id"
    ).select(
        name_based_uuid(ROUTE_STEPS.name, "trip_id", "step_index", "edge_id").alias(
            "id"
        ),
        "trip_id",
        F.col("step_index").cast(ROUTE_STEPS.columns["step_index"]),
        "segment_id",
        _maneuver().alias("maneuver"),
        orient_geometry(F.col("geometry"), F.col("edge_id")).alias("geometry"),
        F.col("length_m")
        .try_cast(ROUTE_STEPS.columns["distance_meters"])
        .alias("distance_meters"),
        "length_m",
    )


def _maneuver() -> Column:
    turn_type = change_kind(heading_change_deg(F.col("arriving"), F.col("heading")))
    step_index = F.col("step_index")
    turn = F.regexp_replace(turn_type, "^(slight|sharp)", "turn_$1")
    return (
        F.when(step_index == 0, "depart")
        .when(step_index == F.col("step_count") - 1, "arrive")
        .otherwise(turn)
    )


def _compute_match_scores(
    requests: DataFrame,
    new_steps: DataFrame,
    trips: DataFrame,
    steps: DataFrame,
    preferences: DataFrame,
) -> DataFrame:
    """Score the new steps against the same users' completed trips."""
    history = (
        completed(trips).join(requests, "user_id", "left_semi").select(trips.columns)
    )
    all_steps = join_trip_columns(steps, history).unionByName(
        new_steps.select(steps.columns)
    )
    scored = compute_match_scores(
        history.union(requests.select(trips.columns)), all_steps, preferences, requests
    )
    return scored.selectExpr("trip_id AS id", "match_score AS behavior_match_score")


def _replace_steps(change: Change, routed_trips: DataFrame, steps: DataFrame) -> None:
    trip_ids = routed_trips.selectExpr("id AS trip_id")
    existing = change.read_or_empty(ROUTE_STEPS, near=trip_ids).join(
        trip_ids, "trip_id", "left_semi"
    )
    replaced = materialize(
        existing.join(steps, "id", "left_anti").select("id", "trip_id")
    )
    STEP_LINKS.upsert(
        change,
        steps.join(existing, ["id", "maneuver", "geometry"], "left_anti"),
        dropped=replaced,
    )
    feedback = change.read_or_empty(STEP_FEEDBACK)
    orphaned = feedback.join(
        replaced.selectExpr("id AS step_id"), "step_id", "left_semi"
    )
    if not orphaned.isEmpty():
        change.upsert(STEP_FEEDBACK, feedback.limit(0), dropped=orphaned)
