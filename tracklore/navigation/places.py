"""Link trips to known places and update those places from trip data."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklore.functions import geo
from tracklore.functions.geo import Position
from tracklore.functions.text import name_based_uuid
from tracklore.navigation.breadcrumbs import (
    breadcrumb_order,
    deduplicate_breadcrumbs,
    position,
)
from tracklore.navigation.trips import completed, join_trip_columns
from tracklore.operators.changes import apply_updates, fill_defaults
from tracklore.operators.spatial import join_within_radius
from tracklore.schemas import KNOWN_PLACES

INFERRED_LABEL = "Inferred"

# Maps each trip endpoint's column prefix to its position column.
_ENDPOINT_COLUMNS = {"origin": "origin", "dest": "destination"}


def link_places(trips: DataFrame, places: DataFrame) -> DataFrame:
    """Resolve ``origin_place_id`` and ``dest_place_id`` for every trip.

    An existing link is kept if it references a place owned by the trip's user. Otherwise the endpoint is linked
    to that user's nearest place whose radius contains it, breaking ties by lowest id, and the distance is stored
    in ``origin_distance_m`` or ``dest_distance_m``. If no place matches, the link is null.
    """
    stack_args = ", ".join(
        f"'{end}', {end}_place_id, {point}" for end, point in _ENDPOINT_COLUMNS.items()
    )
    endpoints = trips.selectExpr(
        "id", "user_id", f"stack(2, {stack_args}) AS (trip_end, place_id, point)"
    )
    existing_links = endpoints.join(
        places.selectExpr("user_id", "id AS place_id"),
        ["user_id", "place_id"],
        "left_semi",
    )
    # Deduplicate identical geofences before the spatial join, since the tie-break always selects the lowest id.
    geofences = places.groupBy("user_id", "location", "radius_m").agg(
        F.min("id").alias("place_id")
    )
    spatial_matches = join_within_radius(
        endpoints.drop("place_id"),
        Position.of("point"),
        geofences,
        Position.of("location"),
        F.col("radius_m"),
        ["user_id"],
    )
    # An existing link has a null distance, which sorts first, so it takes precedence over any spatial match.
    link = F.struct("distance_m", "place_id")
    links = (
        existing_links.unionByName(spatial_matches, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(
                F.min(F.when(F.col("trip_end") == end, link)).alias(f"{end}_link")
                for end in _ENDPOINT_COLUMNS
            )
        )
    )
    resolved = {
        f"{end}_{name}": F.col(f"{end}_link.{name}")
        for name in ("place_id", "distance_m")
        for end in _ENDPOINT_COLUMNS
    }
    return (
        trips.join(links, "id", "left")
        .withColumns(resolved)
        .drop("origin_link", "dest_link")
    )


def filter_fully_linked_trips(linked_trips: DataFrame) -> DataFrame:
    """Return the trips linked to both an origin and a destination place."""
    return linked_trips.filter(
        "origin_place_id IS NOT NULL AND dest_place_id IS NOT NULL"
    )


def update_visit_counts(
    places: DataFrame, linked_trips: DataFrame, now: datetime
) -> DataFrame:
    """Return the destination places with ``visit_count`` and ``last_visited`` updated. Departures are not counted."""
    arrivals = linked_trips.groupBy(F.col("dest_place_id").alias("id")).agg(
        F.count("*").alias("new_visits"), F.max("ended_at").alias("last_arrival")
    )
    assignments = {
        "visit_count": F.col("visit_count") + F.col("new_visits"),
        "last_visited": F.greatest("last_visited", "last_arrival"),
    }
    return apply_updates(places, arrivals, ["id"], assignments, now)


def relabel_places(places: DataFrame, trips: DataFrame, now: datetime) -> DataFrame:
    """Return the places their owner selected as a destination, relabelled with the latest non-empty ``dest_label``."""
    latest_labels = (
        trips.filter(F.col("dest_label") != "")
        .groupBy("dest_place_id", "user_id")
        .agg(F.max_by("dest_label", F.struct("created_at", "id")).alias("new_label"))
        .withColumnRenamed("dest_place_id", "id")
    )
    return apply_updates(
        places, latest_labels, ["id", "user_id"], {"label": F.col("new_label")}, now
    )


def infer_places(
    places: DataFrame, trips: DataFrame, now: datetime, min_trips: int = 3
) -> DataFrame:
    """Infer new places in map cells where at least ``min_trips`` of a user's completed trips end at no known place.

    The id is derived deterministically from the user and the cell, so a cell is never added twice.
    """
    dest = Position.of("destination")
    unmatched_trips = link_places(completed(trips), places).filter(
        F.isnull("dest_place_id") & geo.is_valid(dest)
    )
    centroid = geo.make_point(Position(lat=F.avg(dest.lat), lon=F.avg(dest.lon)))
    candidates = (
        unmatched_trips.withColumns(geo.map_cell(dest))
        .groupBy("user_id", "cell_y", "cell_x")
        .agg(centroid.alias("location"), F.count("*").alias("arrivals"))
        .filter(F.col("arrivals") >= min_trips)
        .withColumn(
            "id", name_based_uuid(KNOWN_PLACES.name, "user_id", "cell_y", "cell_x")
        )
        .withColumn("label", F.lit(INFERRED_LABEL))
    )
    return fill_defaults(candidates.join(places, "id", "left_anti"), KNOWN_PLACES, now)


def overlapping_places(places: DataFrame) -> DataFrame:
    """Return pairs of places owned by the same user whose geofences touch or overlap.

    Each pair is matched from its larger geofence, since the smaller one's centre lies within twice that radius.
    """
    small = places.selectExpr(
        "user_id", "id AS small_id", "location AS small_at", "radius_m AS small_radius"
    )
    large = places.select("user_id", "id", "location", "radius_m")
    candidate_pairs = join_within_radius(
        small,
        Position.of("small_at"),
        large,
        Position.of("location"),
        F.col("radius_m") * 2,
        ["user_id"],
    )
    return (
        candidate_pairs.filter(
            "small_radius < radius_m OR small_radius = radius_m AND small_id < id"
        )
        .filter("distance_m <= small_radius + radius_m")
        .selectExpr(
            "least(small_id, id) AS place_a",
            "greatest(small_id, id) AS place_b",
            "user_id",
            "distance_m",
        )
    )


def count_entry_sides(
    trips: DataFrame, places: DataFrame, breadcrumbs: DataFrame
) -> DataFrame:
    """Count completed trips by destination place and the compass side from which they last entered its geofence."""
    centre = Position.of("location")
    previous_position = Position.named("from_lat", "from_lon")
    geofences = places.filter(geo.is_valid(centre)).selectExpr(
        "id AS dest_place_id", "location", "radius_m"
    )
    arrivals = link_places(completed(trips), places).join(geofences, "dest_place_id")

    order = breadcrumb_order(breadcrumbs)
    deduplicated = deduplicate_breadcrumbs(breadcrumbs, order)
    lagged = order.look_back(
        deduplicated, previous={"from_lat": F.col("lat"), "from_lon": F.col("lon")}
    )
    was_outside = geo.haversine_m(centre, previous_position) > F.col("radius_m")
    is_inside = geo.haversine_m(centre, position()) <= F.col("radius_m")
    entries = (
        join_trip_columns(lagged, arrivals, "dest_place_id", "location", "radius_m")
        .filter(was_outside & is_inside)
        .groupBy("trip_id", F.col("dest_place_id").alias("place_id"))
        .agg(
            F.max_by(
                geo.initial_bearing_deg(centre, previous_position), "recorded_at"
            ).alias("bearing")
        )
    )
    by_side = entries.groupBy(
        "place_id", geo.compass_direction(F.col("bearing")).alias("side")
    )
    counts = by_side.agg(F.count("*").alias("entry_count"))
    place_total = F.sum("entry_count").over(Window.partitionBy("place_id"))
    return counts.withColumn("entry_share", F.col("entry_count") / place_total)
