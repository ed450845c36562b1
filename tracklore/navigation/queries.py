"""Entry points for running the app's jobs and analyses on a directory of exported tables.

Jobs write to a new store in the shared scratch directory, leaving the export unchanged. Their results are read
back from that store.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.navigation import (
    breadcrumbs,
    feedback,
    habits,
    places,
    preferences,
    profiles,
    routes,
    stretches,
)
from tracklore.navigation.enrichment import LINK_COLUMNS, run_enrichment
from tracklore.navigation.lookups import (
    read_trip_breadcrumbs,
    sync_breadcrumbs,
    get_last_trip_breadcrumbs,
)
from tracklore.navigation.post_trip import run_post_trip
from tracklore.navigation.reports import (
    mark_new,
    build_route_report,
    build_preference_report,
    compute_user_totals,
)
from tracklore.navigation.trips import completed, build_planned_routes
from tracklore.operators.changes import BATCH_TIME
from tracklore.schemas import (
    APP_USERS,
    FREQUENTED_ROUTES,
    GPS_TRACES,
    KNOWN_PLACES,
    PLACE_PAIR,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    STEP_FEEDBACK,
    TRIPS,
)
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore, scratch_store
from tracklore.sources.tables import read_table, read_tables


def breadcrumb_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's valid, deduplicated breadcrumbs with distance, speed and heading."""
    return breadcrumbs.clean_breadcrumbs(read_table(spark, data_dir, GPS_TRACES))


def match_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip's origin and destination to the user's known places."""
    linked_trips = places.link_places(
        *read_tables(spark, data_dir, TRIPS, KNOWN_PLACES)
    )
    return linked_trips.selectExpr(
        "id AS trip_id", *PLACE_PAIR, "origin_distance_m", "dest_distance_m"
    )


def post_trip_update(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Run the full post-trip job on all trips and return the stored totals per user."""
    store = scratch_store(spark, seed_dir=data_dir)
    return compute_user_totals(
        store, run_post_trip(store, store.read(TRIPS), batch_time)
    )


def place_visit_update(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Record the arrivals of completed trips as visits and return the known places."""
    store = scratch_store(spark, seed_dir=data_dir)
    before = store.read(KNOWN_PLACES).selectExpr("id", "visit_count AS visits_before")
    run_post_trip(store, store.read(TRIPS), batch_time, ["visits"])
    after = store.read(KNOWN_PLACES).withColumn(
        "visit_count", F.col("visit_count").cast("long")
    )
    return after.join(before, "id").selectExpr(
        "id",
        "user_id",
        "visit_count - visits_before AS new_visits",
        "visit_count",
        "last_visited",
        "updated_at",
    )


def frequented_route_upsert(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Upsert frequented routes from completed trips and return the route report."""
    store = scratch_store(spark, seed_dir=data_dir)
    run_post_trip(store, store.read(TRIPS), batch_time, ["routes"])
    return build_route_report(store, read_table(spark, data_dir, FREQUENTED_ROUTES))


def segment_traversal_upsert(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Upsert traversal counts from the steps of completed trips and return the segment preferences."""
    store = scratch_store(spark, seed_dir=data_dir)
    run_post_trip(store, store.read(TRIPS), batch_time, ["traversals"])
    after = mark_new(
        store.read(SEGMENT_PREFERENCES),
        read_table(spark, data_dir, SEGMENT_PREFERENCES),
    )
    return build_preference_report(after, "is_new", "updated_at")


def behavior_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a behavior profile per user and place pair, and save it with its JSON representation."""
    store = _create_store_with_breadcrumbs(spark, data_dir)
    linked_trips = materialize(_load_linked_trips(spark, data_dir))
    counts = profiles.habit_counts(
        linked_trips,
        store.read(ROUTE_STEPS),
        read_trip_breadcrumbs(store, linked_trips),
    )
    with_json = profiles.build_profiles(counts).withColumn(
        "behavior_profile", profiles.profile_json()
    )
    return store.save("behavior_profiles", with_json).drop("behavior_profile")


def trip_breadcrumb_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the breadcrumbs of each user's last finished trip in a table organized by trip."""
    store = _create_store_with_breadcrumbs(spark, data_dir)
    return get_last_trip_breadcrumbs(store, store.read(TRIPS))


def feedback_update(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Run the full feedback job on all feedback and return the segment preferences."""
    store = scratch_store(spark, seed_dir=data_dir)
    feedback.run_feedback(store, store.read(STEP_FEEDBACK), batch_time)
    return build_preference_report(store.read(SEGMENT_PREFERENCES), "updated_at")


def profile_feedback_refresh(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Refresh the liked share in route profiles and return every stored route with its vote statistics."""
    store = scratch_store(spark, seed_dir=data_dir)
    votes = feedback.with_step(
        feedback.get_latest_votes(store.read(STEP_FEEDBACK)), store.read(ROUTE_STEPS)
    )
    votes = feedback.get_route_votes(votes, store.read(TRIPS), store.read(KNOWN_PLACES))
    shares = materialize(feedback.compute_liked_shares(votes))
    with store.change() as change:
        feedback.store_liked_shares(change, shares, batch_time)
    refreshed = (
        store.read(FREQUENTED_ROUTES)
        .join(shares, PLACE_PAIR, "left")
        .fillna({"vote_count": 0})
    )
    return refreshed.select(
        "id", "vote_count", "liked_share", "behavior_profile", "updated_at"
    )


def feedback_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feedback record is for the user's own trip, follows arrival and is their latest vote."""
    return feedback.validate_feedback(
        *read_tables(spark, data_dir, STEP_FEEDBACK, ROUTE_STEPS, TRIPS)
    )


def place_label_update(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Relabel each known place with the name most recently used on a trip, and return all places."""
    store = scratch_store(spark, seed_dir=data_dir)
    before = store.read(KNOWN_PLACES)
    with store.change() as change:
        change.upsert(
            KNOWN_PLACES, places.relabel_places(before, store.read(TRIPS), batch_time)
        )
    with_old_label = store.read(KNOWN_PLACES).join(
        before.selectExpr("id", "label AS old_label"), "id"
    )
    return with_old_label.selectExpr(
        "id", "label", "created_at", "updated_at", "label != old_label AS label_changed"
    )


def inferred_place_append(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Append places inferred from frequently visited, unsaved destinations and return the new rows."""
    store = scratch_store(spark, seed_dir=data_dir)
    inferred = materialize(
        places.infer_places(store.read(KNOWN_PLACES), store.read(TRIPS), batch_time)
    )
    with store.change() as change:
        appended = change.append(KNOWN_PLACES, inferred)
    default_columns = [
        "radius_m",
        "visit_count",
        "last_visited",
        "created_at",
        "updated_at",
    ]
    with_cells = appended.join(inferred.select("id", "cell_y", "cell_x"), "id")
    return with_cells.select(
        "user_id", "cell_y", "cell_x", "id", "label", "location.*", *default_columns
    )


def trip_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing links and scores, repair broken links, and return the result for every stored trip."""
    store = scratch_store(spark, seed_dir=data_dir)
    changes = run_enrichment(store).select("id", "score_filled", "changed_links")
    stored = store.read(TRIPS).select(
        "id", "user_id", *LINK_COLUMNS, "behavior_match_score"
    )
    return stored.join(changes, "id", "left").fillna(
        {"score_filled": False, "changed_links": 0}
    )


def overlapping_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of a user's places whose geofences overlap, making arrivals ambiguous."""
    return places.overlapping_places(read_table(spark, data_dir, KNOWN_PLACES))


def place_entry_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries into each place by compass side."""
    return places.count_entry_sides(
        *read_tables(spark, data_dir, TRIPS, KNOWN_PLACES, GPS_TRACES)
    )


def place_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's PageRank in its user's graph of frequented routes."""
    return routes.rank_places(read_table(spark, data_dir, FREQUENTED_ROUTES))


def planned_route_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each trip's steps into one route and flag invalid step numbering."""
    return build_planned_routes(read_table(spark, data_dir, ROUTE_STEPS))


def usual_route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent path for each place pair."""
    return routes.get_most_frequent_variants(
        _load_linked_trips(spark, data_dir), read_table(spark, data_dir, ROUTE_STEPS)
    )


def route_geometry_update(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Update each route's geometry from its most frequent variant and return the stored routes."""
    store = scratch_store(spark, seed_dir=data_dir)
    stored = store.read(FREQUENTED_ROUTES)
    linked_trips = _load_linked_trips(spark, data_dir)
    steps = store.read(ROUTE_STEPS)
    with store.change() as change:
        change.upsert(
            FREQUENTED_ROUTES,
            routes.with_most_frequent_geometry(stored, linked_trips, steps, batch_time),
        )
    return store.read(FREQUENTED_ROUTES).select("id", "geometry", "updated_at")


def routing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route profiles and preference counts needed to generate a route for each open trip."""
    tables = read_tables(
        spark, data_dir, TRIPS, KNOWN_PLACES, FREQUENTED_ROUTES, SEGMENT_PREFERENCES
    )
    return preferences.routing_inputs(*tables)


def user_preference_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each user's preferred and avoided segments as one record for the routing engine."""
    bundles = preferences.build_preference_bundles(
        *read_tables(spark, data_dir, APP_USERS, SEGMENT_PREFERENCES)
    )
    return scratch_store(spark).save("preference_bundles", bundles)


def segment_preference_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a preference score per user and segment from the stored counts."""
    return preferences.compute_preference_scores(
        read_table(spark, data_dir, SEGMENT_PREFERENCES)
    )


def behavior_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each generated route matches the segments its user previously drove and liked."""
    return preferences.compute_match_scores(
        *read_tables(spark, data_dir, TRIPS, ROUTE_STEPS, SEGMENT_PREFERENCES)
    )


def turn_avoidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify users who avoid left turns, right turns or U-turns relative to other users."""
    return habits.turn_avoidance(*read_tables(spark, data_dir, TRIPS, ROUTE_STEPS))


def road_types_near_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the road types each user drives near home and farther away."""
    return habits.road_types_near_home(
        *read_tables(spark, data_dir, KNOWN_PLACES, TRIPS, ROUTE_STEPS)
    )


def turn_choice_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's road-to-road transition shares with those of all users."""
    return habits.turn_choice_shares(*read_tables(spark, data_dir, TRIPS, ROUTE_STEPS))


def habitual_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximal stretches of road that each user has driven on at least three trips."""
    return stretches.find_habitual_stretches(
        *read_tables(spark, data_dir, TRIPS, ROUTE_STEPS)
    )


def _create_store_with_breadcrumbs(spark: SparkSession, data_dir: str) -> TableStore:
    store = scratch_store(spark, seed_dir=data_dir)
    with store.change() as change:
        sync_breadcrumbs(change)
    return store


def _load_linked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    trips, known_places = read_tables(spark, data_dir, TRIPS, KNOWN_PLACES)
    return places.link_places(completed(trips), known_places)
