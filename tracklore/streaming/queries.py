"""Backfills for the streaming jobs. Each replays a directory of exported tables and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from tracklore.navigation.queries import build_route_report, build_preference_report
from tracklore.plans.bronze import BRONZE
from tracklore.schemas import (
    APP_USERS,
    FREQUENTED_ROUTES,
    GPS_TRACES,
    RAW_FILES,
    SEGMENT_PREFERENCES,
    STEP_FEEDBACK,
    TRIPS,
)
from tracklore.sources.raw_logs import is_label_file
from tracklore.sources.scratch import materialize, scratch_dir
from tracklore.sources.store import scratch_store
from tracklore.sources.tables import read_table
from tracklore.sources.tree import restore_archive
from tracklore.streaming import breadcrumbs, erasure, learning, progress, sessions
from tracklore.streaming.bronze import ingest_tracks
from tracklore.streaming.replay import replay_table, split_into_batches
from tracklore.streaming.sink import run_available_now


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest track files in several batches, restarting the stream after each, and return the bronze table."""
    archive = read_table(spark, data_dir, RAW_FILES)
    root = scratch_dir(spark, "raw")
    store = scratch_store(spark)
    restore_archive(archive.filter(is_label_file()), root)
    for batch in split_into_batches(archive.filter(~is_label_file()), "modified_at"):
        restore_archive(batch, root)
        run_available_now(ingest_tracks(store, root))
    return store.read_or_empty(BRONZE)


def stream_breadcrumb_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of stored and quarantined breadcrumbs after deduplication."""
    store = scratch_store(spark)
    run_available_now(breadcrumbs.land(_breadcrumbs(spark, data_dir), store))
    return breadcrumbs.count_daily_ingestion(store)


def stream_trip_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's distance and latest position, accounting for late-arriving breadcrumbs."""
    store = scratch_store(spark)
    run_available_now(progress.track_progress(_breadcrumbs(spark, data_dir), store))
    return store.read_or_empty(progress.TRIP_PROGRESS)


def stream_place_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's arrival time at its destination place."""
    store = scratch_store(spark, seed_dir=data_dir)
    run_available_now(breadcrumbs.detect_arrivals(_breadcrumbs(spark, data_dir), store))
    return store.read_or_empty(breadcrumbs.ARRIVALS).drop("trip_created_at")


def stream_area_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driving speed per map area over 30-minute windows that slide every 15 minutes."""
    store = scratch_store(spark)
    run_available_now(
        breadcrumbs.track_area_speeds(_breadcrumbs(spark, data_dir), store)
    )
    return store.read_or_empty(breadcrumbs.AREA_SPEEDS).drop("speed_sum")


def stream_driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's driving sessions: consecutive trips at most two hours apart."""
    store = scratch_store(spark, seed_dir=data_dir)
    run_available_now(sessions.track_sessions(_breadcrumbs(spark, data_dir), store))
    return store.read_or_empty(sessions.SESSIONS)


def stream_route_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequented routes after merging in the trips in micro-batches."""
    store = scratch_store(spark, seed_dir=data_dir)
    trips = replay_table(spark, data_dir, TRIPS, "created_at")
    run_available_now(learning.learn_from_trips(trips, store, ["routes"]))
    return build_route_report(
        store, read_table(spark, data_dir, FREQUENTED_ROUTES)
    ).drop("updated_at")


def stream_feedback_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment preferences after applying the feedback in micro-batches."""
    store = scratch_store(spark, seed_dir=data_dir)
    feedback = replay_table(spark, data_dir, STEP_FEEDBACK, "created_at")
    run_available_now(
        learning.learn_from_feedback(feedback, store, refine_profiles=False)
    )
    return build_preference_report(store.read(SEGMENT_PREFERENCES))


def stream_trip_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed trip with a summary of the feedback its user gave within 24 hours."""
    store = scratch_store(spark, seed_dir=data_dir)
    trips, feedback = (
        replay_table(spark, data_dir, table, "created_at")
        for table in (TRIPS, STEP_FEEDBACK)
    )
    run_available_now(learning.match_reviews(trips, feedback, store))
    return store.read_or_empty(learning.TRIP_REVIEWS).drop("ended_at")


def erase_streamed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per streaming table and user, before and after erasing accounts with no ``auth_uid``."""
    store = scratch_store(spark, seed_dir=data_dir)
    points = replay_table(spark, data_dir, GPS_TRACES, "id", batches=1)
    trips, feedback = (
        replay_table(spark, data_dir, table, "created_at", batches=1)
        for table in (TRIPS, STEP_FEEDBACK)
    )
    for job in (
        breadcrumbs.land,
        progress.track_progress,
        breadcrumbs.detect_arrivals,
        sessions.track_sessions,
    ):
        run_available_now(job(points, store))
    run_available_now(learning.match_reviews(trips, feedback, store))
    run_available_now(learning.learn_from_trips(trips, store, ["routes"]))
    run_available_now(
        learning.learn_from_feedback(feedback, store, refine_profiles=False)
    )

    counts_before = materialize(
        erasure.count_rows_per_owner(store).withColumnRenamed("count", "rows_before")
    )
    erasure.erase_from_streams(store, store.read(APP_USERS).filter("auth_uid IS NULL"))
    counts_after = erasure.count_rows_per_owner(store).withColumnRenamed(
        "count", "rows_after"
    )
    return counts_before.join(counts_after, ["table_name", "user_id"], "left").fillna(0)


def _breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, GPS_TRACES, "id")
