"""Streaming jobs for finished trips and feedback: run the batch jobs per micro-batch and build trip reviews."""

from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracklore.functions.times import explode_utc_days
from tracklore.navigation.feedback import apply_feedback, with_step
from tracklore.navigation.lookups import STEP_LINKS
from tracklore.navigation.post_trip import UPDATES, apply_trips
from tracklore.navigation.trips import completed
from tracklore.schemas import Table
from tracklore.sources.partitions import Split
from tracklore.sources.scratch import materialize
from tracklore.sources.store import Change, TableStore
from tracklore.streaming.sink import write_stream_to_store

_TRIP_USER_KEY = ["trip_id", "user_id"]

# Event log shared by both streams. Trip arrivals have a null feedback_id and use the trip's end time as event_at.
REVIEW_EVENTS = Table(
    "review_events",
    {
        "trip_id": "string",
        "user_id": "string",
        "event_at": "timestamp",
        "feedback_id": "string",
        "sentiment": "string",
    },
    split=Split(time="event_at", appended=True),
)
TRIP_REVIEWS = Table(
    "trip_reviews",
    {
        "trip_id": "string",
        "user_id": "string",
        "feedback_count": "bigint",
        "disliked_count": "bigint",
        "first_feedback_at": "timestamp",
        "ended_at": "timestamp",
    },
    key=("trip_id",),
    split=Split(time="ended_at", hashed=("trip_id",)),
)


def learn_from_trips(
    trips: DataFrame,
    store: TableStore,
    updates: Collection[str] = tuple(UPDATES),
    batch_time: datetime | None = None,
) -> DataStreamWriter:
    """Run the post-trip job on each micro-batch, timestamping rows with ``batch_time`` or the current time."""

    def apply_batch(change: Change, batch: DataFrame) -> None:
        apply_trips(change, batch, batch_time or datetime.now(UTC), updates)

    return write_stream_to_store(trips, store, "post_trip", apply_batch)


def learn_from_feedback(
    feedback: DataFrame,
    store: TableStore,
    refine_profiles: bool = True,
    batch_time: datetime | None = None,
) -> DataStreamWriter:
    """Run the feedback job on each micro-batch, retracting the previous vote when a user changes it."""

    def apply_batch(change: Change, batch: DataFrame) -> None:
        apply_feedback(change, batch, batch_time or datetime.now(UTC), refine_profiles)

    return write_stream_to_store(feedback, store, "feedback", apply_batch)


def match_reviews(
    trips: DataFrame,
    feedback: DataFrame,
    store: TableStore,
    within: timedelta = timedelta(hours=24),
) -> DataStreamWriter:
    """Maintain a summary per completed trip of the feedback its user gave up to ``within`` after arrival.

    Both streams are buffered in the event log, so either can arrive first, and each new event triggers a rematch of
    its trip. Only the daily log partitions that can match the batch are read.
    """
    arrivals = completed(trips).filter("ended_at IS NOT NULL")
    events = arrivals.selectExpr(
        "id AS trip_id", "user_id", "ended_at AS event_at"
    ).unionByName(
        feedback.selectExpr(
            "step_id",
            "user_id",
            "created_at AS event_at",
            "id AS feedback_id",
            "sentiment",
        ),
        allowMissingColumns=True,
    )

    within_us = within // timedelta(microseconds=1)

    def read_trip_events(
        change: Change, anchors: DataFrame, offset_us: int
    ) -> DataFrame:
        """Read events for the anchors' trips on the days between each ``event_at`` and ``event_at + offset_us``."""
        offset_time = F.timestamp_micros(F.unix_micros("event_at") + offset_us)
        days = anchors.select(
            explode_utc_days(F.col("event_at"), offset_time).alias("event_at")
        )
        return (
            change.read(REVIEW_EVENTS, near=days)
            .join(anchors, _TRIP_USER_KEY, "left_semi")
            .distinct()
        )

    def apply_batch(change: Change, batch: DataFrame) -> None:
        new_feedback = batch.filter("feedback_id IS NOT NULL").drop("trip_id")
        trip_feedback = with_step(
            new_feedback, STEP_LINKS.near(change, new_feedback, "step_id")
        ).drop("segment_id")
        new_events = change.append(
            REVIEW_EVENTS,
            batch.unionByName(trip_feedback).filter("trip_id IS NOT NULL"),
        )
        arrival_events = materialize(
            read_trip_events(change, new_events, -within_us).filter(
                "feedback_id IS NULL"
            )
        )
        feedback_events = read_trip_events(change, arrival_events, within_us).filter(
            "feedback_id IS NOT NULL"
        )
        change.upsert(
            TRIP_REVIEWS, _aggregate_reviews(arrival_events, feedback_events, within_us)
        )

    return write_stream_to_store(events, store, TRIP_REVIEWS.name, apply_batch)


def _aggregate_reviews(
    arrivals: DataFrame, feedback: DataFrame, within_us: int
) -> DataFrame:
    in_window = (F.unix_micros("event_at") - F.unix_micros("ended_at")).between(
        0, within_us
    )
    return (
        arrivals.selectExpr(*_TRIP_USER_KEY, "event_at AS ended_at")
        .join(feedback, _TRIP_USER_KEY, "left")
        .groupBy(*_TRIP_USER_KEY, "ended_at")
        .agg(
            F.count_if(in_window).alias("feedback_count"),
            F.count_if(in_window & (F.col("sentiment") == "disliked")).alias(
                "disliked_count"
            ),
            F.min(F.when(in_window, F.col("event_at"))).alias("first_feedback_at"),
        )
    )
