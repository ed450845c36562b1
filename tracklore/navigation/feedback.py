"""Feedback job: update segment preferences and route profiles from likes and dislikes on route steps.

Only a user's latest vote on a step counts. A state table tracks the currently counted vote, so a newer vote
replaces the previous one, and an older or duplicate vote is ignored regardless of which batch it arrives in.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.navigation.lookups import STEP_LINKS
from tracklore.navigation.places import link_places
from tracklore.navigation.preferences import derive_signal
from tracklore.navigation.profiles import set_profile_fields
from tracklore.navigation.trips import completed
from tracklore.operators.changes import apply_upserts
from tracklore.operators.picks import keep_first
from tracklore.schemas import (
    BY_USER,
    FREQUENTED_ROUTES,
    KNOWN_PLACES,
    PLACE_PAIR,
    SEGMENT_PREFERENCES,
    SENTIMENTS,
    STEP_FEEDBACK,
    TRIPS,
    USER_SEGMENT,
    Table,
)
from tracklore.sources.partitions import Split
from tracklore.sources.scratch import materialize, run_concurrently, scratch_scope
from tracklore.sources.store import Change, TableStore

VOTE_KEY = ["step_id", "user_id"]

COUNTED_VOTES = Table(
    "counted_votes",
    {
        "step_id": "string",
        "user_id": "string",
        "id": "string",
        "created_at": "timestamp",
        "sentiment": "string",
        "trip_id": "string",
    },
    key=tuple(VOTE_KEY),
    split=BY_USER,
)
QUARANTINED_FEEDBACK = Table(
    "set_aside_feedback",
    {**STEP_FEEDBACK.columns, "reason": "string"},
    key=("id",),
    split=Split(time="created_at"),
)


def is_vote() -> Column:
    return F.col("sentiment").isin(*SENTIMENTS)


def get_latest_votes(feedback: DataFrame) -> DataFrame:
    """Return the latest like or dislike per step and user, breaking ties by highest id."""
    return keep_first(
        feedback.filter(is_vote()), VOTE_KEY, [F.desc("created_at"), F.desc("id")]
    )


def with_step(feedback: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the step's ``trip_id`` and ``segment_id``. ``trip_id`` is null if and only if the step is unknown."""
    return feedback.join(
        steps.selectExpr("id AS step_id", "trip_id", "segment_id"), "step_id", "left"
    )


def validate_feedback(
    feedback: DataFrame, steps: DataFrame, trips: DataFrame
) -> DataFrame:
    """Label each distinct feedback record with the first app validation rule it fails, or ``ok``."""
    deduplicated = feedback.groupBy("id", *VOTE_KEY, "created_at", "sentiment").agg(
        F.count("*").alias("copies")
    )
    owners = trips.selectExpr(
        "id AS trip_id", "user_id AS owner_id", "status", "ended_at"
    )
    latest = get_latest_votes(feedback).selectExpr("id", "true AS is_latest")
    verdict = (
        F.when(~is_vote(), "bad_sentiment")
        .when(F.isnull("trip_id"), "unknown_step")
        .when(F.isnull("owner_id"), "unknown_trip")
        .when(F.col("owner_id") != F.col("user_id"), "not_own_trip")
        .when(
            (F.col("status") != "completed")
            | (F.col("created_at") < F.col("ended_at")),
            "before_arrival",
        )
        .when(F.isnull("is_latest"), "superseded")
        .otherwise("ok")
    )
    joined = (
        with_step(deduplicated, steps)
        .join(owners, "trip_id", "left")
        .join(latest, "id", "left")
    )
    return joined.select("id", "trip_id", "copies", verdict.alias("verdict"))


def get_route_votes(votes: DataFrame, trips: DataFrame, places: DataFrame) -> DataFrame:
    """Return the votes users cast on their own completed trips, with the trip's place pair added."""
    linked_trips = link_places(completed(trips), places).selectExpr(
        "id AS trip_id", *PLACE_PAIR
    )
    return votes.join(linked_trips, ["trip_id", "user_id"])


def compute_liked_shares(route_votes: DataFrame) -> DataFrame:
    """Compute the vote count and the share of likes per place pair."""
    like_count = F.count_if(F.col("sentiment") == "liked")
    return route_votes.groupBy(PLACE_PAIR).agg(
        F.count("*").alias("vote_count"),
        (like_count / F.count("*")).alias("liked_share"),
    )


def store_liked_shares(change: Change, shares: DataFrame, now: datetime) -> None:
    """Update ``liked_share`` in the profiles of existing routes. No routes are inserted."""
    routes = change.read_or_empty(FREQUENTED_ROUTES, near=shares)
    change.upsert(
        FREQUENTED_ROUTES, set_profile_fields(routes, shares, ["liked_share"], now)
    )


def apply_feedback(
    change: Change,
    feedback: DataFrame,
    batch_time: datetime,
    refine_profiles: bool = True,
) -> None:
    """Apply a feedback batch to the segment preferences and, optionally, the profiles of affected routes."""
    located = materialize(
        with_step(feedback, STEP_LINKS.near(change, feedback, "step_id"))
    )
    jobs = partial(_quarantine_feedback, change, located), partial(
        _count_votes, change, located, batch_time, refine_profiles
    )
    run_concurrently(feedback.sparkSession, jobs)


def run_feedback(store: TableStore, feedback: DataFrame, batch_time: datetime) -> None:
    """Run ``apply_feedback`` on one batch and commit the result."""
    with scratch_scope(), store.change() as change:
        apply_feedback(change, feedback, batch_time)


def _count_votes(
    change: Change, located: DataFrame, now: datetime, refine_profiles: bool
) -> None:
    vote = F.struct("created_at", "id", "sentiment")
    counted_votes = change.read_or_empty(COUNTED_VOTES, near=located)
    new_votes = materialize(
        get_latest_votes(located.filter("trip_id IS NOT NULL").drop("note"))
        .join(counted_votes.select(*VOTE_KEY, vote.alias("old")), VOTE_KEY, "left")
        .filter(F.isnull("old") | (vote > F.col("old")))
    )

    def update_preferences() -> None:
        preferences = change.read_or_empty(SEGMENT_PREFERENCES, near=new_votes)
        change.upsert(
            SEGMENT_PREFERENCES, _upsert_segment_votes(preferences, new_votes, now)
        )

    def update_votes_and_profiles() -> None:
        change.upsert(COUNTED_VOTES, new_votes)
        if refine_profiles:
            store_liked_shares(
                change, materialize(_compute_affected_shares(change, new_votes)), now
            )

    if not new_votes.isEmpty():
        run_concurrently(
            new_votes.sparkSession, [update_preferences, update_votes_and_profiles]
        )


def _compute_affected_shares(change: Change, new_votes: DataFrame) -> DataFrame:
    """Recompute liked shares from all counted votes for the place pairs that received a new vote."""
    votes, trips, places = (
        change.read(table, near=new_votes)
        for table in (COUNTED_VOTES, TRIPS, KNOWN_PLACES)
    )
    trips = trips.join(new_votes.select("user_id").distinct(), "user_id", "left_semi")
    votes = materialize(get_route_votes(votes, trips, places))
    affected_pairs = (
        votes.join(new_votes, VOTE_KEY, "left_semi").select(PLACE_PAIR).distinct()
    )
    return compute_liked_shares(votes).join(affected_pairs, PLACE_PAIR, "left_semi")


def _quarantine_feedback(change: Change, located: DataFrame) -> None:
    """Quarantine feedback that cannot be applied to a segment preference.

    Feedback that is resubmitted once its step is known is counted and removed from quarantine.
    """
    reason = (
        F.when(~is_vote(), "bad_sentiment")
        .when(F.isnull("trip_id"), "unknown_step")
        .when(F.isnull("segment_id"), "no_segment")
    )
    existing = change.read_or_empty(QUARANTINED_FEEDBACK, near=located).selectExpr(
        "id", "reason AS earlier"
    )
    changed = (
        located.withColumn("reason", reason)
        .join(existing, "id", "left")
        .filter("NOT reason <=> earlier")
    )
    if not changed.isEmpty():
        rejected = changed.filter("reason IS NOT NULL").dropDuplicates(["id"])
        change.upsert(
            QUARANTINED_FEEDBACK, rejected, dropped=changed.select("id", "created_at")
        )


def _upsert_segment_votes(
    preferences: DataFrame, new_votes: DataFrame, now: datetime
) -> DataFrame:
    def vote_delta(sentiment: str) -> Column:
        return F.count_if(F.col("sentiment") == sentiment) - F.count_if(
            F.col("old.sentiment") == sentiment
        )

    deltas = (
        new_votes.filter("segment_id IS NOT NULL")
        .groupBy(USER_SEGMENT)
        .agg(
            vote_delta("liked").alias("likes"), vote_delta("disliked").alias("dislikes")
        )
    )
    likes = F.col("times_liked") + F.col("likes")
    dislikes = F.col("times_disliked") + F.col("dislikes")
    assignments = {
        "times_liked": likes,
        "times_disliked": dislikes,
        "signal": derive_signal(likes, dislikes),
    }
    return apply_upserts(
        preferences, deltas, SEGMENT_PREFERENCES, USER_SEGMENT, assignments, now
    )
