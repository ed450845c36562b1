"""Sessionize each user's breadcrumbs by inactivity gap.

Breadcrumbs in the same time slot always share a session, because slots are as long as the maximum gap. They are
therefore pre-aggregated to one span per user, trip and slot, and only the slots are sorted: at most twelve a day
with the default gap, even for a fleet.

Sessions are partitioned by end time. A session affected by a new breadcrumb may have started at any time, but cannot
have ended more than one gap before it, so a batch can prune all earlier daily partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracklore.functions.times import (
    SECONDS_PER_HOUR,
    explode_utc_days,
    elapsed_seconds,
    time_slot,
)
from tracklore.navigation.lookups import TRIP_OWNERS
from tracklore.navigation.trips import join_trip_columns
from tracklore.schemas import Table
from tracklore.sources.partitions import Split
from tracklore.sources.scratch import materialize
from tracklore.sources.store import Change, TableStore
from tracklore.streaming.sink import (
    BY_RECORDING_DAY,
    write_stream_to_store,
    deduplicate_batch,
)

_SPAN_COLUMNS = {
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "point_count": "bigint",
}

SESSION_POINTS = Table(
    "session_points",
    {"id": "bigint", "trip_id": "string", "recorded_at": "timestamp"},
    split=BY_RECORDING_DAY,
)
SESSION_SPANS = Table(
    "session_spans",
    {"user_id": "string", "trip_id": "string", "slot": "bigint", **_SPAN_COLUMNS},
    split=Split(time="started_at", appended=True),
)
SESSIONS = Table(
    "driving_sessions",
    {"user_id": "string", **_SPAN_COLUMNS, "trip_count": "bigint"},
    key=("user_id", "started_at"),
    split=Split(time="ended_at", hashed=("user_id",)),
)


def track_sessions(
    stream: DataFrame, store: TableStore, max_gap_s: int = 2 * SECONDS_PER_HOUR
) -> DataStreamWriter:
    """Maintain ``driving_sessions`` incrementally, recomputing only the sessions near a user's new points."""

    def apply_batch(change: Change, batch: DataFrame) -> None:
        new_points = change.append(
            SESSION_POINTS, deduplicate_batch(change, batch, SESSION_POINTS)
        )
        spans = (
            join_trip_columns(
                new_points, TRIP_OWNERS.near(change, new_points, "trip_id"), "user_id"
            )
            .groupBy(
                "user_id",
                "trip_id",
                time_slot(F.col("recorded_at"), max_gap_s).alias("slot"),
            )
            .agg(
                F.min("recorded_at").alias("started_at"),
                F.max("recorded_at").alias("ended_at"),
                F.count("*").alias("point_count"),
            )
        )
        new_spans = change.append(SESSION_SPANS, spans)
        earliest_s = new_spans.agg(F.min(time_slot(F.col("started_at"), 1))).first()[0]
        if earliest_s is None and change.has(SESSIONS):
            return
        since = F.timestamp_seconds(F.lit(earliest_s).cast("bigint") - max_gap_s)
        stored_sessions = change.read_or_empty(
            SESSIONS, near=new_spans.select("user_id"), since=since
        )
        affected = materialize(
            _find_affected_sessions(stored_sessions, new_spans, max_gap_s)
        )
        time_ranges = materialize(
            _get_user_time_ranges(
                affected.unionByName(new_spans, allowMissingColumns=True)
            )
        )
        change.upsert(
            SESSIONS,
            _merge_spans(_read_spans_in_range(change, time_ranges), max_gap_s),
            dropped=affected,
        )

    return write_stream_to_store(
        stream.select(*SESSION_POINTS.columns), store, SESSIONS.name, apply_batch
    )


def _get_user_time_ranges(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("user_id").agg(
        F.min("started_at").alias("since"), F.max("ended_at").alias("until")
    )


def _find_affected_sessions(
    sessions: DataFrame, spans: DataFrame, max_gap_s: int
) -> DataFrame:
    """Return the sessions within ``max_gap_s`` of the time range covered by their user's new spans."""
    gaps = elapsed_seconds(F.col("ended_at"), F.col("since")), elapsed_seconds(
        F.col("until"), F.col("started_at")
    )
    return (
        sessions.join(_get_user_time_ranges(spans), "user_id")
        .filter(F.greatest(*gaps) <= max_gap_s)
        .select(sessions.columns)
    )


def _read_spans_in_range(change: Change, time_ranges: DataFrame) -> DataFrame:
    days = time_ranges.select(
        explode_utc_days(F.col("since"), F.col("until")).alias("started_at")
    )
    spans = change.read(SESSION_SPANS, near=days)
    return (
        spans.join(time_ranges, "user_id")
        .filter("started_at BETWEEN since AND until")
        .select(spans.columns)
    )


def _merge_spans(spans: DataFrame, max_gap_s: int) -> DataFrame:
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    window = Window.partitionBy("user_id").orderBy("slot")
    gap_s = elapsed_seconds(F.lag("ended_at").over(window), F.col("started_at"))
    slots = (
        spans.groupBy("user_id", "slot").agg(*time_bounds).withColumn("pause", gap_s)
    )
    session_ids = slots.select(
        "user_id",
        "slot",
        F.count_if(F.col("pause") > max_gap_s).over(window).alias("session"),
    )
    return (
        spans.join(session_ids, ["user_id", "slot"])
        .groupBy("user_id", "session")
        .agg(
            *time_bounds,
            F.sum("point_count").alias("point_count"),
            F.count_distinct("trip_id").alias("trip_count")
        )
    )
