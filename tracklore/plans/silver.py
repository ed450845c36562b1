"""Silver layer: validated, deduplicated, time-ordered points with kinematics, plus one trip per track."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import (
    Position,
    feet_to_meters,
    haversine_m,
    initial_bearing_deg,
    is_valid,
)
from tracklore.functions.times import SECONDS_PER_DAY, clock_seconds
from tracklore.operators.picks import first_non_null
from tracklore.operators.sequences import Sequences
from tracklore.plans.bronze import BRONZE, fail_on_rejects
from tracklore.plans.labels import parse_timestamps
from tracklore.schemas import BY_USER, PER_USER, Table
from tracklore.sources.partitions import Split
from tracklore.sources.store import Change, TableStore

log = logging.getLogger(__name__)

SILVER_TRACES = Table(
    "silver_traces",
    {
        "user_id": "string",
        "source_file": "string",
        "latitude": "double",
        "longitude": "double",
        "transport_mode": "string",
        "recorded_at": "timestamp_ntz",
        "altitude_m": "double",
        "point_index": "bigint",
        "step_distance_m": "double",
        "speed_mps": "double",
        "heading_deg": "double",
    },
    key=("user_id",),
    split=PER_USER,
)
SILVER_TRIPS = Table(
    "silver_trips",
    {
        "source_file": "string",
        "user_id": "string",
        "transport_mode": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "point_count": "bigint",
        "distance_m": "double",
        "duration_s": "double",
    },
    key=("user_id",),
    split=BY_USER,
)
INVALID_TIMESTAMP_POINTS = Table("untimed_points", BRONZE.columns)


class LayerSize(NamedTuple):
    points: int
    trips: int


def build_track_sequences(points: DataFrame) -> Sequences:
    """Build a time-ordered sequence per track.

    Long tracks are bucketed by day, which caps each bucket at 86,400 distinct logger timestamps.
    """
    day_bucket = F.floor(clock_seconds(F.col("recorded_at")) / SECONDS_PER_DAY)
    return Sequences.of(points, ["source_file"], ["recorded_at"], day_bucket)


def filter_valid_coordinates(points: DataFrame) -> DataFrame:
    return points.filter(is_valid(Position.named()))


def dedup_points(points: DataFrame, tracks: Sequences) -> DataFrame:
    """Keep the row with the lowest ``line_no`` for each track and valid timestamp, regardless of coordinates."""
    return tracks.drop_repeats(points, "line_no")


def add_kinematics(points: DataFrame, tracks: Sequences) -> DataFrame:
    """Add ``point_index`` and the distance, speed and heading from the previous point (null for a track's first)."""
    position = Position.named()
    prev_position = Position.named("from_lat", "from_lon")
    timestamp_s = clock_seconds(F.col("recorded_at"))
    lag_cols = {
        "from_lat": position.lat,
        "from_lon": position.lon,
        "from_second": timestamp_s,
    }
    return (
        tracks.look_back(points, lag_cols, position="point_index")
        .withColumn("step_distance_m", haversine_m(prev_position, position))
        .withColumn(
            "speed_mps",
            F.try_divide("step_distance_m", timestamp_s - F.col("from_second")),
        )
        .withColumn("heading_deg", initial_bearing_deg(prev_position, position))
        .drop(*lag_cols)
    )


def clean_traces(points: DataFrame, tracks: Sequences | None = None) -> DataFrame:
    """Build silver traces from labelled points that have a ``recorded_at`` column.

    Invalid coordinates are filtered out before deduplication, so an invalid row never displaces a valid one.
    GPS jumps are retained.
    """
    tracks = tracks or build_track_sequences(points)
    valid_points = filter_valid_coordinates(points.drop("date_str", "time_str"))
    enriched_points = add_kinematics(dedup_points(valid_points, tracks), tracks)
    altitude_m = feet_to_meters(F.col("altitude_feet"))
    return enriched_points.withColumn("altitude_m", altitude_m).select(
        *SILVER_TRACES.columns
    )


def trip_aggregations() -> list[Column]:
    """Return the aggregate expressions for a trip. Its transport mode is the first non-null, not the most frequent."""
    duration = clock_seconds(F.max("recorded_at")) - clock_seconds(F.min("recorded_at"))
    return [
        F.min_by("user_id", "recorded_at").alias("user_id"),
        first_non_null("transport_mode", "recorded_at").alias("transport_mode"),
        F.min("recorded_at").alias("started_at"),
        F.max("recorded_at").alias("ended_at"),
        F.count("*").alias("point_count"),
        F.coalesce(F.sum("step_distance_m"), F.lit(0.0)).alias("distance_m"),
        duration.cast("double").alias("duration_s"),
    ]


def summarize_trips(traces: DataFrame) -> DataFrame:
    """Aggregate each track into one trip, regardless of time gaps. The distance includes GPS jumps."""
    return traces.groupBy("source_file").agg(*trip_aggregations())


def resolve_table_partitioning(change: Change, table: Table) -> Table:
    """Return ``table`` unchanged if the store has a bronze table, otherwise an unpartitioned copy.

    Per-user refresh requires bronze. Stores without it are always fully rebuilt, so they need no partitioning.
    """
    return table if change.has(BRONZE) else replace(table, split=Split())


def publish_silver(
    store: TableStore,
    points: DataFrame,
    strict: bool = False,
    tracks: Sequences | None = None,
) -> LayerSize:
    """Overwrite the silver traces and trips in one commit.

    Points with a null timestamp are quarantined, or fail the run in strict mode.
    """
    with store.change() as change:
        rejects = change.replace(
            INVALID_TIMESTAMP_POINTS, points.filter("recorded_at IS NULL")
        )
        if strict:
            fail_on_rejects(rejects)
        traces = change.replace(
            resolve_table_partitioning(change, SILVER_TRACES),
            clean_traces(points, tracks),
        )
        trips = change.replace(
            resolve_table_partitioning(change, SILVER_TRIPS), summarize_trips(traces)
        )
    size = LayerSize(
        *trips.agg(F.coalesce(F.sum("point_count"), F.lit(0)), F.count("*")).first()
    )
    log.info("silver: %d points in %d trips", *size)
    return size


def run_silver(store: TableStore, strict: bool = False) -> LayerSize:
    """Rebuild silver from the stored bronze table."""
    store.recover()
    return publish_silver(store, parse_timestamps(store.read(BRONZE)), strict)
