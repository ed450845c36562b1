"""Filters and transformations for trips and their planned steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, is_valid, drop_consecutive_duplicates
from tracklore.functions.json_text import json_field
from tracklore.operators.sequences import Sequences
from tracklore.schemas import LINE, MANEUVERS

TURN_MANEUVERS = {
    "left": [name for name in MANEUVERS if name.endswith("_left")],
    "right": [name for name in MANEUVERS if name.endswith("_right")],
    "u_turn": ["u_turn"],
}


def completed(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("status") == "completed")


def in_progress(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("status") == "in_progress")


def join_trip_columns(
    df: DataFrame, trips: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join to ``trips`` on ``trip_id``, adding the given trip columns."""
    return df.join(trips.select(F.col("id").alias("trip_id"), *columns), "trip_id")


def driven_steps(trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the steps of completed trips with their ``user_id``."""
    return join_trip_columns(steps, completed(trips), "user_id")


def step_order(steps: DataFrame) -> Sequences:
    """Define the driving order of each trip's steps, using the id to break ties between duplicate indexes."""
    chunk_key = F.struct("step_index", F.substring("id", 1, 1).alias("id_range"))
    return Sequences.of(steps, ["trip_id"], ["step_index", "id"], chunk_key)


def is_turn(turn_type: str) -> Column:
    """Check whether a step's maneuver is of the given type: ``left`` or ``right`` (any sharpness), or ``u_turn``."""
    return F.col("maneuver").isin(TURN_MANEUVERS[turn_type])


def road_type() -> Column:
    return json_field(F.col("attributes"), "road_type")


def build_planned_routes(steps: DataFrame) -> DataFrame:
    """Combine each trip's steps into one polyline with totals, and check that their indexes are consecutive from 0.

    Invalid vertices and consecutive duplicate vertices are dropped.
    """
    step_count = F.count("*")
    has_valid_bounds = (F.min("step_index") == 0) & (
        F.max("step_index") == step_count - 1
    )
    totals = steps.groupBy("trip_id").agg(
        step_count.alias("step_count"),
        F.sum("distance_meters").alias("distance_meters"),
        F.sum("duration_seconds").alias("duration_seconds"),
        (has_valid_bounds & (F.count_distinct("step_index") == step_count)).alias(
            "index_ok"
        ),
    )
    valid_vertices = F.filter("geometry", lambda vertex: is_valid(Position.of(vertex)))
    lines = step_order(steps).to_lists(
        steps, F.coalesce(valid_vertices, F.array().cast(LINE)), "parts"
    )
    lines = lines.select("trip_id", F.flatten("parts").alias("vertices"))
    return totals.join(
        lines.select(
            "trip_id", drop_consecutive_duplicates(F.col("vertices")).alias("geometry")
        ),
        "trip_id",
    )
