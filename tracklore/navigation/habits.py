"""Driving habit metrics derived from the steps of completed trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, haversine_m, is_valid
from tracklore.navigation.trips import (
    TURN_MANEUVERS,
    driven_steps,
    is_turn,
    road_type,
    step_order,
)
from tracklore.operators.picks import keep_first, with_group_share
from tracklore.sources.scratch import materialize


def turn_avoidance(
    trips: DataFrame, steps: DataFrame, max_ratio: float = 0.5
) -> DataFrame:
    """Compare each user's rate for each turn kind with the rate across all other users.

    ``avoids`` is true when the user's rate is below ``max_ratio`` times the other users' rate.
    """
    turn_counts = [F.count_if(is_turn(kind)).alias(kind) for kind in TURN_MANEUVERS]
    per_user = (
        driven_steps(trips, steps)
        .groupBy("user_id")
        .agg(F.count("*").alias("step_count"), *turn_counts)
        .unpivot(
            ["user_id", "step_count"], list(TURN_MANEUVERS), "turn_kind", "turn_count"
        )
    )
    totals = per_user.groupBy("turn_kind").agg(
        F.sum("step_count").alias("steps"), F.sum("turn_count").alias("turns")
    )
    user_rate = F.col("turn_count") / F.col("step_count")
    others_rate = F.try_divide(
        F.col("turns") - F.col("turn_count"), F.col("steps") - F.col("step_count")
    )
    # Broadcast the totals, which have only three rows: one per turn kind.
    return per_user.join(F.broadcast(totals), "turn_kind").select(
        "user_id",
        "turn_kind",
        "step_count",
        "turn_count",
        user_rate.alias("turn_rate"),
        others_rate.alias("others_rate"),
        F.coalesce(user_rate < others_rate * max_ratio, F.lit(False)).alias("avoids"),
    )


def find_homes(places: DataFrame) -> DataFrame:
    """Return each user's ``home``: their most visited place labelled "home" that has a valid location."""
    homes = places.filter(
        (F.lower(F.trim("label")) == "home") & is_valid(Position.of("location"))
    )
    return keep_first(homes, ["user_id"], [F.desc("visit_count"), "id"]).selectExpr(
        "user_id", "location AS home"
    )


def road_types_near_home(
    places: DataFrame,
    trips: DataFrame,
    steps: DataFrame,
    near_radius_m: float = 1_000.0,
) -> DataFrame:
    """Aggregate the distance each user drives by road type and by area (near or far from home)."""
    start = Position.of(F.get("geometry", 0))
    valid_steps = steps.filter((F.col("distance_meters") > 0) & is_valid(start))
    area = F.when(
        haversine_m(Position.of("home"), start) <= near_radius_m, "near"
    ).otherwise("far")
    distances = materialize(
        driven_steps(trips, valid_steps)
        .join(find_homes(places), "user_id")
        .groupBy("user_id", area.alias("area"), road_type().alias("road_type"))
        .agg(F.sum("distance_meters").cast("double").alias("distance_m"))
    )
    return with_group_share(
        distances, ["user_id", "area"], "distance_m", "distance_share"
    )


def count_segment_transitions(trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Count each user's transitions between consecutive segments. A step without a segment breaks the sequence."""
    lagged = step_order(steps).look_back(
        steps, previous={"before": F.struct("segment_id")}
    )
    transitions = lagged.selectExpr(
        "trip_id", "before.segment_id AS from_segment", "segment_id AS to_segment"
    )
    return (
        driven_steps(trips, transitions.dropna())
        .groupBy("user_id", "from_segment", "to_segment")
        .agg(F.count("*").alias("choice_count"))
    )


def turn_choice_shares(trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute each transition's share of all transitions from the same segment, per user and across all users."""
    transitions = materialize(count_segment_transitions(trips, steps))
    transition_key = ["from_segment", "to_segment"]
    totals = transitions.groupBy(transition_key).agg(
        F.sum("choice_count").alias("choices")
    )
    crowd_shares = with_group_share(totals, ["from_segment"], "choices", "crowd_share")
    user_shares = with_group_share(
        transitions, ["user_id", "from_segment"], "choice_count", "user_share"
    )
    return user_shares.join(crowd_shares, transition_key).select(
        *user_shares.columns, "crowd_share"
    )
