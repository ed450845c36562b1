"""Behavioural features per track and per user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import heading_change_deg
from tracklore.functions.turns import HEADING_CHANGE_TYPES, change_kind
from tracklore.operators.picks import mode_per_group
from tracklore.operators.quantiles import exact_quantiles
from tracklore.operators.sequences import Sequences
from tracklore.plans.silver import build_track_sequences, trip_aggregations
from tracklore.sources.scratch import materialize
from tracklore.tracks.places import cluster_places_by_grid, collect_endpoints

# Shorter steps are treated as stationary, and their headings as noise.
MIN_MOVE_M = 1.0


def is_move() -> Column:
    """Return a predicate for moving gold points, which excludes first, masked and stationary points."""
    return F.col("step_distance_m") >= MIN_MOVE_M


def track_behavior(
    gold_points: DataFrame, tracks: Sequences | None = None
) -> DataFrame:
    """Compute each track's heading change counts by type, arrival heading and departure hour."""
    return (
        _add_change_kind(gold_points, tracks)
        .groupBy("source_file", "user_id")
        .agg(*_behavior_aggregations())
    )


def user_features(gold_points: DataFrame, tracks: Sequences | None = None) -> DataFrame:
    """Compute one row of travel features per user. Points are scanned once and pre-aggregated per track."""
    per_track = materialize(
        _add_change_kind(gold_points, tracks)
        .groupBy("source_file")
        .agg(
            *trip_aggregations(),
            *_behavior_aggregations(),
            collect_endpoints().alias("ends"),
        )
    )
    left, right = (
        F.sum(F.expr(f"slight_{side} + turn_{side} + sharp_{side}"))
        for side in ("left", "right")
    )
    user_stats = per_track.groupBy("user_id").agg(
        F.count("*").alias("track_count"),
        F.count_distinct(F.col("started_at").cast("date")).alias("active_days"),
        F.sum("distance_m").alias("clean_distance_m"),
        F.try_divide(left, left + right).alias("left_turn_share"),
        F.sum("u_turn").alias("u_turns"),
        F.mode("start_hour", deterministic=True).alias("typical_hour"),
    )
    medians = exact_quantiles(
        per_track, ["user_id"], "duration_s", {"median_duration_s": 0.5}
    )
    modes = mode_per_group(per_track, ["user_id"], F.col("transport_mode"), "main_mode")
    place_counts = (
        cluster_places_by_grid(per_track.select("user_id", F.inline("ends")))
        .groupBy("user_id")
        .count()
    )
    joined = (
        user_stats.join(medians, "user_id")
        .join(modes, "user_id")
        .join(place_counts, "user_id", "left")
    )
    return joined.select(
        "user_id",
        "track_count",
        "active_days",
        "clean_distance_m",
        "median_duration_s",
        "left_turn_share",
        "u_turns",
        "typical_hour",
        "main_mode",
        F.coalesce("count", F.lit(0)).alias("place_count"),
    )


def _add_change_kind(gold_points: DataFrame, tracks: Sequences | None) -> DataFrame:
    """Add the type of heading change since the previous move; null for a track's first move and non-moving points."""
    tracks = tracks or build_track_sequences(gold_points)
    heading = F.when(is_move(), F.col("heading_deg"))
    points = tracks.look_back(gold_points, previous={"heading_before": heading})
    with_heading_change = points.withColumn(
        "change", heading_change_deg(F.col("heading_before"), heading)
    )
    return with_heading_change.withColumn("change_kind", change_kind(F.col("change")))


def _behavior_aggregations() -> list[Column]:
    return [
        F.count_if(is_move()).alias("move_count"),
        *(
            F.count_if(F.col("change_kind") == kind).alias(kind)
            for kind in HEADING_CHANGE_TYPES
        ),
        F.max_by("heading_deg", F.when(is_move(), F.col("recorded_at"))).alias(
            "entry_heading_deg"
        ),
        F.hour(F.min("recorded_at")).alias("start_hour"),
    ]
