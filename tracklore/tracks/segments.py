"""Segment tracks into legs by transport mode and into journeys by recording gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.times import clock_seconds
from tracklore.operators.sequences import Sequences
from tracklore.plans.silver import build_track_sequences


def mode_legs(gold: DataFrame, tracks: Sequences | None = None) -> DataFrame:
    """Aggregate consecutive points with the same transport mode into legs.

    Null is treated as a separate mode. A leg's distance includes the step leading to its first point.
    """
    tracks = tracks or build_track_sequences(gold)
    mode = F.struct("transport_mode")
    points = tracks.look_back(gold, previous={"mode_before": mode})
    numbered = tracks.number_runs(points, F.col("mode_before") != mode, "leg_no")
    return numbered.groupBy(
        "source_file", F.col("leg_no").cast("int").alias("leg_no"), "transport_mode"
    ).agg(
        *_segment_aggregations(F.col("step_distance_m")),
        F.max("speed_mps").alias("max_speed_mps"),
    )


def split_journeys(
    gold: DataFrame, tracks: Sequences | None = None, max_gap_s: int = 1_200
) -> DataFrame:
    """Split each track into journeys at gaps longer than ``max_gap_s``, excluding the distance across each gap."""
    tracks = tracks or build_track_sequences(gold)
    timestamp_s = clock_seconds(F.col("recorded_at"))
    is_after_gap = timestamp_s - F.col("second_before") > max_gap_s
    points = tracks.look_back(gold, previous={"second_before": timestamp_s})
    numbered = tracks.number_runs(points, is_after_gap, "journey_no")
    return numbered.groupBy(
        "source_file", F.col("journey_no").cast("int").alias("journey_no"), "user_id"
    ).agg(*_segment_aggregations(F.when(~is_after_gap, F.col("step_distance_m"))))


def _segment_aggregations(step_distance: Column) -> list[Column]:
    return [
        F.min("recorded_at").alias("started_at"),
        F.max("recorded_at").alias("ended_at"),
        F.count("*").alias("point_count"),
        F.coalesce(F.sum(step_distance), F.lit(0.0)).alias("distance_m"),
    ]
