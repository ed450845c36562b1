"""Compare each trip's breadcrumbs with its planned route to measure route adherence and segment speeds."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import is_valid_line
from tracklore.functions.json_text import set_json_fields
from tracklore.navigation import breadcrumbs as crumbs
from tracklore.navigation.trips import completed, join_trip_columns
from tracklore.operators.changes import apply_updates
from tracklore.operators.spatial import join_near_lines
from tracklore.schemas import USER_SEGMENT

CONTEXT_FIELDS = ("mean_speed_mps", "stopped_share")


def route_adherence(
    trips: DataFrame, steps: DataFrame, breadcrumbs: DataFrame, radius_m: float = 50.0
) -> DataFrame:
    """Summarize off-route breadcrumbs (count, first time, longest run) per completed trip with valid route geometry."""
    lines = (
        steps.filter(is_valid_line(F.col("geometry")))
        .select("trip_id", "geometry")
        .distinct()
    )
    sequences = crumbs.breadcrumb_order(breadcrumbs)
    deduplicated = crumbs.deduplicate_breadcrumbs(breadcrumbs, sequences)
    points = (
        join_near_lines(
            deduplicated, crumbs.position(), lines, radius_m, ["trip_id"], "left"
        )
        .groupBy("trip_id", "recorded_at")
        .agg((F.count("distance_m") == 0).alias("is_off"))
    )
    # Gaps and islands: consecutive off-route points share the same running count of on-route points.
    runs = (
        sequences.look_back(points, totals={"run": (~F.col("is_off")).cast("int")})
        .groupBy("trip_id", "run")
        .agg(
            F.count("*").alias("points"),
            F.count_if("is_off").alias("off_points"),
            F.min(F.when(F.col("is_off"), F.col("recorded_at"))).alias("first_off_at"),
        )
    )
    totals = runs.groupBy("trip_id").agg(
        F.sum("points").alias("point_count"),
        F.sum("off_points").alias("off_points"),
        F.max("off_points").alias("longest_off_run"),
        F.min("first_off_at").alias("first_off_at"),
    )
    planned = totals.join(lines.select("trip_id").distinct(), "trip_id", "left_semi")
    return join_trip_columns(planned, completed(trips), "user_id").select(
        "trip_id", "user_id", *totals.columns[1:]
    )


def compute_segment_speeds(
    trips: DataFrame, steps: DataFrame, breadcrumbs: DataFrame, radius_m: float = 30.0
) -> DataFrame:
    """Aggregate device speed per user and segment over completed trips. A point counts toward every nearby segment."""
    valid_steps = steps.filter(
        F.isnotnull("segment_id") & is_valid_line(F.col("geometry"))
    )
    lines = join_trip_columns(valid_steps, completed(trips), "user_id").select(
        "trip_id", *USER_SEGMENT, "geometry"
    )
    points = crumbs.deduplicate_breadcrumbs(breadcrumbs).filter(
        crumbs.has_plausible_speed()
    )
    return (
        join_near_lines(
            points, crumbs.position(), lines.distinct(), radius_m, ["trip_id"]
        )
        .select(*USER_SEGMENT, "trip_id", "recorded_at", "speed_mps")
        .distinct()
        .groupBy(USER_SEGMENT)
        .agg(
            F.count("*").alias("point_count"),
            F.count_distinct("trip_id").alias("trip_count"),
            F.avg(F.col("speed_mps").cast("double")).alias("mean_speed_mps"),
            (F.count_if(crumbs.is_stopped()) / F.count("*")).alias("stopped_share"),
        )
    )


def with_speed_context(
    preferences: DataFrame, speeds: DataFrame, now: datetime
) -> DataFrame:
    """Return the preferences that have ``compute_segment_speeds`` metrics, with those merged into their context."""
    context = set_json_fields(
        F.col("context"), {name: F.col(name) for name in CONTEXT_FIELDS}
    )
    return apply_updates(preferences, speeds, USER_SEGMENT, {"context": context}, now)


def plan_deviations(trips: DataFrame, steps: DataFrame, paths: DataFrame) -> DataFrame:
    """Count planned, skipped and unplanned trips for each user and segment with at least one route deviation.

    Only completed trips with a map-matched path are counted, since the driven route of the others is unknown.
    """
    planned = steps.filter("segment_id IS NOT NULL").join(
        paths.select("trip_id").distinct(), "trip_id"
    )
    trip_segments = planned.selectExpr(
        "trip_id", "segment_id", "true AS in_plan"
    ).union(paths.selectExpr("trip_id", "segment_id", "false"))
    per_trip = trip_segments.groupBy("trip_id", "segment_id").agg(
        F.bool_or("in_plan").alias("planned"),
        F.bool_or(~F.col("in_plan")).alias("driven"),
    )
    return (
        join_trip_columns(per_trip, completed(trips), "user_id")
        .groupBy(USER_SEGMENT)
        .agg(
            F.count_if("planned").alias("planned_trips"),
            F.count_if(~F.col("driven")).alias("skipped_trips"),
            F.count_if(~F.col("planned")).alias("unplanned_trips"),
        )
        .filter("skipped_trips + unplanned_trips > 0")
    )
