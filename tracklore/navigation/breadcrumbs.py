"""Validation and deduplication of phone GPS breadcrumbs, which have at-least-once, out-of-order delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, haversine_m, initial_bearing_deg, is_valid
from tracklore.functions.times import SECONDS_PER_HOUR, elapsed_seconds, time_slot
from tracklore.operators.sequences import Sequences
from tracklore.plans.gold import MAX_SPEED_MPS, mask_speed_outliers

# A vehicle is considered stopped when its device-reported speed is below this threshold.
STOPPED_MPS = 0.5


def position() -> Position:
    """Return the position of a validated breadcrumb from its ``lat`` and ``lon`` columns."""
    return Position.named("lat", "lon")


def has_valid_location() -> Column:
    return is_valid(Position.of("location"))


def has_plausible_speed() -> Column:
    """Return whether the device-reported speed is between 0 and ``MAX_SPEED_MPS``."""
    return F.col("speed_mps").between(0, MAX_SPEED_MPS)


def is_stopped() -> Column:
    return F.col("speed_mps") < STOPPED_MPS


def breadcrumb_order(breadcrumbs: DataFrame) -> Sequences:
    """Build time-ordered breadcrumb sequences per trip, splitting long-running sessions by hour."""
    hour_bucket = time_slot(F.col("recorded_at"), SECONDS_PER_HOUR)
    return Sequences.of(breadcrumbs, ["trip_id"], ["recorded_at"], hour_bucket)


def filter_valid_breadcrumbs(breadcrumbs: DataFrame) -> DataFrame:
    """Keep breadcrumbs with a valid location and flatten it into ``lon`` and ``lat`` columns."""
    return (
        breadcrumbs.filter(has_valid_location())
        .select("*", "location.*")
        .drop("location")
    )


def deduplicate_breadcrumbs(
    breadcrumbs: DataFrame, sequences: Sequences | None = None
) -> DataFrame:
    """Deduplicate valid breadcrumbs by trip and timestamp, keeping the row with the lowest ``id``."""
    return (sequences or breadcrumb_order(breadcrumbs)).drop_repeats(
        filter_valid_breadcrumbs(breadcrumbs), "id"
    )


def measure_step(
    df: DataFrame, start: Position, end: Position, elapsed_s: Column
) -> DataFrame:
    """Add ``step_distance_m`` and ``step_speed_mps``, setting both to null for speed outliers."""
    steps = df.withColumn("step_distance_m", haversine_m(start, end))
    steps = steps.withColumn(
        "step_speed_mps", F.try_divide("step_distance_m", elapsed_s)
    )
    return mask_speed_outliers(steps, speed="step_speed_mps")


def clean_breadcrumbs(breadcrumbs: DataFrame) -> DataFrame:
    """Deduplicate and index valid breadcrumbs, and add each step's distance, speed and heading.

    GPS jumps get a null distance and speed but keep their heading.
    """
    sequences = breadcrumb_order(breadcrumbs)
    current_pos = position()
    previous_pos = Position.named("from_lat", "from_lon")
    deduplicated = deduplicate_breadcrumbs(
        breadcrumbs.select("trip_id", "recorded_at", "id", "location"), sequences
    )
    lag_columns = {
        "from_lat": current_pos.lat,
        "from_lon": current_pos.lon,
        "from_time": F.col("recorded_at"),
    }
    lagged = sequences.look_back(deduplicated, lag_columns, position="point_index")
    steps = measure_step(
        lagged,
        previous_pos,
        current_pos,
        elapsed_seconds(F.col("from_time"), F.col("recorded_at")),
    )
    return steps.withColumn(
        "step_heading_deg", initial_bearing_deg(previous_pos, current_pos)
    ).drop(*lag_columns)
