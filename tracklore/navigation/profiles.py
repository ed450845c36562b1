"""Behaviour profiles: a user's driving habits between two places.

Profile metrics (shares, modes and a circular mean) are not additive across batches. Trips are therefore first
aggregated into additive counts and sums, and profiles are derived from the totals across all batches.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import compass_deg
from tracklore.functions.json_text import set_json_fields
from tracklore.functions.times import utc_hour
from tracklore.navigation.breadcrumbs import clean_breadcrumbs
from tracklore.navigation.places import filter_fully_linked_trips
from tracklore.navigation.trips import is_turn, road_type, join_trip_columns
from tracklore.operators.changes import apply_updates
from tracklore.operators.picks import most_frequent
from tracklore.schemas import BY_PLACE_PAIR, FREQUENTED_ROUTES, PLACE_PAIR, Table

# Each place pair has one row of step counts per road type and one row of trip counts per start hour.
HABIT_COUNTS = Table(
    "habit_counts",
    {
        **dict.fromkeys(PLACE_PAIR, "string"),
        "road_type": "string",
        "steps": "bigint",
        "left_turns": "bigint",
        "right_turns": "bigint",
        "u_turns": "bigint",
        "hour": "int",
        "trips": "bigint",
        "entries": "bigint",
        "entry_east": "double",
        "entry_north": "double",
    },
    key=tuple(PLACE_PAIR),
    split=BY_PLACE_PAIR,
    partitioned_like=FREQUENTED_ROUTES,
)

PROFILE_FIELDS = (
    "left_turn_share",
    "u_turns",
    "road_type",
    "typical_hour",
    "entry_heading_deg",
)

# Steps shorter than MIN_ENTRY_STEP_M are treated as parking manoeuvres. A mean vector shorter than
# MIN_MEAN_VECTOR_LENGTH means the headings cancel out, so their circular mean is undefined.
MIN_ENTRY_STEP_M = 10
MIN_MEAN_VECTOR_LENGTH = 1e-6


def habit_counts(
    linked_trips: DataFrame, steps: DataFrame, breadcrumbs: DataFrame
) -> DataFrame:
    """Aggregate linked trips into additive counts per place pair. ``linked_trips`` is read several times."""
    trips = filter_fully_linked_trips(linked_trips)
    by_road_type = (
        join_trip_columns(steps, trips, *PLACE_PAIR)
        .groupBy(*PLACE_PAIR, road_type().alias("road_type"))
        .agg(
            F.count("*").alias("steps"),
            F.count_if(is_turn("left")).alias("left_turns"),
            F.count_if(is_turn("right")).alias("right_turns"),
            F.count_if(is_turn("u_turn")).alias("u_turns"),
        )
    )
    entry_headings = (
        clean_breadcrumbs(join_trip_columns(breadcrumbs, trips))
        .filter(F.col("step_distance_m") >= MIN_ENTRY_STEP_M)
        .groupBy(F.col("trip_id").alias("id"))
        .agg(F.radians(F.max_by("step_heading_deg", "recorded_at")).alias("entry"))
    )
    by_hour = (
        trips.join(entry_headings, "id", "left")
        .groupBy(*PLACE_PAIR, utc_hour(F.col("started_at")).alias("hour"))
        .agg(
            F.count("*").alias("trips"),
            F.count("entry").alias("entries"),
            F.sum(F.sin("entry")).alias("entry_east"),
            F.sum(F.cos("entry")).alias("entry_north"),
        )
    )
    return by_road_type.unionByName(by_hour, allowMissingColumns=True)


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum the output of ``habit_counts`` across any number of batches."""
    group_keys = [*PLACE_PAIR, "road_type", "hour"]
    return counts.groupBy(group_keys).agg(
        *(F.sum(name).alias(name) for name in counts.drop(*group_keys).columns)
    )


def build_profiles(counts: DataFrame) -> DataFrame:
    """Build one profile per place pair from any number of ``habit_counts`` batches."""
    left_turns = F.sum("left_turns")
    right_turns = F.sum("right_turns")
    east = F.sum("entry_east")
    north = F.sum("entry_north")
    has_direction = F.hypot(east, north) >= F.sum("entries") * MIN_MEAN_VECTOR_LENGTH
    return (
        merge_counts(counts)
        .groupBy(PLACE_PAIR)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.try_divide(left_turns, left_turns + right_turns).alias("left_turn_share"),
            F.zeroifnull(F.sum("u_turns")).alias("u_turns"),
            most_frequent(F.col("road_type"), F.col("steps")).alias("road_type"),
            most_frequent(F.col("hour"), F.col("trips")).alias("typical_hour"),
            F.when(has_direction, compass_deg(east, north)).alias("entry_heading_deg"),
        )
    )


def profile_json() -> Column:
    """Serialize the profile fields as a JSON object, including null fields."""
    return F.to_json(F.struct(*PROFILE_FIELDS), {"ignoreNullFields": "false"})


def set_profile_fields(
    routes: DataFrame, values: DataFrame, fields: Sequence[str], now: datetime
) -> DataFrame:
    """Return the routes matching the place pairs in ``values``, with ``fields`` set in their ``behavior_profile``."""
    profile = set_json_fields(
        F.col("behavior_profile"), {name: F.col(name) for name in fields}
    )
    changes = values.select(*PLACE_PAIR, *fields)
    return apply_updates(
        routes, changes, PLACE_PAIR, {"behavior_profile": profile}, now
    )
