"""Maintain road segment preference counts and derive routing inputs from them."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.navigation.places import link_places
from tracklore.navigation.trips import completed, in_progress, join_trip_columns
from tracklore.operators.changes import apply_upserts
from tracklore.operators.picks import top_n_per_group, with_group_share
from tracklore.schemas import PLACE_PAIR, SEGMENT_PREFERENCES, USER_SEGMENT


@dataclass(frozen=True)
class ScoreWeights:
    """Maximum score contributions of driving habits and other users' votes, relative to one vote by the user.

    ``crowd_scale`` is the number of net votes from other users that yields half of the ``crowd`` weight.
    ``caution`` is the raw score that maps to half of the maximum score.
    """

    habit: float = 0.5
    crowd: float = 0.3
    crowd_scale: float = 3.0
    caution: float = 2.0

    def __post_init__(self):
        if min(self.habit, self.crowd) < 0 or self.habit + self.crowd >= 1:
            raise ValueError(
                "habit and crowd must be non-negative and together weigh less than one vote"
            )
        if min(self.crowd_scale, self.caution) <= 0:
            raise ValueError("crowd_scale and caution must be positive")


def is_preferred() -> Column:
    return F.col("signal") == "positive"


def is_avoided() -> Column:
    return F.col("signal") == "negative"


def derive_signal(likes: Column, dislikes: Column) -> Column:
    return (
        F.when(likes > dislikes, "positive")
        .when(likes < dislikes, "negative")
        .otherwise("neutral")
    )


def upsert_segment_traversals(
    preferences: DataFrame, trips: DataFrame, steps: DataFrame, now: datetime
) -> DataFrame:
    """Return the inserted or updated preferences for the trips' segments, counting each step as one traversal."""
    traversals = (
        join_trip_columns(steps.filter("segment_id IS NOT NULL"), trips, "user_id")
        .groupBy(USER_SEGMENT)
        .count()
    )
    assignments = {"times_traversed": F.col("times_traversed") + F.col("count")}
    return apply_upserts(
        preferences, traversals, SEGMENT_PREFERENCES, USER_SEGMENT, assignments, now
    )


def build_preference_bundles(users: DataFrame, preferences: DataFrame) -> DataFrame:
    """Build one record per user listing all of their preferred and avoided segments."""

    def collect_segments(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("segment_id"))))

    bundles = preferences.groupBy("user_id").agg(
        collect_segments(is_preferred()).alias("preferred"),
        collect_segments(is_avoided()).alias("avoided"),
        F.count_if(~is_preferred() & ~is_avoided()).alias("other_segments"),
        F.max("updated_at").alias("last_updated"),
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("preferred", "avoided")
    }
    return (
        users.selectExpr("id AS user_id")
        .join(bundles, "user_id", "left")
        .withColumns(non_null_arrays)
        .fillna(0)
    )


def routing_inputs(
    trips: DataFrame, places: DataFrame, routes: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Return each in-progress trip with its user's signal counts, routes from its origin, and its place pair route."""
    requests = link_places(in_progress(trips), places).selectExpr(
        "id AS trip_id", *PLACE_PAIR
    )
    signal_counts = preferences.groupBy("user_id").agg(
        F.count_if(is_preferred()).alias("positive_segments"),
        F.count_if(is_avoided()).alias("negative_segments"),
    )
    origin_key = ["user_id", "origin_place_id"]
    outbound_routes = routes.groupBy(origin_key).agg(
        F.sort_array(F.collect_list("id")).alias("route_ids")
    )
    pair_routes = routes.selectExpr(
        *PLACE_PAIR, "id AS pair_route_id", "behavior_profile AS pair_profile"
    )
    return (
        requests.join(signal_counts, "user_id", "left")
        .join(outbound_routes, origin_key, "left")
        .join(pair_routes, PLACE_PAIR, "left")
        .withColumn("route_ids", F.coalesce("route_ids", F.array()))
        .fillna(0)
        .select(
            *requests.columns,
            *signal_counts.columns[1:],
            "route_ids",
            "pair_route_id",
            "pair_profile",
        )
    )


def compute_preference_scores(
    preferences: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Compute a score in (-1, 1) per user and segment.

    The user's net votes, if non-zero, determine the sign. Habit and other users' votes are smaller adjustments.
    """
    user_votes = preferences.withColumn(
        "net_votes", F.col("times_liked").cast("long") - F.col("times_disliked")
    )
    totals = user_votes.groupBy("segment_id").agg(
        F.sum("net_votes").alias("all_net_votes")
    )
    joined = with_group_share(
        user_votes, ["user_id"], "times_traversed", "traversal_share"
    ).join(totals, "segment_id")
    others_votes = F.col("all_net_votes") - F.col("net_votes")
    habit = F.sqrt(F.least(F.greatest("traversal_share", F.lit(0.0)), F.lit(1.0)))
    raw_score = (
        F.col("net_votes")
        + habit * weights.habit
        + _softsign(others_votes, weights.crowd_scale) * weights.crowd
    )
    return joined.select(
        *USER_SEGMENT,
        "net_votes",
        "traversal_share",
        others_votes.alias("others_net_votes"),
        _softsign(raw_score, weights.caution).alias("score"),
    )


def compute_match_scores(
    trips: DataFrame,
    steps: DataFrame,
    preferences: DataFrame,
    target_trips: DataFrame | None = None,
    familiarity_weight: float = 0.5,
) -> DataFrame:
    """Score each planned route by the share of its distance the user had driven before and the share they avoid.

    ``target_trips`` are the trips to score and default to all of ``trips``. The rest still count as driving history.
    """
    target_trips = trips if target_trips is None else target_trips
    drives = join_trip_columns(
        steps, completed(trips).filter("ended_at IS NOT NULL"), "user_id", "ended_at"
    )
    drives = drives.select(*USER_SEGMENT, "trip_id", "ended_at").distinct()
    # Keep the two earliest drives, because the earliest may be the trip being scored.
    earliest_drives = (
        top_n_per_group(drives, USER_SEGMENT, ["ended_at", "trip_id"], 2)
        .groupBy(USER_SEGMENT)
        .agg(F.collect_list(F.struct("trip_id", "ended_at")).alias("drives"))
    )
    driven_before = F.exists(
        "drives",
        lambda drive: (drive.trip_id != F.col("trip_id"))
        & (drive.ended_at < F.col("created_at")),
    )
    planned_distance = F.sum("distance_meters").cast("double")

    def distance_share(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, F.col("distance_meters")).otherwise(0)).cast(
                "double"
            )
            / planned_distance
        )

    score = F.col("familiar_share") * familiarity_weight + (
        1 - F.col("avoided_share")
    ) * (1 - familiarity_weight)
    return (
        join_trip_columns(
            steps.filter("segment_id IS NOT NULL AND distance_meters > 0"),
            target_trips,
            "user_id",
            "created_at",
        )
        .join(
            preferences.select(*USER_SEGMENT, "signal", "times_traversed"),
            USER_SEGMENT,
            "left",
        )
        .join(earliest_drives, USER_SEGMENT, "left")
        .groupBy("trip_id", "user_id")
        .agg(
            planned_distance.alias("planned_m"),
            distance_share((F.col("times_traversed") > 0) | driven_before).alias(
                "familiar_share"
            ),
            distance_share(is_avoided()).alias("avoided_share"),
        )
        .withColumn("match_score", score.cast("decimal(4,3)"))
    )


def _softsign(value: Column, scale: float) -> Column:
    """Map a value into (-1, 1), preserving sign and order. A value equal to ``scale`` maps to 0.5."""
    return value / (F.abs(value) + scale)
