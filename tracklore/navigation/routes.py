"""Frequented routes: aggregates of a user's trips between two known places."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.times import elapsed_seconds
from tracklore.navigation.places import filter_fully_linked_trips
from tracklore.navigation.trips import (
    build_planned_routes,
    step_order,
    join_trip_columns,
)
from tracklore.operators.changes import apply_updates, apply_upserts
from tracklore.operators.pagerank import page_rank
from tracklore.operators.sequences import Sequences
from tracklore.schemas import BY_PLACE_PAIR, FREQUENTED_ROUTES, PLACE_PAIR, Table
from tracklore.sources.scratch import materialize

# Routes store rounded means, and not every trip has a distance or duration. Updating those means incrementally
# would cause drift, so the exact sums and weights are kept in a separate table with the same bucketing.
ROUTE_TOTALS = Table(
    "route_totals",
    {
        **dict.fromkeys(PLACE_PAIR, "string"),
        "trips": "bigint",
        "distance_sum": "double",
        "distance_weight": "bigint",
        "duration_sum": "double",
        "duration_weight": "bigint",
    },
    key=tuple(PLACE_PAIR),
    split=BY_PLACE_PAIR,
    partitioned_like=FREQUENTED_ROUTES,
)

_TOTAL_COLUMNS = [name for name in ROUTE_TOTALS.columns if name not in PLACE_PAIR]
_STORED_MEAN_COLUMNS = {"distance": "distance_meters", "duration": "duration_seconds"}


def aggregate_trip_totals(linked_trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Aggregate trip count, distance and duration per place pair. Negative durations are treated as null."""
    distances = steps.groupBy(F.col("trip_id").alias("id")).agg(
        F.sum("distance_meters").alias("distance")
    )
    duration_s = elapsed_seconds(F.col("started_at"), F.col("ended_at"))
    return (
        filter_fully_linked_trips(linked_trips)
        .join(distances, "id", "left")
        .withColumn("duration", F.when(duration_s >= 0, duration_s))
        .groupBy(PLACE_PAIR)
        .agg(
            F.count("*").alias("trips"),
            *(
                F.sum(measure).cast("double").alias(f"{measure}_sum")
                for measure in _STORED_MEAN_COLUMNS
            ),
            *(
                F.count(measure).alias(f"{measure}_weight")
                for measure in _STORED_MEAN_COLUMNS
            ),
        )
    )


def with_totals(routes: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each route's exact totals, falling back to its stored means weighted by trip count."""
    total_exprs = {"trips": F.col("trip_count").cast("long")}
    for measure, mean_column in _STORED_MEAN_COLUMNS.items():
        weight = F.when(F.isnotnull(mean_column), total_exprs["trips"]).otherwise(0)
        total_exprs[f"{measure}_sum"] = F.coalesce(
            f"{measure}_sum", (F.col(mean_column) * weight).cast("double")
        )
        total_exprs[f"{measure}_weight"] = F.coalesce(f"{measure}_weight", weight)
    return routes.join(totals, PLACE_PAIR, "left").withColumns(total_exprs)


def merge_totals(routes: DataFrame, totals: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the stored totals to each place pair in a batch from ``aggregate_trip_totals``."""
    stored = with_totals(routes, totals).select(
        *PLACE_PAIR, F.struct(*_TOTAL_COLUMNS).alias("stored")
    )
    sums = {
        name: F.zeroifnull(F.col(name)) + F.zeroifnull(F.col(f"stored.{name}"))
        for name in _TOTAL_COLUMNS
    }
    return batch.join(stored, PLACE_PAIR, "left").withColumns(sums).drop("stored")


def mean_from_totals(measure: str) -> Column:
    """Compute the mean ``distance`` or ``duration`` from a row's totals, or null if no trip had a value."""
    weight = F.col(f"{measure}_weight")
    return F.when(weight > 0, F.col(f"{measure}_sum") / weight)


def upsert_routes(
    routes: DataFrame, totals: DataFrame, batch_time: datetime
) -> DataFrame:
    """Return the inserted or updated routes, with trip counts and means derived from ``totals``."""
    assignments = {
        "trip_count": F.col("trips"),
        "distance_meters": mean_from_totals("distance").try_cast(
            FREQUENTED_ROUTES.columns["distance_meters"]
        ),
        "duration_seconds": F.round(mean_from_totals("duration")).try_cast("int"),
    }
    return apply_upserts(
        routes, totals, FREQUENTED_ROUTES, PLACE_PAIR, assignments, batch_time
    )


def get_most_frequent_variants(linked_trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the most frequent path per place pair, breaking ties by lowest trip id."""
    sequences = step_order(steps)
    sample_trips = _get_representative_trips(linked_trips, steps, sequences)
    sample_steps = steps.filter("segment_id IS NOT NULL").join(
        sample_trips, "trip_id", "left_semi"
    )
    return sample_trips.join(
        sequences.to_lists(sample_steps, F.col("segment_id"), "usual_segments"),
        "trip_id",
    ).selectExpr(
        *PLACE_PAIR,
        "trip_count",
        "variant_count",
        "usual_segments",
        "usual_trips",
        "trip_id AS sample_trip_id",
    )


def with_most_frequent_geometry(
    routes: DataFrame, linked_trips: DataFrame, steps: DataFrame, batch_time: datetime
) -> DataFrame:
    """Return routes updated with their most frequent variant's geometry, omitting those with under two vertices."""
    sample_trips = _get_representative_trips(
        linked_trips, steps, step_order(steps)
    ).select(*PLACE_PAIR, "trip_id")
    lines = build_planned_routes(
        steps.join(sample_trips, "trip_id", "left_semi")
    ).selectExpr("trip_id", "geometry AS line")
    changes = sample_trips.join(lines.filter("size(line) >= 2"), "trip_id")
    return apply_updates(
        routes, changes, PLACE_PAIR, {"geometry": F.col("line")}, batch_time
    )


def rank_places(routes: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each place's PageRank in its user's route graph, with inbound and outbound trip counts."""
    edges = routes.filter("trip_count > 0").selectExpr(
        "user_id", "origin_place_id AS a", "dest_place_id AS b", "trip_count AS weight"
    )
    trip_counts = (
        edges.selectExpr(
            "user_id",
            "stack(2, b, weight, 0, a, 0, weight) AS (node, arriving, leaving)",
        )
        .groupBy("user_id", "node")
        .agg(F.sum("arriving").alias("trips_in"), F.sum("leaving").alias("trips_out"))
    )
    scores = page_rank(edges, "user_id", damping)
    return scores.join(trip_counts, ["user_id", "node"]).withColumnRenamed(
        "node", "place_id"
    )


def _get_representative_trips(
    linked_trips: DataFrame, steps: DataFrame, sequences: Sequences
) -> DataFrame:
    """Return one ``trip_id`` for each place pair's most frequent path. Paths are compared by a 128-bit digest."""
    numbered = sequences.look_back(
        steps.filter("segment_id IS NOT NULL"), position="position"
    )
    digest = F.array(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "position", "segment_id"))
            for seed in (1, 2)
        )
    )
    variants = (
        join_trip_columns(
            numbered.groupBy("trip_id").agg(digest.alias("digest")),
            filter_fully_linked_trips(linked_trips),
            *PLACE_PAIR,
        )
        .groupBy(*PLACE_PAIR, "digest")
        .agg(F.count("*").alias("trips"), F.min("trip_id").alias("trip_id"))
    )
    return materialize(
        variants.groupBy(PLACE_PAIR).agg(
            F.sum("trips").alias("trip_count"),
            F.count("*").alias("variant_count"),
            F.max("trips").alias("usual_trips"),
            F.min_by("trip_id", F.struct(-F.col("trips"), "trip_id")).alias("trip_id"),
        )
    )
