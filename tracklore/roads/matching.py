"""Map matching: find the nearest road to each breadcrumb and reconstruct the path driven on each trip.

Paths are inferred with a hidden Markov model based on Newson and Krumm, "Hidden Markov Map Matching Through Noise and
Sparseness" (2009). Emission costs favor roads close to a breadcrumb, and transition costs favor pairs of roads whose
driving distance is close to the straight-line distance between the breadcrumbs. A spatial join finds the candidate
roads, ``chains`` selects the most likely sequence, and shortest paths fill the remaining gaps.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position
from tracklore.functions.times import elapsed_seconds
from tracklore.functions.vectors import Vector, projection_fraction
from tracklore.navigation import breadcrumbs as crumbs
from tracklore.operators.sequences import Sequences
from tracklore.operators.shortest_paths import SEARCH_KEY, cheapest_paths
from tracklore.operators.spatial import join_near_lines
from tracklore.roads.chains import ChainModel, TransitionCostFn, find_min_cost_chains
from tracklore.roads.network import build_directed_edges, with_endpoints
from tracklore.sources.scratch import materialize

# Sized so that the candidates for one task's breadcrumbs can be sorted in memory.
POINTS_PER_TASK = 50_000


@dataclass(frozen=True)
class MatchSettings:
    """Map matching parameters. Distances are in meters and penalties in units of negative log-likelihood."""

    reach_m: float = 40.0
    position_noise_m: float = 10.0
    # GPS fixes with a worse reported accuracy are treated as proportionally noisier, so they carry less weight.
    good_accuracy_m: float = 30.0
    distance_noise_m: float = 15.0
    # Typical ratio of driving distance to straight-line distance between two junctions.
    detour_factor: float = 1.2
    road_change_penalty: float = 0.5
    u_turn_penalty: float = 3.0
    unseen_road_penalty: float = 1.5
    stray_point_penalty: float = 5.0
    max_stray_points: int = 2
    # Covering less than this on a trip's first or last road counts as parking near the junction, not a traversal.
    parking_m: float = 50.0
    # If filling a gap implies a higher speed than this, assume the trip took an unmapped road.
    max_bridge_mps: float = 50.0


def find_nearest_segments(
    breadcrumbs: DataFrame, lines: DataFrame, radius_m: float = 30.0
) -> DataFrame:
    """Return each deduplicated breadcrumb's nearest segment and distance, or nulls if none is within ``radius_m``."""
    points = crumbs.deduplicate_breadcrumbs(breadcrumbs)
    nearby = join_near_lines(
        points,
        crumbs.position(),
        lines.select("segment_id", "geometry"),
        radius_m,
        how="left",
    )
    nearest = F.min(F.struct("distance_m", "segment_id"))
    return nearby.groupBy("trip_id", "recorded_at", "id").agg(
        nearest["segment_id"].alias("segment_id"),
        nearest["distance_m"].alias("distance_m"),
    )


def driven_paths(
    breadcrumbs: DataFrame, lines: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per segment traversal in each trip, numbered by ``path_index``. Reads ``lines`` several times.

    Each row starts at the junction where the previous one ends. If no known road connects them in the elapsed time,
    ``part_no`` is incremented. Segments inferred to fill a gap have a ``point_count`` of 0 and null timestamps.
    """
    edges = build_directed_edges(lines)
    order = crumbs.breadcrumb_order(breadcrumbs)
    matched = materialize(_match_most_likely_edges(breadcrumbs, order, lines, settings))
    traversals = materialize(
        _build_edge_traversals(matched, edges, order, settings.parking_m)
    )

    traversals = traversals.withColumn(
        "max_cost", F.col("hole_s") * settings.max_bridge_mps
    )
    has_gap = F.col("origin") != F.col("destination")
    gaps = traversals.where(has_gap)
    contiguous = traversals.where(~has_gap.eqNullSafe(True))
    gap_filled = gaps.join(cheapest_paths(gaps, edges), SEARCH_KEY, "left")
    gap_filled = gap_filled.withColumn(
        "path", F.when(F.col("cost") <= F.col("max_cost"), F.col("path"))
    )
    gap_filled = gap_filled.unionByName(contiguous, allowMissingColumns=True)
    edge_ids = F.concat(F.coalesce("path", F.array()), F.array("edge_id"))
    is_observed = F.col("offset") == F.size(edge_ids) - 1
    path_edges = gap_filled.select(
        "*", F.posexplode(edge_ids).alias("offset", "road")
    ).select(
        "trip_id",
        "recorded_at",
        "offset",
        F.col("road").alias("edge_id"),
        (has_gap & F.isnull("path")).cast("int").alias("breaks"),
        F.when(is_observed, F.col("point_count")).otherwise(0).alias("point_count"),
        F.when(is_observed, F.col("recorded_at")).alias("first_at"),
        F.when(is_observed, F.col("last_at")).alias("last_at"),
    )
    path_order = Sequences(
        order.keys, ("recorded_at", "offset"), order.piece, order.is_long
    )
    numbered = path_order.look_back(
        path_edges, totals={"part_no": F.col("breaks")}, position="path_index"
    )
    return numbered.join(edges, "edge_id").select(
        "trip_id",
        "path_index",
        (F.col("part_no") + F.zeroifnull(F.col("breaks"))).cast("int").alias("part_no"),
        "segment_id",
        "edge_id",
        "from_junction",
        "to_junction",
        "length_m",
        "point_count",
        "first_at",
        "last_at",
    )


def unmatched_trips(breadcrumbs: DataFrame, paths: DataFrame) -> DataFrame:
    """Return trips that have breadcrumbs but no matched path because no breadcrumb is near a known road."""
    return (
        breadcrumbs.groupBy("trip_id")
        .agg(F.count("*").alias("point_count"))
        .join(paths, "trip_id", "left_anti")
    )


def _find_candidate_edges(
    points: DataFrame,
    order: Sequences,
    lines: DataFrame,
    radius_m: float,
    num_partitions: int,
) -> DataFrame:
    """Pair each breadcrumb with every edge within ``radius_m``. ``point_no`` numbers a trip's paired breadcrumbs.

    There are several times more candidates than breadcrumbs. To limit shuffling, road endpoints are carried through
    the spatial join, and the pairs are repartitioned once, by trip, before roads are expanded into directed edges.
    """
    roads = with_endpoints(lines).select(
        "segment_id", "geometry", "length_m", "first_end", "last_end", "one_way"
    )
    partitioned = order.gather(
        join_near_lines(points, crumbs.position(), roads, radius_m), num_partitions
    )
    pair_order = replace(order, order=("recorded_at", "segment_id", "distance_m"))
    pair_key = ["recorded_at", "segment_id"]
    lagged = pair_order.look_back(partitioned, previous={"before": F.struct(pair_key)})
    nearest = lagged.where(~F.col("before").eqNullSafe(F.struct(pair_key)))
    numbered = pair_order.number_runs(
        nearest, F.col("before.recorded_at") != F.col("recorded_at"), "point_no"
    )
    return build_directed_edges(
        numbered.withColumn("geometry", F.array("first_end", "last_end"))
    )


def _match_most_likely_edges(
    breadcrumbs: DataFrame, order: Sequences, lines: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Match each deduplicated breadcrumb to an ``edge_id``, dropping outliers and points far from any road."""
    points = crumbs.deduplicate_breadcrumbs(breadcrumbs, order).select(
        "trip_id", "recorded_at", "lon", "lat", "accuracy_m"
    )
    num_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        math.ceil(breadcrumbs.count() / POINTS_PER_TASK),
    )
    nearby_edges = _find_candidate_edges(
        points, order, lines, settings.reach_m, num_partitions
    )
    noise_scale = F.greatest(F.col("accuracy_m") / settings.good_accuracy_m, F.lit(1.0))
    emission_cost = 0.5 * (
        F.col("distance_m") / (settings.position_noise_m * noise_scale)
    ) ** 2 + 2 * F.ln(noise_scale)
    vector_columns = Vector.at(crumbs.position()).columns("spot")
    vector_columns |= Vector.at(Position.of("from_junction")).columns("from")
    vector_columns |= Vector.at(Position.of("to_junction")).columns("to")
    edge_fraction = projection_fraction(
        Vector.named("spot"), Vector.named("from"), Vector.named("to")
    )
    candidates = nearby_edges.withColumns(vector_columns).select(
        "trip_id",
        "point_no",
        F.xxhash64("recorded_at", "edge_id").alias("state"),
        (emission_cost - settings.stray_point_penalty).alias("own_cost"),
        F.unix_micros("recorded_at").alias("micros"),
        "edge_id",
        "segment_id",
        "length_m",
        (edge_fraction * F.col("length_m")).alias("along_m"),
        *vector_columns,
    )
    model = ChainModel(
        partial(_make_transition_cost_fn, settings=settings), settings.max_stray_points
    )
    matched = find_min_cost_chains(
        candidates,
        order,
        model,
        ["trip_id", "micros", "edge_id", "along_m"],
        num_partitions,
    )
    return matched.select(
        "trip_id",
        F.timestamp_micros("micros").alias("recorded_at"),
        "edge_id",
        "along_m",
    )


def _build_edge_traversals(
    matched: DataFrame, edges: DataFrame, order: Sequences, parking_m: float
) -> DataFrame:
    """Group consecutive breadcrumbs on the same edge into traversals.

    Each row includes the path search parameters from the end of the previous traversal to the start of this one.
    """
    lagged = order.look_back(matched, previous={"edge_before": F.col("edge_id")})
    runs = (
        order.number_runs(lagged, F.col("edge_before") != F.col("edge_id"), "run")
        .groupBy("trip_id", "run", "edge_id")
        .agg(
            F.count("*").alias("point_count"),
            F.min("recorded_at").alias("recorded_at"),
            F.max("recorded_at").alias("last_at"),
            F.min("along_m").alias("from_m"),
            F.max("along_m").alias("to_m"),
        )
    )
    reverse_numbered = order.reversed().look_back(
        runs.join(edges, "edge_id"), position="runs_after"
    )
    is_start_parking = F.expr("run = 0 AND runs_after > 0") & (
        F.col("length_m") - F.col("from_m") < parking_m
    )
    is_end_parking = F.expr("origin IS NOT NULL AND runs_after = 0") & (
        F.col("to_m") < parking_m
    )
    lag_columns = {"origin": F.col("to_junction"), "left_at": F.col("last_at")}
    gap_columns = {
        "profile": F.lit("shortest"),
        "destination": F.col("from_junction"),
        "hole_s": elapsed_seconds(F.col("left_at"), F.col("recorded_at")),
    }
    traversals = order.look_back(
        reverse_numbered.where(~is_start_parking), lag_columns
    ).where(~is_end_parking)
    return traversals.withColumns(gap_columns).select(
        *runs.columns, "origin", *gap_columns
    )


def _make_transition_cost_fn(
    frame: pd.DataFrame, settings: MatchSettings
) -> TransitionCostFn:
    """Return a function that computes transition costs between two arrays of candidate row indices."""
    point, start, end = (
        frame[[f"{name}_{axis}" for axis in "xyz"]].to_numpy()
        for name in ("spot", "from", "to")
    )
    edge, segment = (pd.factorize(frame[name])[0] for name in ("edge_id", "segment_id"))
    offset_m = frame["along_m"].to_numpy()
    length_m = frame["length_m"].to_numpy()

    def transition_cost(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        changes_edge = edge[src] != edge[dst]
        gap_m = np.linalg.norm(start[dst] - end[src], axis=1)
        driven_m = (
            offset_m[dst]
            - offset_m[src]
            + changes_edge * (length_m[src] + gap_m * settings.detour_factor)
        )
        straight_line_m = np.linalg.norm(point[dst] - point[src], axis=1)
        penalties = (
            settings.road_change_penalty
            + (segment[src] == segment[dst]) * settings.u_turn_penalty
            + (gap_m > 0) * settings.unseen_road_penalty
        )
        # Scale the tolerance with distance, since longer drives can plausibly deviate more from a straight line.
        tolerance = settings.distance_noise_m + straight_line_m * (
            settings.detour_factor - 1
        )
        return np.abs(driven_m - straight_line_m) / tolerance + changes_edge * penalties

    return transition_cost
