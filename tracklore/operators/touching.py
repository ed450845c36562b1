"""Find voxel pairs that have points within a given radius, without an all-pairs point comparison.

A pair is accepted if its sample points are within the radius, and pruned if its bounding boxes are not.
Remaining pairs are brute-forced if one side has few points, or else subdivided into octants and checked again.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, haversine_m, make_point
from tracklore.functions.vectors import Vector
from tracklore.operators.spatial import join_within_radius
from tracklore.sources.scratch import materialize

MAX_BRUTE_FORCE_POINTS = 32

# Positions this close differ only by rounding error, so further subdivision may never separate them.
_MIN_SUBVOXEL_SIZE_M = 1e-6


def find_connected_voxel_pairs(
    points: DataFrame,
    group_col: str,
    voxel_size_m: float,
    radius_m: float,
    few: int = MAX_BRUTE_FORCE_POINTS,
) -> DataFrame:
    """Return voxel pairs ``a`` < ``b`` per group that have points within ``radius_m``. May contain duplicates.

    ``points`` must have distinct positions and a ``cube`` column from ``voxel_id_for_point`` at ``voxel_size_m``.
    """
    points = points.select(
        group_col, "cube", make_point(Position.named()).alias("point")
    )
    points = points.withColumns(Vector.at(Position.of("point")).columns("spot"))
    edge_dfs, dense_pairs = [], None
    for depth in count():
        subvoxel_size_m = voxel_size_m / 2**depth
        indexed_points = points.withColumns(
            {"part": _part(subvoxel_size_m), "parent": _part(2 * subvoxel_size_m)}
        )
        subvoxels = _summarize_subvoxels(indexed_points, group_col)
        if dense_pairs is None:
            pairs = _find_candidate_pairs(
                subvoxels, group_col, radius_m + 2 * math.sqrt(3) * voxel_size_m
            )
        else:
            pairs = _expand_to_child_pairs(dense_pairs, subvoxels, group_col)
        samples_in_radius = (
            haversine_m(Position.of("left.sample"), Position.of("right.sample"))
            <= radius_m
        )
        pairs = materialize(
            pairs.filter(_bounding_box_distance() <= radius_m).withColumn(
                "touch", samples_in_radius
            )
        )

        connected = pairs.filter("touch").select(group_col, "a", "b")
        unresolved = pairs.join(connected, [group_col, "a", "b"], "left_anti")
        is_small = (F.least("left.points", "right.points") <= few) | F.lit(
            subvoxel_size_m < _MIN_SUBVOXEL_SIZE_M
        )
        edge_dfs += [
            connected,
            _compare_points(
                unresolved.filter(is_small), indexed_points, group_col, radius_m
            ),
        ]
        dense_pairs = unresolved.filter(~is_small)
        if dense_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)


def _part(size_m: float) -> Column:
    return F.array(*(F.floor(coord / size_m) for coord in Vector.named("spot")))


def _summarize_subvoxels(indexed_points: DataFrame, group_col: str) -> DataFrame:
    coords = Vector.named("spot")
    bbox = Vector(*map(F.min, coords)).columns("low") | Vector(
        *map(F.max, coords)
    ).columns("high")
    aggregations = {"points": F.count("*"), "sample": F.min("point"), **bbox}
    subvoxels = indexed_points.groupBy(group_col, "cube", "parent", "part").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return subvoxels.select(
        group_col, "cube", "parent", F.struct("part", *aggregations).alias("summary")
    )


def _find_candidate_pairs(
    voxels: DataFrame, group_col: str, search_radius_m: float
) -> DataFrame:
    left = voxels.select(
        group_col, F.col("cube").alias("a"), F.col("summary").alias("left")
    )
    right = voxels.select(
        group_col, F.col("cube").alias("b"), F.col("summary").alias("right")
    )
    samples = Position.of("left.sample"), Position.of("right.sample")
    candidates = join_within_radius(
        left, samples[0], right, samples[1], search_radius_m, [group_col]
    )
    return candidates.filter("a < b").drop("distance_m")


def _expand_to_child_pairs(
    pairs: DataFrame, subvoxels: DataFrame, group_col: str
) -> DataFrame:
    for side in ("left", "right"):
        children = subvoxels.select(group_col, "parent", F.col("summary").alias(side))
        parents = pairs.withColumn("parent", F.col(f"{side}.part")).drop(side)
        pairs = parents.join(children, [group_col, "parent"]).drop("parent")
    return pairs


def _bounding_box_distance() -> Column:
    """Return the Euclidean distance between two bounding boxes, a lower bound on the distance between their points."""
    left_gaps = Vector.named("left.low").minus(Vector.named("right.high"))
    right_gaps = Vector.named("right.low").minus(Vector.named("left.high"))
    gaps = (
        F.greatest(left_gap, right_gap, F.lit(0.0))
        for left_gap, right_gap in zip(left_gaps, right_gaps)
    )
    return Vector(*gaps).length() - _MIN_SUBVOXEL_SIZE_M


def _compare_points(
    pairs: DataFrame, indexed_points: DataFrame, group_col: str, radius_m: float
) -> DataFrame:
    pairs = pairs.selectExpr(
        group_col, "a", "b", "left.part AS left_part", "right.part AS right_part"
    )
    for side in ("left", "right"):
        points = indexed_points.selectExpr(
            group_col, f"part AS {side}_part", f"point AS {side}_point"
        )
        pairs = pairs.join(points, [group_col, f"{side}_part"])
    within_radius = (
        haversine_m(Position.of("left_point"), Position.of("right_point")) <= radius_m
    )
    return pairs.filter(within_radius).select(group_col, "a", "b")
