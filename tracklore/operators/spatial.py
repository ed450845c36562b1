"""Spatial joins implemented as equi-joins on a global voxel grid.

Each point maps to one voxel, and each circle or line subsegment is replicated to the few voxels within its range.
Only nearby rows are compared, even when both sides are skewed towards a single user or trip.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import (
    EARTH_RADIUS_M,
    Position,
    haversine_m,
    is_valid,
    line_arcs,
)
from tracklore.functions.vectors import Vector, interpolate_arc, distance_to_segment
from tracklore.operators.joins import choose_join_hint

# Each circle uses the smallest of these cell sizes that is at least its diameter.
RADIUS_CELL_SIZES_M = (256.0, 4_096.0, 65_536.0)

# Lines are split into straight subsegments of this length, which deviate from the great circle by about 1 mm.
SUBSEGMENT_LENGTH_M = 250.0

# A full network is dense and needs small cells. Keyed joins have few lines per key, so larger cells limit replication.
NETWORK_CELL_M, KEYED_LINE_CELL_M = 300.0, 1_000.0

_ROUNDING_MARGIN_M = 0.01
_CELLS_PER_AXIS = 2**21


def voxel_id(indexes: Sequence[Column]) -> Column:
    """Pack a voxel's three indexes into a single id, which is unique for voxels of at least 7 m."""
    x, y, z = indexes
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z


def voxel_id_for_point(point: Vector, cell_size_m: Column | float) -> Column:
    """Return the id of the voxel that contains a point."""
    return voxel_id([F.floor(coord / cell_size_m) for coord in point])


def join_within_radius(
    points: DataFrame,
    position: Position,
    circles: DataFrame,
    center: Position,
    radius_m: Column | float,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the circles that contain it and match on ``join_keys``, adding ``distance_m``.

    Invalid positions never match. The two sides must not share column names other than the join keys.
    """
    if isinstance(radius_m, Column):
        radius, cell_sizes = radius_m.cast("double"), RADIUS_CELL_SIZES_M
    else:
        radius, cell_sizes = F.lit(float(radius_m)), (max(2.0 * radius_m, 8.0),)
    circle_cell_size = F.coalesce(
        *(F.when(radius * 2 <= size, size) for size in cell_sizes),
        F.lit(cell_sizes[-1]),
    )
    size = F.col("_size")
    point = Vector.named("_spot")

    valid_circles = circles.filter(is_valid(center) & (radius >= 0)).withColumn(
        "_size", circle_cell_size
    )
    circle_voxels = _explode_to_voxels(
        valid_circles.withColumns(Vector.at(center).columns("_spot")),
        point,
        point,
        radius,
        size,
    )
    probe_df = points.filter(is_valid(position)).withColumns(
        Vector.at(position).columns("_spot")
    )
    probe_df = probe_df.withColumn(
        "_size", F.explode(F.lit(list(cell_sizes)))
    ).withColumn("_cube", voxel_id_for_point(point, size))

    coord_cols = list(point.columns("_spot"))
    candidates = (
        probe_df.drop(*coord_cols)
        .join(circle_voxels.drop(*coord_cols), [*join_keys, "_size", "_cube"])
        .drop("_size", "_cube")
    )
    return candidates.withColumn("distance_m", haversine_m(center, position)).filter(
        F.col("distance_m") <= radius
    )


def join_near_lines(
    points: DataFrame,
    position: Position,
    lines: DataFrame,
    reach_m: float,
    join_keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each valid point to the valid lines that pass within ``reach_m`` and match on ``join_keys``.

    ``lines`` has a ``geometry`` of great-circle arcs. Each subsegment in range produces one row with ``distance_m``,
    so the distance to the line is the minimum over those rows. ``how`` must be inner or left.
    """
    start = Vector.named("_start")
    end = Vector.named("_end")
    point = Vector.named("_spot")
    bbox_min, bbox_max = (
        Vector(*map(bound_fn, start, end)) for bound_fn in (F.least, F.greatest)
    )
    line_keys = {key: f"_line_{key}" for key in join_keys}
    cell_size_m = KEYED_LINE_CELL_M if join_keys else NETWORK_CELL_M
    line_voxels = _explode_to_voxels(
        _split_into_subsegments(lines),
        bbox_min,
        bbox_max,
        F.lit(reach_m),
        F.lit(cell_size_m),
    )
    attribute_cols = lines.drop("geometry", *join_keys).columns
    # Keyed joins have about as many lines as points, so counting them to choose a join hint is not worth the cost.
    line_voxels = line_voxels.withColumnsRenamed(line_keys).hint(
        "merge"
        if join_keys
        else choose_join_hint(line_voxels, max(1, len(attribute_cols)))
    )
    distance = distance_to_segment(point, start, end)
    join_conditions = [
        voxel_id_for_point(point, cell_size_m) == F.col("_cube"),
        *(F.col(key) == F.col(line_key) for key, line_key in line_keys.items()),
        distance <= reach_m,
    ]
    probe_df = points.withColumns(Vector.at(position).columns("_spot"))
    joined_df = probe_df.join(line_voxels, join_conditions, how).withColumn(
        "distance_m", distance
    )
    return joined_df.select(*points.columns, *attribute_cols, "distance_m")


def _split_into_subsegments(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per subsegment, replacing ``geometry`` with ``_start`` and ``_end`` coordinates."""
    attribute_cols = [name for name in lines.columns if name != "geometry"]
    arc_start = Position.of("_arc.start")
    arc_end = Position.of("_arc.end")
    angle = F.col("_angle")
    num_subsegments = F.col("_pieces")
    index = F.col("_piece_no")
    arcs = (
        lines.select(
            *attribute_cols, F.explode(line_arcs(F.col("geometry"))).alias("_arc")
        )
        .withColumns(
            Vector.at(arc_start).columns("_first") | Vector.at(arc_end).columns("_last")
        )
        .withColumn("_angle", haversine_m(arc_start, arc_end) / EARTH_RADIUS_M)
        .withColumn(
            "_pieces", F.floor(angle * (EARTH_RADIUS_M / SUBSEGMENT_LENGTH_M)) + 1
        )
        .withColumn("_piece_no", F.explode(F.sequence(F.lit(0), num_subsegments - 1)))
    )

    def interpolate(fraction: Column) -> Vector:
        return interpolate_arc(
            Vector.named("_first"), Vector.named("_last"), angle, fraction
        )

    endpoint_cols = interpolate(index / num_subsegments).columns(
        "_start"
    ) | interpolate((index + 1) / num_subsegments).columns("_end")
    return arcs.withColumns(endpoint_cols).select(*attribute_cols, *endpoint_cols)


def _explode_to_voxels(
    df: DataFrame,
    bbox_min: Vector,
    bbox_max: Vector,
    buffer_m: Column,
    cell_size_m: Column,
) -> DataFrame:
    """Replicate each row to every voxel (``_cube``) within ``buffer_m`` of its bounding box."""
    margin = buffer_m + _ROUNDING_MARGIN_M
    index_cols = [f"_index_{axis}" for axis in Vector._fields]
    for name, lower, upper in zip(index_cols, bbox_min, bbox_max):
        indexes = F.sequence(
            F.floor((lower - margin) / cell_size_m),
            F.floor((upper + margin) / cell_size_m),
        )
        df = df.withColumn(name, F.explode(indexes))
    return df.withColumn("_cube", voxel_id([F.col(name) for name in index_cols])).drop(
        *index_cols
    )
