"""Derive the road network from the steps of all planned routes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import (
    Position,
    initial_bearing_deg,
    is_valid_line,
    line_length_m,
)
from tracklore.navigation.trips import road_type
from tracklore.operators.picks import mode_per_group
from tracklore.operators.spatial import join_within_radius

# An edge id is the segment id with one of these prefixes, for travel along or against its geometry.
_ALONG, _AGAINST = "+", "-"


def segment_lines(steps: DataFrame) -> DataFrame:
    """Return each segment's ``geometry`` and ``length_m``, taken from its lowest-id step with a valid geometry."""
    valid_steps = steps.filter(
        F.isnotnull("segment_id") & is_valid_line(F.col("geometry"))
    )
    lines = valid_steps.groupBy("segment_id").agg(
        F.min_by("geometry", "id").alias("geometry")
    )
    return lines.withColumn("length_m", line_length_m(F.col("geometry")))


def segment_road_types(steps: DataFrame) -> DataFrame:
    """Return the most frequent ``road_type`` among each segment's steps."""
    return mode_per_group(
        steps.filter("segment_id IS NOT NULL"), ["segment_id"], road_type(), "road_type"
    )


def segment_lines_with_road_type(steps: DataFrame) -> DataFrame:
    return segment_lines(steps).join(segment_road_types(steps), "segment_id")


def build_segment_catalog(steps: DataFrame) -> DataFrame:
    """Return every segment with its usage counts, geometry and road type."""
    usage = (
        steps.filter("segment_id IS NOT NULL")
        .groupBy("segment_id")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("trip_id").alias("trip_count"),
        )
    )
    return usage.join(segment_lines(steps), "segment_id", "left").join(
        segment_road_types(steps), "segment_id"
    )


def with_endpoints(lines: DataFrame) -> DataFrame:
    """Add default ``first_end``, ``last_end`` and ``one_way`` columns if missing. Road map lines already have them."""
    return lines.withColumns(
        {
            name: value
            for name, value in _default_endpoint_columns().items()
            if name not in lines.columns
        }
    )


def build_directed_edges(lines: DataFrame) -> DataFrame:
    """Expand each segment into one edge per allowed direction, replacing its geometry with junctions.

    Road map lines have explicit junctions and may be ``one_way``. For other lines, identical endpoints form a junction.
    """
    defaults = _default_endpoint_columns()
    first, last, one_way = (
        F.col(name) if name in lines.columns else default
        for name, default in defaults.items()
    )

    def build_edge(
        prefix: str, start: Column, end: Column, *vertices: Column
    ) -> Column:
        edge_id = F.concat(F.lit(prefix), "segment_id")
        heading = initial_bearing_deg(*map(Position.of, vertices))
        fields = {
            "edge_id": edge_id,
            "from_junction": start,
            "to_junction": end,
            "heading": heading,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    forward_edge = build_edge(
        _ALONG, first, last, defaults["first_end"], defaults["last_end"]
    )
    reverse_edge = build_edge(
        _AGAINST, last, first, defaults["last_end"], defaults["first_end"]
    )
    edges = F.when(one_way, F.array(forward_edge)).otherwise(
        F.array(forward_edge, reverse_edge)
    )
    return lines.select("*", F.inline(edges)).drop("geometry", *defaults)


def edge_heading() -> Column:
    """Return the bearing in degrees from an edge's start junction to its end junction."""
    return initial_bearing_deg(Position.of("from_junction"), Position.of("to_junction"))


def segment_of(edge_id: Column) -> Column:
    return F.substr(edge_id, F.lit(2))


def orient_geometry(geometry: Column, edge_id: Column) -> Column:
    return F.when(edge_id.startswith(_AGAINST), F.reverse(geometry)).otherwise(geometry)


def snap_to_junctions(
    points: DataFrame, edges: DataFrame, radius_m: float
) -> DataFrame:
    """Replace ``point`` with the nearest ``junction`` within ``radius_m``, dropping unmatched rows.

    Ties go to the westernmost junction. The remaining columns must uniquely identify each row.
    """
    junctions = edges.selectExpr(
        "explode(array(from_junction, to_junction)) AS junction"
    ).distinct()
    candidates = join_within_radius(
        points, Position.of("point"), junctions, Position.of("junction"), radius_m
    )
    nearest = F.min(F.struct("distance_m", "junction"))["junction"]
    return candidates.groupBy(points.drop("point").columns).agg(
        nearest.alias("junction")
    )


def snap_to_road_endpoints(
    points: DataFrame, lines: DataFrame, radius_m: float
) -> DataFrame:
    """Snap points to road map junctions.

    Like ``snap_to_junctions``, but measures distance to each road's own endpoint and breaks ties by lowest junction id.
    """
    stack_expr = "stack(2, first_end, geometry[0], last_end, element_at(geometry, -1)) AS (junction, road_end)"
    endpoints = lines.selectExpr(stack_expr).distinct()
    candidates = join_within_radius(
        points, Position.of("point"), endpoints, Position.of("road_end"), radius_m
    )
    nearest = F.min_by("junction", F.struct("distance_m", "junction.id"))
    return candidates.groupBy(points.drop("point").columns).agg(
        nearest.alias("junction")
    )


def _default_endpoint_columns() -> dict[str, Column]:
    return {
        "first_end": F.element_at("geometry", 1),
        "last_end": F.element_at("geometry", -1),
        "one_way": F.lit(False),
    }
