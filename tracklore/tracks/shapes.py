"""Track geometries for map display: bounding boxes, GeoJSON lines and simplified lines."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import EARTH_RADIUS_M
from tracklore.operators.batches import (
    get_group_ids,
    argmin_per_group,
    map_groups,
    expand_ranges,
)
from tracklore.operators.sequences import Sequences
from tracklore.plans.silver import build_track_sequences
from tracklore.session import get_block_rows, get_max_group_rows
from tracklore.sources.scratch import materialize

_POINT_COLUMNS = ["point_index", "latitude", "longitude"]


def compute_bounding_boxes(traces: DataFrame) -> DataFrame:
    """Compute each track's bounding box. Boxes do not wrap, so crossing the antimeridian gives a world-wide box."""
    return traces.groupBy("source_file").agg(
        F.count("*").alias("point_count"),
        F.min("longitude").alias("min_lon"),
        F.min("latitude").alias("min_lat"),
        F.max("longitude").alias("max_lon"),
        F.max("latitude").alias("max_lat"),
    )


def to_geojson_line_feature(coordinates: Column) -> Column:
    """Serialize coordinates as a GeoJSON LineString feature."""
    geometry = F.struct(
        F.lit("LineString").alias("type"), coordinates.alias("coordinates")
    )
    empty_properties = F.create_map().cast("map<string,string>")
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            geometry.alias("geometry"),
            empty_properties.alias("properties"),
        )
    )


def saved_routes(traces: DataFrame, tracks: Sequences | None = None) -> DataFrame:
    """Return each track's endpoints, coordinates and GeoJSON. A single point is duplicated to form a valid line."""
    tracks = tracks or build_track_sequences(traces)
    lines = tracks.to_lists(
        traces, F.array("longitude", "latitude"), "coordinates", keep=["user_id"]
    )
    line = F.col("coordinates")
    origin = F.element_at(line, 1)
    destination = F.element_at(line, -1)
    valid_lines = lines.withColumn(
        "coordinates", F.when(F.size(line) > 1, line).otherwise(F.concat(line, line))
    )
    return valid_lines.select(
        "source_file",
        "user_id",
        origin[0].alias("origin_lon"),
        origin[1].alias("origin_lat"),
        destination[0].alias("dest_lon"),
        destination[1].alias("dest_lat"),
        "coordinates",
        to_geojson_line_feature(line).alias("feature"),
    )


def export_json_lines(routes: DataFrame, path: str) -> DataFrame:
    """Write routes as JSON Lines to the new directory ``path`` and read them back."""
    routes.write.json(path)
    # The reader's default maximum string length is too small for the GeoJSON of a very long track.
    reader = routes.sparkSession.read.options(mode="FAILFAST", maxStringLen=2**31 - 1)
    return reader.schema(routes.schema).json(path)


def simplify(
    traces: DataFrame, tracks: Sequences | None = None, tolerance_m: float = 10.0
) -> DataFrame:
    """Return the points retained by Douglas-Peucker simplification, using distances to great-circle arcs.

    For tracks too long for one task, the initial splits are distributed and match those a single task would make.
    """
    is_long = (tracks or build_track_sequences(traces)).is_long
    output_columns = ["source_file", *_POINT_COLUMNS]
    span_points = traces.select(*output_columns, F.lit(0).alias("span"))
    if is_long is not None:
        points = materialize(traces.where(is_long).select(output_columns))
        split_tracks = _join_span_points(
            _split_long_spans(points, tolerance_m), points
        ).select(*output_columns, "first.point_index")
        span_points = span_points.where(~is_long).union(split_tracks)

    def simplify_batch(batch: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        # Deduplicate split points, which appear at the end of one span and the start of the next.
        is_duplicate = (batch["point_index"] == batch["span"]) & (batch["span"] > 0)
        return batch.loc[
            _douglas_peucker(to_unit_vectors(batch), bounds, tolerance_m)
            & ~is_duplicate,
            output_columns,
        ]

    return map_groups(
        span_points,
        ["source_file", "span"],
        ["point_index"],
        simplify_batch,
        traces.select(output_columns).schema.toDDL(),
    )


def _split_long_spans(points: DataFrame, tolerance_m: float) -> DataFrame:
    """Split tracks at their farthest points until each span fits in a task or is within tolerance (``is_straight``)."""

    def make_span(first: str, last: str, is_straight: bool = False) -> Column:
        return F.struct(
            F.col(first).alias("first"),
            F.col(last).alias("last"),
            F.lit(is_straight).alias("is_straight"),
        )

    point = F.struct(_POINT_COLUMNS)
    span_length = F.col("last.point_index") - F.col("first.point_index")
    endpoints = points.groupBy("source_file").agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    spans = materialize(endpoints.withColumn("is_straight", F.lit(False)))
    is_pending = ~F.col("is_straight") & (
        span_length > get_max_group_rows(points.sparkSession)
    )
    split_spans = F.array(make_span("first", "cut"), make_span("cut", "last"))
    straight_span = F.array(make_span("first", "last", True))
    while not spans.where(is_pending).isEmpty():
        with_offsets = spans.where(is_pending).join(
            _find_farthest_points(spans.where(is_pending), points),
            ["source_file", "first"],
        )
        next_spans = F.when(F.col("offset_m") > tolerance_m, split_spans).otherwise(
            straight_span
        )
        spans = materialize(
            spans.where(~is_pending).union(
                with_offsets.select("source_file", F.inline(next_spans))
            )
        )
    return spans


def _join_span_points(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Range-join spans to their points by block, endpoints included. Straight spans keep only their endpoints."""
    block_size = get_block_rows(points.sparkSession)
    endpoints = (F.col("first.point_index"), F.col("last.point_index"))
    blocks = spans.withColumn(
        "block",
        F.explode(F.sequence(*(F.floor(end / block_size) for end in endpoints))),
    )
    joined = points.withColumn(
        "block", F.floor(F.col("point_index") / block_size)
    ).join(blocks, ["source_file", "block"])
    index = F.col("point_index")
    return joined.where(
        F.when(F.col("is_straight"), index.isin(*endpoints)).otherwise(
            index.between(*endpoints)
        )
    )


def _find_farthest_points(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Return the interior point farthest from each span's arc as ``cut``, and its distance as ``offset_m``.

    Ties are broken by the lowest point index.
    """
    endpoint_columns = [
        F.col(end)[name].alias(f"{end}_{name}")
        for end in ("first", "last")
        for name in _POINT_COLUMNS
    ]
    interior = _join_span_points(spans, points).select(
        "source_file", "block", *_POINT_COLUMNS, *endpoint_columns
    )
    interior = interior.where(
        "point_index > first_point_index AND point_index < last_point_index"
    )

    def find_farthest_per_block(
        batch: pd.DataFrame, bounds: np.ndarray
    ) -> pd.DataFrame:
        arcs = batch.iloc[bounds[:-1]]
        arc_ids = get_group_ids(bounds)
        starts, ends = (
            to_unit_vectors(arcs, f"{end}_latitude", f"{end}_longitude")
            for end in ("first", "last")
        )
        offsets = (
            _angular_distances_to_arcs(to_unit_vectors(batch), starts, ends, arc_ids)
            * EARTH_RADIUS_M
        )
        return batch.assign(offset_m=offsets).iloc[argmin_per_group(-offsets, arc_ids)]

    block_key = ["source_file", "first_point_index", "block"]
    schema = f"{interior.schema.toDDL()}, offset_m double"
    first_point = F.struct(
        *(F.col(f"first_{name}").alias(name) for name in _POINT_COLUMNS)
    ).alias("first")
    split_point = F.max_by(
        F.struct(_POINT_COLUMNS), F.struct("offset_m", -F.col("point_index"))
    ).alias("cut")
    per_block = map_groups(
        interior, block_key, ["point_index"], find_farthest_per_block, schema
    )
    return per_block.groupBy("source_file", first_point).agg(
        split_point, F.max("offset_m").alias("offset_m")
    )


def to_unit_vectors(
    batch: pd.DataFrame, lat_col: str = "latitude", lon_col: str = "longitude"
) -> np.ndarray:
    """Convert a batch's coordinates to earth-centred unit vectors, one per row."""
    lat_rad = np.radians(batch[lat_col].to_numpy(float))
    lon_rad = np.radians(batch[lon_col].to_numpy(float))
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _douglas_peucker(
    points: np.ndarray, bounds: np.ndarray, tolerance_m: float
) -> np.ndarray:
    """Return a mask of the points to keep. Pending spans are split breadth-first, vectorized across the batch."""
    keep_mask = np.zeros(len(points), dtype=bool)
    first, last = bounds[:-1], bounds[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        interior, span_ids = expand_ranges(first + 1, last - first - 1)
        offsets = (
            _angular_distances_to_arcs(
                points[interior], points[first], points[last], span_ids
            )
            * EARTH_RADIUS_M
        )
        farthest = argmin_per_group(-offsets, span_ids)
        needs_split = offsets[farthest] > tolerance_m
        splits = interior[farthest][needs_split]
        keep_mask[splits] = True
        first = np.concatenate([first[needs_split], splits])
        last = np.concatenate([splits, last[needs_split]])
    return keep_mask


def _angular_distances_to_arcs(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray, arc_ids: np.ndarray
) -> np.ndarray:
    """Return the angular distance in radians from each point to the nearest point on its arc."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", left, right)

    normals = np.cross(starts, ends - starts)
    normals /= np.maximum(np.linalg.norm(normals, axis=1), np.finfo(float).tiny)[
        :, None
    ]
    from_start = points - starts[arc_ids]
    from_end = points - ends[arc_ids]
    after_start = dot(from_start, np.cross(normals, starts)[arc_ids]) > 0
    before_end = dot(from_end, np.cross(normals, ends)[arc_ids]) < 0
    cross_track_angle = np.arcsin(
        np.minimum(np.abs(dot(from_start, normals[arc_ids])), 1)
    )
    chord = np.sqrt(np.minimum(dot(from_start, from_start), dot(from_end, from_end)))
    return np.where(
        after_start & before_end,
        cross_track_angle,
        2 * np.arcsin(np.minimum(chord / 2, 1)),
    )
