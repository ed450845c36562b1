"""Stay point detection, based on Li et al., "Mining User Similarity Based on Location History" (2008).

A run is an anchor point and the following points up to the first one outside the anchor's radius. A run that
meets the minimum duration is a stay, and the search resumes after it; otherwise it resumes at the next point.

The search is sequential, but the only state carried from one block of a track to the next is the anchor of an
open stay. All blocks are therefore scanned in parallel assuming no stay is open, and blocks whose inherited
anchor changes are rescanned until convergence. Single-block tracks need only the first scan.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklore.functions.geo import EARTH_RADIUS_M
from tracklore.functions.times import clock_seconds, from_clock_seconds
from tracklore.operators.batches import get_group_ids, map_groups
from tracklore.session import get_block_rows
from tracklore.sources.scratch import materialize
from tracklore.tracks.shapes import to_unit_vectors

_BLOCK_KEY = ["source_file", "block"]
_ANCHOR_COLUMNS = ["anchor_index", "anchor_lat", "anchor_lon"]
_STAY_PARTS_SCHEMA = (
    "source_file string, user_id string, block bigint, anchor_index bigint, anchor_lat double, "
    "anchor_lon double, first_second bigint, last_second bigint, point_count bigint, is_open boolean"
)


def detect_stay_points(
    traces: DataFrame, radius_m: float = 50.0, min_stay_s: int = 1_200
) -> DataFrame:
    """Return one row per stay with its anchor, arrival and departure times, and point count."""
    # Logger timestamps are distinct whole seconds, so a look-ahead of min_stay_s points can always confirm a stay.
    block_size = max(get_block_rows(traces.sparkSession), min_stay_s)
    blocks = _build_overlapping_blocks(traces, block_size, look_ahead=min_stay_s)

    def scan_blocks(df: DataFrame) -> DataFrame:
        def scan_batch(batch: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
            return _find_stay_parts(batch, bounds, radius_m, min_stay_s)

        return map_groups(
            df, _BLOCK_KEY, ["point_index"], scan_batch, _STAY_PARTS_SCHEMA
        )

    parts = materialize(
        scan_blocks(
            blocks.withColumns(
                {name: F.lit(None).cast("double") for name in _ANCHOR_COLUMNS}
            )
        )
    )
    if not parts.where("is_open").isEmpty():
        open_stay_tracks = parts.where("is_open").select("source_file")
        blocks = materialize(blocks.join(open_stay_tracks, "source_file", "left_semi"))
        prev_anchors = parts.select(*_BLOCK_KEY, *_ANCHOR_COLUMNS).limit(0)
        while True:
            anchors = materialize(_propagate_anchors(parts, block_size))
            stale_keys = (
                anchors.exceptAll(prev_anchors)
                .union(prev_anchors.exceptAll(anchors))
                .select(_BLOCK_KEY)
            )
            if stale_keys.isEmpty():
                break
            rescanned = scan_blocks(
                blocks.join(stale_keys, _BLOCK_KEY, "left_semi").join(
                    anchors, _BLOCK_KEY, "left"
                )
            )
            parts = materialize(
                parts.join(stale_keys, _BLOCK_KEY, "left_anti").unionByName(rescanned)
            )
            prev_anchors = anchors
    return _merge_stay_parts(parts)


def _build_overlapping_blocks(
    traces: DataFrame, block_size: int, look_ahead: int
) -> DataFrame:
    """Assign points to blocks, extending each block with the first ``look_ahead`` points of the next."""
    own_block = F.floor(F.col("point_index") / block_size)
    first_block = F.greatest(
        F.floor((F.col("point_index") - look_ahead) / block_size), F.lit(0)
    )
    return traces.select(
        "source_file",
        "user_id",
        "point_index",
        "latitude",
        "longitude",
        clock_seconds(F.col("recorded_at")).alias("second"),
        F.explode(F.sequence(first_block, own_block)).alias("block"),
    ).withColumn("is_own", F.col("block") == own_block)


def _propagate_anchors(parts: DataFrame, block_size: int) -> DataFrame:
    """Return the anchor of the open stay that each block inherits from the previous block.

    A block fully covered by one stay is assumed to propagate its inherited anchor. This lets a stay
    spanning many blocks converge in two scans rather than one per block.
    """
    track_window = Window.partitionBy("source_file").orderBy("block")
    is_passthrough = (F.col("point_count") == block_size) & (
        F.lag("block").over(track_window) == F.col("block") - 1
    )
    open_parts = parts.where("is_open").withColumn(
        "own", F.when(is_passthrough, None).otherwise(F.struct(*_ANCHOR_COLUMNS))
    )
    forward_filled = open_parts.withColumn(
        "anchor", F.last("own", ignorenulls=True).over(track_window)
    )
    return forward_filled.select(
        "source_file", (F.col("block") + 1).alias("block"), "anchor.*"
    )


def _merge_stay_parts(parts: DataFrame) -> DataFrame:
    renamed = parts.withColumnsRenamed(
        {"anchor_lat": "latitude", "anchor_lon": "longitude"}
    )
    return renamed.groupBy(
        "source_file", "anchor_index", "user_id", "latitude", "longitude"
    ).agg(
        from_clock_seconds(F.min("first_second")).alias("arrived_at"),
        from_clock_seconds(F.max("last_second")).alias("left_at"),
        F.sum("point_count").alias("point_count"),
    )


def _find_stay_parts(
    batch: pd.DataFrame, bounds: np.ndarray, radius_m: float, min_stay_s: int
) -> pd.DataFrame:
    """Return the part of each stay that falls within each block, excluding look-ahead points."""
    points = to_unit_vectors(batch)
    inherited_anchors = to_unit_vectors(
        batch.iloc[bounds[:-1]], "anchor_lat", "anchor_lon"
    )
    max_chord = 2 * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    block_ids = get_group_ids(bounds)
    is_own = batch["is_own"].to_numpy()
    own_ends = bounds[:-1] + np.bincount(block_ids, is_own).astype(int)

    # An anchor can only start a stay if the first point at least min_stay_s later is still within its radius.
    seconds = batch["second"].to_numpy()
    timeline = seconds + block_ids * (np.ptp(seconds) + min_stay_s + 1)
    min_stay_idx = np.searchsorted(timeline, timeline + min_stay_s)
    candidates = np.flatnonzero(is_own & (min_stay_idx < bounds[block_ids + 1]))
    candidates = candidates[
        np.linalg.norm(points[min_stay_idx[candidates]] - points[candidates], axis=1)
        <= max_chord
    ]

    runs, resume_idx = [], bounds[:-1].copy()
    for block in np.flatnonzero(~np.isnan(inherited_anchors[:, 0])):
        resume_idx[block] = _find_run_end(
            points,
            inherited_anchors[block],
            bounds[block],
            bounds[block + 1],
            max_chord,
        )
        if resume_idx[block] > bounds[block]:
            runs.append((bounds[block], resume_idx[block], True))
    for anchor in candidates:
        if anchor >= resume_idx[block_ids[anchor]]:
            end = _find_run_end(
                points, points[anchor], anchor, bounds[block_ids[anchor] + 1], max_chord
            )
            if end > min_stay_idx[anchor]:
                runs.append((anchor, end, False))
                resume_idx[block_ids[anchor]] = end

    start, end, is_inherited = np.array(runs, dtype=int).reshape(-1, 3).T
    clipped_end = np.minimum(end, own_ends[block_ids[start]])
    start_rows = batch.iloc[start]
    anchors = np.where(
        is_inherited[:, None],
        start_rows[_ANCHOR_COLUMNS],
        start_rows[["point_index", "latitude", "longitude"]],
    )
    return start_rows[["source_file", "user_id", "block"]].assign(
        anchor_index=anchors[:, 0].astype(np.int64),
        anchor_lat=anchors[:, 1],
        anchor_lon=anchors[:, 2],
        first_second=seconds[start],
        last_second=seconds[clipped_end - 1],
        point_count=clipped_end - start,
        is_open=end > clipped_end,
    )


def _find_run_end(
    points: np.ndarray, anchor: np.ndarray, start: int, limit: int, max_chord: float
) -> int:
    """Return the index of the first point from ``start`` outside the anchor's radius, or ``limit`` if there is none."""
    chunk_size = 64
    while start < limit:
        is_outside = (
            np.linalg.norm(
                points[start : min(start + chunk_size, limit)] - anchor, axis=1
            )
            > max_chord
        )
        if is_outside.any():
            return start + int(is_outside.argmax())
        start = start + chunk_size
        chunk_size = chunk_size * 2
    return limit
